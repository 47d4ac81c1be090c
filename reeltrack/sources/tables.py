"""Read and write Parquet tables, one directory per table, using their declared schemas."""

import datetime as dt
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltrack import schemas
from reeltrack.session import run_in_parallel
from reeltrack.sources import files

PARTITION_COLUMN = "load_date"

# Directory name of the content_ids table in a lake's raw layer.
RAW_IDS_FOLDER = "stg_content_ids"

# Called with a table's name once that table is completely written.
ProgressCallback = Callable[[str], None]


class EmptyInputError(ValueError):
    """Raised when a job has no data to write. The target is left unchanged."""


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few rows of run metadata, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def find_table(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of a table stored in ``folder`` as ``name`` or ``name.parquet``, or None if not found."""
    candidates = [name, f"{name}.parquet"] + (
        [RAW_IDS_FOLDER] if name == "content_ids" else []
    )
    paths = (files.join_path(folder, candidate) for candidate in candidates)
    return next((path for path in paths if files.exists(spark, path)), None)


def is_complete(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists as a single file or as a directory with a ``_SUCCESS`` marker."""
    path = find_table(spark, folder, name)
    return path is not None and (
        files.is_file(spark, path)
        or files.exists(spark, files.join_path(path, "_SUCCESS"))
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``folder``. A missing table reads as empty if optional, else raises FileNotFoundError."""
    schema = schemas.TABLES[name]
    path = find_table(spark, folder, name)
    if path is None:
        if name in schemas.OPTIONAL_STAGING:
            return create_small_dataframe(spark, [], schema)
        raise FileNotFoundError(f"no table {name} in {folder}")
    if "network_id" in schema.names:
        schema = _resolve_network_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _resolve_network_schema(
    spark: SparkSession, path: str, declared_schema: StructType
) -> StructType:
    """Fall back to a ``network_name`` key for legacy files, and their gold tables, that lack ``network_id``."""
    if (
        not any(files.list_visible_names(spark, path))
        or "network_id" in spark.read.parquet(path).columns
    ):
        return declared_schema
    legacy_schema = StructType(
        [field for field in declared_schema if field.name != "network_id"]
    )
    return (
        legacy_schema
        if "network_name" in legacy_schema.names
        else legacy_schema.add("network_name", schemas.STRING)
    )


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table with ``df``, even if it is empty, and return the stored table."""
    path = files.join_path(folder, name)
    df.write.parquet(path, mode="overwrite", compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_tables(
    spark: SparkSession,
    folder: str,
    names: Collection[str],
    build: Callable[[str], DataFrame],
    progress: ProgressCallback | None = None,
) -> dict[str, DataFrame]:
    """Build and overwrite independent tables concurrently, and return the stored tables keyed by name."""

    def write_table(name: str) -> DataFrame:
        stored = replace_table(build(name), folder, name)
        if progress:
            progress(name)
        return stored

    return dict(
        zip(
            names,
            run_in_parallel(spark, *(partial(write_table, name) for name in names)),
        )
    )


def day_partition_path(path: str, day: dt.date) -> str:
    return files.join_path(path, f"{PARTITION_COLUMN}={day.isoformat()}")


def list_stored_days(spark: SparkSession, path: str) -> list[dt.date]:
    """Return a table's sorted partition dates. The result is empty only if the directory is missing or empty."""
    days = []
    for name in files.list_visible_names(spark, path):
        column, _, value = name.partition("=")
        if column != PARTITION_COLUMN:
            raise ValueError(
                f"{path} holds {name}, which is not a {PARTITION_COLUMN} partition"
            )
        days.append(dt.date.fromisoformat(value))
    return sorted(days)


def read_days(
    spark: SparkSession,
    path: str,
    schema: StructType,
    days: Iterable[dt.date] | None = None,
) -> DataFrame:
    """Read all date partitions, or only those in ``days``, without listing files in the other partitions."""
    selected_days = set(list_stored_days(spark, path))
    if days is not None:
        selected_days.intersection_update(days)
    if not selected_days:
        return create_small_dataframe(spark, [], schema)
    partition_paths = [day_partition_path(path, day) for day in sorted(selected_days)]
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_paths)
        .select(*schema.names)
    )


def overwrite_days(df: DataFrame, path: str, by_day: bool = False) -> None:
    """Overwrite the date partitions present in ``df`` and keep all others.

    Rebalancing writes a small partition as one file and spreads a large one over many tasks. Set ``by_day`` to
    skip that shuffle when ``df`` is already partitioned by date or contains a single date.
    """
    writer = (df if by_day else df.hint("rebalance", PARTITION_COLUMN)).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        path, mode="overwrite", partitionBy=PARTITION_COLUMN, compression="snappy"
    )
