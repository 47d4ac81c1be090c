"""Builders for small test tables. Rows are dicts, and omitted columns default to null."""

import datetime as dt
import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltrack import schemas
from reeltrack.sources.tables import create_small_dataframe

INPUT_TABLES = [
    name
    for name in (*schemas.LANDED, *schemas.RAW, *schemas.STAGING)
    if name != "content_error"
]


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLES[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), schemas.TABLES[name])


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema_ddl))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def write_tables(directory: Path, **tables: list[dict]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def list_data_files(directory: Path | str) -> set[str]:
    """List Parquet files recursively. Spark never reuses file names, so an unchanged name means an unchanged file."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }


def day(number: int) -> dt.date:
    return dt.date(2024, 1, number)


def make_snapshot(number: int, hour: int = 6, **popularity: float | None) -> list[dict]:
    """Build snapshot rows for a run on the given day of January 2024. Keyword arguments map ids to popularity."""
    load_date = f"{day(number)}T{hour:02}:00:00.000Z"
    return [
        dict(id=title, ext_id=title, popularity=value, load_date=load_date)
        for title, value in popularity.items()
    ]


def make_title(content_id: str, run: int = 1, **columns) -> dict:
    """Build a ``content_detail`` row for a run on the given day of January 2024."""
    run_ts = dt.datetime(2024, 1, run, 6)
    return {
        "content_id": content_id,
        "content_type": "movie",
        "created_at": run_ts,
        "updated_at": run_ts,
        **columns,
    }


def responses(*attempts: tuple) -> list[dict]:
    """Build ``api_responses`` rows from (endpoint, key, status, body) tuples in ingestion order.

    List and dict bodies are serialised as JSON.
    """
    return [
        dict(
            response_id=response_id,
            endpoint=endpoint,
            request_key=key,
            fetched_at=dt.datetime(2024, 3, 1, 6),
            status=status,
            body=json.dumps(body) if isinstance(body, list | dict) else body,
        )
        for response_id, (endpoint, key, status, body) in enumerate(attempts)
    ]
