"""Read an inbox directory as a file stream and process it in micro-batches."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltrack import schemas
from reeltrack.sources import files
from reeltrack.sources.tables import find_table
from reeltrack.sources.upsert import UpsertTable


def read_inbox_stream(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's incoming Parquet files from ``inbox`` as a stream, using its declared schema."""
    path = find_table(spark, inbox, table)
    if path is None:
        raise FileNotFoundError(f"no table {table} in {inbox}")
    reader = spark.readStream.schema(schemas.TABLES[table]).option(
        "recursiveFileLookup", True
    )
    # By default Spark ignores files over a week older than the newest one, which could drop a copied backlog.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern so that the path can also refer to a single file.
    return reader.parquet(files.join_path(inbox, "{" + posixpath.basename(path) + "}"))


def run_stream(
    df: DataFrame,
    table: UpsertTable,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Process available data and return, or run until stopped if ``every`` sets a trigger interval (e.g. '5 minutes').

    The checkpoint is stored inside the target table's directory. The table tracks batch IDs, so the table and the
    checkpoint must always be reset together.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", files.join_path(table.path, "_progress")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
