"""Corpus table schemas and the row conventions shared by all operators.

Null text is treated as empty. A row is identified by its ``doc_id`` together with its text, so results join back to
the correct rows even when ids are null or duplicated.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.operators.joins import broadcast_if_small, skew_join
from reeltrack.sources.scratch import Scratch
from reeltrack.sources.tables import find_table

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read a corpus table from a directory using its schema in ``TABLE_SCHEMAS``."""
    path = find_table(spark, directory, name)
    if path is None:
        raise FileNotFoundError(f"no table {name} in {directory}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the replacement character."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def row_key() -> Column:
    """Build the key that identifies a document. It is a struct, so joins on it are null-safe."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``key`` and nest the input columns in a ``row`` struct, so they cannot collide with intermediate columns."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the materialised ``keys`` on ``key``, preserving all columns.

    The keys are counted first. If they are few enough to broadcast, no text is shuffled.
    """
    return skew_join(
        with_row_key(docs),
        broadcast_if_small(keys.select("key"), keys.count()),
        "key",
        "anti",
    ).select("row.*")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by hash. In total, tasks emit only about twice that many."""
    row_hash = F.xxhash64(*df.columns)
    modulus = max(1, df.count() // (2 * max_rows + 1))
    return (
        df.filter(row_hash % modulus == 0).distinct().orderBy(row_hash).limit(max_rows)
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MiB. Tasks process smaller slices, so more only wastes off-heap memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch space in which each step's shuffle files are removed as soon as its result is stored.

    Otherwise they remain until garbage collection, and a multi-step job needs disk space for all steps at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
