"""Deterministic deduplication by key, independent of input order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType


def _descending_sort_key(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType):
        return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - column
    return F.bitwise_not(column)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    greatest: str | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Keep one row per key, preferring the highest value of ``greatest``, an optional integer or timestamp column.

    Ties are broken by the non-key columns in ascending order. Nulls always sort last, and null keys are grouped like
    any other key. ``also`` lists additional aggregates to compute over all rows of each key.

    Uses an aggregation instead of a window, so each task shuffles only one row per hot key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols and not also:
        return df.distinct()
    sort_keys = []
    if greatest:
        sort_keys += [
            F.isnull(greatest),
            _descending_sort_key(F.col(greatest), df.schema[greatest].dataType),
        ]
    for name in value_cols:
        sort_keys += [F.isnull(name), F.col(name)]
    deduplicated = df.groupBy(*keys).agg(
        F.min(F.struct(*sort_keys)).alias("_best"), *also
    )
    output_cols = [
        F.col(name) if name in keys else F.col("_best")[name].alias(name)
        for name in df.columns
    ]
    return deduplicated.select(*output_cols, *deduplicated.columns[len(keys) + 1 :])
