"""Grand totals and subtotals along a drill-down hierarchy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_blank_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that empty input still yields a total. Callers must count a column, not ``*``."""
    return rows.unionByName(
        rows.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def with_subtotals(
    rows: DataFrame, rollup_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by every prefix of ``rollup_cols``; ``depth`` is the number of columns a row is grouped by.

    Unlike a plain rollup, this returns a grand total (depth 0) even for empty input. The aggregates must ignore nulls.
    """
    depth = sum(1 - F.grouping(name) for name in rollup_cols)
    return (
        with_blank_row(rows.withColumn("_real", F.lit(True)))
        .rollup(*rollup_cols)
        .agg(depth.alias("depth"), F.max("_real").alias("_real"), *aggregates)
        .filter(F.col("_real") | (F.col("depth") == 0))
        .drop("_real")
    )


def level_name(*names: str) -> Column:
    """Map a row's ``depth`` to its level name. The first name labels the grand total."""
    return F.get(F.array(*map(F.lit, names)), F.col("depth"))
