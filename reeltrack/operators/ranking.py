"""Exact ranking within groups of any size. A window function would sort each group in a single task."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltrack.operators.joins import get_shuffle_partitions, skew_join
from reeltrack.sources.scratch import checkpoint

Order = Sequence[Column | str]

# One task sorts SMALL_GROUP rows in well under a second and should never sort more than _MAX_WINDOW_GROUP_ROWS.
SMALL_GROUP = 50_000
_MAX_WINDOW_GROUP_ROWS = 5_000_000


def can_use_window(rows: DataFrame, group_sizes: Collection[int]) -> bool:
    """Return whether groups of these sizes can each be sorted in a single task without causing skew."""
    avg_partition_rows = sum(group_sizes) / get_shuffle_partitions(rows)
    return max(group_sizes, default=0) <= max(
        SMALL_GROUP, min(avg_partition_rows / 2, _MAX_WINDOW_GROUP_ROWS)
    )


def has_only_small_groups(rows: DataFrame, group_col: str) -> bool:
    """Return whether every group has at most ``SMALL_GROUP`` rows. Runs a count that reads only ``group_col``."""
    return (
        rows.groupBy(group_col).count().filter(F.col("count") > SMALL_GROUP).isEmpty()
    )


def with_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    name: str,
    few_groups: bool = False,
    kind: str = "int",
) -> DataFrame:
    """Add a 1-based row number within each group, cast to the integer type ``kind``.

    A range-partitioned sort splits the groups into slices of similar size. A row's number is its position in its slice
    plus the sizes of the group's preceding slices. The sorted rows are checkpointed, so sizes and positions refer to
    the same slices even if an executor is lost in between.

    There are fewer slices than groups plus partitions. Set ``few_groups`` to broadcast the slice offsets, but only if
    the number of groups does not grow with the data (e.g. calendar days).
    """
    sorted_df = checkpoint(
        rows.orderBy(*group_cols, *order).select(
            "*",
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias("_place"),
        )
    )
    slices = sorted_df.groupBy(*group_cols, "_slice").agg(
        F.count("*").alias("_size"), F.max("_place").alias("_last")
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = slices.select(
        *group_cols, "_slice", (cumulative_count - F.col("_last")).alias("_offset")
    )
    if few_groups or not group_cols:
        offsets = F.broadcast(offsets)
    join_condition = [
        F.col(f"placed.{key}").eqNullSafe(F.col(f"offsets.{key}"))
        for key in (*group_cols, "_slice")
    ]
    row_number = (F.col("_place") + F.col("_offset")).cast(kind)
    joined = sorted_df.alias("placed").join(offsets.alias("offsets"), join_condition)
    return joined.select(
        *(f"placed.{column}" for column in rows.columns), row_number.alias(name)
    )


def with_offset_value(
    rows: DataFrame,
    group_col: str,
    order: str,
    column: str,
    offset: int,
    small_groups: bool,
) -> DataFrame:
    """Add the row ``number`` within each group and ``neighbour``, the value of ``column`` ``offset`` rows ahead.

    Uses a ``lead`` window if ``small_groups`` is set. Otherwise, numbers the rows in slices and self-joins on the number.
    """
    if small_groups:
        window = Window.partitionBy(group_col).orderBy(order)
        neighbour = F.lead(column, offset).over(window)
        return rows.withColumns(
            {"number": F.row_number().over(window), "neighbour": neighbour}
        )
    numbered = with_row_number(rows, [group_col], [order], "number")
    neighbours = numbered.select(
        group_col,
        (F.col("number") - offset).alias("number"),
        F.col(column).alias("neighbour"),
    )
    return numbered.join(neighbours, [group_col, "number"], "left")


def rank_descending(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, id_col: str, name: str
) -> DataFrame:
    """Add each row's rank within its group by descending ``value_col``, with gaps after ties.

    The number of groups must be bounded, and the group and value columns must not be null. The secondary sort on
    ``id_col`` lets a frequent value span multiple partitions.
    """
    numbered = with_row_number(
        rows, group_cols, [F.desc(value_col), id_col], name, few_groups=True
    )
    ranks = numbered.groupBy(*group_cols, value_col).agg(F.min(name).alias(name))
    return skew_join(numbered.drop(name), ranks, [*group_cols, value_col]).select(
        *rows.columns, name
    )


def dense_rank_ascending(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the ascending dense rank of ``value``, which must not be null. Only the distinct values are sorted."""
    with_value = checkpoint(rows.withColumn("_value", value))
    ranks = with_row_number(
        with_value.select("_value").distinct(), [], ["_value"], name
    )
    return skew_join(with_value, ranks, "_value").drop("_value")


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    limit: int,
    name: str,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their rank. With ``keep_ties``, tied rows share a rank.

    Spark plans a filter on rank as a per-task top-k before the shuffle, which prunes hot groups early. This applies
    only up to ``windowGroupLimitThreshold``. Above it, groups are salted and the limit is first applied per salt.
    """

    def take_top_k(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        window = Window.partitionBy(*group_cols, *salt_cols).orderBy(*order)
        rank = (F.rank() if keep_ties else F.row_number()).over(window)
        return candidates.withColumn(name, rank).filter(F.col(name) <= limit)

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = take_top_k(
            rows, F.pmod(F.xxhash64(*rows.columns), F.lit(get_shuffle_partitions(rows)))
        )
    return take_top_k(rows)
