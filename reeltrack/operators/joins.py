"""Skew-resistant joins that distribute hot keys across tasks."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 100
_BROADCAST_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets adaptive query execution (AQE) split the hot keys of ``rows``.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. This fails when a side was just aggregated by the join key, or when the next
    step groups by it. Adding a hash of the key to the join keys forces dedicated shuffles. Spark still
    broadcasts a side that falls below the broadcast threshold.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*keys).alias("_route")
    return (
        rows.select("*", key_hash)
        .join(other.select("*", key_hash), ["_route", *keys], how)
        .drop("_route")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    weight: str,
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key, whose ``weight`` column holds that key's row count.

    Rows with a hot key are salted by a hash of their ``spread`` column, and the lookup row is replicated for each
    salt. Only the top 10,000 keys by weight are broadcast; no other key can exceed 0.01% of the total weight.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = (
        lookup.filter(F.col(weight) > _ROWS_PER_SALT)
        .orderBy(F.desc(weight), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    required_salts = F.least(
        F.ceil(F.col(weight) / _ROWS_PER_SALT), F.lit(get_shuffle_partitions(rows))
    )
    salt_counts = F.broadcast(hot_keys.select(*keys, required_salts.alias("_salts")))
    n_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(salt_counts, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread), n_salts)
    )
    replicated = lookup.join(salt_counts, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if ``count`` is within the broadcast row limit. Assumes that ``rows`` is narrow."""
    return F.broadcast(rows) if count <= _BROADCAST_ROWS else rows


def block_join(
    left: DataFrame, right: DataFrame, key: str, block_rows: int = _ROWS_PER_SALT
) -> DataFrame:
    """Perform a many-to-many inner join that distributes each hot key's matches across shuffle partitions.

    AQE detects skew from input bytes, so it misses keys with few rows but a very high fan-out. The ``left`` rows of
    such a key are salted into blocks of ``block_rows``, and its ``right`` rows are replicated to every block. The
    block count is capped at the partition count, as more would only add replication; beyond that, blocks grow instead.
    """
    n_partitions = get_shuffle_partitions(left)
    required_blocks = F.least(F.ceil(F.count("*") / block_rows), F.lit(n_partitions))
    hot_keys = (
        left.groupBy(key)
        .agg(required_blocks.alias("_blocks"))
        .filter(F.col("_blocks") > 1)
    )
    n_blocks = F.coalesce("_blocks", F.lit(1))
    salted = skew_join(left, hot_keys, key, "left").withColumn(
        "_block", F.pmod(F.xxhash64(*left.columns), n_blocks)
    )
    replicated = skew_join(right, hot_keys, key, "left").withColumn(
        "_block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    # Assign a key's blocks to consecutive partitions. Hashing them would cause collisions and leave some tasks idle.
    partition_id = F.pmod(F.hash(key) + F.col("_block"), F.lit(n_partitions)).cast(
        "int"
    )
    sides = (
        side.withColumn("_task", partition_id).drop("_blocks", "_block")
        for side in (salted, replicated)
    )
    salted, replicated = (side.repartitionById(n_partitions, "_task") for side in sides)
    return salted.join(replicated, [key, "_task"]).drop("_task")


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
