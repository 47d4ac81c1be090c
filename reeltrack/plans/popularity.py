"""Jobs that write the popularity fact table. Each overwrites only the partitions it builds, so it is safe to rerun."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.sources.scratch import checkpoint, new_output_path
from reeltrack.sources.tables import read_table
from reeltrack.warehouse.fact import StoredFact
from reeltrack.warehouse.listings import (
    extract_listings,
    load_date_in,
    rank_listings,
    count_rows_per_day,
    cast_snapshots,
)

log = logging.getLogger(__name__)


def build_latest_day(
    spark: SparkSession, raw_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Rank the latest snapshot, compare it with the previous day's rows, add leavers and overwrite its partition.

    Earlier snapshots are ignored. On the first run there is no stored history, so every title is a new joiner.
    """
    snapshots = read_table(spark, raw_dir, "stg_popularity")
    latest_day_counts = dict(list(count_rows_per_day(snapshots).items())[-1:])
    return _build_days(
        snapshots, latest_day_counts, gold_dir or new_output_path(spark, "gold")
    )


def fact_popularity_daily(
    spark: SparkSession, raw_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Backfill any missing earlier days from the snapshot history, then build the latest day."""
    snapshots = read_table(spark, raw_dir, "stg_popularity")
    gold_dir = gold_dir or new_output_path(spark, "gold")
    daily_counts = list(count_rows_per_day(snapshots).items())
    _build_missing_days(snapshots, dict(daily_counts[:-1]), gold_dir)
    return _build_days(snapshots, dict(daily_counts[-1:]), gold_dir)


def fact_popularity_backfill(
    spark: SparkSession, raw_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Backfill the fact table from all stored snapshots, with the same result as running the daily job each day."""
    return backfill(
        read_table(spark, raw_dir, "stg_popularity"),
        gold_dir or new_output_path(spark, "gold"),
    )


def repair_fact(spark: SparkSession, late_dir: str, gold_dir: str) -> DataFrame:
    """Apply late-arriving snapshot rows from ``late_dir`` to the fact table and return the changed rows."""
    return apply_late_rows(read_table(spark, late_dir, "stg_popularity"), gold_dir)


def backfill(snapshots: DataFrame, gold_dir: str) -> DataFrame:
    """Build and write the fact partitions for every day in ``snapshots`` in a single pass."""
    return _build_days(snapshots, count_rows_per_day(snapshots), gold_dir)


def catch_up(
    snapshots: DataFrame, gold_dir: str, before: dt.date | None = None
) -> None:
    """Backfill missing fact partitions for days strictly earlier than ``before`` (default: the latest snapshot day)."""
    daily_counts = count_rows_per_day(snapshots)
    before = before or max(daily_counts, default=None)
    _build_missing_days(
        snapshots,
        {day: count for day, count in daily_counts.items() if day < before},
        gold_dir,
    )


def apply_late_rows(late_rows: DataFrame, gold_dir: str) -> DataFrame:
    """Merge late-arriving snapshot rows into existing partitions and return the ``added`` or ``changed`` fact rows.

    The late days and the consecutive days that follow them are compared with the stored data. Only partitions that
    differ are overwritten.
    """
    fact = StoredFact(late_rows.sparkSession, gold_dir)
    late_days = list(count_rows_per_day(late_rows))
    restated = fact.restated_with(
        fact.reranked_with(cast_snapshots(late_rows), late_days), late_days
    )
    compared = checkpoint(
        _with_change_type(restated, fact.read(fact.days_affected_by(late_days)))
    )
    changes = compared.filter(F.isnotnull("change"))
    changed_days = changes.agg(F.collect_set("load_date")).first()[0]
    if changed_days:
        fact.replace(compared.filter(load_date_in(changed_days)).drop("change"))
    log.info("late rows of %d days changed %d days", len(late_days), len(changed_days))
    return changes


def _rank_snapshots(
    snapshots: DataFrame, daily_counts: dict[dt.date, int]
) -> DataFrame:
    return rank_listings(
        extract_listings(snapshots, daily_counts), daily_counts.values()
    )


def _build_days(
    snapshots: DataFrame, daily_counts: dict[dt.date, int], gold_dir: str
) -> DataFrame:
    fact = StoredFact(snapshots.sparkSession, gold_dir)
    days = list(daily_counts)
    if not days:
        log.warning("no snapshot row has a valid load_date, so the fact stays as it is")
    fact.replace(
        fact.continued_with(_rank_snapshots(snapshots, daily_counts), days),
        by_day=len(days) == 1,
    )
    return fact.read(days)


def _build_missing_days(
    snapshots: DataFrame, daily_counts: dict[dt.date, int], gold_dir: str
) -> None:
    """Backfill missing days and restate the following days, whose joiners and leavers change as a result."""
    fact = StoredFact(snapshots.sparkSession, gold_dir)
    missing_day_counts = {
        day: daily_counts[day] for day in daily_counts.keys() - fact.days()
    }
    if missing_day_counts:
        fact.replace(
            fact.restated_with(
                _rank_snapshots(snapshots, missing_day_counts), missing_day_counts
            )
        )


def _with_change_type(restated: DataFrame, existing: DataFrame) -> DataFrame:
    join_keys = ["load_date", "content_id"]
    values = F.struct(*(name for name in schemas.FACT.names if name not in join_keys))
    change_type = F.when(F.isnull("before"), "added").when(
        F.col("before") != values, "changed"
    )
    joined = restated.join(
        existing.select(*join_keys, values.alias("before")), join_keys, "left"
    )
    return joined.select(*schemas.FACT.names, change_type.alias("change"))
