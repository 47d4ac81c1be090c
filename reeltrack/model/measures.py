"""Business rules and aggregates for the report's measures, defined using the model's column names.

Fixed reports and the explorer share these definitions, so counters are consistent across pages.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.functions.numbers import (
    WHOLE_DECIMAL_TYPE,
    exact_sum,
    rounded_mean,
    divide_and_round,
)
from reeltrack.operators.ranking import dense_rank_ascending, rank_descending
from reeltrack.warehouse.listings import get_run_end_dates

GOOD_SCORE = 7
QUICK_WATCH_MINUTES = 90
BINGE_EPISODE_MINUTES = 45
BINGE_TOTAL_MINUTES = 480
GLOBAL_REACH_REVENUE = 500_000_000


def alias_aggregates(aggregates: dict[str, Column], *names: str) -> list[Column]:
    """Return the named aggregates (default: all), each aliased to its name."""
    return [aggregates[name].alias(name) for name in names or aggregates]


def title_counter_conditions(today: Column) -> dict[str, Column]:
    """Return the condition a title must meet for each landing page counter. Null values never match."""
    is_well_rated = F.col("score") >= GOOD_SCORE
    is_short_series = F.col("total_runtime").between(1, BINGE_TOTAL_MINUTES)
    return {
        "quick_watch": is_well_rated & (F.col("runtime_min") <= QUICK_WATCH_MINUTES),
        "binge_worthy": is_well_rated
        & is_short_series
        & F.col("avg_episode_runtime").between(1, BINGE_EPISODE_MINUTES),
        "global_reach": F.col("revenue") >= GLOBAL_REACH_REVENUE,
        "oncoming": F.col("release_date") > today,
    }


def title_counters(today: Column) -> dict[str, Column]:
    return {
        name: F.count_if(condition)
        for name, condition in title_counter_conditions(today).items()
    }


def title_totals() -> dict[str, Column]:
    """Return title-level aggregate expressions. The input must have one row per title in each group."""
    return {
        "title_count": F.count("content_id"),
        "total_vote": F.sum("total_vote"),
        "total_budget": F.sum("budget"),
        "total_revenue": F.sum("revenue"),
    }


def episode_sums(episodes: DataFrame, *keys: Column | str) -> DataFrame:
    """Pre-aggregate episodes to one row per key, with partial aggregates for the metric columns present.

    Joins and rollups use these rows instead of individual episodes, so long-running series do not cause skew.
    """
    partial_aggregates = {
        "content_id": {"episodes": F.count("*")},
        "runtime_min": {
            "minutes": F.sum("runtime_min"),
            "timed": F.count("runtime_min"),
        },
        "score": {"score_total": exact_sum(F.col("score")), "scored": F.count("score")},
        "total_vote": {"votes": F.sum("total_vote")},
        "air_date": {"first_aired": F.min("air_date"), "last_aired": F.max("air_date")},
    }
    return episodes.groupBy(*keys).agg(
        *(
            expr
            for name in episodes.columns
            for expr in alias_aggregates(partial_aggregates.get(name, {}))
        )
    )


def episode_totals() -> dict[str, Column]:
    """Return the expressions that roll up the partial aggregates from ``episode_sums``."""
    return {
        "episode_count": F.zeroifnull(F.sum("episodes")),
        "total_runtime": F.sum("minutes"),
        "avg_episode_runtime": divide_and_round(
            F.sum("minutes").cast(WHOLE_DECIMAL_TYPE), F.sum("timed")
        ).cast("int"),
        "avg_series_score": rounded_mean(
            exact_sum(F.col("score_total")), F.sum("scored")
        ),
        "episode_votes": F.sum("votes"),
        "earliest_air_date": F.min("first_aired"),
        "latest_air_date": F.max("last_aired"),
    }


def total_popularity(column: str = "popularity") -> Column:
    return F.sum(column).cast(schemas.POPULARITY_TOTAL)


def risers() -> Column:
    """Count the rows whose rank improved. Return null instead of 0 so that the report card stays blank."""
    return F.sum(F.when(F.col("rank_change") < 0, 1))


def rank_hidden_gems(titles: DataFrame) -> DataFrame:
    """Return well-rated titles with ``gem_rank``, a dense rank by ascending vote count that treats null as 0."""
    well_rated_df = titles.filter(F.col("score") >= GOOD_SCORE)
    return dense_rank_ascending(well_rated_df, F.zeroifnull("total_vote"), "gem_rank")


def get_comparison_days(days: Sequence[dt.date]) -> set[dt.date]:
    """Return the latest load date and every date that can hold a title's previous fact row.

    In the report, "yesterday" means a title's previous row, regardless of its age. Leavers are carried forward to
    the end of their run, so that row always falls on a run's end date and all other partitions can be pruned.
    """
    return {*get_run_end_dates(days[:-1]).values(), *days[-1:]}


def latest_day_value(column: str, today: Column) -> Column:
    """Aggregate a title's fact rows to the value of ``column`` on ``today``."""
    return F.max(F.when(F.col("load_date") == today, F.col(column)))


def previous_value(column: str, today: Column) -> Column:
    """Aggregate a title's fact rows to the value of ``column`` in its most recent row before ``today``."""
    return F.max_by(column, F.when(F.col("load_date") < today, F.col("load_date")))


def with_daily_type_rank(fact_df: DataFrame, titles: DataFrame) -> DataFrame:
    """Inner join fact rows to ``titles`` and add ``type_rank``, the popularity rank per load date and content type."""
    joined_df = fact_df.join(titles.select("content_id", "type_display"), "content_id")
    filled_df = joined_df.withColumn("popularity", F.zeroifnull("popularity"))
    return rank_descending(
        filled_df,
        ["load_date", "type_display"],
        "popularity",
        "content_id",
        "type_rank",
    )


def type_ranks(fact_df: DataFrame, titles: DataFrame, today: Column) -> DataFrame:
    """Return each title's rank within its ``type_display``, for today and for the title's previous load date.

    ``fact_df`` holds the fact rows for the dates from ``get_comparison_days``. Null popularity is treated as 0, ties
    share a rank, and the previous rank defaults to 1 for a title with no previous row.
    """
    return (
        with_daily_type_rank(fact_df, titles)
        .groupBy("content_id", "type_display")
        .agg(
            latest_day_value("type_rank", today).alias("rank_today"),
            F.coalesce(previous_value("type_rank", today), F.lit(1)).alias(
                "rank_yesterday"
            ),
            (~latest_day_value("is_leaver", today)).alias("is_listed"),
        )
    )
