"""Reports on day-over-day trends in the popularity list."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltrack.functions.dates import format_month_day
from reeltrack.model import columns, measures
from reeltrack.operators.joins import skew_join
from reeltrack.operators.ranking import top_per_group
from reeltrack.schemas import FACT_TABLE
from reeltrack.sources.tables import find_table, read_table
from reeltrack.warehouse.listings import (
    previous_day_value,
    title_date_window,
    with_run_end,
)
from reeltrack.warehouse.star import open_star
from reeltrack.warehouse.versions import build_title_versions, join_version_as_of_date

DAYS_PER_WEEK = 7


def title_popularity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listing with its day-over-day popularity change and trailing 7-day average."""
    week_window = title_date_window().rangeBetween(1 - DAYS_PER_WEEK, 0)
    listings = open_star(spark, folder).listings()
    return listings.select(
        "load_date",
        "content_id",
        format_month_day(F.col("load_date")).alias("month_day"),
        "popularity",
        (F.col("popularity") - previous_day_value("popularity")).alias("day_change"),
        F.count("*").over(week_window).cast("int").alias("days_in_window"),
        F.avg(F.col("popularity").cast("double")).over(week_window).alias("avg_7_days"),
    )


def genre_popularity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each genre's daily popularity and share of the total. Untagged and unknown titles get a null genre."""
    star = open_star(spark, folder)
    listings = star.listings()
    genre_totals = (
        skew_join(listings, star.table("bridge_content_genre"), "content_id", "left")
        .groupBy("load_date", "genre_name")
        .agg(
            F.count("*").alias("listed_titles"),
            measures.total_popularity().alias("popularity"),
        )
    )
    daily_totals = listings.groupBy("load_date").agg(
        F.sum("popularity").cast("double").alias("whole_list")
    )
    share = F.try_divide(F.col("popularity").cast("double"), "whole_list")
    return (
        genre_totals.join(daily_totals, "load_date")
        .withColumn("share", share)
        .drop("whole_list")
    )


def daily_list_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, returning, rising, falling and dropped titles per day.

    Leaver rows are not needed. ``dropped`` is derived from the previous day's list size, and ``carried_leavers``
    from the cumulative count of distinct titles within the run of consecutive load dates.
    """
    star = open_star(spark, folder)
    listings = with_run_end(star.moves(), star.days).withColumn(
        "last_run", F.lag("run_end").over(title_date_window())
    )
    is_new_joiner = F.col("is_new_joiner")
    rank_change = F.col("rank_change")
    seen_before = F.isnotnull("last_run")
    daily_counts = listings.groupBy("load_date", "run_end").agg(
        F.count("*").alias("listed"),
        F.count_if(~seen_before).alias("first_timers"),
        F.count_if(is_new_joiner & seen_before).alias("returners"),
        F.count_if(rank_change < 0).alias("risers"),
        F.count_if(rank_change > 0).alias("fallers"),
        F.count_if(~is_new_joiner & (rank_change == 0)).alias("unchanged"),
        F.count_if(~F.col("last_run").eqNullSafe(F.col("run_end"))).alias("new_in_run"),
    )
    run_window = Window.partitionBy("run_end").orderBy("load_date")
    retained_count = F.col("risers") + F.col("fallers") + F.col("unchanged")
    return daily_counts.withColumns(
        {
            "dropped": F.lag("listed", default=0).over(run_window) - retained_count,
            "carried_leavers": F.sum("new_in_run").over(run_window) - F.col("listed"),
        }
    ).drop("run_end", "new_in_run")


def top_movers(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Return the titles with the largest rank gains and losses for each day."""
    star = open_star(spark, folder)
    change = F.col("rank_change")
    movers = (
        star.moves()
        .filter(change != 0)
        .withColumn("direction", F.when(change < 0, "up").otherwise("down"))
    )
    ranked_movers = top_per_group(
        movers,
        ["load_date", "direction"],
        [F.abs(change).desc(), "rank"],
        top,
        "position",
    )
    return columns.join_title_columns(
        ranked_movers, star.titles("primary_title")
    ).select(
        "load_date",
        "direction",
        "position",
        "content_id",
        "primary_title",
        "rank",
        "rank_change",
    )


def list_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's streaks of consecutive listed days, with their length, best rank and peak popularity."""
    star = open_star(spark, folder)
    return (
        star.moves()
        .withColumn(
            "streak_no",
            F.count_if("is_new_joiner").over(title_date_window()).cast("int"),
        )
        .groupBy("content_id", "streak_no")
        .agg(
            F.min("load_date").alias("first_day"),
            F.max("load_date").alias("last_day"),
            F.count("*").cast("int").alias("days_listed"),
            F.min("rank").alias("best_rank"),
            F.min_by("load_date", F.struct("rank", "load_date")).alias("best_rank_day"),
            F.max("popularity").alias("peak_popularity"),
            (F.max("load_date") == star.latest_date).alias("is_open"),
        )
    )


def fact_leavers_once(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per list exit, with its exit date and any return date. The fact table repeats leavers daily."""
    star = open_star(spark, folder)
    listings = with_run_end(star.ranks(), star.days).withColumns(
        {
            "day_after": F.date_add("load_date", 1),
            "returned_on": F.lead("load_date").over(title_date_window()),
        }
    )
    exits_next_day = ~F.col("returned_on").eqNullSafe(F.col("day_after")) & (
        F.col("load_date") < F.col("run_end")
    )
    return listings.filter(exits_next_day).select(
        F.col("day_after").alias("load_date"),
        "content_id",
        F.col("rank").alias("last_rank"),
        F.col("popularity").alias("last_popularity"),
        "returned_on",
        F.datediff("returned_on", "day_after").alias("days_away"),
    )


def fact_title_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each fact row to its title's status, rating and financials as of the load date.

    ``version_state`` is 'found', 'not_yet_known' if the title has only later versions, or 'unknown' if it has none. A
    gold directory must contain ``dim_content_history``.
    """
    history_path = find_table(spark, folder, "dim_content_history")
    versions = (
        spark.read.parquet(history_path)
        if history_path
        else build_title_versions(read_table(spark, folder, "content_detail"))
    )
    fact = open_star(spark, folder).table(FACT_TABLE)
    return join_version_as_of_date(
        fact.select("load_date", "content_id", "rank", "popularity", "is_leaver"),
        versions,
    )
