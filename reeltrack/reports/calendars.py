"""Calendar reports with per-date counts, and rollups over the year, quarter, month and day hierarchy."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.functions.dates import exact_date
from reeltrack.functions.numbers import return_on_investment
from reeltrack.model import measures
from reeltrack.model.calendars import (
    FIRST_DATE,
    LAST_DATE,
    build_date_dimension,
    drill_path,
    build_full_year_calendars,
)
from reeltrack.model.terms import to_report_schema
from reeltrack.operators.joins import union_all
from reeltrack.operators.totals import level_name, with_subtotals
from reeltrack.sources.scratch import checkpoint
from reeltrack.warehouse.listings import title_date_window
from reeltrack.warehouse.star import open_star

LEVELS = ("all", "year", "quarter", "month", "day")


def date_table(
    spark: SparkSession,
    folder: str,
    first: dt.date = FIRST_DATE,
    last: dt.date = LAST_DATE,
) -> DataFrame:
    """Return the report's date dimension with the number of titles listed on each date."""
    listings = open_star(spark, folder).listings()
    daily_counts = listings.groupBy(F.col("load_date").alias("calendar_date")).agg(
        F.count("*").alias("listed_titles")
    )
    return (
        build_date_dimension(spark, first, last)
        .join(daily_counts, "calendar_date", "left")
        .fillna(0, "listed_titles")
    )


def padded_calendars(spark: SparkSession, folder: str) -> DataFrame:
    """Return a calendar padded to full years for each date column in the model, with the row count per date."""
    star = open_star(spark, folder)

    def unpivot_dates(rows: DataFrame, **date_roles: Column) -> DataFrame:
        return rows.withColumns(date_roles).unpivot(
            [], list(date_roles), "date_role", "calendar_date"
        )

    air_date = exact_date(F.col("air_date"))
    title_dates = unpivot_dates(
        star.titles("release_date", "created_at", "updated_at"),
        release=exact_date(F.col("release_date")),
        created=F.to_date("created_at"),
        updated=F.to_date("updated_at"),
    )
    season_dates = unpivot_dates(
        star.dimension("dim_season", "air_date"), season_air=air_date
    )
    episode_dates = unpivot_dates(
        star.dimension("dim_episode", "air_date"), episode_air=air_date
    )
    keys = ["date_role", "calendar_date"]
    all_dates = union_all([title_dates, season_dates, episode_dates]).dropna()
    counts = checkpoint(all_dates.groupBy(*keys).agg(F.count("*").alias("row_count")))
    return (
        build_full_year_calendars(counts, "date_role")
        .join(counts, keys, "left")
        .fillna(0, "row_count")
    )


def popularity_date_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate listings, titles, joiners and popularity by year, quarter, month and day, with subtotals.

    Each title is counted on its first listing date in each period. This makes the distinct title count additive like
    the other measures, so the rollup needs only one row per day.
    """
    day = F.col("load_date")
    previous_day = F.col("listed_before")
    listings = (
        open_star(spark, folder)
        .listings()
        .withColumn("listed_before", F.lag(day).over(title_date_window()))
    )
    new_in_period = {
        period: previous_day.isNull() | (previous_day < F.trunc(day, period))
        for period in LEVELS[1:-1]
    }
    is_new = {"all": previous_day.isNull(), **new_in_period, "day": F.lit(True)}
    daily_totals = listings.groupBy(day).agg(
        *(F.count_if(is_new[level]).alias(f"new_in_{level}") for level in LEVELS),
        F.count_if(~previous_day.eqNullSafe(F.date_sub(day, 1))).alias("joiners"),
        F.sum("popularity").alias("total"),
        F.max("popularity").alias("top"),
    )
    date_hierarchy = drill_path(day)
    totals = with_subtotals(
        daily_totals.withColumns(date_hierarchy),
        list(date_hierarchy),
        F.sum("new_in_day").alias("listings"),
        F.array(*(F.sum(f"new_in_{level}") for level in LEVELS)).alias("titles"),
        F.sum("joiners").alias("joiners"),
        measures.total_popularity("total").alias("total_popularity"),
        F.max("top").alias("max_popularity"),
    )
    rollup = totals.withColumn("titles", F.get("titles", "depth")).fillna(
        0, ["listings", "titles", "joiners"]
    )
    return rollup.select(level_name(*LEVELS).alias("level"), "*").drop("depth")


def release_date_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate title count, budget, revenue and ROI by release year, quarter and month, with subtotals."""
    titles = to_report_schema(
        "dim_content",
        open_star(spark, folder).titles("release_date", "budget", "revenue"),
    )
    aggregates = measures.alias_aggregates(
        measures.title_totals(), "title_count", "total_budget", "total_revenue"
    )
    roi = return_on_investment(F.col("total_revenue"), F.col("total_budget"))
    return _rollup_by_month(titles, "release_date", aggregates).withColumn("roi", roi)


def air_date_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate episode count, runtime, score and votes by air year, quarter and month, with subtotals."""
    columns = ("runtime_minutes", "average_rating", "vote_count", "air_date")
    episodes = to_report_schema(
        "dim_episode", open_star(spark, folder).dimension("dim_episode", *columns)
    )
    measure_names = (
        "episode_count",
        "total_runtime",
        "avg_series_score",
        "episode_votes",
    )
    daily_totals = measures.episode_sums(episodes, "air_date")
    return _rollup_by_month(
        daily_totals,
        "air_date",
        measures.alias_aggregates(measures.episode_totals(), *measure_names),
    )


def _rollup_by_month(rows: DataFrame, date: str, aggregates: list[Column]) -> DataFrame:
    """Roll up by year, quarter and month of a date column. Null dates form a single year-level 'unknown' row."""
    is_undated = F.isnull("year") & (F.col("depth") > 0)
    totals = with_subtotals(
        rows.withColumns(drill_path(F.col(date))),
        ["year", "quarter_no", "month_no"],
        *aggregates,
    )
    level = F.when(is_undated, "unknown").otherwise(level_name(*LEVELS))
    return (
        totals.filter(~is_undated | (F.col("depth") == 1))
        .select(level.alias("level"), "*")
        .drop("depth")
    )
