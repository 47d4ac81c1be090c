"""Reports on title popularity and rank for the latest load date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltrack.functions.labels import change_label, type_label
from reeltrack.model import columns, measures
from reeltrack.operators.ranking import top_per_group
from reeltrack.warehouse.fact import LEAVER_VALUES
from reeltrack.warehouse.star import open_star


def landing_page(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Return today's top films and series with their rank changes, ratings and genres, including ties at the cutoff."""
    star = open_star(spark, folder)
    titles = star.titles("content_type", "primary_title", "average_rating")
    listings = star.moves(star.today).join(titles, "content_id")
    labeled = listings.withColumn("type_display", type_label(F.col("content_type")))
    top_titles = top_per_group(
        labeled,
        ["type_display"],
        [F.zeroifnull("popularity").desc()],
        top,
        "type_rank",
        keep_ties=True,
    )
    return columns.join_title_columns(top_titles, columns.genre_lists(star)).select(
        "type_display",
        "type_rank",
        "content_id",
        "primary_title",
        F.col("rank").alias("overall_rank"),
        "popularity",
        change_label(F.col("rank_change")).alias("change_display"),
        "average_rating",
        "genres",
    )


def title_popularity_today(spark: SparkSession, folder: str) -> DataFrame:
    """Return today's popularity, rank and rank change, plus the previous popularity, for every title ever listed."""
    star = open_star(spark, folder)
    today = star.latest_date
    latest_metrics = (
        star.standings(measures.get_comparison_days(star.days))
        .groupBy("content_id")
        .agg(
            measures.latest_day_value("popularity", today).alias("popularity_today"),
            measures.latest_day_value("is_leaver", today).alias("has_left"),
            measures.previous_value("popularity", today).alias("popularity_yesterday"),
        )
    )
    ranks_today = star.moves(star.today).select("content_id", "rank", "rank_change")
    rank_change = F.when(F.col("has_left"), LEAVER_VALUES["rank_change"]).otherwise(
        F.col("rank_change")
    )
    return columns.join_title_columns(
        latest_metrics.join(star.titles(), "content_id"), ranks_today
    ).select(
        "content_id",
        "popularity_today",
        F.col("rank").alias("rank_today"),
        rank_change.alias("rank_change_today"),
        "popularity_yesterday",
        change_label(rank_change).alias("change_display"),
    )


def typewise_rank_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each listed title's current and previous rank within its content type (film or series)."""
    star = open_star(spark, folder)
    titles = star.titles("content_type").withColumn(
        "type_display", type_label(F.col("content_type"))
    )
    ranks = measures.type_ranks(
        star.standings(measures.get_comparison_days(star.days)),
        titles,
        star.latest_date,
    )
    rank_change = F.col("rank_today") - F.col("rank_yesterday")
    listed_ranks = ranks.filter(F.col("is_listed")).drop("is_listed")
    return listed_ranks.withColumns(
        {"rank_change": rank_change, "change_display": change_label(rank_change)}
    )


def popularity_today_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return today's total popularity per language, with the max and min title popularity across all languages."""
    star = open_star(spark, folder)
    listings = columns.join_title_columns(
        star.listings(star.today), star.titles("original_language")
    )
    language = F.upper("original_language").alias("language")
    language_stats = listings.groupBy(
        language, F.col("load_date").alias("latest_date")
    ).agg(
        F.count("*").alias("listed_titles"),
        measures.total_popularity().alias("popularity_today"),
        F.max("popularity").alias("max_popularity"),
        F.min("popularity").alias("min_popularity"),
    )
    date_window = Window.partitionBy("latest_date")
    return language_stats.withColumns(
        {
            "max_popularity": F.max("max_popularity").over(date_window),
            "min_popularity": F.min("min_popularity").over(date_window),
        }
    )
