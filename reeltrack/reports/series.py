"""Season and episode reports for series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.functions import labels
from reeltrack.model import columns
from reeltrack.operators.joins import skew_join
from reeltrack.operators.ranking import with_row_number
from reeltrack.warehouse.star import Star, open_star


def series_episode_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's aggregated episode score, votes and air dates, plus the display score for its content type."""
    star = open_star(spark, folder)
    episode_metrics = columns.aggregate_episode_metrics(
        star, ["runtime_minutes", "average_rating", "vote_count", "air_date"]
    )
    is_movie = labels.type_label(F.col("content_type")) == labels.MOVIE
    return columns.join_title_columns(
        star.titles("content_type", "average_rating"), episode_metrics
    ).select(
        "content_id",
        F.zeroifnull("episode_count").alias("episode_count"),
        "avg_series_score",
        "episode_votes",
        labels.episode_votes_label(F.col("episode_votes")).alias(
            "episode_votes_display"
        ),
        "earliest_air_date",
        "latest_air_date",
        F.when(is_movie, F.col("average_rating"))
        .otherwise(F.col("avg_series_score"))
        .alias("score_display"),
    )


def series_drill_through(
    spark: SparkSession, folder: str, content_id: str | None = None
) -> DataFrame:
    """Return the detail page for one series (default: most episodes): episodes in viewing order, with season metrics."""
    star = open_star(spark, folder)
    series_filter = F.col("content_id") == F.lit(
        _get_longest_series_id(star) if content_id is None else content_id
    )
    episodes = star.dimension(
        "dim_episode", "primary_title", "runtime_minutes", "average_rating"
    )
    episodes = with_row_number(
        star.in_known_seasons(episodes).filter(series_filter),
        ["content_id"],
        ["season_number", F.asc_nulls_last("episode_number")],
        "position",
        few_groups=True,
    )
    season_keys = ["content_id", "season_number"]
    series_title = (
        star.titles("primary_title")
        .filter(series_filter)
        .withColumnRenamed("primary_title", "series_title")
    )
    season_metrics = (
        episodes.groupBy(*season_keys)
        .agg(
            F.count("*").alias("season_episodes"),
            F.sum("runtime_minutes").alias("season_runtime"),
            F.avg("average_rating").alias("season_score"),
        )
        .join(star.dimension("dim_season", "name").filter(series_filter), season_keys)
        .join(F.broadcast(series_title), "content_id")
    )
    return skew_join(episodes, season_metrics, season_keys).select(
        "content_id",
        "series_title",
        "position",
        "season_number",
        F.col("name").alias("season_name"),
        "episode_number",
        F.col("primary_title").alias("episode_title"),
        "average_rating",
        "season_episodes",
        "season_runtime",
        "season_score",
    )


def _get_longest_series_id(star: Star) -> str | None:
    episode_counts = columns.aggregate_episode_metrics(star, [], "episode_count").join(
        star.titles(), "content_id"
    )
    longest_series = episode_counts.orderBy(
        F.desc("episode_count"), "content_id"
    ).first()
    return longest_series.content_id if longest_series else None
