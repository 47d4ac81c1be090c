"""Reports that compute subsets of the title, season, episode and credit calculated columns without a model refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.functions.dates import exact_date
from reeltrack.model import columns
from reeltrack.operators.joins import skew_join
from reeltrack.warehouse.star import open_star


def title_display_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the display columns for each title: type, runtime, truncated overview and trailer link."""
    titles = open_star(spark, folder).titles(
        "content_type", "trailer", "runtime_minutes", "overview"
    )
    return titles.withColumns(columns.title_labels()).select(
        "content_id",
        "type_display",
        "runtime_minutes",
        "runtime_display",
        "overview_short",
        "trailer_display",
    )


def title_tag_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's genres and sub-genres as comma-separated strings."""
    star = open_star(spark, folder)
    return columns.join_title_columns(
        star.titles(), columns.genre_lists(star), columns.sub_genre_lists(star)
    )


def title_top_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's three top-billed cast members as a string."""
    star = open_star(spark, folder)
    return columns.join_title_columns(star.titles(), columns.top_cast(star))


def title_top_organisations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's first three networks and production companies as strings, with their total counts."""
    star = open_star(spark, folder)
    return columns.with_organisations(star.titles(), star).select(
        "content_id",
        "network_count",
        "networks",
        "networks_display",
        "company_count",
        "production_companies",
    )


def series_runtime_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's total and average episode runtime, plus a runtime label for both movies and series."""
    star = open_star(spark, folder)
    return columns.with_episode_runtimes(star.titles("runtime_minutes"), star).drop(
        "runtime_minutes"
    )


def release_countdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time from the latest snapshot to each upcoming release, in years, months and days."""
    star = open_star(spark, folder)
    release_date = exact_date(F.col("release_date"))
    upcoming = star.titles("release_date").filter(release_date >= star.latest_date)
    return upcoming.withColumns(
        {"release_date": release_date, **columns.countdown(star.latest_date)}
    )


def season_display_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the display columns for each season: parsed and formatted air date, and truncated overview."""
    seasons = open_star(spark, folder).dimension(
        "dim_season", "name", "air_date", "overview"
    )
    return seasons.withColumns(
        {"air_date": exact_date(F.col("air_date")), **columns.season_labels()}
    ).drop("overview")


def episode_display_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each episode's type (normal, mid-season, season final or series final), runtime and air date."""
    star = open_star(spark, folder)
    episodes = star.dimension(
        "dim_episode", "runtime_minutes", "episode_type", "air_date"
    )
    air_date = exact_date(F.col("air_date")).alias("air_date")
    return columns.with_episode_labels(episodes, star).select(
        "content_id",
        "season_number",
        "episode_number",
        "type_display",
        "runtime_display",
        air_date,
    )


def credit_display_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return credits formatted for the detail page: person name, role label and characters as a string."""
    star = open_star(spark, folder)
    credits = star.table("bridge_content_person").withColumns(columns.credit_labels())
    return skew_join(
        credits, star.dimension("dim_person", "person_name"), "person_id", "left"
    ).select(
        "content_id",
        "person_id",
        "person_name",
        "role_display",
        "characters",
        "order_no",
    )
