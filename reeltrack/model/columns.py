"""Calculated columns, defined using the gold tables' column names.

Child rows are aggregated to one row per title before they are joined, so titles with many credits or episodes
do not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrack.functions import labels
from reeltrack.functions.dates import exact_date, time_until
from reeltrack.functions.text import concat_ordered
from reeltrack.model.measures import episode_sums, episode_totals, alias_aggregates
from reeltrack.model.terms import to_report_schema
from reeltrack.operators.joins import skew_join
from reeltrack.operators.ranking import top_per_group
from reeltrack.warehouse.dimensions import resolve_key_column
from reeltrack.warehouse.star import Star

ACTING_ROLES = ("actor", "actress")
NAMES_ON_CARD = 3


def join_title_columns(titles: DataFrame, *per_title_dfs: DataFrame) -> DataFrame:
    """Left join each per-title DataFrame to ``titles`` on ``content_id``."""
    for per_title_df in per_title_dfs:
        titles = titles.join(per_title_df, "content_id", "left")
    return titles


def title_labels() -> dict[str, Column]:
    return {
        "type_display": labels.type_label(F.col("content_type")),
        "runtime_display": labels.duration_label(F.col("runtime_minutes")),
        "overview_short": labels.short_overview(F.col("overview")),
        "trailer_display": labels.coalesce_with_dash(F.col("trailer")),
    }


def countdown(today: Column) -> dict[str, Column]:
    """Return the years, months and days until release, plus a display label. All are null for past releases."""
    release_date = exact_date(F.col("release_date"))
    years, months, days = time_until(today, F.when(release_date >= today, release_date))
    label = F.when(release_date >= today, labels.countdown_label(years, months, days))
    return {
        "years_left": years,
        "months_left": months,
        "days_left": days,
        "countdown": label,
    }


def genre_lists(star: Star) -> DataFrame:
    """Return each title's ``genres``, concatenated in alphabetical order."""
    bridge_df = star.links("bridge_content_genre").distinct()
    return bridge_df.groupBy("content_id").agg(
        concat_ordered(F.col("genre_name")).alias("genres")
    )


def sub_genre_lists(star: Star) -> DataFrame:
    """Return each title's ``sub_genres``, concatenated in alphabetical order."""
    bridge_df = star.links("bridge_content_interest").distinct()
    return bridge_df.groupBy("content_id").agg(
        concat_ordered(F.col("interest_name")).alias("sub_genres")
    )


def top_cast(star: Star) -> DataFrame:
    """Return each title's ``top_cast``: the names on its three top-billed acting credits, including ties."""
    is_billed_actor = F.lower("role_type").isin(*ACTING_ROLES) & F.isnotnull("order_no")
    credits = (
        star.links("bridge_content_person")
        .filter(is_billed_actor)
        .distinct()
        .select("content_id", "person_id", "order_no")
    )
    top_credits = top_per_group(
        credits, ["content_id"], ["order_no"], NAMES_ON_CARD, "place", keep_ties=True
    )
    cast_df = skew_join(
        top_credits, star.dimension("dim_person", "person_name"), "person_id", "left"
    )
    cast_names = concat_ordered(F.coalesce("person_name", F.lit("")), F.col("order_no"))
    return cast_df.groupBy("content_id").agg(cast_names.alias("top_cast"))


def with_organisations(titles: DataFrame, star: Star) -> DataFrame:
    """Add network and company counts, and the first three names of each in alphabetical order, including ties."""
    for org_type, dimension, output_column in (
        ("network", "dim_network", "networks"),
        ("company", "dim_production_company", "production_companies"),
    ):
        bridge_df = star.links(f"bridge_content_{org_type}").distinct()
        org_name = F.col(f"{org_type}_name")
        named_orgs = skew_join(
            bridge_df,
            star.table(dimension).filter(org_name.isNotNull()),
            resolve_key_column(f"{org_type}_id", bridge_df),
        )
        top_orgs = top_per_group(
            named_orgs,
            ["content_id"],
            [org_name],
            NAMES_ON_CARD,
            "place",
            keep_ties=True,
        )
        titles = join_title_columns(
            titles,
            bridge_df.groupBy("content_id").agg(
                F.count("*").alias(f"{org_type}_count")
            ),
            top_orgs.groupBy("content_id").agg(
                concat_ordered(org_name).alias(output_column)
            ),
        )
    filled_df = titles.fillna(0, ["network_count", "company_count"])
    return filled_df.withColumn(
        "networks_display", labels.coalesce_with_dash(F.col("networks"))
    )


def aggregate_episode_metrics(
    star: Star, attributes: Sequence[str], *names: str
) -> DataFrame:
    """Compute the named ``episode_totals`` per title. ``attributes`` must include the episode columns they need."""
    episodes = to_report_schema(
        "dim_episode", star.dimension("dim_episode", *attributes)
    )
    season_totals = star.in_known_seasons(
        episode_sums(episodes, "content_id", F.col("season_no").alias("season_number"))
    )
    return season_totals.groupBy("content_id").agg(
        *alias_aggregates(episode_totals(), *names)
    )


def with_episode_runtimes(titles: DataFrame, star: Star) -> DataFrame:
    """Add total and mean episode runtimes, and ``runtime_united``: the title's runtime, or the episode mean if null."""
    runtimes = aggregate_episode_metrics(
        star, ["runtime_minutes"], "total_runtime", "avg_episode_runtime"
    )
    return join_title_columns(titles, runtimes).withColumns(
        {
            "total_runtime_display": labels.duration_label(F.col("total_runtime")),
            "avg_runtime_display": labels.duration_label(F.col("avg_episode_runtime")),
            "runtime_united": labels.duration_label(
                F.coalesce("runtime_minutes", "avg_episode_runtime")
            ),
        }
    )


def season_labels() -> dict[str, Column]:
    return {
        "air_date_display": labels.date_label(exact_date(F.col("air_date")), "-"),
        "overview_short": labels.short_overview(F.col("overview")),
    }


def with_episode_labels(episodes: DataFrame, star: Star) -> DataFrame:
    """Add ``type_display`` and ``runtime_display``. A finale in an ended show's last season is a series finale."""
    join_keys = ["content_id", "season_number"]
    final_seasons = (
        star.dimension("dim_episode")
        .groupBy("content_id")
        .agg(F.max("season_number").alias("season_number"))
        .join(
            star.titles("status").filter(F.lower("status") == "ended"),
            "content_id",
            "semi",
        )
        .join(star.dimension("dim_season"), join_keys, "semi")
        .withColumn("closes_series", F.lit(True))
    )
    return skew_join(episodes, final_seasons, join_keys, "left").select(
        *episodes.columns,
        labels.episode_label(F.col("episode_type"), F.col("closes_series")).alias(
            "type_display"
        ),
        labels.duration_label(F.col("runtime_minutes")).alias("runtime_display"),
    )


def credit_labels() -> dict[str, Column]:
    return {
        "role_display": labels.role_label(F.col("role_type")),
        "characters": F.array_join("character_names", ", "),
    }
