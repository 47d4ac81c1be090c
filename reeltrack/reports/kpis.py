"""KPI reports: counts, totals and financial metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.functions import labels
from reeltrack.functions.numbers import return_on_investment
from reeltrack.model import columns, measures
from reeltrack.model.terms import to_report_schema
from reeltrack.operators.joins import skew_join
from reeltrack.operators.overlap import compute_union_sizes
from reeltrack.operators.totals import with_blank_row, with_subtotals
from reeltrack.sources.scratch import checkpoint
from reeltrack.warehouse.dimensions import resolve_key_column
from reeltrack.warehouse.star import Star, open_star


def _load_kpi_titles(star: Star) -> DataFrame:
    title_columns = (
        "content_type",
        "primary_title",
        "release_date",
        "runtime_minutes",
        "average_rating",
        "revenue",
    )
    return to_report_schema(
        "dim_content", columns.with_episode_runtimes(star.titles(*title_columns), star)
    )


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landing page KPIs for movies, series and all titles."""
    star = open_star(spark, folder)
    titles = columns.join_title_columns(_load_kpi_titles(star), star.moves(star.today))
    cards = with_subtotals(
        titles.withColumn("type_display", labels.type_label(F.col("type"))),
        ["type_display"],
        measures.title_totals()["title_count"].alias("total_content"),
        *measures.alias_aggregates(measures.title_counters(star.latest_date)),
        measures.risers().alias("contents_raise"),
    )
    return cards.fillna("All", "type_display").drop("depth")


def kpi_title_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles counted by the quick watch, binge-worthy, global reach and oncoming KPIs."""
    star = open_star(spark, folder)
    matched_kpis = F.array(
        *(
            F.when(condition, name)
            for name, condition in measures.title_counter_conditions(
                star.latest_date
            ).items()
        )
    )
    titles = _load_kpi_titles(star).select(
        F.explode(matched_kpis).alias("kpi"), "content_id", "title", "score"
    )
    return titles.filter(F.isnotnull("kpi")).withColumnsRenamed(
        {"title": "primary_title", "score": "average_rating"}
    )


def hidden_gems_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank highly rated titles by ascending vote count."""
    titles = open_star(spark, folder).titles(
        "primary_title", "average_rating", "vote_count"
    )
    return measures.rank_hidden_gems(to_report_schema("dim_content", titles)).toDF(
        *titles.columns, "gem_rank"
    )


def roi_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Return budget, revenue and ROI per production company. A title is fully attributed to each of its companies."""
    star = open_star(spark, folder)
    title_companies = star.links("bridge_content_company").distinct()
    totals = (
        skew_join(title_companies, star.titles("budget", "revenue"), "content_id")
        .groupBy("company_id")
        .agg(
            *measures.alias_aggregates(
                measures.title_totals(), "title_count", "total_budget", "total_revenue"
            )
        )
    )
    roi_inputs = F.col("total_revenue"), F.col("total_budget")
    return (
        star.dimension("dim_production_company", "company_name")
        .join(totals, "company_id")
        .withColumns(
            {
                "roi": return_on_investment(*roi_inputs),
                "roi_percent": labels.roi_label(*roi_inputs),
            }
        )
    )


def totals_display(spark: SparkSession, folder: str) -> DataFrame:
    """Return votes, budget and revenue per title, per type and overall, formatted with K, M and B suffixes."""
    titles = open_star(spark, folder).titles(
        "content_type", "vote_count", "budget", "revenue"
    )
    totals = with_subtotals(
        to_report_schema("dim_content", titles).withColumn(
            "type_display", labels.type_label(F.col("type"))
        ),
        ["type_display", "content_id"],
        *measures.alias_aggregates(
            measures.title_totals(), "total_vote", "total_budget", "total_revenue"
        ),
    )
    return totals.drop("depth").withColumns(
        {
            "vote_display": labels.votes_label(F.col("total_vote")),
            "budget_display": labels.money_label(F.col("total_budget")),
            "revenue_display": labels.money_label(F.col("total_revenue")),
        }
    )


def genre_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main measures per genre. The row with a null genre is the grand total and counts each title once."""
    star = open_star(spark, folder)
    titles = to_report_schema(
        "dim_content", star.titles("vote_count", "budget", "revenue")
    )
    rank_changes = star.moves(star.today).select(
        "content_id", "popularity", "rank_change"
    )
    title_genres = (
        star.links("bridge_content_genre")
        .unionByName(star.titles(), allowMissingColumns=True)
        .distinct()
    )
    return (
        skew_join(
            title_genres, columns.join_title_columns(titles, rank_changes), "content_id"
        )
        .transform(with_blank_row)
        .groupBy("genre_name")
        .agg(
            *measures.alias_aggregates(measures.title_totals()),
            measures.total_popularity().alias("popularity_today"),
            measures.risers().alias("contents_raise"),
        )
    )


def slicer_cross_filter(
    spark: SparkSession,
    folder: str,
    genres: Sequence[str] = ("Drama", "Crime"),
    language: str = "EN",
    last_days: int = 7,
) -> DataFrame:
    """Return title, episode and person counts and total runtime per network, for titles matching three slicers.

    A title matches if it has any of the ``genres``, is in ``language`` and was listed in the last ``last_days`` days.
    Episodes and people are aggregated separately to avoid join fan-out.
    """
    star = open_star(spark, folder)
    genre_matches = star.links("bridge_content_genre").filter(
        F.col("genre_name").isin(list(genres))
    )
    filtered_titles = star.titles("original_language").filter(
        F.upper("original_language") == language.upper()
    )
    for slicer in (genre_matches, star.listings(star.last_days(last_days))):
        filtered_titles = filtered_titles.join(
            slicer.select("content_id").distinct(), "content_id", "semi"
        )
    title_networks = checkpoint(
        skew_join(
            star.links("bridge_content_network"), filtered_titles, "content_id", "semi"
        ).distinct()
    )
    network_key = resolve_key_column("network_id", title_networks)

    episode_metrics = columns.aggregate_episode_metrics(
        star, ["runtime_minutes"], "episode_count", "total_runtime"
    )
    network_totals = (
        skew_join(title_networks, episode_metrics, "content_id", "left")
        .groupBy(network_key)
        .agg(
            F.count("*").alias("title_count"),
            F.sum("episode_count").alias("episode_count"),
            F.sum("total_runtime").alias("total_runtime"),
        )
    )
    credits = star.links("bridge_content_person").select("content_id", "person_id")
    person_counts = compute_union_sizes(
        title_networks.toDF("group", "owner"), credits.toDF("group", "member")
    ).toDF(network_key, "person_count")
    return network_totals.join(person_counts, network_key, "left").fillna(
        0, ["episode_count", "person_count"]
    )
