"""Jobs that write the gold layer's dimension and bridge tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.operators.joins import skew_join
from reeltrack.plans.runs import union_by_kind, count_table_rows
from reeltrack.sources.scratch import new_output_path
from reeltrack.sources.tables import (
    ProgressCallback,
    read_table,
    replace_table,
    replace_tables,
)
from reeltrack.warehouse.bridges import BRIDGES, build_bridge
from reeltrack.warehouse.dimensions import (
    DIMENSIONS,
    build_dimension,
    resolve_key_column,
)
from reeltrack.warehouse.merging import (
    find_merged_table,
    merge_rows,
    newest_with_first_seen,
    init_merged_table,
)
from reeltrack.warehouse.star import StagedStar
from reeltrack.warehouse.versions import build_title_versions

STAR_TABLES = (*DIMENSIONS, *BRIDGES)


def write_star(
    spark: SparkSession,
    staging_dir: str,
    gold_dir: str | None = None,
    names: Collection[str] = STAR_TABLES,
    progress: ProgressCallback | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the named dimension tables, then the named bridge tables.

    All inputs are opened first, so a missing input fails the job before any gold table is modified. If a table has a
    merged counterpart in ``gold_dir``, the new rows are also upserted into it.
    """
    gold_dir = gold_dir or new_output_path(spark, "gold")
    sources = {name: (DIMENSIONS | BRIDGES)[name].source for name in names}
    inputs = {
        source: read_table(spark, staging_dir, source)
        for source in set(sources.values())
    }
    dimensions = [name for name in names if name in DIMENSIONS]
    bridges = [name for name in names if name in BRIDGES]
    title_ids = StagedStar(spark, staging_dir).titles() if bridges else None

    def build_table(name: str) -> DataFrame:
        staged = inputs[sources[name]]
        return (
            build_dimension(name, staged)
            if name in DIMENSIONS
            else build_bridge(name, staged, title_ids)
        )

    written = replace_tables(spark, gold_dir, dimensions, build_table, progress)
    if "dim_content" in written:
        title_ids = written["dim_content"].select("content_id")
    written |= replace_tables(spark, gold_dir, bridges, build_table, progress)
    for name, df in written.items():
        merged_table = find_merged_table(spark, gold_dir, name)
        if merged_table and name == "dim_content":
            merged_table.merge(df, newest_with_first_seen)
        elif merged_table:
            merge_rows(merged_table, df, StagedStar(spark, staging_dir).titles())
    return written


def build_dims_and_bridges(
    spark: SparkSession, staging_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Rebuild all eight dimensions and five bridge tables and return their row counts."""
    return count_table_rows(spark, write_star(spark, staging_dir, gold_dir))


def dim_content(
    spark: SparkSession, staging_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Rebuild the title dimension, keeping the most recently updated record per title."""
    return write_star(spark, staging_dir, gold_dir, ["dim_content"])["dim_content"]


def dim_person(
    spark: SparkSession, staging_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Rebuild the person dimension, deduplicating by id and keeping the first spelling of each name."""
    return write_star(spark, staging_dir, gold_dir, ["dim_person"])["dim_person"]


def dim_season(
    spark: SparkSession, staging_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Rebuild the season dimension, keeping the record with the most announced episodes for each season."""
    return write_star(spark, staging_dir, gold_dir, ["dim_season"])["dim_season"]


def dim_episode(
    spark: SparkSession, staging_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Rebuild the episode dimension, keeping the record with the most votes for each episode."""
    return write_star(spark, staging_dir, gold_dir, ["dim_episode"])["dim_episode"]


def dim_organisations(
    spark: SparkSession, staging_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Rebuild the company and network dimensions."""
    companies, networks = write_star(
        spark, staging_dir, gold_dir, ["dim_production_company", "dim_network"]
    ).values()
    return union_by_kind(
        {"company": companies, "network": networks}, "org_id", "org_name", "org_poster"
    )


def dim_tags(
    spark: SparkSession, staging_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Rebuild the genre and interest dimensions."""
    genres, interests = write_star(
        spark, staging_dir, gold_dir, ["dim_genre", "dim_interest"]
    ).values()
    return union_by_kind({"genre": genres, "interest": interests}, "tag_name")


def bridge_content_person(
    spark: SparkSession, staging_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Rebuild the title-person bridge table, with one row per distinct credit."""
    return write_star(spark, staging_dir, gold_dir, ["bridge_content_person"])[
        "bridge_content_person"
    ]


def bridge_content_tags(
    spark: SparkSession, staging_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Rebuild the title-genre and title-interest bridge tables."""
    names = ["bridge_content_genre", "bridge_content_interest"]
    genres, interests = write_star(spark, staging_dir, gold_dir, names).values()
    return union_by_kind(
        {"genre": genres, "interest": interests}, "content_id", "tag_name"
    )


def bridge_content_organisations(
    spark: SparkSession, staging_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Rebuild the title-company and title-network bridge tables."""
    names = ["bridge_content_company", "bridge_content_network"]
    companies, networks = write_star(spark, staging_dir, gold_dir, names).values()
    return union_by_kind(
        {"company": companies, "network": networks}, "content_id", "org_id"
    )


def rebuild_network_tables(
    spark: SparkSession, staging_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Rebuild the network dimension and bridge table, and return the bridge rows joined to the network attributes.

    Both tables are keyed by name if the staging files use the legacy schema without an id column.
    """
    networks, bridge = write_star(
        spark, staging_dir, gold_dir, ["dim_network", "bridge_content_network"]
    ).values()
    return skew_join(bridge, networks, resolve_key_column("network_id", bridge)).select(
        "content_id", *networks.columns
    )


def dim_content_history(
    spark: SparkSession, staging_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 history of each title's status, rating and financials, with validity periods."""
    versions = build_title_versions(read_table(spark, staging_dir, "content_detail"))
    return replace_table(
        versions, gold_dir or new_output_path(spark, "gold"), "dim_content_history"
    )


def merge_titles(batch: DataFrame, gold_dir: str) -> DataFrame:
    """Upsert ``content_detail`` rows into the title dimension, preserving titles that are absent from the batch.

    Returns the stored table with the merge ``action`` for each title.
    """
    titles = init_merged_table(batch.sparkSession, gold_dir, "dim_content")
    existing = titles.read().select("content_id", F.lit("updated").alias("action"))
    titles.merge(batch, newest_with_first_seen)
    actions = (
        batch.select("content_id")
        .distinct()
        .join(existing, "content_id", "left")
        .fillna("inserted", "action")
    )
    return titles.read().join(actions, "content_id", "left").fillna("kept", "action")


def upsert_dim_content(
    spark: SparkSession, staging_dir: str, gold_dir: str
) -> DataFrame:
    """Upsert a run's staged titles into the title dimension instead of overwriting it."""
    return merge_titles(read_table(spark, staging_dir, "content_detail"), gold_dir)
