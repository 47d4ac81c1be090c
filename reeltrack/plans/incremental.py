"""Incremental loads into the star schema, and compaction to keep merged tables fast to read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.operators.joins import union_all
from reeltrack.plans.publish import register_gold
from reeltrack.plans.runs import count_table_rows
from reeltrack.plans.star_schema import STAR_TABLES
from reeltrack.session import run_in_parallel
from reeltrack.sources import catalog
from reeltrack.sources.scratch import checkpoint
from reeltrack.sources.upsert import UpsertTable
from reeltrack.warehouse.bridges import BRIDGES
from reeltrack.warehouse.dimensions import DIMENSIONS
from reeltrack.warehouse.merging import find_merged_table, merge_rows, init_merged_table
from reeltrack.warehouse.star import StagedStar

_COUNT_COLUMN_TABLES = {
    "genre_count": "bridge_content_genre",
    "interest_count": "bridge_content_interest",
    "credit_count": "bridge_content_person",
    "company_count": "bridge_content_company",
    "network_count": "bridge_content_network",
    "season_count": "dim_season",
    "episode_count": "dim_episode",
}


def merge_run_into_star(
    spark: SparkSession, staging_dir: str, gold_dir: str, database: str | None = None
) -> DataFrame:
    """Upsert a run's staging tables into all dimensions and bridges, preserving titles that are absent from the run.

    A staged title is ``inserted`` if new, or ``replaced`` unless its stored record is newer. Its record, seasons,
    episodes and bridge rows then match the run exactly. All other titles are ``kept``. People, tags and organisations
    are never deleted. Dimensions are merged before bridges to maintain referential integrity throughout, and an
    interrupted run can safely be retried.

    Returns every title with its ``action`` and per-table row counts, read through the catalog.
    """
    staged_star = StagedStar(spark, staging_dir)
    staged_tables = {name: staged_star.table(name) for name in STAR_TABLES}
    existing_titles = init_merged_table(spark, gold_dir, "dim_content").read()
    existing_versions = existing_titles.select(
        "content_id", F.struct("updated_at").alias("old")
    )
    joined = staged_star.titles("updated_at").join(
        existing_versions, "content_id", "left"
    )
    upserts = joined.filter(
        ~(F.col("old.updated_at") > F.col("updated_at")).eqNullSafe(True)
    )
    action = F.when(F.isnull("old"), "inserted").otherwise("replaced").alias("action")
    actions = checkpoint(upserts.select("content_id", action))

    def merge_table(name: str) -> None:
        merge_rows(
            init_merged_table(spark, gold_dir, name),
            staged_tables[name],
            actions.select("content_id"),
        )

    for table_names in (DIMENSIONS, BRIDGES):
        run_in_parallel(spark, *(partial(merge_table, name) for name in table_names))

    read_gold = partial(catalog.table, spark, register_gold(spark, gold_dir, database))
    child_rows = union_all(
        read_gold(name).select("content_id", F.lit(count_col).alias("kind"))
        for count_col, name in _COUNT_COLUMN_TABLES.items()
    )
    counts = child_rows.groupBy("content_id").agg(
        *(
            F.count_if(F.col("kind") == count_col).alias(count_col)
            for count_col in _COUNT_COLUMN_TABLES
        )
    )
    titles = (
        read_gold("dim_content")
        .join(actions, "content_id", "left")
        .join(counts, "content_id", "left")
    )
    summary = titles.select(
        "content_id",
        "action",
        "primary_title",
        "vote_count",
        "updated_at",
        *_COUNT_COLUMN_TABLES,
    )
    return summary.fillna({"action": "kept", **dict.fromkeys(_COUNT_COLUMN_TABLES, 0)})


def compact_star(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Compact each merged star table into one merge directory and return row counts. Older ones can then be deleted."""
    merged_tables = {
        name: table
        for name in STAR_TABLES
        if (table := find_merged_table(spark, gold_dir, name))
    }
    run_in_parallel(spark, *(table.compact for table in merged_tables.values()))
    return count_table_rows(
        spark,
        {
            name: init_merged_table(spark, gold_dir, name).read()
            for name in merged_tables
        },
    )


def compact_table(spark: SparkSession, table_dir: str, keys: str) -> DataFrame:
    """Compact an upsert table written by a stream or the converter. ``keys`` is a comma-separated list of key columns."""
    schema = spark.read.parquet(table_dir).drop("_removed", "merge").schema
    return UpsertTable(spark, table_dir, schema, *keys.split(",")).compact()
