"""Star schema tables maintained by upserts instead of full rebuilds, so delisted titles retain their data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.operators.dedup import deduplicate_by_key
from reeltrack.sources import catalog, files
from reeltrack.sources.tables import find_table, read_table
from reeltrack.sources.upsert import UpsertTable
from reeltrack.warehouse.dimensions import DIMENSIONS, resolve_key_column

MERGED_SUFFIX = "_merged"


def is_keyed_by_title(name: str) -> bool:
    """Return whether a table's merge key is ``content_id``. People, tags and organisations use their own keys."""
    return "content_id" in schemas.GOLD[name].names


def get_merged_table(spark: SparkSession, gold_dir: str, name: str) -> UpsertTable:
    """Return the merged version of a gold table. Once it exists, reports and the catalog resolve ``name`` to it."""
    schema = schemas.GOLD[name]
    key = "content_id" if is_keyed_by_title(name) else DIMENSIONS[name].keys[0]
    if "network_id" in schema.names and find_table(spark, gold_dir, name):
        rebuilt_df = read_table(spark, gold_dir, name)
        schema = rebuilt_df.schema
        key = resolve_key_column(key, rebuilt_df)
    return UpsertTable(
        spark, files.join_path(gold_dir, name + MERGED_SUFFIX), schema, key
    )


def find_merged_table(
    spark: SparkSession, gold_dir: str, name: str
) -> UpsertTable | None:
    has_merges = any(
        files.list_visible_names(spark, files.join_path(gold_dir, name + MERGED_SUFFIX))
    )
    return get_merged_table(spark, gold_dir, name) if has_merges else None


def init_merged_table(spark: SparkSession, gold_dir: str, name: str) -> UpsertTable:
    """Return the merged table, seeding it from the last full rebuild if new and repointing catalog entries to it."""
    merged_table = get_merged_table(spark, gold_dir, name)
    if find_table(spark, gold_dir, name):
        if not merged_table.exists():
            merged_table.merge(read_table(spark, gold_dir, name))
        table_path = files.join_path(gold_dir, name)
        for database in catalog.find_databases_with_table(spark, name, table_path):
            catalog.register_view(
                spark, database, name, table_path, merged_table.view_text()
            )
    return merged_table


def newest_with_first_seen(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return each title's latest row, including any null values, with its earliest ``created_at``."""
    first_seen = F.min("created_at").alias("first_seen")
    latest_df = deduplicate_by_key(
        stored.unionByName(arrivals), ["content_id"], "updated_at", also=[first_seen]
    )
    return latest_df.withColumn("created_at", F.col("first_seen")).drop("first_seen")


def merge_rows(table: UpsertTable, df: DataFrame, title_ids: DataFrame) -> None:
    """Replace all rows for ``title_ids`` with those in ``df``, or upsert ``df`` if the table isn't keyed by title."""
    if table.keys == ("content_id",):
        table.replace(title_ids, df)
    else:
        table.merge(df)
