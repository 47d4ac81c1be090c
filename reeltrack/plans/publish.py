"""Jobs that publish the gold layer by registering catalog tables and materializing the report model."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.model.tables import MODEL_TABLES, TITLE_PAGE_COLUMNS, model_table
from reeltrack.operators.joins import union_all
from reeltrack.plans.popularity import fact_popularity_backfill
from reeltrack.plans.runs import count_table_rows
from reeltrack.plans.star_schema import write_star
from reeltrack.session import run_in_parallel
from reeltrack.sources import catalog, files
from reeltrack.sources.scratch import new_output_path
from reeltrack.sources.tables import (
    PARTITION_COLUMN,
    day_partition_path,
    overwrite_days,
    replace_tables,
)
from reeltrack.warehouse.listings import load_date_in
from reeltrack.warehouse.merging import find_merged_table
from reeltrack.warehouse.star import StoredStar, open_star


def register_gold(
    spark: SparkSession, gold_dir: str, database: str | None = None
) -> str:
    """Register the 14 gold tables in the catalog, or refresh them to pick up new files and partitions.

    Returns the database name. By default it is derived from ``gold_dir``, so two data lakes never share a database.
    """
    star = StoredStar(spark, gold_dir)
    database = catalog.create_database(spark, database, gold_dir)
    for name in schemas.GOLD:
        path = files.join_path(gold_dir, name)
        if name == schemas.FACT_TABLE:
            catalog.register_table(
                spark, database, name, path, schemas.FACT, PARTITION_COLUMN
            )
        elif merged_table := find_merged_table(spark, gold_dir, name):
            catalog.register_view(spark, database, name, path, merged_table.view_text())
        else:
            catalog.register_table(spark, database, name, path, star.table(name).schema)
    return database


def publish_gold(
    spark: SparkSession, gold_dir: str, database: str | None = None
) -> DataFrame:
    """Register the gold tables and return each catalog table's row count, per date partition for the fact table."""
    database = register_gold(spark, gold_dir, database)
    tables = {name: catalog.table(spark, database, name) for name in schemas.GOLD}
    partition_counts = (
        tables.pop(schemas.FACT_TABLE)
        .groupBy(
            F.lit(schemas.FACT_TABLE).alias("table_name"),
            F.col(PARTITION_COLUMN).alias("partition_date"),
        )
        .agg(F.count("*").alias("row_count"))
    )
    return union_all([partition_counts, count_table_rows(spark, tables)])


def refresh_report_model(
    spark: SparkSession, folder: str, model_dir: str | None = None
) -> DataFrame:
    """Materialize the gold tables with report names, calculated columns and dates, and return the title page data.

    If ``folder`` contains staging tables and snapshots instead, the gold layer is built first. The fact table stays
    partitioned by day, and only partitions that changed since the last refresh are written.
    """
    star = open_star(spark, folder)
    if not isinstance(star, StoredStar):
        gold_dir = new_output_path(spark, "gold")
        run_in_parallel(
            spark,
            *(
                partial(job, spark, folder, gold_dir)
                for job in (fact_popularity_backfill, write_star)
            ),
        )
        star = StoredStar(spark, gold_dir)
    model_dir = model_dir or new_output_path(spark, "model")
    non_fact_tables = [name for name in MODEL_TABLES if name != schemas.FACT_TABLE]
    replace_non_fact_tables = partial(
        replace_tables, spark, model_dir, non_fact_tables, partial(model_table, star)
    )
    model, _ = run_in_parallel(
        spark, replace_non_fact_tables, partial(_refresh_fact, star, model_dir)
    )
    return model["dim_content"].select(*TITLE_PAGE_COLUMNS)


def _refresh_fact(star: StoredStar, model_dir: str) -> None:
    """Incrementally refresh the model's fact table.

    Each partition has a marker file named after a hash of its gold file names. Spark never reuses file names, so a
    missing marker means the partition is stale.
    """
    spark = star.spark
    source, target = (
        files.join_path(folder, schemas.FACT_TABLE)
        for folder in (star.folder, model_dir)
    )
    markers = {}
    for day in star.days:
        file_names = " ".join(
            sorted(files.list_visible_names(spark, day_partition_path(source, day)))
        )
        markers[day] = f"_FROM_{hashlib.sha256(file_names.encode()).hexdigest()[:16]}"
    fact_rows = model_table(star, schemas.FACT_TABLE)
    existing_partitions = {
        files.join_path(target, name)
        for name in files.list_visible_names(spark, target)
    }
    if existing_partitions - {day_partition_path(target, day) for day in star.days}:
        fact_rows.limit(0).write.option("partitionOverwriteMode", "static").parquet(
            target, "overwrite", PARTITION_COLUMN
        )
    stale_days = [
        day
        for day in star.days
        if not files.exists(
            spark, files.join_path(day_partition_path(target, day), markers[day])
        )
    ]
    if stale_days:
        overwrite_days(fact_rows.filter(load_date_in(stale_days)), target, by_day=True)
    for day in stale_days:
        files.write_text_atomically(
            spark, day_partition_path(target, day), markers[day], ""
        )
