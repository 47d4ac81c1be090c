"""The daily pipeline, from responses in the landing zone to registered gold tables.

When a stage completes, it writes a marker file named after the run's start time to each output directory. Overwriting
a table removes its marker, so a partially written table, or one overwritten by another run, is never treated as
complete. A restarted run resumes at the first stage with a missing marker. The lake also tracks started and finished
runs separately from its tables, so that an older run never overwrites a newer one.
"""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.ingest.enrich import IMAGE_PREFIX
from reeltrack.operators.joins import union_all
from reeltrack.plans.landing import fetch_sources
from reeltrack.plans.popularity import build_latest_day, catch_up
from reeltrack.plans.publish import register_gold
from reeltrack.plans.raw import ingest_content_ids, ingest_popularity_snapshot
from reeltrack.plans.runs import (
    TRIAL_RUN_START,
    get_run_date,
    run_time,
    count_table_rows,
)
from reeltrack.plans.staging import write_staging
from reeltrack.plans.star_schema import STAR_TABLES, write_star
from reeltrack.sources import files
from reeltrack.sources.scratch import new_output_path
from reeltrack.sources.tables import (
    RAW_IDS_FOLDER,
    ProgressCallback,
    day_partition_path,
    find_table,
    read_table,
)
from reeltrack.warehouse.fact import StoredFact
from reeltrack.warehouse.star import StoredStar

log = logging.getLogger(__name__)

RAW, STAGING, GOLD = "raw", "stg", "gold"
_FINISHED = "_FINISHED"


def daily_load(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str | None = None,
    run_start: str | None = None,
    database: str | None = None,
    endpoints_file: str | None = None,
    image_prefix: str = IMAGE_PREFIX,
    progress: ProgressCallback | None = None,
    concurrency: int = 2,
    force: bool = False,
) -> DataFrame:
    """Run or resume the daily load and return the day's fact rows with their titles. A failed stage aborts the run.

    If ``endpoints_file`` is given, responses are first fetched into the landing directory. If that directory also
    contains earlier snapshots in ``stg_popularity``, any days missing from the lake are backfilled, which lets a new
    lake import existing history.

    Rerunning a finished run changes no data. A run older than the lake's latest run is rejected unless ``force`` is set.
    ``run_start`` may be omitted only for a trial run, which has no ``lake_dir``.
    """
    if lake_dir and not run_start:
        raise ValueError("a run on a lake needs its run_start")
    lake_dir, run_start = (
        lake_dir or new_output_path(spark, "lake"),
        run_start or TRIAL_RUN_START,
    )
    raw_dir, staging_dir, gold_dir = (
        files.join_path(lake_dir, layer) for layer in (RAW, STAGING, GOLD)
    )
    run_date = get_run_date(run_start)
    fact = StoredFact(spark, gold_dir)

    def list_ids() -> None:
        if endpoints_file:
            fetch_sources(spark, endpoints_file, landing_dir, concurrency)
        ingest_content_ids(spark, landing_dir, raw_dir)

    def take_snapshot() -> None:
        ingest_popularity_snapshot(
            spark, landing_dir, raw_dir, ids_dir=raw_dir, run_start=run_start
        )

    def enrich() -> None:
        write_staging(
            spark,
            landing_dir,
            staging_dir,
            ids_dir=raw_dir,
            run_start=run_start,
            image_prefix=image_prefix,
            progress=progress,
        )

    def build_star_schema() -> None:
        write_star(spark, staging_dir, gold_dir, progress=progress)

    def add_day_to_fact() -> None:
        if find_table(spark, landing_dir, "stg_popularity"):
            catch_up(
                read_table(spark, landing_dir, "stg_popularity"),
                gold_dir,
                before=run_date,
            )
        build_latest_day(spark, raw_dir, gold_dir)

    stages = {
        list_ids: [files.join_path(raw_dir, RAW_IDS_FOLDER)],
        take_snapshot: [files.join_path(raw_dir, "stg_popularity")],
        enrich: [files.join_path(staging_dir, name) for name in schemas.STAGING],
        build_star_schema: [files.join_path(gold_dir, name) for name in STAR_TABLES],
        add_day_to_fact: [day_partition_path(fact.path, run_date)],
    }
    runs_dir = files.join_path(lake_dir, "runs")
    run_id = f"{run_time(run_start):%Y%m%dT%H%M%S%f}"
    if not files.exists(spark, files.join_path(runs_dir, run_id, _FINISHED)):
        if (
            run_id < max(files.list_visible_names(spark, runs_dir), default=run_id)
            and not force
        ):
            raise ValueError(f"the lake has had a later run than that of {run_start}")
        files.make_folder(spark, files.join_path(runs_dir, run_id))
        _run_pending_stages(spark, stages, f"_RUN_{run_id}")
        files.write_text_atomically(
            spark, files.join_path(runs_dir, run_id), _FINISHED, run_start
        )
    log.info(
        "registered the gold tables in %s", register_gold(spark, gold_dir, database)
    )

    titles = (
        StoredStar(spark, gold_dir)
        .titles("primary_title")
        .withColumn("known", F.lit(True))
    )
    daily_facts = fact.read([run_date]).join(titles, "content_id", "left")
    return daily_facts.select(
        *schemas.FACT.names, F.isnotnull("known").alias("has_content"), "primary_title"
    )


def _run_pending_stages(
    spark: SparkSession, stages: Mapping[Callable[[], None], list[str]], marker: str
) -> None:
    """Run all stages from the first unfinished one onwards. ``stages`` maps each stage to its output directories."""
    is_finished = True
    for stage, output_dirs in stages.items():
        is_finished = is_finished and all(
            files.exists(spark, files.join_path(output_dir, marker))
            for output_dir in output_dirs
        )
        log.info(
            "%s: %s", stage.__name__, "already finished" if is_finished else "running"
        )
        if not is_finished:
            stage()
            for output_dir in output_dirs:
                files.write_text_atomically(spark, output_dir, marker, "")


def lake_inventory(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count the rows of every table in the lake's raw, staging and gold layers."""
    raw_dir, staging_dir, gold_dir = (
        files.join_path(lake_dir, layer) for layer in (RAW, STAGING, GOLD)
    )
    layers = {
        RAW: {
            RAW_IDS_FOLDER: read_table(spark, raw_dir, "content_ids"),
            "stg_popularity": read_table(spark, raw_dir, "stg_popularity"),
        },
        STAGING: {
            name: read_table(spark, staging_dir, name) for name in schemas.STAGING
        },
        GOLD: {name: StoredStar(spark, gold_dir).table(name) for name in schemas.GOLD},
    }
    return union_all(
        count_table_rows(spark, tables).select(F.lit(layer).alias("layer"), "*")
        for layer, tables in layers.items()
    )
