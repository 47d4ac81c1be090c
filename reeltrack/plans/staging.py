"""Enrichment jobs that write all staging tables or a subset of them."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.ingest.enrich import IMAGE_PREFIX, Enrichment, match_payloads
from reeltrack.plans.runs import (
    TRIAL_RUN_START,
    run_time,
    union_by_kind,
    count_table_rows,
)
from reeltrack.sources.scratch import Scratch, new_output_path
from reeltrack.sources.tables import ProgressCallback, read_table, replace_tables

log = logging.getLogger(__name__)


def write_staging(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str | None = None,
    names: Collection[str] = tuple(schemas.STAGING),
    ids_dir: str | None = None,
    run_start: str = TRIAL_RUN_START,
    image_prefix: str = IMAGE_PREFIX,
    progress: ProgressCallback | None = None,
) -> dict[str, DataFrame]:
    """Enrich the ids in ``ids_dir`` (default: ``landing_dir``) and overwrite the named staging tables.

    Empty tables are also written, so no stale rows remain from an earlier run. When writing multiple tables, payloads
    are parsed and matched once, and each table reads only the fields it needs from the materialized result.
    """
    responses = read_table(spark, landing_dir, "api_responses")
    matched = match_payloads(
        read_table(spark, ids_dir or landing_dir, "content_ids"), responses, names
    )
    with Scratch(spark) as scratch:
        if len(names) > 1:
            matched = scratch.store(matched)
        enrichment = Enrichment(matched, responses, run_time(run_start), image_prefix)
        written = replace_tables(
            spark,
            staging_dir or new_output_path(spark, "stg"),
            names,
            enrichment.table,
            progress,
        )
    if "content_error" in written:
        log.info("quarantined %d id rows", written["content_error"].count())
    return written


def enrich_content_metadata(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str | None = None,
    ids_dir: str | None = None,
    run_start: str = TRIAL_RUN_START,
    image_prefix: str = IMAGE_PREFIX,
) -> DataFrame:
    """Write all nine staging tables and return their row counts and distinct title counts."""
    written = write_staging(
        spark,
        landing_dir,
        staging_dir,
        ids_dir=ids_dir,
        run_start=run_start,
        image_prefix=image_prefix,
    )
    ids_by_table = {name: df.select("content_id") for name, df in written.items()}
    return count_table_rows(
        spark, ids_by_table, F.count_distinct("content_id").alias("title_count")
    )


def enrich_detail(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str | None = None,
    run_start: str = TRIAL_RUN_START,
) -> DataFrame:
    """Write ``content_detail``: title attributes from both sources, flattened into one record."""
    return write_staging(
        spark, landing_dir, staging_dir, ["content_detail"], run_start=run_start
    )["content_detail"]


def enrich_person(
    spark: SparkSession, landing_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Write ``content_person``: directors, cast and creators, with billing order."""
    return write_staging(spark, landing_dir, staging_dir, ["content_person"])[
        "content_person"
    ]


def enrich_tags(
    spark: SparkSession, landing_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Write ``content_genre`` and ``content_interest``."""
    genres, interests = write_staging(
        spark, landing_dir, staging_dir, ["content_genre", "content_interest"]
    ).values()
    return union_by_kind(
        {"genre": genres, "interest": interests}, "content_id", "tag_name"
    )


def enrich_organisations(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str | None = None,
    image_prefix: str = IMAGE_PREFIX,
) -> DataFrame:
    """Write ``content_production`` and ``content_network``, including logo URLs."""
    names = ["content_production", "content_network"]
    companies, networks = write_staging(
        spark, landing_dir, staging_dir, names, image_prefix=image_prefix
    ).values()
    networks = networks.select(
        "content_id", "network_id", "network_name", "network_poster"
    )
    tables_by_kind = {"company": companies, "network": networks}
    return union_by_kind(
        tables_by_kind, "content_id", "org_id", "org_name", "org_poster"
    )


def enrich_season(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str | None = None,
    image_prefix: str = IMAGE_PREFIX,
) -> DataFrame:
    """Write ``content_season``: the announced seasons of every series."""
    written = write_staging(
        spark, landing_dir, staging_dir, ["content_season"], image_prefix=image_prefix
    )
    return written["content_season"]


def enrich_episode(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str | None = None,
    image_prefix: str = IMAGE_PREFIX,
) -> DataFrame:
    """Write ``content_episode``: episodes from the second source, enriched with titles and ratings from the first."""
    written = write_staging(
        spark, landing_dir, staging_dir, ["content_episode"], image_prefix=image_prefix
    )
    return written["content_episode"]


def enrich_errors(
    spark: SparkSession, landing_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Write ``content_error``: id rows that failed enrichment, with the failure reason."""
    return write_staging(spark, landing_dir, staging_dir, ["content_error"])[
        "content_error"
    ]
