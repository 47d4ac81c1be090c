"""Repair a run's staging tables after previously failed requests succeed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.ingest.enrich import (
    IMAGE_PREFIX,
    Enrichment,
    has_required_fields,
    match_payloads,
    id_or_unknown,
)
from reeltrack.ingest.responses import OK, REQUEST_KEY_COLUMNS
from reeltrack.operators.joins import skew_join, union_all
from reeltrack.plans.runs import run_time
from reeltrack.session import run_in_parallel
from reeltrack.sources.scratch import Scratch, checkpoint
from reeltrack.sources.tables import is_complete, read_table, replace_table


def recover_titles(
    spark: SparkSession,
    landing_dir: str,
    staging_dir: str,
    run_start: str,
    last_response_id: int,
    ids_dir: str | None = None,
    image_prefix: str = IMAGE_PREFIX,
) -> DataFrame:
    """Repair the staging tables of a run that processed responses up to and including ``last_response_id``."""
    responses = read_table(spark, landing_dir, "api_responses")
    is_processed = F.col("response_id") <= last_response_id
    ids = read_table(spark, ids_dir or landing_dir, "content_ids")
    processed = responses.filter(is_processed)
    late = responses.filter(~is_processed)
    return repair_staging(ids, processed, late, staging_dir, run_start, image_prefix)


def repair_staging(
    ids: DataFrame,
    processed: DataFrame,
    late: DataFrame,
    staging_dir: str,
    run_start: str,
    image_prefix: str = IMAGE_PREFIX,
) -> DataFrame:
    """Update staging tables built from the ``processed`` attempts to also reflect the ``late`` attempts.

    Only titles with a newly successful request are re-enriched, and only tables that change are written. Returns
    ``rows_added``, ``rows_removed`` and ``rows_after`` for each changed table and title.

    A failed write leaves its table empty. If any table is incomplete, all titles are re-enriched, so an interrupted
    repair is safe to rerun.
    """
    spark = ids.sparkSession
    titles = ids.withColumn("content_id", id_or_unknown(F.col("id")))
    all_complete = all(
        is_complete(spark, staging_dir, name) for name in schemas.STAGING
    )
    ids_to_repair = (
        _get_recovered_title_ids(ids, processed, late)
        if all_complete
        else titles.select("content_id").distinct()
    )
    with Scratch(spark) as scratch:
        affected_ids = scratch.store(ids_to_repair)
        affected_titles = scratch.store(
            skew_join(titles, affected_ids, "content_id", "semi").select(*ids.columns)
        )
        responses = scratch.store(
            _filter_responses_by_ids(processed.unionByName(late), affected_titles)
        )
        matched = scratch.store(match_payloads(affected_titles, responses))
        enrichment = Enrichment(matched, responses, run_time(run_start), image_prefix)

        def repair_table(name: str) -> DataFrame:
            existing = read_table(spark, staging_dir, name)
            recomputed = enrichment.table(name)
            stale = skew_join(existing, affected_ids, "content_id", "semi")
            changes, change_count = scratch.store_counted(_diff_rows(stale, recomputed))
            if change_count:
                unaffected = skew_join(existing, affected_ids, "content_id", "anti")
                replace_table(
                    scratch.store(unaffected.unionByName(recomputed)), staging_dir, name
                )
            return changes.select(F.lit(name).alias("table_name"), "*")

        return checkpoint(
            union_all(
                run_in_parallel(
                    spark, *(partial(repair_table, name) for name in schemas.STAGING)
                )
            )
        )


def _get_successful_attempts(responses: DataFrame) -> DataFrame:
    """Return successful payload attempts with a ``subject`` struct: a first-source flag and the title's source id."""
    endpoint = F.col("endpoint")
    key = F.col("request_key")
    source_id = F.when(
        endpoint == "season", F.regexp_replace(key, r"/season/-?[0-9]+\z", "")
    ).otherwise(key)
    successes = responses.filter(
        (F.col("status") == OK) & endpoint.isin("title", "detail", "season")
    )
    return successes.withColumn(
        "subject",
        F.struct((endpoint == "title").alias("is_first"), source_id.alias("id")),
    )


def _get_source_ids(ids: DataFrame) -> DataFrame:
    source_ids = [
        F.struct(F.lit(name == "id").alias("is_first"), F.col(name).alias("id"))
        for name in ("id", "ext_id")
    ]
    return ids.filter(has_required_fields()).select(
        "id", F.explode(F.array(*source_ids)).alias("subject")
    )


def _get_recovered_title_ids(
    ids: DataFrame, processed: DataFrame, late: DataFrame
) -> DataFrame:
    recovered = skew_join(
        _get_successful_attempts(late),
        _get_successful_attempts(processed).select(*REQUEST_KEY_COLUMNS).distinct(),
        REQUEST_KEY_COLUMNS,
        "anti",
    )
    titles = skew_join(
        _get_source_ids(ids), recovered.select("subject").distinct(), "subject", "semi"
    )
    return titles.select(F.col("id").alias("content_id")).distinct()


def _filter_responses_by_ids(responses: DataFrame, ids: DataFrame) -> DataFrame:
    return skew_join(
        _get_successful_attempts(responses),
        _get_source_ids(ids).select("subject").distinct(),
        "subject",
        "semi",
    )


def _diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count added and removed rows per changed title, using a null-safe full-row comparison that counts duplicates."""
    combined = before.withColumn("is_new", F.lit(False)).unionByName(
        after.withColumn("is_new", F.lit(True))
    )
    is_new = F.col("is_new")
    row_counts = combined.groupBy(*after.columns).agg(
        F.count_if(is_new).alias("now"), F.count_if(~is_new).alias("then")
    )
    count_delta = F.col("now") - F.col("then")
    title_diffs = row_counts.groupBy("content_id").agg(
        F.sum(F.greatest(count_delta, F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-count_delta, F.lit(0))).alias("rows_removed"),
        F.sum("now").alias("rows_after"),
    )
    return title_diffs.filter(F.col("rows_added") + F.col("rows_removed") > 0)
