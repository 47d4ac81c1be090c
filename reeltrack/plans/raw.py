"""Jobs that write the raw layer: daily content ids, popularity snapshots and converted JSON batches."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.ingest import batches
from reeltrack.ingest.lists import map_external_ids, build_popularity_snapshot
from reeltrack.plans.runs import TRIAL_RUN_START
from reeltrack.sources import catalog, files
from reeltrack.sources.scratch import Scratch, new_output_path
from reeltrack.sources.tables import (
    RAW_IDS_FOLDER,
    EmptyInputError,
    read_table,
    replace_table,
)
from reeltrack.sources.upsert import UpsertTable

log = logging.getLogger(__name__)


def ingest_content_ids(
    spark: SparkSession, landing_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Union the film and series lists, map each entry to its external id and write the raw id table."""
    ids = map_external_ids(read_table(spark, landing_dir, "api_responses"))
    return _overwrite_unless_empty(
        ids, raw_dir or new_output_path(spark, "raw"), RAW_IDS_FOLDER
    )


def ingest_popularity_snapshot(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str | None = None,
    ids_dir: str | None = None,
    run_start: str = TRIAL_RUN_START,
) -> DataFrame:
    """Look up the popularity of every id in ``ids_dir`` (default: ``landing_dir``) and write the snapshot."""
    ids = read_table(spark, ids_dir or landing_dir, "content_ids")
    snapshot = build_popularity_snapshot(
        ids, read_table(spark, landing_dir, "api_responses"), run_start
    )
    return _overwrite_unless_empty(
        snapshot, raw_dir or new_output_path(spark, "raw"), "stg_popularity"
    )


def _overwrite_unless_empty(rows: DataFrame, raw_dir: str, name: str) -> DataFrame:
    """Overwrite a raw table, or raise ``EmptyInputError`` if ``rows`` is empty.

    Empty input indicates a source outage. Writing it would empty the dimensions and drop every title.
    """
    with Scratch(rows.sparkSession) as scratch:
        rows, row_count = scratch.store_counted(rows)
        if row_count == 0:
            raise EmptyInputError(f"no records found for {name}")
        written = replace_table(rows, raw_dir, name)
    log.info("wrote %d records to %s", row_count, files.join_path(raw_dir, name))
    return written


def converted_records(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the converter's output table. Files are sorted by ``output_key``, so filters on it skip most files."""
    return UpsertTable(
        spark,
        files.join_path(output_dir, "records"),
        batches.CONVERTED_SCHEMA,
        "output_key",
    )


def convert_json_batches(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    json_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Convert batches of JSON records, inline or from files in ``json_dir``, to Parquet.

    An accepted batch replaces the records for its ``output_key`` unless a later batch is already stored; other keys
    are unchanged. Returns the records written. Each batch's response, including any rejection reason, is written to
    the ``replies`` table. Output keys share files, since partitioning by key would create millions of small files.
    The records can be queried through the ``converted_records`` view.
    """
    output_dir = output_dir or new_output_path(spark, "converted")
    requests = read_table(spark, landing_dir, "record_batches")
    if json_dir:
        requests = batches.with_file_records(requests, json_dir)
    records_table = converted_records(spark, output_dir)
    with Scratch(spark) as scratch:
        validated = scratch.store(batches.validate(requests))
        written = records_table.merge(
            batches.get_latest_accepted_records(validated), batches.unless_superseded
        )
        responses = replace_table(
            batches.build_batch_responses(batches.get_batch_outcomes(validated)),
            output_dir,
            "replies",
        )
    log.info(
        "rejected %d batches",
        responses.filter(F.col("reason") != batches.ACCEPTED).count(),
    )
    database = catalog.create_database(spark, database, output_dir)
    catalog.register_view(
        spark,
        database,
        "converted_records",
        records_table.path,
        records_table.view_text(),
    )
    log.info("registered converted_records in %s", database)
    return written
