"""Streaming jobs that upsert title records and enrich titles from API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.functions.payloads import OBJECT
from reeltrack.ingest.enrich import has_required_fields, payload_error
from reeltrack.ingest.responses import answers
from reeltrack.operators.joins import skew_join, union_all
from reeltrack.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, struct
from reeltrack.sources import files
from reeltrack.sources.scratch import checkpoint, new_output_path
from reeltrack.sources.tables import read_table
from reeltrack.sources.upsert import UpsertTable
from reeltrack.streaming.inbox import read_inbox_stream, run_stream
from reeltrack.warehouse.dimensions import build_dimension
from reeltrack.warehouse.merging import init_merged_table

# For each source, maps the enriched title's output columns to their payload fields.
_FIELDS_BY_SOURCE = {
    "title": {"primary_title": "primaryTitle", "vote_count": "numVotes"},
    "detail": {"status": "status", "revenue": "revenue", "popularity": "popularity"},
}
_RESULT_FIELDS = dict(
    content_id=STRING,
    ext_id=STRING,
    primary_title=STRING,
    vote_count=INT,
    has_detail=BOOLEAN,
    status=STRING,
    revenue=LONG,
    popularity=DOUBLE,
)
# Store each source's response ID and payload shape, since an earlier response may arrive late and replace it.
ENRICHED_SCHEMA = struct(
    **_RESULT_FIELDS,
    title_answer=LONG,
    title_shape=STRING,
    detail_answer=LONG,
    detail_shape=STRING,
)


def stream_dim_content(
    spark: SparkSession,
    inbox: str,
    gold_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming ``content_detail`` rows into the title dimension. An older row never replaces a newer one."""
    table = init_merged_table(
        spark, gold_dir or new_output_path(spark, "gold"), "dim_content"
    )

    def upsert_batch(details: DataFrame, batch_id: int) -> None:
        table.merge(
            details,
            lambda stored, new: build_dimension("dim_content", stored.unionByName(new)),
            batch_id,
        )

    run_stream(
        read_inbox_stream(spark, inbox, "content_detail", files_per_batch),
        table,
        upsert_batch,
        every,
    )
    return table.read()


def stream_enrich_detail(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    ids_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich the pending titles in ``ids_dir`` (default: the inbox) as responses arrive, in any source order."""
    output_dir = output_dir or new_output_path(spark, "enriched")
    ids = read_table(spark, ids_dir or inbox, "content_ids").filter(
        has_required_fields()
    )
    pending_ids = checkpoint(
        ids.select(F.col("id").alias("content_id"), "ext_id").distinct()
    )
    table = UpsertTable(
        spark,
        files.join_path(output_dir, "enriched_titles"),
        ENRICHED_SCHEMA,
        "content_id",
    )

    def upsert_batch(responses: DataFrame, batch_id: int) -> None:
        source_dfs = [
            skew_join(
                pending_ids,
                _extract_source_fields(responses, source).withColumnRenamed(
                    "request_key", key
                ),
                key,
            )
            for source, key in (("title", "content_id"), ("detail", "ext_id"))
        ]
        table.merge(union_all(source_dfs), _merge_earliest_responses, batch_id)

    run_stream(
        read_inbox_stream(spark, inbox, "api_responses", files_per_batch),
        table,
        upsert_batch,
        every,
    )
    return (
        table.read()
        .filter(payload_error(F.col("title_shape"), F.col("detail_shape")).isNull())
        .select(*_RESULT_FIELDS)
    )


def _extract_source_fields(responses: DataFrame, source: str) -> DataFrame:
    fields = _FIELDS_BY_SOURCE[source]
    return answers(responses, source, set(fields.values())).select(
        "request_key",
        F.col("response_id").alias(f"{source}_answer"),
        F.col("shape").alias(f"{source}_shape"),
        *(F.col("payload")[field].alias(name) for name, field in fields.items()),
    )


def _merge_earliest_responses(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    earliest_aggs = [
        F.min_by(name, f"{source}_answer").alias(name)
        for source, fields in _FIELDS_BY_SOURCE.items()
        for name in (f"{source}_answer", f"{source}_shape", *fields)
    ]
    titles = (
        union_all([stored, arrived]).groupBy("content_id", "ext_id").agg(*earliest_aggs)
    )
    return titles.withColumn("has_detail", F.col("detail_shape").eqNullSafe(OBJECT))
