"""Tests for the output written by the ingest and enrichment jobs."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.ingest import batches
from reeltrack.plans import raw, recovery, staging
from reeltrack.plans.runs import TRIAL_RUN_START
from reeltrack.reports.quality import json_batch_replies
from reeltrack.sources.tables import EmptyInputError, read_table, replace_table
from tests.building import list_data_files, responses, write_tables
from tests.comparing import assert_rows, assert_same


def test_source_outage_preserves_existing_content_ids(spark, tmp_path):
    healthy_responses = responses(
        ("movie_list", "1", 503, None),
        ("movie_list", "1", 200, [{"id": "a", "type": "movie"}, None]),
        ("movie_list", "1", 200, [{"id": "later"}]),
        ("id_map", "a", 200, {"extId": "movie/1"}),
    )
    raw_dir = tmp_path / "raw"
    raw.ingest_content_ids(
        spark,
        write_tables(tmp_path / "monday", api_responses=healthy_responses),
        str(raw_dir),
    )
    outage_dir = write_tables(
        tmp_path / "tuesday", api_responses=responses(("movie_list", "1", 503, None))
    )
    with pytest.raises(EmptyInputError):
        raw.ingest_content_ids(spark, outage_dir, str(raw_dir))
    assert_rows(
        read_table(spark, str(raw_dir), "content_ids"), [("a", "movie", "movie/1")]
    )
    footers = [pq.read_metadata(raw_dir / name) for name in list_data_files(raw_dir)]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"SNAPPY"}


def test_enrichment_sets_run_timestamp_and_overwrites_previous_output(spark, tmp_path):
    ids = [dict(id="a", type="movie", ext_id="movie/1")]
    valid_responses = responses(
        ("title", "a", 200, {"primaryTitle": "A", "genres": ["Drama", None]})
    )
    staging_dir = str(tmp_path / "stg")
    monday_dir = write_tables(
        tmp_path / "monday", content_ids=ids, api_responses=valid_responses
    )
    staging.enrich_content_metadata(
        spark, monday_dir, staging_dir, run_start="2024-05-01T01:30:00+02:00"
    )
    details_df = read_table(spark, staging_dir, "content_detail").select(
        "primary_title", "updated_at"
    )
    assert_rows(details_df, [("A", dt.datetime(2024, 4, 30, 23, 30))])
    assert_rows(
        read_table(spark, staging_dir, "content_genre"), [("a", "Drama"), ("a", None)]
    )

    # Synthetic, deliberately truncated response body.
    truncated_responses = responses(
        ("title", "a", 200, '{"primaryTitle": "A", "genres": ["Dra')
    )
    tuesday_dir = write_tables(
        tmp_path / "tuesday", content_ids=ids, api_responses=truncated_responses
    )
    row_counts_df = staging.enrich_content_metadata(spark, tuesday_dir, staging_dir)
    assert_rows(row_counts_df.filter("row_count > 0"), [("content_error", 1, 1)])
    assert_rows(
        read_table(spark, staging_dir, "content_error"), [("a", "malformed_payload")]
    )


def test_type_mismatch_nulls_only_affected_fields(spark, tmp_path):
    payload = {
        "runtimeMinutes": "long",
        "numVotes": {"total": [3]},
        "primaryTitle": "A",
    }
    ids = [dict(id="a", type="movie", ext_id="movie/1")]
    landing_dir = write_tables(
        tmp_path, content_ids=ids, api_responses=responses(("title", "a", 200, payload))
    )
    details_df = staging.enrich_detail(spark, landing_dir).select(
        "runtime_minutes", "vote_count", "primary_title"
    )
    assert_rows(details_df, [(None, None, "A")])


def test_inline_and_file_batches_overwrite_only_their_output_keys(spark, tmp_path):
    output_dir = str(tmp_path / "converted")
    initial_batches = [
        dict(batch_id=i, output_key=key, records='[{"id": "old"}, {}]')
        for i, key in enumerate("abc")
    ]
    raw.convert_json_batches(
        spark,
        write_tables(tmp_path / "monday", record_batches=initial_batches),
        output_dir,
    )

    (tmp_path / "json" / "my lists").mkdir(parents=True)
    (tmp_path / "json" / "my lists" / "a.json").write_text(
        json.dumps([[{"id": "from file"}], None], indent=2)
    )
    new_batches = [
        dict(batch_id=3, output_key="a", input_key="my lists/a.json"),
        dict(batch_id=4, output_key="b", input_key="absent.json"),
        dict(batch_id=5, output_key="d", records='[{"id": "inline"}]'),
    ]
    tuesday_dir = write_tables(tmp_path / "tuesday", record_batches=new_batches)
    for _ in range(2):
        written_df = raw.convert_json_batches(
            spark,
            tuesday_dir,
            output_dir,
            json_dir=str(tmp_path / "json"),
            database="inbox",
        )
        assert_rows(written_df.select("id"), [("from file",), ("inline",)])
        stored_df = spark.table("inbox.converted_records")
        unchanged_rows = [(key, value) for key in "bc" for value in ("old", None)]
        assert_rows(
            stored_df.select("output_key", "id"),
            [("a", "from file"), ("d", "inline"), *unchanged_rows],
        )
    assert_rows(
        raw.converted_records(spark, output_dir)
        .read(F.col("output_key") == "d")
        .select("id"),
        [("inline",)],
    )
    replies_df = spark.read.parquet(f"{output_dir}/replies").select(
        "batch_id", "status_code"
    )
    assert_rows(replies_df, [(3, 200), (4, 500), (5, 200)])


def test_older_batch_does_not_overwrite_newer_batch(spark, tmp_path):
    output_dir = str(tmp_path / "converted")
    for batch_id, expected in [(9, [(9,)]), (1, [])]:
        batch = dict(batch_id=batch_id, output_key="a", records="[{}]")
        landing_dir = write_tables(tmp_path / str(batch_id), record_batches=[batch])
        assert_rows(
            raw.convert_json_batches(spark, landing_dir, output_dir).select("batch_id"),
            expected,
        )
    assert_rows(
        raw.converted_records(spark, output_dir).read().select("batch_id"), [(9,)]
    )


def test_json_validation_handles_adversarial_input(spark, tmp_path):
    # Synthetic inputs crafted to make a parser misclassify them.
    outcomes = {
        '[{"id": "a", "id": "a"}]': ("ok", 1),
        '["{}", "[{}]", "\\u007b}", ["{}", {}, [{}]], 1]': ("ok", 1),
        '[{"id":"a"}],{"is_end":true}] junk': ("malformed_json", None),
        '{"id": "a"}': ("malformed_json", None),
    }
    rows = [
        dict(batch_id=i, output_key="a", records=text)
        for i, text in enumerate(outcomes)
    ]
    forged_responses = responses(
        ("title", "a", 200, '{"primaryTitle":"A"},{"is_end":true}')
    )
    ids = [dict(id="a", type="tv", ext_id="x")]
    landing_dir = write_tables(
        tmp_path, record_batches=rows, api_responses=forged_responses, content_ids=ids
    )
    replies_df = json_batch_replies(spark, landing_dir).select(
        "batch_id", "reason", "record_count"
    )
    assert_rows(
        replies_df, [(i, *outcome) for i, outcome in enumerate(outcomes.values())]
    )
    assert_rows(staging.enrich_errors(spark, landing_dir), [("a", "malformed_payload")])


def test_accepts_batch_larger_than_128_mib(spark):
    record = json.dumps({"id": "x" * 2**14}) + ","
    records = F.concat(
        F.lit("["),
        F.repeat(F.lit(record), (F.col("id") + 2**13).cast("int")),
        F.lit("{}]"),
    )
    batch_df = (
        spark.range(1)
        .select("id", F.lit("a"), records)
        .toDF("batch_id", "output_key", "records")
    )
    assert_rows(
        batches.get_batch_outcomes(batches.validate(batch_df)),
        [(0, "a", "ok", 2**13 + 1)],
    )


def test_recovery_applies_late_responses_idempotently(spark, tmp_path):
    ids = [dict(id=content_id, type="movie", ext_id=content_id) for content_id in "ab"]
    initial_responses = [
        ("title", "a", 503, None),
        ("title", "b", 200, {"genres": ["Drama"]}),
    ]
    late_responses = [
        ("title", "a", 200, {"genres": ["Crime", "Crime"]}),
        ("title", "b", 200, {"genres": ["Other"]}),
    ]
    staging_dir = str(tmp_path / "stg")
    initial_dir = write_tables(
        tmp_path / "early", content_ids=ids, api_responses=responses(*initial_responses)
    )
    staging.write_staging(spark, initial_dir, staging_dir)
    landing_dir = write_tables(
        tmp_path / "late",
        content_ids=ids,
        api_responses=responses(*initial_responses, *late_responses),
    )

    changes_df = recovery.recover_titles(
        spark, landing_dir, staging_dir, TRIAL_RUN_START, last_response_id=1
    )
    expected = [
        ("content_detail", "a", 1, 0, 1),
        ("content_genre", "a", 2, 0, 2),
        ("content_error", "a", 0, 1, 0),
    ]
    assert_rows(changes_df, expected)
    rebuilt_tables = staging.write_staging(spark, landing_dir)
    for name in schemas.STAGING:
        assert_same(read_table(spark, staging_dir, name), rebuilt_tables[name])
    files_after_recovery = list_data_files(staging_dir)
    assert_rows(
        recovery.recover_titles(
            spark, landing_dir, staging_dir, TRIAL_RUN_START, last_response_id=1
        ),
        [],
    )
    assert list_data_files(staging_dir) == files_after_recovery


def test_recovery_retry_after_write_failure_loses_no_titles(
    spark, tmp_path, monkeypatch
):
    ids = [
        dict(id=content_id, type="movie", ext_id=content_id)
        for content_id in ("a", "b", None)
    ]
    initial_responses = [
        ("title", "a", 503, None),
        ("title", "b", 200, {"genres": ["Drama"]}),
    ]
    late_response = ("title", "a", 200, {"genres": ["Crime"]})
    staging_dir = str(tmp_path / "stg")
    initial_dir = write_tables(
        tmp_path / "early", content_ids=ids, api_responses=responses(*initial_responses)
    )
    staging.write_staging(spark, initial_dir, staging_dir)
    landing_dir = write_tables(
        tmp_path / "late",
        content_ids=ids,
        api_responses=responses(*initial_responses, late_response),
    )

    def failing_replace_table(df, *args):
        replace_table(
            df.withColumn("content_id", F.raise_error("disk full").cast("string")),
            *args,
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(recovery, "replace_table", failing_replace_table)
        recovery.recover_titles(
            spark, landing_dir, staging_dir, TRIAL_RUN_START, last_response_id=1
        )

    recovery.recover_titles(
        spark, landing_dir, staging_dir, TRIAL_RUN_START, last_response_id=1
    )
    for name, expected_df in staging.write_staging(spark, landing_dir).items():
        assert_same(read_table(spark, staging_dir, name), expected_df)
