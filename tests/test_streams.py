"""Test that streaming jobs match the batch results regardless of row order, micro-batch boundaries and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reeltrack.definitions import get_definition_sql
from reeltrack.plans.popularity import backfill
from reeltrack.sources.upsert import UpsertTable
from reeltrack.streaming import snapshots, titles
from tests.building import arrow_table, day, make_snapshot, table, make_title
from tests.comparing import assert_rows, assert_same, run_sql

STREAMS = {
    "fact_popularity_backfill": (snapshots.stream_fact_popularity, "stg_popularity"),
    "daily_list_stats": (snapshots.stream_daily_list_stats, "stg_popularity"),
    "title_tenure": (snapshots.stream_title_tenure, "stg_popularity"),
    "dim_content": (titles.stream_dim_content, "content_detail"),
    "enriched_titles": (titles.stream_enrich_detail, "api_responses"),
}


def write_inbox_file(inbox_dir: Path, table_name: str, data) -> None:
    """Atomically add a Parquet file to an inbox table by writing to a hidden file and renaming it."""
    table_dir = inbox_dir / table_name
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(data, table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("result", STREAMS)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, awkward, tmp_path, monkeypatch, result
):
    job, source_name = STREAMS[result]
    source_table = pq.read_table(f"{awkward}/{source_name}.parquet")
    shuffled_indices = random.Random(4).sample(
        range(len(source_table)), len(source_table)
    )
    inbox_dir = tmp_path / "inbox"
    options = {"ids_dir": awkward} if source_name == "api_responses" else {}

    def run_stream():
        return job(
            spark,
            str(inbox_dir),
            str(tmp_path / "output"),
            files_per_batch=1,
            **options,
        )

    def merge_and_crash(*args, original_merge=UpsertTable.merge, **kwargs):
        original_merge(*args, **kwargs)
        raise OSError("lost between storing a batch and recording that")

    write_inbox_file(inbox_dir, source_name, source_table.take(shuffled_indices[0::3]))
    run_stream()
    write_inbox_file(inbox_dir, source_name, source_table.take(shuffled_indices[1::3]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "merge", merge_and_crash)
        run_stream()
    write_inbox_file(inbox_dir, source_name, source_table.take(shuffled_indices[2::3]))
    assert_same(run_stream(), run_sql(awkward, get_definition_sql(result)))


def test_late_arriving_row_merges_two_streaks(spark, tmp_path):
    def ingest_and_get_tenure(rows: list[dict]):
        write_inbox_file(
            tmp_path, "stg_popularity", arrow_table("stg_popularity", rows)
        )
        tenure_df = snapshots.stream_title_tenure(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return tenure_df.select("streaks", "longest_streak", "peak_day")

    assert_rows(
        ingest_and_get_tenure(make_snapshot(1, a=None) + make_snapshot(3, a=5)),
        [(2, 1, day(3))],
    )
    assert_rows(ingest_and_get_tenure(make_snapshot(2, a=5)), [(1, 3, day(2))])


def test_fact_stream_continues_from_batch_backfill(spark, tmp_path):
    batch_rows = make_snapshot(1, a=2, b=1) + make_snapshot(2, a=2)
    stream_rows = make_snapshot(1, hour=18, c=3) + make_snapshot(3, b=1)
    backfill(table(spark, "stg_popularity", batch_rows), str(tmp_path / "gold"))
    write_inbox_file(
        tmp_path, "stg_popularity", arrow_table("stg_popularity", stream_rows)
    )
    assert_same(
        snapshots.stream_fact_popularity(spark, str(tmp_path), str(tmp_path / "gold")),
        backfill(
            table(spark, "stg_popularity", batch_rows + stream_rows),
            str(tmp_path / "from_scratch"),
        ),
    )


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    (tmp_path / "content_detail").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            titles.stream_dim_content, spark, str(tmp_path), every="100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for version in (
                make_title("a", run=2, status="newer"),
                make_title("a", run=1, status="older"),
            ):
                write_inbox_file(
                    tmp_path, "content_detail", arrow_table("content_detail", [version])
                )
                query.processAllAvailable()
        finally:
            query.stop()
        assert_rows(future.result().select("status"), [("newer",)])
