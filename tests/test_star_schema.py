"""Test building, merging into and publishing the gold layer."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reeltrack.operators import ranking
from reeltrack.plans import incremental, star_schema
from reeltrack.plans.popularity import backfill
from reeltrack.plans.publish import publish_gold, register_gold
from reeltrack.reports.cards import title_top_organisations
from reeltrack.reports.explorer import measure_explorer
from reeltrack.reports.quality import gold_integrity_report, orphan_report
from reeltrack.streaming.titles import stream_dim_content
from reeltrack.warehouse.merging import get_merged_table
from reeltrack.warehouse.star import open_star
from tests.building import (
    arrow_table,
    list_data_files,
    make_snapshot,
    table,
    make_title,
    write_tables,
)
from tests.comparing import assert_rows, assert_same

REQUIRED_TABLES = dict(
    content_detail=[make_title("a")],
    content_person=[],
    content_genre=[dict(content_id="a", genre_name="Drama")],
    content_production=[],
)


def test_missing_optional_tables_are_empty_and_missing_required_tables_raise(
    spark, tmp_path
):
    gold_dir = str(tmp_path / "gold")
    row_counts = dict(
        star_schema.build_dims_and_bridges(
            spark, write_tables(tmp_path / "stg", **REQUIRED_TABLES), gold_dir
        ).collect()
    )
    assert len(row_counts) == 13
    assert {name for name, count in row_counts.items() if count} == {
        "dim_content",
        "dim_genre",
        "bridge_content_genre",
    }
    assert (
        dict(publish_gold(spark, gold_dir).drop("partition_date").collect())
        == row_counts
    )

    files_before = list_data_files(gold_dir)
    with pytest.raises(FileNotFoundError):
        star_schema.build_dims_and_bridges(
            spark,
            write_tables(tmp_path / "partial", content_detail=[make_title("b")]),
            gold_dir,
        )
    assert list_data_files(gold_dir) == files_before


def test_networks_are_keyed_by_name_when_id_column_is_missing(spark, tmp_path):
    staging_dir = write_tables(tmp_path / "stg", **REQUIRED_TABLES)
    gold_dir = str(tmp_path / "gold")
    star_schema.write_star(spark, staging_dir, gold_dir)
    database = register_gold(spark, gold_dir)
    rows = [
        ("a", "One", None),
        ("a", "One", "one.png"),
        ("a", "one", None),
        ("a", None, None),
        ("gone", "Two", None),
    ]
    networks = [
        dict(zip(["content_id", "network_name", "network_poster"], row)) for row in rows
    ]
    networks_without_ids = arrow_table("content_network", networks).drop_columns(
        "network_id"
    )
    pq.write_table(networks_without_ids, f"{staging_dir}/content_network.parquet")

    assert_rows(
        star_schema.rebuild_network_tables(spark, staging_dir, gold_dir),
        [("a", "One", "one.png"), ("a", "one", None)],
    )
    names_df = spark.read.parquet(f"{gold_dir}/dim_network").select("network_name")
    assert_rows(names_df, [("One",), ("one",), ("Two",), (None,)])
    register_gold(spark, gold_dir)
    assert_rows(
        spark.table(f"{database}.bridge_content_network"), [("a", "One"), ("a", "one")]
    )
    assert_rows(
        title_top_organisations(spark, gold_dir).select("network_count", "networks"),
        [(2, "One, one")],
    )
    assert_rows(
        measure_explorer(spark, gold_dir, ["total_content"], ["dim_network.network"]),
        [("One", 1), ("one", 1)],
    )
    orphans_df = orphan_report(
        spark, staging_dir, write_tables(tmp_path / "raw", stg_popularity=[])
    )
    assert_rows(
        orphans_df.filter("table_name = 'content_network'"),
        [("content_network", 5, 1, 1, 1)],
    )


def test_upsert_preserves_created_at_and_titles_missing_from_source(spark, tmp_path):
    gold_dir = str(tmp_path / "gold")
    first_run_rows = [
        make_title("dropped", status="Ended"),
        make_title("again", status="Planned"),
    ]
    star_schema.dim_content(
        spark, write_tables(tmp_path / "first", content_detail=first_run_rows), gold_dir
    )
    second_run_dir = write_tables(
        tmp_path / "second",
        content_detail=[
            make_title("again", run=2),
            make_title("new", run=2, status="On"),
        ],
    )
    first_run_ts, second_run_ts = (dt.datetime(2024, 1, run, 6) for run in (1, 2))
    columns = ("content_id", "status", "created_at", "updated_at", "action")
    expected = [
        ("dropped", "Ended", first_run_ts, first_run_ts, "kept"),
        ("again", None, first_run_ts, second_run_ts, "updated"),
    ]

    for action in ("inserted", "updated"):
        merged_df = star_schema.upsert_dim_content(spark, second_run_dir, gold_dir)
        assert_rows(
            merged_df.select(*columns),
            [*expected, ("new", "On", second_run_ts, second_run_ts, action)],
        )

    star_schema.dim_content(
        spark,
        write_tables(tmp_path / "third", content_detail=[make_title("newest", run=3)]),
        gold_dir,
    )
    assert_rows(
        open_star(spark, gold_dir).titles(),
        [("dropped",), ("again",), ("new",), ("newest",)],
    )


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path, monkeypatch):
    titles_table = get_merged_table(spark, str(tmp_path), "dim_content")
    titles_table.merge(table(spark, "content_detail", [make_title("a", status="old")]))
    updates_df = table(
        spark,
        "content_detail",
        [make_title("a", status="new"), make_title("b", status="new")],
    )

    with pytest.raises(PySparkException):
        titles_table.merge(
            updates_df,
            lambda _, new_df: new_df.withColumn(
                "status", F.raise_error("in a task").cast("string")
            ),
        )
    assert_rows(titles_table.read().select("status"), [("old",)])

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("reeltrack.sources.files.publish", raise_connection_error)
        titles_table.merge(updates_df)
    assert_rows(titles_table.read().select("status"), [("old",)])

    titles_table.merge(updates_df)
    assert_rows(titles_table.read().select("status"), [("new",), ("new",)])


@pytest.mark.parametrize("small_group", [2, ranking.SMALL_GROUP])
def test_history_starts_new_version_when_tracked_column_changes(
    spark, tmp_path, monkeypatch, small_group
):
    monkeypatch.setattr(ranking, "SMALL_GROUP", small_group)
    values_by_run = {
        1: ("On", 1),
        2: ("On", 2),
        3: (None, 2),
        4: (None, 3),
        5: ("On", 3),
    }
    rows = [
        make_title("a", run, status=status, vote_count=votes)
        for run, (status, votes) in values_by_run.items()
    ]
    history_df = star_schema.dim_content_history(
        spark, write_tables(tmp_path, content_detail=rows[::-1])
    )
    periods_df = history_df.select(
        "version_no", "status", F.day("valid_from"), F.day("valid_to"), "is_current"
    )
    assert_rows(
        periods_df,
        [(1, "On", 1, 3, False), (2, None, 3, 5, False), (3, "On", 5, None, True)],
    )


def test_integrity_report_detects_inconsistencies_after_partial_rebuilds(
    spark, tmp_path
):
    gold_dir = str(tmp_path / "gold")
    star_schema.write_star(
        spark, write_tables(tmp_path / "stg", **REQUIRED_TABLES), gold_dir
    )
    backfill(
        table(spark, "stg_popularity", make_snapshot(1, a=1) + make_snapshot(2, a=1)),
        gold_dir,
    )
    assert [
        row.row_count for row in gold_integrity_report(spark, gold_dir).collect()
    ] == [0] * 20

    star_schema.dim_content(
        spark,
        write_tables(tmp_path / "other", content_detail=[make_title("b")]),
        gold_dir,
    )
    backfill(table(spark, "stg_popularity", make_snapshot(1, a=1, b=2)), gold_dir)
    assert_rows(
        gold_integrity_report(spark, gold_dir).filter("row_count > 0"),
        [
            ("bridge_content_genre", "not_in_dim_content", 1),
            ("fact_popularity", "wrong_row", 1),
            ("fact_popularity", "missing_row", 2),
        ],
    )


def test_merge_writes_only_batch_rows_and_compaction_preserves_data(spark, tmp_path):
    titles_table = get_merged_table(spark, str(tmp_path), "dim_content")
    titles_table.merge(
        table(
            spark,
            "content_detail",
            [make_title(f"t{i}", vote_count=0) for i in range(40)],
        )
    )
    for votes in range(1, 4):
        batch_df = table(
            spark, "content_detail", [make_title("t0", 1 + votes, vote_count=votes)]
        )
        star_schema.merge_titles(batch_df, str(tmp_path))
        assert_rows(
            titles_table.read().agg(F.count("*"), F.sum("vote_count")), [(40, votes)]
        )
        assert spark.read.parquet(titles_table.path).count() == 40 + votes
    before_compaction = titles_table.read().toArrow()
    assert_same(
        incremental.compact_table(spark, titles_table.path, "content_id"),
        before_compaction,
    )
    assert all("merge=5" in uri for uri in titles_table.read().inputFiles())


def test_catalog_matches_report_source_after_batch_and_streaming_upserts(
    spark, tmp_path
):
    gold_dir = str(tmp_path / "gold")
    star_schema.write_star(
        spark, write_tables(tmp_path / "stg", **REQUIRED_TABLES), gold_dir
    )
    database = register_gold(spark, gold_dir)
    expected = []
    for job, run in [(star_schema.upsert_dim_content, 2), (stream_dim_content, 3)]:
        job(
            spark,
            write_tables(
                tmp_path / str(run),
                content_detail=[make_title("a", run), make_title(f"new{run}", run)],
            ),
            gold_dir,
        )
        expected.append((f"new{run}", run))
        for titles_df in (
            spark.table(f"{database}.dim_content"),
            open_star(spark, gold_dir).table("dim_content"),
        ):
            assert_rows(
                titles_df.select("content_id", F.day("updated_at")),
                [("a", run), *expected],
            )


def test_incremental_merge_replaces_bridge_rows_only_for_upserted_titles(
    spark, tmp_path
):
    def write_staging(
        dir_name: str, run_by_title: dict[str, int], genres: list[tuple]
    ) -> str:
        detail_rows = [make_title(*title_run) for title_run in run_by_title.items()]
        genre_rows = [
            dict(content_id=content_id, genre_name=genre)
            for content_id, genre in genres
        ]
        return write_tables(
            tmp_path / dir_name,
            **REQUIRED_TABLES
            | dict(content_detail=detail_rows, content_genre=genre_rows),
        )

    gold_dir = str(tmp_path / "gold")
    existing_titles = {"dropped": 1, "emptied": 1, "newer": 3}
    star_schema.write_star(
        spark,
        write_staging(
            "old",
            existing_titles,
            [(content_id, "Drama") for content_id in existing_titles],
        ),
        gold_dir,
    )
    run_dir = write_staging(
        "run",
        {"emptied": 2, "newer": 2, "new": 2},
        [("newer", "Crime"), ("newer", "War"), ("new", "War")],
    )
    for action in ("inserted", "replaced"):
        merged_df = incremental.merge_run_into_star(spark, run_dir, gold_dir).select(
            "content_id", "action", "genre_count"
        )
        unchanged_rows = [("dropped", "kept", 1), ("newer", "kept", 1)]
        assert_rows(
            merged_df, [*unchanged_rows, ("emptied", "replaced", 0), ("new", action, 1)]
        )
    row_counts_df = incremental.compact_star(spark, gold_dir).filter("row_count > 0")
    assert_rows(
        row_counts_df,
        [("dim_content", 4), ("dim_genre", 3), ("bridge_content_genre", 3)],
    )
    assert_rows(gold_integrity_report(spark, gold_dir).filter("row_count > 0"), [])


def test_overview_breaks_deduplication_ties_even_when_not_selected(spark, tmp_path):
    rows = [
        make_title("a", overview="b", budget=1),
        make_title("a", overview="a", budget=2),
        make_title("b", budget=3),
        make_title("b", 2),
    ]
    assert_rows(
        open_star(spark, write_tables(tmp_path, content_detail=rows)).titles("budget"),
        [("a", 2), ("b", None)],
    )
