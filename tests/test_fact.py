"""Tests for the popularity fact table: daily ranking logic and consistency across load strategies."""

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from reeltrack.definitions import get_definition_sql
from reeltrack.operators import ranking
from reeltrack.plans import popularity
from reeltrack.warehouse.fact import StoredFact
from tests.building import list_data_files, day, make_snapshot, table, write_tables
from tests.comparing import assert_rows, assert_same, run_sql

# Covers a rank swap and a leaver, a leaver carried forward, a re-entry, and a missing day.
DAILY_SNAPSHOTS = [
    make_snapshot(1, a=9, b=8, c=7),
    make_snapshot(2, a=9, b=10),
    make_snapshot(3, a=9),
    make_snapshot(4, a=9, c=10),
    make_snapshot(6, b=3),
]
ALL_SNAPSHOT_ROWS = [row for snapshot in DAILY_SNAPSHOTS for row in snapshot]


def ranked_fact_row(
    day_number: int, content_id: str, rank: int, score: int, change: int | None = None
) -> tuple:
    return (
        day(day_number),
        content_id,
        rank,
        Decimal(score),
        change or 0,
        change is None,
        False,
    )


def leaver_fact_row(day_number: int, content_id: str) -> tuple:
    return day(day_number), content_id, None, Decimal(0), 999, False, True


EXPECTED_FACT_ROWS = [
    *(
        ranked_fact_row(1, "a", 1, 9),
        ranked_fact_row(1, "b", 2, 8),
        ranked_fact_row(1, "c", 3, 7),
    ),
    *(
        ranked_fact_row(2, "b", 1, 10, change=-1),
        ranked_fact_row(2, "a", 2, 9, change=1),
        leaver_fact_row(2, "c"),
    ),
    *(
        ranked_fact_row(3, "a", 1, 9, change=-1),
        leaver_fact_row(3, "b"),
        leaver_fact_row(3, "c"),
    ),
    *(
        ranked_fact_row(4, "c", 1, 10),
        ranked_fact_row(4, "a", 2, 9, change=1),
        leaver_fact_row(4, "b"),
    ),
    ranked_fact_row(6, "b", 1, 3),
]


@pytest.fixture
def gold(tmp_path) -> str:
    return str(tmp_path / "gold")


def list_partition_files(gold_dir: str, day_number: int) -> set[str]:
    return {name for name in list_data_files(gold_dir) if str(day(day_number)) in name}


def test_daily_runs_build_expected_rows_and_overwrite_only_their_partition(
    spark, tmp_path, gold
):
    for snapshot in DAILY_SNAPSHOTS:
        popularity.build_latest_day(
            spark, write_tables(tmp_path / "raw", stg_popularity=snapshot), gold
        )
    earlier_partition_files = list_data_files(gold) - list_partition_files(gold, 6)
    popularity.build_latest_day(spark, str(tmp_path / "raw"), gold)
    assert_rows(StoredFact(spark, gold).read(), EXPECTED_FACT_ROWS)
    assert earlier_partition_files < list_data_files(gold)


def test_backfill_is_incremental_and_idempotent(spark, gold):
    popularity.backfill(
        table(spark, "stg_popularity", DAILY_SNAPSHOTS[0] + DAILY_SNAPSHOTS[1]), gold
    )
    initial_files = list_data_files(gold)
    for _ in range(2):
        popularity.backfill(
            table(
                spark,
                "stg_popularity",
                DAILY_SNAPSHOTS[2] + DAILY_SNAPSHOTS[3] + DAILY_SNAPSHOTS[4],
            ),
            gold,
        )
        assert_rows(StoredFact(spark, gold).read(), EXPECTED_FACT_ROWS)
    assert initial_files < list_data_files(gold)


def test_distributed_ranking_matches_sql_definition(
    spark, awkward, gold, spread_out, monkeypatch
):
    monkeypatch.setattr(ranking, "SMALL_GROUP", 0)
    expected = run_sql(awkward, get_definition_sql("fact_popularity_backfill"))
    assert_same(popularity.fact_popularity_backfill(spark, awkward, gold), expected)


def test_catch_up_loads_missing_day_and_recomputes_later_days(spark, gold):
    popularity.backfill(
        table(
            spark,
            "stg_popularity",
            [row for row in ALL_SNAPSHOT_ROWS if row not in DAILY_SNAPSHOTS[1]],
        ),
        gold,
    )
    popularity.catch_up(table(spark, "stg_popularity", ALL_SNAPSHOT_ROWS), gold)
    assert_rows(StoredFact(spark, gold).read(), EXPECTED_FACT_ROWS)


def test_late_arriving_data_updates_only_affected_rows(spark, tmp_path, gold):
    late_rows = make_snapshot(2, hour=18, a=1, d=20) + make_snapshot(5, b=4)
    original_rows = popularity.backfill(
        table(spark, "stg_popularity", ALL_SNAPSHOT_ROWS), gold
    ).collect()
    first_day_files = list_partition_files(gold, 1)

    changes_df = popularity.apply_late_rows(
        table(spark, "stg_popularity", late_rows), gold
    )

    rebuilt_df = popularity.backfill(
        table(spark, "stg_popularity", ALL_SNAPSHOT_ROWS + late_rows),
        str(tmp_path / "from_scratch"),
    )
    assert_same(StoredFact(spark, gold).read(), rebuilt_df)
    original_keys = {row[:2] for row in original_rows}
    upserted_rows = [row for row in rebuilt_df.collect() if row not in original_rows]
    assert_rows(
        changes_df,
        [
            (*row, "changed" if row[:2] in original_keys else "added")
            for row in upserted_rows
        ],
    )
    assert list_partition_files(gold, 1) == first_day_files

    repaired_files = list_data_files(gold)
    assert popularity.repair_fact(
        spark, write_tables(tmp_path / "late", stg_popularity=late_rows), gold
    ).isEmpty()
    assert list_data_files(gold) == repaired_files


def test_empty_fact_directory_triggers_initial_load_of_latest_day_only(
    spark, tmp_path, gold
):
    (tmp_path / "gold" / "fact_popularity").mkdir(parents=True)
    popularity.build_latest_day(
        spark,
        write_tables(
            tmp_path / "raw", stg_popularity=DAILY_SNAPSHOTS[0] + DAILY_SNAPSHOTS[1]
        ),
        gold,
    )
    assert_rows(
        StoredFact(spark, gold).read(),
        [ranked_fact_row(2, "b", 1, 10), ranked_fact_row(2, "a", 2, 9)],
    )


def test_corrupt_history_raises_instead_of_triggering_initial_load(
    spark, tmp_path, gold
):
    previous_partition = tmp_path / "gold" / "fact_popularity" / f"load_date={day(1)}"
    previous_partition.mkdir(parents=True)
    (previous_partition / "part-0.parquet").write_text(
        "a corrupt file, made up for the test"
    )
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        popularity.build_latest_day(
            spark,
            write_tables(tmp_path / "raw", stg_popularity=DAILY_SNAPSHOTS[1]),
            gold,
        )
    assert StoredFact(spark, gold).days() == [day(1)]
