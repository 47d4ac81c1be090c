"""Compare sketch-based estimates with exact results."""

import pytest

from reeltrack.definitions import get_definition_sql
from reeltrack.reports import estimates
from tests.building import day, make_snapshot, write_tables
from tests.comparing import assert_rows, run_sql, sorted_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def get_exact_rows(data_dir: str, definition_name: str) -> list[tuple]:
    return sorted_rows(run_sql(data_dir, get_definition_sql(definition_name)))


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_people_per_genre_is_within_tolerance(spark, folder):
    expected = get_exact_rows(folder, "people_per_genre")
    actual = sorted_rows(estimates.approx_people_per_genre(spark, folder))
    assert actual == [
        (genre, n_titles, approx_count(n_people))
        for genre, n_titles, n_people in expected
    ]


def test_daily_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    values_by_date = dict(get_exact_rows(folder, "popularity_values_per_day"))
    actual = sorted_rows(estimates.approx_popularity_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (date, len(values)) for date, values in values_by_date.items()
    ]
    for date, count, *quantiles in actual:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(values_by_date[date], 1)
                if value == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_rolling_reach_is_within_tolerance(spark, folder):
    ids_by_date = dict(get_exact_rows(folder, "snapshot_ids_per_day"))

    def count_distinct_ids(end_date, window_days: int) -> int:
        return len(
            {
                content_id
                for date, ids in ids_by_date.items()
                if 0 <= (end_date - date).days < window_days
                for content_id in ids
            }
        )

    expected = [
        (
            date,
            len(ids_by_date[date]),
            *(
                approx_count(count_distinct_ids(date, window_days))
                for window_days in (7, 28, 10_000)
            ),
        )
        for date in ids_by_date
    ]
    assert sorted_rows(estimates.approx_rolling_reach(spark, folder)) == expected


def test_rolling_reach_uses_summaries_from_previous_runs(spark, tmp_path):
    for snapshot in (
        make_snapshot(1, a=1, b=1),
        make_snapshot(8, b=1, c=1),
        make_snapshot(8, b=1, c=1),
    ):
        raw_dir = write_tables(tmp_path / "raw", stg_popularity=snapshot)
        reach_df = estimates.approx_rolling_reach(
            spark, raw_dir, str(tmp_path / "summaries")
        )
    assert_rows(reach_df, [(day(1), 2, 2, 2, 2), (day(8), 2, 2, 3, 3)])


@pytest.mark.parametrize(("share", "error"), [(0.0005, 0.0001), (0.012, 0.01)])
def test_top_people_finds_heavy_hitters_within_error_bound(spark, folder, share, error):
    exact_counts = dict(get_exact_rows(folder, "credit_rows_per_person"))
    total = sum(exact_counts.values())
    actual = sorted_rows(estimates.approx_top_people(spark, folder, share, error))
    assert {
        person for person, count in exact_counts.items() if count >= share * total
    } <= {row[0] for row in actual}
    for person, estimate, reported_total in actual:
        assert exact_counts[person] >= (share - error) * total
        assert (estimate, reported_total) == (
            pytest.approx(exact_counts[person], abs=error * total),
            total,
        )


def test_same_day_runs_are_merged_without_double_counting(spark, tmp_path):
    morning = make_snapshot(1, a=1, b=1, c=1, d=1, e=1)
    evening = make_snapshot(1, hour=18, a=1, f=1)
    for snapshot in (morning, evening, morning):
        raw_dir = write_tables(tmp_path / "raw", stg_popularity=snapshot)
        reach_df = estimates.approx_rolling_reach(
            spark, raw_dir, str(tmp_path / "summaries")
        )
    assert_rows(reach_df, [(day(1), 7, 6, 6, 6)])
