"""Tests for reports on a small dataset with manually calculated expected rows."""

import datetime as dt
from decimal import Decimal
from functools import partial

import pytest

from reeltrack.reports import calendars, explorer, kpis, people, quality, today, trends
from tests.building import day, responses, make_snapshot, make_title, write_tables
from tests.comparing import assert_rows


def credit_row(content_id: str, person_id: str, name: str | None) -> dict:
    return dict(content_id=content_id, person_id=person_id, person_name=name)


def episode_row(
    episode_number: int, runtime_minutes: int, rating: float, air_date: str
) -> dict:
    fields = dict(
        runtime_minutes=runtime_minutes,
        average_rating=rating,
        vote_count=10,
        air_date=air_date,
    )
    return dict(
        content_id="c", season_number=1, episode_number=episode_number, **fields
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write tables for two films and one series over four days, starting on a Monday.

    The daily rankings are (a, b, c), (b, a), (b, a) and (c, a, b).
    """
    film = dict(
        primary_title="A",
        runtime_minutes=80,
        vote_count=5,
        release_date="2020-05-01",
        budget=400,
    )
    series = dict(content_type="tvSeries", status="On")
    daily_scores = [
        dict(a=9, b=8, c=7),
        dict(a=9, b=10),
        dict(a=1, b=2),
        dict(a=9, b=3, c=10),
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        content_detail=[
            make_title("a", run=1, average_rating=6.0, status="Planned", **film),
            make_title(
                "a", run=3, average_rating=7.5, status="Released", revenue=500, **film
            ),
            make_title(
                "b",
                2,
                primary_title="B",
                runtime_minutes=120,
                average_rating=8.5,
                vote_count=9,
                revenue=6 * 10**8,
            ),
            make_title(
                "c",
                primary_title="C",
                average_rating=9.0,
                release_date="2024-02-01",
                **series
            ),
        ],
        content_person=[
            credit_row("a", "p1", "Ann"),
            credit_row("b", "p1", "Ann"),
            credit_row("c", "p2", "Bo"),
        ],
        content_genre=[dict(content_id="a", genre_name="Drama")],
        content_production=[],
        content_season=[dict(content_id="c", season_number=1)],
        content_episode=[
            episode_row(1, 30, 8.0, "2023-03-31"),
            episode_row(2, 40, 9.0, "TBA"),
        ],
        stg_popularity=[
            row
            for day_number, scores in enumerate(daily_scores, 1)
            for row in make_snapshot(day_number, **scores)
        ],
    )


def test_kpi_cards(spark, folder):
    expected = [
        ("Movie", 2, 1, 0, 1, 0, None),
        ("TV-Series", 1, 0, 1, 0, 1, None),
        ("All", 3, 1, 1, 1, 1, None),
    ]
    assert_rows(kpis.kpi_cards(spark, folder), expected)


def test_landing_page(spark, folder):
    expected = [
        ("Movie", 1, "a", "A", 2, Decimal(9), "", 7.5, "Drama"),
        ("Movie", 2, "b", "B", 3, Decimal(3), "-2", 8.5, None),
        ("TV-Series", 1, "c", "C", 1, Decimal(10), "", 9.0, None),
    ]
    assert_rows(today.landing_page(spark, folder), expected)


def test_rank_change_within_content_type(spark, folder):
    expected = [
        ("a", "Movie", 1, 2, -1, "+1"),
        ("b", "Movie", 2, 1, 1, "-1"),
        ("c", "TV-Series", 1, 1, 0, ""),
    ]
    assert_rows(today.typewise_rank_change(spark, folder), expected)


def test_top_movers(spark, folder):
    rank_swap_rows = [
        (day(2), "up", 1, "b", "B", 1, -1),
        (day(2), "down", 1, "a", "A", 2, 1),
    ]
    expected = [*rank_swap_rows, (day(4), "down", 1, "b", "B", 3, 2)]
    assert_rows(trends.top_movers(spark, folder), expected)
    assert_rows(trends.top_movers(spark, folder, top=5000), expected)


def test_list_streaks(spark, folder):
    expected = [
        ("a", 1, day(1), day(4), 4, 1, day(1), Decimal(9), True),
        ("b", 1, day(1), day(4), 4, 1, day(2), Decimal(10), True),
        ("c", 1, day(1), day(1), 1, 3, day(1), Decimal(7), False),
        ("c", 2, day(4), day(4), 1, 1, day(4), Decimal(10), True),
    ]
    assert_rows(trends.list_streaks(spark, folder), expected)


def test_air_date_rollup(spark, folder):
    subtotals = [
        (*keys, 1, 30, 8.0, 10)
        for keys in [("year", 2023, None, None), ("quarter", 2023, 1, None)]
    ]
    expected = [
        *subtotals,
        ("month", 2023, 1, 3, 1, 30, 8.0, 10),
        ("unknown", None, None, None, 1, 40, 9.0, 10),
    ]
    assert_rows(
        calendars.air_date_rollup(spark, folder),
        [*expected, ("all", None, None, None, 2, 70, 8.5, 20)],
    )


def test_person_cards(spark, folder):
    expected = [
        ("p1", "Ann", 2, 8.0, 2020, 2020, "B, A"),
        ("p2", "Bo", 1, 9.0, 2024, 2024, "C"),
    ]
    assert_rows(people.person_cards(spark, folder), expected)


def test_incomplete_and_stale_titles_need_refresh(spark, folder):
    expected = [("b", Decimal(3), 2, "incomplete"), ("c", Decimal(10), 3, "stale")]
    assert_rows(quality.titles_to_refresh(spark, folder, max_age_days=2), expected)


def test_payload_field_report_detects_renamed_field(spark, tmp_path):
    raw_responses = responses(
        ("id_map", "a", 200, {"externalId": "x"}), ("id_map", "b", 500, {"extId": "y"})
    )
    report_df = quality.payload_field_report(
        spark, write_tables(tmp_path, api_responses=raw_responses)
    )
    id_map_df = report_df.filter("endpoint = 'id_map'")
    assert_rows(
        id_map_df, [("id_map", "extId", 0, True), ("id_map", "externalId", 1, False)]
    )


def test_scorecard_values_and_display_formats(spark, folder):
    display_columns = ("roi_display", "avg_series_score_display", "score_text")
    columns = (
        "content_id",
        "popularity_yesterday",
        "hidden_gems_rank",
        *display_columns,
    )
    scorecard_df = explorer.title_scorecard(spark, folder).select(
        *columns, "latest_popularity_date_display"
    )
    expected = [
        ("a", 1, 2, "0.25", None, "7.5"),
        ("b", 2, 3, None, None, "8.5"),
        ("c", 0, 1, None, "8.5", "8.5"),
    ]
    assert_rows(scorecard_df, [(*row, "04/01/2024") for row in expected])


@pytest.mark.parametrize(
    ("measure", "field", "values", "expected"),
    [
        ("quick_watch", "dim_content.score", [8.5], 1),
        ("quick_watch", "dim_content.runtime_min", [120], 1),
        ("quick_watch", "dim_content.title", ["B"], 0),
        ("binge_worthy", "dim_content.score", [8.5], 0),
        ("global_reach", "dim_content.revenue", [500], 1),
        ("oncoming", "dim_content.release_date", [dt.date(2020, 5, 1)], 1),
        ("min_popularity_today", "fact_popularity.is_leaver", [True], 3),
    ],
)
def test_measure_filter_overrides_slicer_on_same_column(
    spark, folder, measure, field, values, expected
):
    assert_rows(
        explorer.measure_explorer(spark, folder, [measure], [], {field: values}),
        [(expected,)],
    )


def test_rising_title_count_ignores_rank_change_slicer(spark, tmp_path):
    snapshot_rows = make_snapshot(1, a=2, b=1) + make_snapshot(2, a=1, b=2)
    data_dir = write_tables(
        tmp_path,
        content_detail=[make_title("a"), make_title("b")],
        stg_popularity=snapshot_rows,
    )
    write_tables(tmp_path, content_person=[], content_genre=[], content_production=[])
    slicers = {"fact_popularity.rank_change": lambda change: change > 0}
    assert_rows(
        explorer.measure_explorer(
            spark, data_dir, ["contents_raise", "rank_today"], [], slicers
        ),
        [(1, 2)],
    )


def test_type_rank_yesterday_respects_date_slicer(spark, folder):
    monday_slicer = {"date_table.day_name_short": ["Mon"]}
    ranks_df = explorer.measure_explorer(
        spark,
        folder,
        ["type_rank_yesterday"],
        ["dim_content.content_id"],
        monday_slicer,
    )
    assert_rows(ranks_df, [("a", 1), ("b", 2), ("c", 1)])


def test_additional_measure_does_not_drop_rows(spark, folder):
    explore = partial(explorer.measure_explorer, spark, folder)
    by_type_df = explore(
        ["max_popularity_today", "total_runtime_series"], ["dim_content.type_display"]
    )
    assert_rows(by_type_df, [("Movie", 10, None), ("TV-Series", 10, 70)])
    by_season_df = explore(
        ["total_content"], ["dim_content.type_display", "dim_season.season_no"]
    )
    assert_rows(by_season_df, [("Movie", None, 2), ("TV-Series", 1, 1)])


def test_fact_rows_join_title_version_as_of_load_date(spark, folder):
    as_of_df = trends.fact_title_as_of(spark, folder).filter(
        "content_id < 'c' AND day(load_date) < 4"
    )
    expected = [
        ("a", 1, 1, 6.0),
        ("a", 2, 1, 6.0),
        ("a", 3, 2, 7.5),
        ("b", 2, 1, 8.5),
        ("b", 3, 1, 8.5),
    ]
    actual_df = as_of_df.selectExpr(
        "version_state", "content_id", "day(load_date)", "version_no", "average_rating"
    )
    assert_rows(
        actual_df,
        [("not_yet_known", "b", 1, None, None), *(("found", *row) for row in expected)],
    )


def test_links_people_only_on_unique_name_match_within_shared_title(spark, tmp_path):
    credits = [
        *(
            credit_row("a", "1", " ÉVA "),
            credit_row("b", "1", None),
            credit_row("c", "2", "Éva"),
            credit_row("z", "p9", "éva"),
        ),
        *(credit_row("a", "p1", "E. K."), credit_row("c", "p1", "éva")),
        *(
            credit_row("a", "3", "Bo"),
            credit_row("a", "p2", "Bo"),
            credit_row("a", "p3", "bo"),
        ),
        *(credit_row("a", "4", ""), credit_row("a", "p4", "")),
    ]
    links_df = people.link_people_across_sources(
        spark, write_tables(tmp_path, content_person=credits)
    )
    assert_rows(
        links_df,
        [
            ("1", "p1", 2, 1, 3),
            ("2", "p1", 2, 1, 3),
            ("3", "3", 2, 2, 1),
            ("4", "4", 0, 0, 1),
        ],
    )
