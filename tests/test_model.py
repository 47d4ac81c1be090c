"""Tests for the persisted gold layer, the report model and the measures evaluated on them."""

import datetime as dt
import itertools
import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reeltrack.definitions import get_definition_sql, with_definitions
from reeltrack.model.explorer import MEASURES
from reeltrack.model.filters import EPISODES
from reeltrack.model.terms import sort_for_report
from reeltrack.plans import popularity, publish, star_schema
from reeltrack.reports import cards, kpis, series, today, trends
from reeltrack.reports.explorer import measure_explorer, title_scorecard
from reeltrack.session import run_in_parallel
from tests import brute_force
from tests.building import list_data_files, make_snapshot, table, write_tables
from tests.comparing import assert_rows, assert_same, run_sql, sorted_rows


@pytest.fixture(scope="module")
def gold(spark, awkward, tmp_path_factory) -> str:
    gold_dir = str(tmp_path_factory.mktemp("gold"))
    star_schema.write_star(spark, awkward, gold_dir)
    popularity.fact_popularity_backfill(spark, awkward, gold_dir)
    return gold_dir


@pytest.fixture(scope="module")
def model(spark, gold, tmp_path_factory) -> str:
    model_dir = str(tmp_path_factory.mktemp("model"))
    publish.refresh_report_model(spark, gold, model_dir)
    return model_dir


@pytest.fixture
def explore(spark, model):
    return partial(measure_explorer, spark, model)


@pytest.fixture
def sql(awkward):
    return lambda query: sorted_rows(run_sql(awkward, with_definitions(query)))


def test_reports_on_gold_match_reference_sql_on_staging(spark, awkward, gold):
    reports = [
        *(
            today.landing_page,
            today.title_popularity_today,
            today.typewise_rank_change,
            trends.daily_list_churn,
        ),
        *(
            kpis.kpi_cards,
            kpis.slicer_cross_filter,
            cards.episode_display_columns,
            series.series_drill_through,
        ),
    ]
    results = run_in_parallel(
        spark,
        *(lambda report=report: report(spark, gold).toArrow() for report in reports),
    )
    for report, result in zip(reports, results):
        assert_same(result, run_sql(awkward, get_definition_sql(report.__name__)))


def test_model_stores_season_episode_and_credit_display_columns(spark, model, sql):
    def read_model_table(name: str, *columns: str):
        return spark.read.parquet(f"{model}/{name}").select("content_id", *columns)

    seasons_df = read_model_table(
        "dim_season",
        "season_no",
        "name",
        "air_date",
        "air_date_display",
        "overview_short",
    )
    assert_rows(seasons_df, sql("FROM season_display_columns"))
    episodes_df = read_model_table(
        "dim_episode",
        "season_no",
        "episode_no",
        "type_display",
        "runtime_display",
        "air_date",
    )
    assert_rows(episodes_df, sql("FROM episode_display_columns"))
    credits_df = read_model_table(
        "bridge_content_person", "person_id", "role_display", "characters", "order_no"
    )
    assert_rows(
        credits_df, sql("SELECT * EXCLUDE (person_name) FROM credit_display_columns")
    )


def test_display_labels_sort_by_underlying_numeric_value(spark, model):
    episodes_df = spark.read.parquet(f"{model}/dim_episode").filter(
        F.col("runtime_min").isin(1, 45, 61, 120)
    )
    labels = [
        row.runtime_display
        for row in sort_for_report(episodes_df, "runtime_display").collect()
    ]
    assert list(dict.fromkeys(labels)) == ["1m", "45m", "1h 1m", "2h"]


def test_title_scorecard_measures_match_predefined_reports(spark, awkward, sql):
    scorecard_df = title_scorecard(spark, awkward).checkpoint()
    assert len(MEASURES) == 32

    def assert_matches_sql(columns: str, query: str) -> None:
        expected = sql(query)
        assert expected
        actual_df = scorecard_df.filter(
            F.col("content_id").isin([row[0] for row in expected])
        )
        assert_rows(actual_df.select("content_id", *columns.split()), expected)

    assert_matches_sql(
        "popularity_today rank_today rank_change_today popularity_yesterday rank_change_display",
        "FROM title_popularity_today",
    )
    assert_matches_sql(
        "type_display type_rank_today type_rank_yesterday type_rank_change type_rank_change_display",
        "FROM typewise_rank_change",
    )
    assert_matches_sql(
        "avg_series_score episode_votes episode_votes_display earliest_air_date latest_air_date score_display",
        "SELECT * EXCLUDE (episode_count) FROM series_episode_measures",
    )
    assert_matches_sql(
        "total_vote total_budget total_revenue vote_display budget_display revenue_display",
        "SELECT * EXCLUDE (type_display) FROM totals_display WHERE content_id IS NOT NULL",
    )
    assert_matches_sql(
        "hidden_gems_rank",
        "SELECT content_id, gem_rank FROM titles LEFT JOIN hidden_gems_rank USING (content_id)",
    )
    assert_matches_sql(
        "total_runtime_series",
        "SELECT content_id, total_runtime FROM series_runtime_columns",
    )
    assert_matches_sql(
        "network_count sole_company_count",
        "SELECT content_id, nullif(network_count, 0), if(company_count = 1, 1, NULL) FROM title_top_organisations",
    )


def test_group_by_title_column(explore, sql):
    count_measures = [
        "total_content",
        "quick_watch",
        "binge_worthy",
        "global_reach",
        "oncoming",
        "contents_raise",
    ]
    assert_rows(
        explore(count_measures, by=["dim_content.type_display"]),
        sql("FROM kpi_cards WHERE type_display <> 'All'"),
    )
    grand_total = sql(
        "SELECT * EXCLUDE (type_display) FROM kpi_cards WHERE type_display = 'All'"
    )
    assert_rows(explore(count_measures, by=[]), grand_total)


def test_group_by_through_bridge_table_counts_title_in_each_group(explore, sql):
    measures = [
        "total_content",
        "total_vote",
        "total_budget",
        "total_revenue",
        "popularity_today",
        "contents_raise",
    ]
    by_genre_df = explore(measures, by=["dim_genre.genre"]).fillna(
        0, "popularity_today"
    )
    null_as_zero_query = "SELECT * REPLACE (coalesce(popularity_today, 0) AS popularity_today) FROM genre_kpis"
    assert_rows(by_genre_df, sql(f"{null_as_zero_query} WHERE genre_name IS NOT NULL"))
    by_company_df = explore(
        ["roi", "roi_percent"], by=["dim_production_company.company_id"]
    )
    assert_rows(
        by_company_df, sql("SELECT company_id, roi, roi_percent FROM roi_by_company")
    )


def test_gauge_bounds_and_latest_date_ignore_title_filters(explore, sql):
    gauge_measures = [
        "latest_popularity_date",
        "max_popularity_today",
        "min_popularity_today",
    ]
    english_df = explore(
        [*gauge_measures, "total_content"],
        ["dim_content.language"],
        {"dim_content.language": ["EN"]},
    )
    expected = sql(
        "SELECT DISTINCT latest_date, max_popularity, min_popularity FROM popularity_today_by_language"
    )
    assert_rows(english_df.select(*gauge_measures), expected)


def test_group_by_date_hierarchy_levels(explore, sql):
    levels = ["dim_content.release_date.year", "dim_content.release_date.quarter_no"]
    query = "SELECT year, quarter_no, title_count FROM release_date_rollup WHERE level IN ('quarter', 'unknown')"
    assert_rows(explore(["total_content"], by=levels), sql(query))


def test_slicers_propagate_through_bridge_and_fact_tables_without_fan_out(explore, sql):
    slicers = {
        "dim_genre.genre": ["Drama", "Crime"],
        "dim_content.language": ["EN"],
        "date_table.calendar_date": lambda date: date >= dt.date(2024, 2, 23),
    }
    by_network_df = explore(
        ["total_content", "total_runtime_series"], ["dim_network.network_id"], slicers
    )
    expected = sql(
        "SELECT network_id, title_count, total_runtime FROM slicer_cross_filter"
    )
    assert expected
    assert_rows(by_network_df, expected)


def test_popularity_yesterday_uses_last_date_matching_slicers(explore, sql):
    result_df = explore(
        ["popularity_yesterday"], by=[], slicers={"date_table.day_name_short": ["Mon"]}
    )
    assert_rows(
        result_df,
        sql("SELECT max(popularity) FROM listings WHERE load_date = DATE '2024-02-26'"),
    )


def test_episode_runtime_by_person_and_season(explore, sql):
    query = "SELECT person_id, season_number, sum(runtime_minutes) FROM credit_links NATURAL JOIN series_episodes"
    runtimes_df = explore(
        ["total_runtime_series"], by=["dim_person.person_id", "dim_season.season_no"]
    )
    assert_rows(runtimes_df, sql(f"{query} GROUP BY ALL"))


def test_season_slicer_filters_episodes_but_not_titles(explore, sql):
    result_df = explore(
        ["total_content", "total_runtime_series"],
        by=[],
        slicers={"dim_season.season_no": [1]},
    )
    query = "SELECT (SELECT count(*) FROM titles), sum(runtime_minutes) FROM series_episodes WHERE season_number = 1"
    assert_rows(result_df, sql(query))


@pytest.mark.parametrize(
    ("by", "slicers"),
    [
        (
            ["dim_genre.genre", "dim_network.network"],
            {"dim_content.language": ["EN", None]},
        ),
        (
            ["dim_content.status", "dim_season.season_no"],
            {"bridge_content_person.role_display": ["Director"]},
        ),
        (
            ["fact_popularity.load_date"],
            {
                "fact_popularity.is_leaver": [False],
                "dim_episode.type_display": ["Normal"],
            },
        ),
        (
            ["date_table.month_name", "dim_production_company.company"],
            {"dim_interest.sub_genre": ["", "Ann", "ann"]},
        ),
    ],
)
def test_every_cell_matches_brute_force_reference(explore, model, by, slicers):
    reference = brute_force.ReferenceReport(model)
    actual = {
        row[: len(by)]: row[len(by) :]
        for row in explore(brute_force.MEASURES, by, slicers).collect()
    }
    assert actual

    def get_title_level_key(group: tuple) -> tuple:
        return tuple(
            value for field, value in zip(by, group) if not EPISODES.holds(field)
        )

    # A season absent from a group produces no row, but the group's title-level measures must appear in another row.
    title_level_rows = {
        (get_title_level_key(group), *measures[:-1])
        for group, measures in actual.items()
    }
    for group in itertools.product(*map(reference.values, by)):
        *title_measures, runtime = reference.cell(
            slicers | {field: [value] for field, value in zip(by, group)}
        )
        if group in actual:
            assert actual[group] == (*title_measures, runtime), group
        else:
            assert runtime is None, group
            assert (
                title_measures == [None] * 4
                or (get_title_level_key(group), *title_measures) in title_level_rows
            ), group


def test_empty_selection_returns_zero_counts_and_null_sums(explore):
    result_df = explore(
        ["quick_watch", "total_vote", "popularity_today"],
        by=[],
        slicers={"dim_genre.genre": []},
    )
    assert_rows(result_df, [(0, None, None)])


@pytest.mark.parametrize(
    "question",
    [
        {"measures": ["box_office"]},
        {"by": ["dim_content.colour"]},
        {"by": ["dim_studio.name"]},
        {"by": ["dim_content.release_date.decade"]},
        {"by": ["dim_person.name", "dim_season.name"]},
    ],
)
def test_invalid_queries_raise_value_error(explore, question):
    with pytest.raises(ValueError):
        explore(**question)


def test_refresh_is_incremental_and_popularity_today_prunes_partitions(
    spark, empty, tmp_path, capsys
):
    gold_dir = str(tmp_path / "gold")
    model_dir = str(tmp_path / "model")
    star_schema.write_star(spark, empty, gold_dir)
    popularity.backfill(table(spark, "stg_popularity", make_snapshot(1, a=1)), gold_dir)
    publish.refresh_report_model(spark, gold_dir, model_dir)
    first_day_files = list_data_files(f"{model_dir}/fact_popularity")

    popularity.build_latest_day(
        spark,
        write_tables(tmp_path / "raw", stg_popularity=make_snapshot(2, a=5)),
        gold_dir,
    )
    publish.refresh_report_model(spark, gold_dir, model_dir)
    assert first_day_files < list_data_files(f"{model_dir}/fact_popularity")
    result_df = measure_explorer(spark, model_dir, ["popularity_today"], [])
    result_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*= 2024-01-02", capsys.readouterr().out)
    assert_rows(result_df, [(5,)])


def test_simple_query_on_gold_writes_no_checkpoint_files(spark, gold, sql):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = list_data_files(checkpoint_dir)
    assert_rows(
        measure_explorer(spark, gold, ["total_content"], []),
        sql("SELECT count(*) FROM titles"),
    )
    assert list_data_files(checkpoint_dir) == files_before
