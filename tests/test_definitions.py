"""Compare jobs and reports with their reference SQL definitions on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reeltrack.definitions import get_definition_sql
from reeltrack.plans import daily, popularity, publish, raw, staging, star_schema
from reeltrack.reports import (
    calendars,
    cards,
    kpis,
    people,
    quality,
    series,
    today,
    trends,
)
from reeltrack.sources.tables import EmptyInputError
from reeltrack.streaming import snapshots, titles
from tests.comparing import assert_same, run_sql

JOBS_NAMED_AFTER_FUNCTION = [
    *(raw.ingest_content_ids, raw.ingest_popularity_snapshot, raw.convert_json_batches),
    *(
        staging.enrich_content_metadata,
        staging.enrich_detail,
        staging.enrich_person,
        staging.enrich_tags,
    ),
    *(
        staging.enrich_organisations,
        staging.enrich_season,
        staging.enrich_episode,
        staging.enrich_errors,
    ),
    *(
        star_schema.build_dims_and_bridges,
        star_schema.dim_content,
        star_schema.dim_person,
        star_schema.dim_season,
    ),
    *(
        star_schema.dim_episode,
        star_schema.dim_organisations,
        star_schema.dim_tags,
        star_schema.dim_content_history,
    ),
    *(
        star_schema.bridge_content_person,
        star_schema.bridge_content_tags,
        star_schema.bridge_content_organisations,
    ),
    *(popularity.fact_popularity_backfill, popularity.fact_popularity_daily),
    *(publish.refresh_report_model, daily.daily_load),
    *(
        quality.json_batch_replies,
        quality.fetch_failure_report,
        quality.snapshot_quality_report,
    ),
    *(
        quality.orphan_report,
        quality.season_episode_audit,
        quality.payload_field_report,
        quality.titles_to_refresh,
    ),
    *(
        cards.title_display_columns,
        cards.title_tag_lists,
        cards.title_top_cast,
        cards.title_top_organisations,
    ),
    *(
        cards.series_runtime_columns,
        cards.release_countdown,
        cards.season_display_columns,
    ),
    *(cards.episode_display_columns, cards.credit_display_columns),
    *(
        calendars.date_table,
        calendars.padded_calendars,
        calendars.popularity_date_rollup,
    ),
    *(calendars.release_date_rollup, calendars.air_date_rollup),
    *(
        today.landing_page,
        today.title_popularity_today,
        today.typewise_rank_change,
        today.popularity_today_by_language,
    ),
    *(
        kpis.kpi_cards,
        kpis.kpi_title_lists,
        kpis.hidden_gems_rank,
        kpis.roi_by_company,
        kpis.totals_display,
    ),
    *(
        kpis.genre_kpis,
        kpis.slicer_cross_filter,
        series.series_episode_measures,
        series.series_drill_through,
    ),
    *(
        trends.title_popularity_trend,
        trends.genre_popularity_trend,
        trends.daily_list_churn,
        trends.top_movers,
    ),
    *(trends.list_streaks, trends.fact_leavers_once, trends.fact_title_as_of),
    *(
        people.people_leaderboard,
        people.person_cards,
        people.frequent_collaborators,
        people.related_titles,
    ),
    *(
        people.credit_components,
        people.credit_centrality,
        people.credit_distance,
        people.link_people_across_sources,
    ),
]
JOBS = {
    **{job.__name__: (job, job.__name__) for job in JOBS_NAMED_AFTER_FUNCTION},
    "build_latest_day": (popularity.build_latest_day, "fact_popularity_first_run"),
    "stream_fact_popularity": (
        snapshots.stream_fact_popularity,
        "fact_popularity_backfill",
    ),
    "stream_daily_list_stats": (snapshots.stream_daily_list_stats, "daily_list_stats"),
    "stream_title_tenure": (snapshots.stream_title_tenure, "title_tenure"),
    "stream_dim_content": (titles.stream_dim_content, "dim_content"),
    "stream_enrich_detail": (titles.stream_enrich_detail, "enriched_titles"),
}
JOBS_REJECTING_EMPTY_INPUT = (
    "ingest_content_ids",
    "ingest_popularity_snapshot",
    "daily_load",
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test. Jobs run concurrently because one small job uses only a few cores."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name: str, data_dir: str):
        return JOBS[name][0](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (params["name"], params["tables"]): pool.submit(
            run_job, params["name"], request.getfixturevalue(params["tables"])
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_result_matches_sql_definition(request, results, name, tables):
    future = results[name, tables]
    if tables == "empty" and name in JOBS_REJECTING_EMPTY_INPUT:
        assert isinstance(future.exception(), EmptyInputError)
    else:
        assert_same(
            future.result(),
            run_sql(request.getfixturevalue(tables), get_definition_sql(JOBS[name][1])),
        )
