"""Tests for API fetching. Transports are stub functions or local file URLs, so no network is needed."""

import json
from types import SimpleNamespace

import pytest

from reeltrack.ingest import fetch
from reeltrack.ingest.responses import BODY_SCHEMAS
from reeltrack.plans import daily, landing, raw, staging
from tests.building import with_read_counter, list_data_files, make_df
from tests.comparing import assert_rows

REQUEST = {"endpoint": "title", "request_key": "ct 1"}


def write_mock_endpoints(base_dir, bodies: dict) -> str:
    """Write each response body to a file and return the path of an endpoints config that points to them."""
    for name, body in bodies.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(json.dumps(body))
    endpoints_file = base_dir / "endpoints.json"
    endpoints_file.write_text(
        json.dumps(
            {
                name: {"url": f"{base_dir.as_uri()}/{name}/{{key}}"}
                for name in BODY_SCHEMAS
            }
        )
    )
    return str(endpoints_file)


@pytest.mark.parametrize(
    ("replies", "waits"),
    [
        ([200], []),
        ([404], []),
        ([429, None, 200], [2, 4]),
        ([503, 404], [2]),
        ([500] * 5, [2, 4, 8, 16]),
    ],
)
def test_retries_only_transient_failures_up_to_five_attempts(
    monkeypatch, replies, waits
):
    sleep_calls = []
    monkeypatch.setattr(fetch.time, "sleep", sleep_calls.append)

    def transport(_request, attempt):
        if replies[attempt] is None:
            raise TimeoutError
        return replies[attempt], "{}"

    fetcher = fetch.Fetcher(
        transport,
        pauses=fetch.EXPONENTIAL_BACKOFF_SECONDS,
        until=fetch.is_answered_or_refused,
    )
    assert [row["status"] for row in fetcher.attempts(REQUEST)] == replies
    assert sleep_calls == waits


def test_default_fetcher_retries_404_with_linear_backoff(monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(fetch.time, "sleep", sleep_calls.append)
    assert [
        row["attempt_no"]
        for row in fetch.Fetcher(lambda *_: (404, None)).attempts(REQUEST)
    ] == [1, 2, 3, 4, 5]
    assert sleep_calls == [1, 1.5, 2, 2.5]


def test_concurrency_limits_partition_count(spark):
    requests_df = make_df(
        spark,
        "endpoint string, request_key string",
        [("title", str(key)) for key in range(500)],
    )
    attempts_df = fetch.Fetcher(
        lambda request, _: (200, request["request_key"]), concurrency=3
    )(requests_df)
    assert attempts_df.rdd.getNumPartitions() == 3
    assert_rows(
        attempts_df.select("request_key", "body"),
        [(str(key), str(key)) for key in range(500)],
    )


def test_http_transport_reuses_connection_and_drops_auth_on_cross_host_redirect(
    monkeypatch,
):
    connections = []
    calls = []
    responses = iter([(429, None), (302, "https://other.example/moved"), (200, None)])

    def fake_connection(host, timeout):
        def request(_method, path, headers):
            calls.append((host + path, headers.get("Authorization")))

        def get_response():
            status, location = next(responses)
            return SimpleNamespace(
                status=status, getheader=lambda _: location, read=lambda: b"body"
            )

        connections.append((host, timeout))
        return SimpleNamespace(request=request, getresponse=get_response)

    monkeypatch.setattr(fetch, "HTTPSConnection", fake_connection)
    settings = dict.fromkeys(
        BODY_SCHEMAS,
        {
            "url": "https://api.example/{key}",
            "headers": {"Authorization": "Bearer $KEY"},
        },
    )
    # Dummy API key, not a real credential.
    transport = fetch.HttpTransport.from_settings(settings, {"KEY": "not-a-real-key"})
    assert [transport(REQUEST, attempt) for attempt in range(2)] == [
        (429, "body"),
        (200, "body"),
    ]
    assert calls == [("api.example/ct%201", "Bearer not-a-real-key")] * 2 + [
        ("other.example/moved", None)
    ]
    assert connections == [("api.example", 20), ("other.example", 20)]
    assert "not-a-real-key" not in repr(transport)
    with pytest.raises(KeyError):
        fetch.HttpTransport.from_settings(settings, {})
    with pytest.raises(ValueError, match="season"):
        fetch.HttpTransport.from_settings({"title": settings["title"]}, {})


def test_fetches_from_lists_to_episodes_and_does_not_refetch_on_rerun(spark, tmp_path):
    bodies = {
        "movie_list/1": [{"id": "film", "type": "movie"}],
        "series_list/1": [
            {"id": "show", "type": "tvSeries"},
            {"id": "show", "type": "tvSeries"},
        ],
        "id_map/film": {"extId": "m1"},
        "id_map/show": {"extId": "s1"},
        "title/film": {"primaryTitle": "Film"},
        "title/show": {
            "episodes": [
                {"seasonNumber": 1, "episodeNumber": 1, "primaryTitle": "Pilot"}
            ]
        },
        "detail/m1": {"seasons": [{"season_number": 1}]},
        "detail/s1": {"seasons": [{"season_number": 1}, {"season_number": None}]},
        "season/s1/season/1": {"episodes": [{"episode_number": 1}]},
    }
    endpoints_file = write_mock_endpoints(tmp_path, bodies)
    landing_dir = str(tmp_path / "landing")
    raw_dir = str(tmp_path / "raw")

    responses_df = landing.fetch_sources(spark, endpoints_file, landing_dir)

    found_df = responses_df.filter("status <> 404 OR endpoint NOT LIKE '%_list'")
    assert_rows(
        found_df.select("endpoint", "request_key", "status"),
        [(*name.split("/", 1), 200) for name in bodies],
    )
    assert responses_df.select("response_id").distinct().count() == responses_df.count()
    raw.ingest_content_ids(spark, landing_dir, raw_dir)
    episodes_df = staging.write_staging(
        spark, landing_dir, names=["content_episode"], ids_dir=raw_dir
    )["content_episode"]
    assert_rows(
        episodes_df.select("content_id", "primary_title"), [("show", "Pilot")] * 2
    )

    first_run_files = list_data_files(landing_dir)
    today_df = daily.daily_load(spark, landing_dir, endpoints_file=endpoints_file)
    assert_rows(
        today_df.select("content_id", "primary_title"),
        [("film", "Film"), ("show", None)],
    )
    assert list_data_files(landing_dir) == first_run_files


def test_restart_refetches_only_unresolved_requests(spark, tmp_path):
    ids_df = make_df(
        spark,
        "id string, type string, ext_id string",
        [("a", "movie", "m1"), ("b", "movie", "m2")],
    )
    first_statuses = {"a": 200, "b": 503, "m1": 404, "m2": 401}
    flaky_fetcher = fetch.Fetcher(
        lambda request, _: (first_statuses[request["request_key"]], "{}"), pauses=[]
    )
    landing.fetch_payloads(ids_df, flaky_fetcher, str(tmp_path))

    responses_df = landing.fetch_payloads(
        ids_df, fetch.Fetcher(lambda *_: (200, "{}")), str(tmp_path)
    )

    attempts = [
        (row.request_key, row.status)
        for row in responses_df.orderBy("response_id").collect()
    ]
    assert dict(attempts[:4]) == first_statuses
    assert sorted(attempts[4:]) == [("b", 200), ("m2", 200)]


def test_pagination_fetches_all_pages(spark, tmp_path):
    content_ids = [f"film{page}" for page in range(1, 11)]
    bodies = {
        f"movie_list/{page}": [{"id": key, "type": "movie"}]
        for page, key in enumerate(content_ids, 1)
    }
    bodies |= {
        f"{endpoint}/{key}": {"extId": key}
        for endpoint in ("id_map", "title", "detail")
        for key in content_ids
    }
    today_df = daily.daily_load(
        spark,
        str(tmp_path / "landing"),
        endpoints_file=write_mock_endpoints(tmp_path, bodies),
        concurrency=3,
    )
    assert_rows(today_df.select("content_id"), [(key,) for key in content_ids])


def test_pagination_raises_on_failed_page_and_terminates_on_repeating_pages(
    spark, tmp_path
):
    failing_fetcher = fetch.Fetcher(
        lambda request, _: (
            503 if request["request_key"] == "2" else 200,
            '[{"id": "a"}]',
        ),
        pauses=[],
    )
    with pytest.raises(landing.IncompleteListError, match="page 2"):
        landing.fetch_list(spark, "movie_list", failing_fetcher, str(tmp_path))
    landing.fetch_list(
        spark,
        "movie_list",
        fetch.Fetcher(lambda *_: (200, '[{"id": "a"}]')),
        str(tmp_path),
    )


def test_restart_after_failure_skips_completed_waves(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "REQUESTS_PER_WAVE", 20)
    ids_df = make_df(
        spark,
        "id string, type string, ext_id string",
        [(f"t{n}", "movie", f"m{n}") for n in range(30)],
    )
    request_counts = []

    def fail_on_third_wave(requests_df):
        request_counts.append(0 if len(request_counts) == 2 else requests_df.count())
        if not request_counts[-1]:
            raise ConnectionError
        return fetch.Fetcher(lambda *_: (200, "{}"))(requests_df)

    with pytest.raises(ConnectionError):
        landing.fetch_payloads(ids_df, fail_on_third_wave, str(tmp_path))
    assert (
        landing.fetch_payloads(ids_df, fail_on_third_wave, str(tmp_path)).count()
        == sum(request_counts)
        == 60
    )


def test_requests_are_prepared_once_across_waves(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "REQUESTS_PER_WAVE", 20)
    ids_df = make_df(
        spark,
        "id string, type string, ext_id string",
        [(f"t{n}", "movie", f"m{n}") for n in range(30)],
    )
    keys = [f"{prefix}{n}" for prefix in "tm" for n in range(30)]
    regions_df, rows_read = with_read_counter(
        make_df(
            spark, "request_key string, region string", [(key, key) for key in keys]
        )
    )
    region_fetcher = fetch.Fetcher(lambda request, _: (200, request["region"]))

    responses_df = landing.fetch_payloads(
        ids_df,
        region_fetcher,
        str(tmp_path),
        lambda df: df.join(regions_df, "request_key"),
    )

    assert_rows(
        responses_df.select("request_key", "body"), [(key, key) for key in keys]
    )
    assert len(list(tmp_path.glob("api_responses/step=*"))) == 3
    assert rows_read.value == len(keys)
