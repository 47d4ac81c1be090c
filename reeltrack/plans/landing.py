"""Fetch a run's API responses into its landing directory.

Each step derives its requests from the previous step's responses and writes the results one batch at a time. Requests
that succeeded or returned not found are never repeated, so a restart after an outage or an invalid API key retries at
most one batch plus the failed requests. Use a separate landing directory for each run.
"""

import itertools
import json
import math
import os
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack import schemas
from reeltrack.functions.payloads import ARRAY, BLANK
from reeltrack.functions.text import has_text
from reeltrack.ingest.enrich import SERIES_TYPE, has_required_fields, match_payloads
from reeltrack.ingest.fetch import (
    ATTEMPT_SCHEMA,
    EXPONENTIAL_BACKOFF_SECONDS,
    Fetcher,
    HttpTransport,
    is_answered_or_refused,
)
from reeltrack.ingest.lists import extract_list_entries, map_external_ids
from reeltrack.ingest.responses import (
    LIST_ENDPOINTS,
    NOT_FOUND,
    OK,
    REQUEST_KEY_COLUMNS,
    answers,
    season_request_key,
)
from reeltrack.sources import files
from reeltrack.sources.scratch import Scratch

# Executes requests and returns the attempts; see ``reeltrack.ingest.fetch.Fetcher``.
Fetch = Callable[[DataFrame], DataFrame]
# Adds the columns required by the transport to each request.
Prepare = Callable[[DataFrame], DataFrame]

REQUESTS_PER_WAVE = 10_000
_PAGES_PER_BATCH = 8
# Covers the monotonically_increasing_id range of 4,096 partitions.
_IDS_PER_BATCH = 1 << 45
_LANDED_SCHEMA = schemas.struct(
    response_id=schemas.LONG, **{field.name: field.dataType for field in ATTEMPT_SCHEMA}
)


class IncompleteListError(RuntimeError):
    """Raised when a list page cannot be fetched. Continuing would wrongly mark its titles as leavers."""


def fetch_sources(
    spark: SparkSession, endpoints_file: str, landing_dir: str, concurrency: int = 2
) -> DataFrame:
    """Fetch and land all responses required for a daily run from both HTTP sources.

    ``endpoints_file`` contains a JSON object mapping each endpoint to a ``url`` and optional ``headers``. In header
    values, ``$NAME`` expands to an environment variable, which keeps API keys out of the file. Lists are fetched to
    the last page; a URL without ``{key}`` is treated as a single page.
    """
    transport = HttpTransport.from_settings(
        json.loads(files.read_text(spark, endpoints_file)), os.environ
    )
    backoff_fetcher = Fetcher(
        transport,
        concurrency,
        EXPONENTIAL_BACKOFF_SECONDS,
        until=is_answered_or_refused,
    )
    for endpoint in LIST_ENDPOINTS:
        fetch_list(
            spark,
            endpoint,
            backoff_fetcher,
            landing_dir,
            is_paged="{key}" in transport.endpoints[endpoint].url,
        )
    entries = extract_list_entries(_read_landed_responses(spark, landing_dir))
    responses = _fetch_and_land(
        _build_requests(entries, "id_map", F.col("id")), backoff_fetcher, landing_dir
    )
    return fetch_payloads(
        map_external_ids(responses), Fetcher(transport, concurrency), landing_dir
    )


def fetch_list(
    spark: SparkSession,
    endpoint: str,
    fetch: Fetch,
    landing_dir: str,
    is_paged: bool = True,
) -> None:
    """Fetch and land list pages from page 1 until a page is empty or not found, or a batch adds no new titles."""
    title_count = 0
    page = F.col("request_key").try_cast("long")
    for first_page in itertools.count(1, _PAGES_PER_BATCH):
        pages = range(first_page, first_page + (_PAGES_PER_BATCH if is_paged else 1))
        requests = _build_requests(
            spark.range(pages.start, pages.stop), endpoint, F.col("id").cast("string")
        )
        responses = _fetch_and_land(requests, fetch, landing_dir).filter(
            (F.col("endpoint") == endpoint) & (page < pages.stop)
        )
        is_end_page = _detect_end_pages(responses.filter(page >= first_page), endpoint)
        for page_key in map(str, pages):
            if page_key not in is_end_page:
                raise IncompleteListError(f"gave up on page {page_key} of {endpoint}")
            if is_end_page[page_key] or not is_paged:
                return
        previous_count = title_count
        title_count = extract_list_entries(responses).select("id").distinct().count()
        if title_count == previous_count:
            return


def _detect_end_pages(batch: DataFrame, endpoint: str) -> dict[str, bool]:
    """Map each successful or not-found page in a batch to whether it marks the end of the list."""
    shape = F.col("shape")
    is_empty = (shape == BLANK) | (
        (shape == ARRAY) & F.array_size("payload").eqNullSafe(0)
    )
    not_found = batch.filter(F.col("status") == NOT_FOUND).select(
        "request_key", F.lit(True)
    )
    return dict(
        not_found.union(
            answers(batch, endpoint).select("request_key", is_empty)
        ).collect()
    )


def fetch_payloads(
    ids: DataFrame, fetch: Fetch, landing_dir: str, prepare: Prepare | None = None
) -> DataFrame:
    """Fetch and land both sources' payloads for the titles in ``ids``, then the season payloads for each series.

    Put lookup joins in ``prepare``, which receives all of a step's pending requests at once. A join in ``fetch``
    would rescan the lookup table for every batch.
    """
    title_requests = _build_requests(
        ids.filter(has_required_fields()), "title", F.col("id")
    )
    detail_requests = _build_requests(
        ids.filter(has_text(F.col("id"))), "detail", F.col("ext_id")
    )
    responses = _fetch_and_land(
        title_requests.unionByName(detail_requests), fetch, landing_dir, prepare
    )
    series = match_payloads(
        ids.filter(F.col("type") == SERIES_TYPE), responses, ["content_season"]
    )
    season_numbers = F.explode("detail.seasons.season_number").alias("number")
    seasons = series.filter(F.isnull("error")).select("ext_id", season_numbers)
    key = season_request_key(F.col("ext_id"), F.col("number"))
    return _fetch_and_land(
        _build_requests(seasons, "season", key), fetch, landing_dir, prepare
    )


def _build_requests(rows: DataFrame, endpoint: str, key: Column) -> DataFrame:
    return (
        rows.filter(has_text(key))
        .select(F.lit(endpoint).alias("endpoint"), key.alias("request_key"))
        .distinct()
    )


def _read_landed_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    responses_dir = files.join_path(landing_dir, "api_responses")
    files.make_folder(spark, responses_dir)
    return (
        spark.read.schema(_LANDED_SCHEMA)
        .parquet(responses_dir)
        .select(*_LANDED_SCHEMA.names)
    )


def _fetch_and_land(
    requests: DataFrame, fetch: Fetch, landing_dir: str, prepare: Prepare | None = None
) -> DataFrame:
    """Execute requests that have no OK or not-found response yet, and return all landed responses."""
    spark = requests.sparkSession
    responses_dir = files.join_path(landing_dir, "api_responses")
    completed = _read_landed_responses(spark, landing_dir).filter(
        F.col("status").isin(OK, NOT_FOUND)
    )
    with Scratch(spark) as scratch:
        pending, pending_count = scratch.store_counted(
            requests.join(completed, REQUEST_KEY_COLUMNS, "anti")
        )
        batches = _split_into_batches(
            prepare(pending) if prepare else pending,
            math.ceil(pending_count / REQUESTS_PER_WAVE),
            scratch,
        )
        for step, batch in enumerate(
            batches, len(list(files.list_visible_names(spark, responses_dir)))
        ):
            response_id = F.monotonically_increasing_id() + step * _IDS_PER_BATCH
            fetch(batch).select(response_id.alias("response_id"), "*").write.parquet(
                files.join_path(responses_dir, f"step={step}")
            )
    return _read_landed_responses(spark, landing_dir)


def _split_into_batches(
    requests: DataFrame, count: int, scratch: Scratch
) -> Iterable[DataFrame]:
    if count <= 1:
        return [requests] * count
    path = scratch.path()
    batched_requests = requests.withColumn(
        "wave", F.pmod(F.xxhash64(*REQUEST_KEY_COLUMNS), F.lit(count))
    )
    batched_requests.repartition("wave").write.parquet(path, partitionBy="wave")
    reader = requests.sparkSession.read.schema(requests.schema)
    return (
        reader.parquet(files.join_path(path, name))
        for name in files.list_visible_names(requests.sparkSession, path)
    )
