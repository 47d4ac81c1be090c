"""Call the two source APIs from the executors and record every attempt as a row of ``api_responses``."""

import datetime as dt
import sys
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from pathlib import Path
from string import Template

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from reeltrack.ingest.responses import BODY_SCHEMAS, NOT_FOUND, OK
from reeltrack.schemas import INT, STRING, TIMESTAMP, struct

# Pickle this module by value so that tasks can run it without the package being installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ATTEMPT_SCHEMA = struct(
    endpoint=STRING,
    request_key=STRING,
    attempt_no=INT,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
)

# Retryable statuses: server errors, plus Request Timeout, Too Early and Too Many Requests.
_FIRST_SERVER_ERROR = 500
_TRANSIENT_STATUSES = (408, 425, 429)
_REDIRECTS = (301, 302, 303, 307, 308)
_MAX_REDIRECTS = 5
_REQUESTS_PER_BATCH = 200

# Delay in seconds before each retry.
LINEAR_BACKOFF_SECONDS = (1, 1.5, 2, 2.5)
EXPONENTIAL_BACKOFF_SECONDS = (2, 4, 8, 16)

# Takes a request row and a zero-based attempt number; returns (status, body) or raises OSError.
Transport = Callable[[Mapping, int], tuple[int | None, str | None]]


@dataclass(frozen=True)
class Endpoint:
    """A URL template with a ``{key}`` placeholder for the request key, and the headers the API requires."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests to the configured ``endpoints``. Each task reuses one connection per host.

    A ``file:`` URL reads from a local mirror of a source and returns 404 for a missing file.
    """

    endpoints: Mapping[str, Endpoint]
    timeout_seconds: float = 20
    _connections: dict[tuple[str, str], HTTPConnection] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def from_settings(
        cls, settings: Mapping[str, Mapping], variables: Mapping[str, str]
    ) -> "HttpTransport":
        """Build a transport from each endpoint's ``url`` and ``headers``, failing fast on missing configuration."""
        if missing := sorted(BODY_SCHEMAS.keys() - settings.keys()):
            raise ValueError(f"no settings for the endpoints {', '.join(missing)}")

        def build_endpoint(
            url: str, headers: Mapping[str, str] | None = None
        ) -> Endpoint:
            return Endpoint(
                url,
                {
                    name: Template(text).substitute(variables)
                    for name, text in (headers or {}).items()
                },
            )

        return cls(
            {name: build_endpoint(**config) for name, config in settings.items()}
        )

    def __call__(self, request: Mapping, attempt: int) -> tuple[int, str | None]:
        endpoint = self.endpoints[request["endpoint"]]
        url = initial_url = urllib.parse.urlsplit(
            endpoint.url.format(key=urllib.parse.quote(request["request_key"]))
        )
        if url.scheme == "file":
            file = Path(urllib.request.url2pathname(url.path))
            return (
                (OK, file.read_bytes().decode(errors="replace"))
                if file.exists()
                else (NOT_FOUND, None)
            )
        for _ in range(_MAX_REDIRECTS + 1):
            # The headers contain the API key, so don't forward them on cross-origin redirects.
            status, location, body = self._get(
                url, endpoint.headers if url[:2] == initial_url[:2] else {}
            )
            if status not in _REDIRECTS or not location:
                break
            url = urllib.parse.urlsplit(urllib.parse.urljoin(url.geturl(), location))
        return status, body

    def _get(
        self, url: urllib.parse.SplitResult, headers: Mapping[str, str]
    ) -> tuple[int, str | None, str]:
        if url[:2] not in self._connections:
            connection_class = (
                HTTPConnection if url.scheme == "http" else HTTPSConnection
            )
            self._connections[url[:2]] = connection_class(
                url.netloc, timeout=self.timeout_seconds
            )
        connection = self._connections[url[:2]]
        try:
            connection.request(
                "GET",
                (url.path or "/") + (f"?{url.query}" if url.query else ""),
                headers=headers,
            )
            response = connection.getresponse()
            return (
                response.status,
                response.getheader("Location"),
                response.read().decode(errors="replace"),
            )
        except (OSError, HTTPException):
            self._connections.pop(url[:2]).close()
            raise


def is_answered(status: int | None) -> bool:
    return status == OK


def is_answered_or_refused(status: int | None) -> bool:
    return (
        status is not None
        and status < _FIRST_SERVER_ERROR
        and status not in _TRANSIENT_STATUSES
    )


@dataclass(frozen=True)
class Fetcher:
    """Executes a DataFrame of requests (``endpoint``, ``request_key``) and returns one row per attempt.

    Each of the ``concurrency`` tasks sends one request at a time, which caps concurrent requests to the sources.
    Requests are retried with the backoff delays in ``pauses``, stopping once ``until`` accepts the status.
    """

    transport: Transport
    concurrency: int = 2
    pauses: Sequence[float] = LINEAR_BACKOFF_SECONDS
    until: Callable[[int | None], bool] = is_answered

    def __call__(self, requests: DataFrame) -> DataFrame:
        return requests.repartition(
            self.concurrency, "endpoint", "request_key"
        ).mapInArrow(self._fetch_all, ATTEMPT_SCHEMA)

    def attempts(self, request: Mapping) -> Iterator[dict]:
        """Send a request with retries, yielding one row per attempt. A timeout has a null status."""
        for attempt in range(len(self.pauses) + 1):
            if attempt:
                time.sleep(self.pauses[attempt - 1])
            try:
                status, body = self.transport(request, attempt)
            except (OSError, HTTPException):
                status, body = None, None
            yield {
                "endpoint": request["endpoint"],
                "request_key": request["request_key"],
                "attempt_no": attempt + 1,
                "fetched_at": dt.datetime.now(dt.UTC).replace(tzinfo=None),
                "status": status,
                "body": body,
            }
            if self.until(status):
                return

    def _fetch_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(ATTEMPT_SCHEMA)
        for batch in batches:
            for offset in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                requests = batch.slice(offset, _REQUESTS_PER_BATCH).to_pylist()
                rows = [row for request in requests for row in self.attempts(request)]
                yield pa.RecordBatch.from_pylist(rows, schema)
