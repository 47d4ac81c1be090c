"""Deduplicated WARC 1.1 archives: each payload is stored once, and duplicate captures reference it as revisits."""

import datetime as dt
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reeltrack.llm.arrays import rows_to_batches, slice_batches
from reeltrack.llm.corpus import workspace
from reeltrack.operators.joins import (
    broadcast_if_small,
    salted_join,
    skew_join,
    union_all,
)
from reeltrack.sources import files
from reeltrack.sources.scratch import Scratch

RESPONSE, REVISIT = "response", "revisit"

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_SUFFIX = ".warc.gz"
_MEGABYTE = 2**20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: dt.datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_mb: int = 32,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``). ``output_dir`` must not exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes a response and
    the rest become revisits. Only headers are shuffled by digest to find duplicates. Every record gets new headers
    with ``date`` (default: now) and a unique record ID. Each record is a separate gzip member, and files roll over
    after about ``archive_mb`` MiB of payload data.

    Null HTML is written as an empty payload, and payloads are never truncated. Null IDs sort last, and ties are broken
    by URL. A null URL is written as ``about:blank``, and spaces and control characters in URLs are percent-encoded.
    Duplicate rows count as separate captures, each with its own record. Extra columns are ignored, and empty input
    produces a directory with no records.
    """
    warc_date = (
        (date or dt.datetime.now(dt.UTC))
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures_df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("size"),
    )

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "payload", _MEGABYTE):
            yield pa.record_batch(
                {
                    "line": [
                        _encode_for_text_writer(
                            _serialise_record(row, warc_date)
                            for row in batch.to_pylist()
                        )
                    ]
                }
            )

    with workspace(pages.sparkSession) as scratch:
        lines_df = _build_records(captures_df, min_revisit_bytes, scratch).mapInArrow(
            serialise_batches, "line binary"
        )
        writer = lines_df.select(F.col("line").cast("string")).write
        writer.option("maxRecordsPerFile", archive_mb).text(
            output_dir, compression="none", lineSep="\0"
        )
    _rename_to_warc(pages.sparkSession, output_dir)


def _record_id(*names: str) -> Column:
    """Derive a deterministic UUID from the named columns, so that retried tasks write the same IDs."""
    md5_hex = F.md5(F.to_json(F.struct(*names)))
    return F.regexp_replace(
        md5_hex, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_records(
    captures_df: DataFrame, min_revisit_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return each capture with a ``record_id`` and either its ``payload`` or a reference to its ``original``.

    Headers are materialised with a unique row ID, so duplicate rows stay distinguishable across task retries.
    Payloads below ``min_revisit_bytes`` are stored with the headers, so only large responses are re-read from source.
    """
    is_small = F.col("size") < min_revisit_bytes
    staging_cols = {
        "payload": F.when(is_small, F.col("payload")),
        "number": F.monotonically_increasing_id(),
    }
    staged_df = scratch.store(captures_df.withColumns(staging_cols))
    headers_df = staged_df.where(~is_small).drop("payload")
    sort_keys = F.isnull("page_id").alias("lacks_id"), "page_id", "url"
    first_row, last_tied_row = (
        F.min(F.struct(*sort_keys, (sign * F.col("number")).alias("number")))
        for sign in (1, -1)
    )
    has_exact_duplicates = (first_row["number"] != -last_tied_row["number"]).alias(
        "has_twins"
    )
    digests_df = headers_df.groupBy("digest").agg(
        first_row.alias("original"), has_exact_duplicates, F.count("*").alias("copies")
    )
    original = F.col("original").withField(
        "record_id", _record_id("original.page_id", "original.url", "digest")
    )
    dup_digests_df, n_dup_digests = scratch.store_counted(
        digests_df.where(F.col("copies") > 1).withColumn("original", original)
    )

    staged_records_df = staged_df.where(is_small)
    responses_df = captures_df.where(~is_small).withColumn(
        "record_id", _record_id("page_id", "url", "digest")
    )
    if n_dup_digests:
        duplicates_df = salted_join(
            headers_df, dup_digests_df, "digest", weight="copies", spread="number"
        ).drop("copies", "has_twins")
        staged_records_df = union_all(
            [
                staged_records_df,
                duplicates_df.where(F.col("number") != F.col("original.number")),
            ]
        )
        responses_df = _deduplicate_by_payload(
            responses_df, dup_digests_df, n_dup_digests
        )
    with_ids_df = staged_records_df.withColumn(
        "record_id", _record_id("page_id", "url", "digest", "number")
    )
    return union_all([responses_df, with_ids_df.drop("number")])


def _deduplicate_by_payload(
    captures_df: DataFrame, dup_digests_df: DataFrame, n_dup_digests: int
) -> DataFrame:
    """Keep captures with a unique digest, plus the original capture for each digest in ``dup_digests_df``.

    A single join handles both cases. Only originals with exact duplicates (equal in every column) need a second pass.
    """
    originals_df = dup_digests_df.select(
        "digest", F.col("original.record_id").alias("original_id"), "has_twins"
    )
    joined_df = skew_join(
        captures_df, broadcast_if_small(originals_df, n_dup_digests), "digest", "left"
    )
    is_unique_original = (F.col("record_id") == F.col("original_id")) & ~F.col(
        "has_twins"
    )
    responses_df = joined_df.where(F.isnull("original_id") | is_unique_original).select(
        *captures_df.columns
    )
    dup_ids_df = dup_digests_df.where("has_twins").select("original.record_id")
    n_dup_ids = dup_ids_df.count()
    if not n_dup_ids:
        return responses_df
    exact_duplicates_df = skew_join(
        captures_df, broadcast_if_small(dup_ids_df, n_dup_ids), "record_id", "semi"
    )
    return responses_df.unionByName(exact_duplicates_df.dropDuplicates(["record_id"]))


def _format_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _serialise_record(capture: dict, warc_date: str) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {capture['size']}"
    block = http_header.encode() + _BLANK_LINE + (capture["payload"] or b"")
    original = capture.get("original")
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _format_target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = _format_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = warc_date
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _encode_for_text_writer(records: Iterable[bytes]) -> bytes:
    """Compress records as gzip members and drop the final zero byte, which the text writer restores as ``lineSep``.

    Using the text writer gives archives Spark's commit protocol on every file system. A member ends with the most
    significant byte of its uncompressed size, so if the last record is 16 MiB or more, an empty member is appended
    to supply the zero byte.
    """
    members = b"".join(zlib.compress(record, level=3, wbits=31) for record in records)
    return (members + zlib.compress(b"", wbits=31) if members[-1] else members)[:-1]


def _rename_to_warc(spark: SparkSession, output_dir: str) -> None:
    for name in files.list_visible_names(spark, output_dir):
        files.publish(
            spark,
            files.join_path(output_dir, name),
            files.join_path(output_dir, name.removesuffix(".txt") + _SUFFIX),
        )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from all ``.warc`` and ``.warc.gz`` files in ``input_dir``.

    The result follows ``RECORD_SCHEMA``. A response's digest and size are computed from the payload on read; revisits
    have no payload. Truncated records and SHA-256 digest mismatches raise an error. Each task holds a few whole files
    in memory at a time.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                try:
                    yield from parse_records(
                        gzip.open(stream) if path.endswith(".gz") else stream
                    )
                except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                    raise ValueError(f"{path} is damaged: {exc}") from exc

    archives_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return archives_df.select("path", "content").mapInArrow(
        lambda batches: rows_to_batches(
            parse_archives(batches), RECORD_SCHEMA, "payload"
        ),
        from_arrow_schema(RECORD_SCHEMA),
    )


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records from one archive, skipping other record types."""
    for version_line in filter(bytes.strip, stream):
        if not version_line.startswith(b"WARC/"):
            raise ValueError("a record doesn't start with its version")
        header_lines = (
            line.decode().partition(":")
            for line in iter(lambda: stream.readline().strip(), b"")
        )
        fields = {name.lower(): value.strip(" \t") for name, _, value in header_lines}
        content_length = int(fields.get("content-length", ""))
        block = stream.read(content_length)
        if len(block) < content_length:
            raise ValueError("a record is cut off")
        if fields.get("warc-type") in (RESPONSE, REVISIT):
            yield _parse_record(fields, block)


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields["warc-type"],
        "date": fields.get("warc-date"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": (
            expected_digest
            if algorithm == "sha256" and len(expected_digest) == 64
            else None
        ),
        "payload": None,
    }
    if record["record_type"] == REVISIT:
        return record
    payload = block.partition(_BLANK_LINE)[2] if block.startswith(b"HTTP/") else block
    actual_digest = hashlib.sha256(payload).hexdigest()
    if record["payload_digest"] not in (None, actual_digest):
        raise ValueError(f"the payload of {record['record_id']} fails its digest")
    return record | {
        "payload_digest": actual_digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the referenced response, and add that page's ID as ``refers_to``.

    Revisits with no matching response keep their existing values. ``records_df`` is scanned several times, so
    materialise it first and drop the ``payload`` column unless it is needed.
    """
    payload_cols = [
        name
        for name in ("payload_digest", "payload_bytes", "payload")
        if name in records_df.columns
    ]
    is_revisit_with_ref = F.col("record_type").eqNullSafe(REVISIT) & F.isnotnull(
        "refers_to_record"
    )
    revisits_df = records_df.where(is_revisit_with_ref)
    other_records_df = records_df.where(~is_revisit_with_ref)
    responses_df = other_records_df.where(F.col("record_type") == RESPONSE).select(
        F.col("record_id").alias("refers_to_record"),
        F.struct("page_id", *payload_cols).alias("original"),
    )
    originals_df = responses_df.dropDuplicates(["refers_to_record"])
    referenced_df = originals_df.join(
        revisits_df.groupBy("refers_to_record").count(), "refers_to_record"
    )
    joined_df = salted_join(
        revisits_df,
        referenced_df,
        "refers_to_record",
        weight="count",
        spread="record_id",
        how="left",
    )
    filled_df = joined_df.withColumns(
        {name: F.coalesce(f"original.{name}", name) for name in payload_cols}
    )
    resolved_df = filled_df.select(
        *records_df.columns, F.col("original.page_id").alias("refers_to")
    )
    return other_records_df.unionByName(resolved_df, allowMissingColumns=True)
