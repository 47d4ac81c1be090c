import datetime as dt
import gzip
import hashlib
import io
import zlib

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reeltrack.llm import queries, warc
from reeltrack.llm.corpus import TABLE_SCHEMAS, read_corpus
from reeltrack.operators import joins
from reeltrack.sources.scratch import Scratch
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import with_clashing_columns


def write_and_read_archives(spark, base_dir, pages: list[tuple], **write_options):
    warc.write_archives(
        with_clashing_columns(make_df(spark, TABLE_SCHEMAS["pages"], pages)),
        str(base_dir / "archives"),
        **write_options,
    )
    return warc.resolve_revisits(warc.read_archives(spark, str(base_dir / "archives")))


def test_revisits_reference_lowest_page_id_and_resolve_payload(spark, tmp_path):
    large_html, small_html = "é" * 50, "x" * 99
    pages = [
        (9, "a", large_html),
        (3, "b", large_html),
        (5, "c", large_html),
        (1, "d", small_html),
        (2, "e", small_html),
    ]
    columns = ("page_id", "record_type", "refers_to", "payload", "payload_digest")
    records_df = write_and_read_archives(spark, tmp_path, pages).select(*columns)
    revisits = {9: ("revisit", 3), 5: ("revisit", 3)}
    payloads = {page_id: html.encode() for page_id, _, html in pages}
    digests = {
        page_id: hashlib.sha256(data).hexdigest() for page_id, data in payloads.items()
    }
    expected = [
        (n, *revisits.get(n, ("response", None)), payloads[n], digests[n])
        for n in payloads
    ]
    assert_rows(records_df, expected)


def test_writes_standard_warc_with_one_gzip_member_per_record(spark, tmp_path):
    html = "<p>once</p>" * 20
    pages = [(1, "http://a.example/", html), (2, "http://b.example/", html)]
    write_and_read_archives(
        spark, tmp_path, pages, date=dt.datetime(2024, 3, 1, tzinfo=dt.UTC)
    )
    remaining = b"".join(
        path.read_bytes() for path in (tmp_path / "archives").glob("*.warc.gz")
    )
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining).decode())
        remaining = decompressor.unused_data
    response, revisit = sorted(members)
    assert response.startswith(
        "WARC/1.1\r\nWARC-Type: response\r\n"
    ) and response.endswith(f"\r\n\r\n{html}\r\n\r\n")
    assert html not in revisit
    assert (
        "WARC-Refers-To-Target-URI: http://a.example/\r\nWARC-Refers-To-Date: 2024-03-01T00:00:00Z\r\n"
        in revisit
    )


def test_handles_edge_case_rows(spark, tmp_path):
    # Page 2 has a synthetic payload and URL that mimic WARC headers.
    forged = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    huge = "y" * 2**24
    shared = "z" * 100
    pages = [
        (1, None, None),
        (2, "a b\r\nPage-ID: 7", forged),
        (3, "c", huge),
        (None, "d", shared),
    ]
    pages += [(4, "e", shared)] * 2
    expected = [
        (1, "about:blank", b"", None),
        (2, "a%20b%0D%0APage-ID:%207", forged.encode(), None),
        (3, "c", huge.encode(), None),
        (None, "d", shared.encode(), 4),
        (4, "e", shared.encode(), None),
        (4, "e", shared.encode(), 4),
        (4, "f", shared.encode(), 4),
    ]
    records_df = write_and_read_archives(spark, tmp_path, [*pages, (4, "f", shared)])
    assert_rows(records_df.select("page_id", "url", "payload", "refers_to"), expected)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_duplicate_rows_get_unique_record_ids(
    spark, spread_out, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", broadcast_rows)
    pages = (
        [(1, "a", "x" * 100)] * 300
        + [(2, "b", "y")] * 3
        + [(None, None, "z" * 101)] * 2
        + [(3, "c", "w" * 102)]
    )
    grouped = write_and_read_archives(spark, tmp_path, pages).groupBy(
        "page_id", "record_type", "refers_to", "payload_bytes"
    )
    expected = [
        (1, "response", None, 100, 1, 1),
        (1, "revisit", 1, 100, 299, 299),
        (2, "response", None, 1, 3, 3),
        (None, "response", None, 101, 1, 1),
        (None, "revisit", None, 101, 1, 1),
        (3, "response", None, 102, 1, 1),
    ]
    assert_rows(grouped.agg(F.count("*"), F.count_distinct("record_id")), expected)


def test_payloads_are_rescanned_once_when_duplicates_exceed_broadcast_limit(
    spark, spread_out, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", 0)
    rows = [(n, f"u{n}", b"%d" % (n % 3) * 100, str(n % 3), 100) for n in range(5)]
    path = str(tmp_path / "captures")
    make_df(
        spark, "page_id long, url string, payload binary, digest string, size int", rows
    ).write.parquet(path)
    with Scratch(spark) as scratch:
        records_df = warc._build_records(spark.read.parquet(path), 100, scratch)
        records_df.explain("formatted")
        assert capsys.readouterr().out.count(path) == 1
        actual_df = records_df.select(
            "page_id",
            F.col("original.page_id").alias("refers_to"),
            F.isnotnull("payload"),
        )
        assert_rows(
            actual_df,
            [
                (0, None, True),
                (1, None, True),
                (2, None, True),
                (3, 0, False),
                (4, 1, False),
            ],
        )


def test_archive_size_is_bounded_with_skewed_payloads(spark, spread_out, tmp_path):
    pages = [
        (n, f"u{n}", "same" * 30 if n < 3000 else str(n) * 100_000) for n in range(3060)
    ]
    records_df = write_and_read_archives(spark, tmp_path, pages, archive_mb=1)
    size_counts_df = records_df.groupBy("refers_to", "payload_bytes").count()
    assert_rows(size_counts_df, [(0, 120, 2999), (None, 120, 1), (None, 400_000, 60)])
    assert (
        max(
            len(gzip.decompress(path.read_bytes()))
            for path in (tmp_path / "archives").glob("*.gz")
        )
        < 2 * 2**20
    )


def test_accepts_empty_table_and_rejects_existing_output_path(spark, tmp_path):
    assert_rows(write_and_read_archives(spark, tmp_path, []), [])
    with pytest.raises(AnalysisException, match="already exists"):
        write_and_read_archives(spark, tmp_path, [])


def test_parser_rejects_corrupt_records():
    # These records are synthetic and deliberately corrupted.
    header = (
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha256:%064d\r\nContent-Length: 3\r\n\r\n"
        % 0
    )
    for data, expected_error in [
        (header + b"ab", "cut off"),
        (header + b"abc", "digest"),
        (b"<html>", "version"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            list(warc.parse_records(io.BytesIO(data)))


def test_sample_pages_round_trip(spark, sample):
    pages_df = read_corpus(spark, sample, "pages").selectExpr(
        "page_id", "octet_length(html)", "sha2(html, 256)"
    )
    records_df = queries.archive_records(spark, sample).select(
        "page_id", "payload_bytes", "payload_digest"
    )
    assert_rows(records_df, [tuple(row) for row in pages_df.collect()])
