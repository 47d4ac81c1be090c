from pyspark.sql import functions as F

from reeltrack.llm.boilerplate import drop_boilerplate_lines, url_host
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, make_edge_case_documents


def run_boilerplate_removal(spark, rows: list[tuple], **kwargs) -> dict:
    docs = make_documents(
        spark, [(doc_id, text, "en", host) for doc_id, text, host in rows]
    )
    return dict(
        drop_boilerplate_lines(docs, **kwargs).select("row.doc_id", "text").collect()
    )


def test_drops_frequent_lines_per_site(spark):
    rows = [(n, f" Menu\r\nstory {n}\n\nMenu", "small") for n in range(3)]
    rows += [
        (n, f"Menu\nstory {n}" if n < 13 else f"story {n}", "large")
        for n in range(10, 20)
    ]
    texts = run_boilerplate_removal(spark, rows, max_ratio=0.5, min_pages=2)
    assert (texts[0], texts[10], texts[19]) == (
        "story 0\n",
        "Menu\nstory 10",
        "story 19",
    )


def test_keeps_lines_at_max_ratio_or_below_min_pages(spark):
    rows = [
        (n, f"{n}" + "\nthree" * (n < 3) + "\nfour" * (n < 4), None) for n in range(10)
    ]
    assert (
        run_boilerplate_removal(spark, rows, max_ratio=0.3, min_pages=2)[0]
        == "0\nthree"
    )
    assert (
        run_boilerplate_removal(spark, rows, max_ratio=0.3, min_pages=5)[0]
        == "0\nthree\nfour"
    )


def test_duplicate_pages_and_lines_within_a_page_count_once(spark):
    rows = [(n, "one story", "web") for n in range(20)] + [(20, "chorus\n" * 30, "web")]
    assert run_boilerplate_removal(spark, rows) == {
        doc_id: text for doc_id, text, _ in rows
    }


def test_handles_skewed_site_and_very_long_page(spark, spread_out):
    rows = [(n, f"Menu\nstory {n}", "hot") for n in range(3000)]
    rows += [(-1, "Menu\nx\n" * 50_000, "hot"), (None, "Menu", "hot")]
    assert run_boilerplate_removal(spark, rows) == {
        n: f"story {n}" for n in range(3000)
    } | {-1: "x\n" * 50_000, None: ""}


def test_preserves_text_and_columns_of_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    result = drop_boilerplate_lines(docs)
    expected = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(
        result.select("row.doc_id", "text", "n_lines", "n_dropped_lines"), expected
    )
    assert result.select("row.*").columns == docs.columns


def test_handles_empty_input(spark):
    assert run_boilerplate_removal(spark, []) == {}


def test_url_host_returns_lowercase_host_or_null(spark):
    urls = make_df(
        spark,
        "url string",
        [("https://WWW.Example.org:8/a?b",), ("no address",), (None,)],
    )
    assert_rows(
        urls.select(url_host(F.col("url"))), [("www.example.org",), (None,), (None,)]
    )
