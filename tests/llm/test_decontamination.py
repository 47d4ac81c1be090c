"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import pytest

from reeltrack.llm import decontamination
from reeltrack.llm.corpus import TABLE_SCHEMAS
from reeltrack.llm.decontamination import drop_contaminated, find_contamination
from reeltrack.operators import joins
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)


def find_matches(spark, docs, items: list[tuple], **kwargs):
    matches = find_contamination(
        docs,
        with_clashing_columns(make_df(spark, TABLE_SCHEMAS["benchmark"], items)),
        **kwargs,
    )
    return matches.select("key.doc_id", "item_id", "item_shingles", "shared_shingles")


def shingles(text: str, width: int) -> set:
    words = text.split()
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


@pytest.mark.parametrize("min_percent", [30, 75, 100])
def test_search_matches_brute_force(spark, min_percent):
    rng = random.Random(min_percent)
    items = [
        (n, random_text(1000 + n, length))
        for n, length in enumerate([1, 3, 5, 6, 8, 11, 12, 20, 35, 36, 67, 300])
    ]
    texts = {}
    for doc_id in range(300):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "changed"
        texts[doc_id] = " ".join([random_text(doc_id, rng.choice([0, 5, 900])), *words])
    expected = []
    for item_id, item in items:
        width = min(5, len(item.split()))
        item_shingles = shingles(item, width)
        overlaps = {
            doc_id: len(item_shingles & shingles(text, width))
            for doc_id, text in texts.items()
        }
        expected += [
            (n, item_id, len(item_shingles), k)
            for n, k in overlaps.items()
            if 100 * k >= min_percent * len(item_shingles)
        ]
    assert_rows(
        find_matches(
            spark, make_documents(spark, texts), items, min_percent=min_percent
        ),
        expected,
    )


def test_ignores_case_and_punctuation_and_threshold_is_inclusive(spark):
    item = "one two three four five six seven eight"
    texts = {
        1: 'Q: "One, TWO three;\nfour five six seven" nine',
        2: "one two three four five six",
        3: item[::-1],
    }
    assert_rows(
        find_matches(spark, make_documents(spark, texts), [(7, item)]), [(1, 7, 4, 3)]
    )


def test_handles_item_that_contaminates_most_documents(spark, spread_out):
    item = random_text(1, 30)
    docs = make_documents(
        spark,
        {
            n: f"{random_text(n, 10)} {item}" if n > 2 else random_text(n + 5000)
            for n in range(2000)
        },
    )
    clean_docs = drop_contaminated(
        docs, make_df(spark, TABLE_SCHEMAS["benchmark"], [(1, item)])
    )
    assert_rows(clean_docs.select("doc_id"), [(0,), (1,), (2,)])


def test_templated_items_are_indexed_by_unique_shingles(spark, monkeypatch):
    items = [
        (
            n,
            f"choose the one best answer to the following question {random_text(n, 25)}",
        )
        for n in range(200)
    ]
    texts = dict(items[:100]) | {
        -1: f"choose the one best answer to the following question {random_text(999, 25)}"
    }
    original_candidates = decontamination._candidates
    items_per_hash = []

    def candidates_spy(doc_shingles, index):
        items_per_hash.extend(
            row["count"] for row in index.groupBy("hash").count().collect()
        )
        return original_candidates(doc_shingles, index)

    monkeypatch.setattr(decontamination, "_candidates", candidates_spy)
    assert_rows(
        find_matches(spark, make_documents(spark, texts), items),
        [(n, n, 30, 30) for n in range(100)],
    )
    assert set(items_per_hash) == {1}


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_finds_items_without_unique_shingles(
    spark, spread_out, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", broadcast_rows)
    items = [
        (1, random_text(1, 20)),
        (2, random_text(1, 20)),
        (3, random_text(1, 12)),
        (4, random_text(1, 24)),
        (5, random_text(1, 40)),
    ]
    docs = make_documents(
        spark,
        {
            7: f"{random_text(1, 20)} {random_text(2)} {random_text(1, 20)}",
            8: random_text(3),
        },
    )
    assert_rows(
        find_matches(spark, docs, items),
        [(7, 1, 16, 16), (7, 2, 16, 16), (7, 3, 8, 8), (7, 4, 20, 16)],
    )


def test_handles_edge_case_documents_and_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-14:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, random_text(4, 20)),
        (4, random_text(4, 20)),
        (None, random_text(6, 9)),
        (5, suffix),
    ]
    assert_rows(
        find_matches(spark, make_edge_case_documents(spark), items),
        [(4, 4, 16, 16), (None, None, 5, 5), (7, 5, 10, 10)],
    )


def test_handles_empty_input(spark):
    assert_rows(
        find_matches(spark, make_documents(spark, {}), [(1, random_text(1))]), []
    )
    assert_rows(find_matches(spark, make_documents(spark, {1: random_text(1)}), []), [])
