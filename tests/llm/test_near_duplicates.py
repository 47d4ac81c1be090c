import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from reeltrack.llm import near_duplicates
from reeltrack.llm.minhash import CirculantMinHash, hash_shingles
from reeltrack.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from reeltrack.operators import joins
from tests.comparing import assert_rows
from tests.llm.corpora import make_documents, make_edge_case_documents, random_text


def groups(docs, **kwargs):
    return find_near_duplicates(docs, **kwargs).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def brute_force_groups(texts: dict[int, str]) -> list[tuple]:
    words = {doc_id: text.split() for doc_id, text in texts.items()}
    shingles = {
        n: {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        for n, tokens in words.items()
    }
    component = {doc_id: doc_id for doc_id in texts}
    for left, right in itertools.combinations(texts, 2):
        if 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((component[left], component[right]))
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in component.items()
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_signature_is_minimum_per_circular_shift():
    minhash = CirculantMinHash(bands=3, rows=2)
    initial_perm, circulant_perm = minhash.permutations
    hashes = np.array([5, 77, np.argmax(initial_perm)], np.uint64)
    (signature,) = minhash.signatures(hashes, np.array([3]))
    assert signature.tolist() == [
        np.roll(circulant_perm, -shift)[initial_perm[hashes]].min()
        for shift in range(6)
    ]


def test_signatures_estimate_jaccard_similarity():
    words = random_text(1, 2004).split()
    texts = pa.array([" ".join(words), " ".join(words[:1504])])
    left, right = CirculantMinHash(bands=400).signatures(*hash_shingles(texts, 5))
    assert (left == right).mean() == pytest.approx(0.75, abs=0.04)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = random_text(1, 20).split()
    texts = {
        doc_id: " ".join(words[: size + 4])
        for doc_id, size in {9: 16, 3: 12, 5: 9, 1: 6}.items()
    }
    expected = [(9, 16, 3, False), (3, 12, 3, True), (5, 9, 3, False), (1, 6, 1, True)]
    assert_rows(groups(make_documents(spark, texts)), expected)


def test_groups_short_texts_ignoring_ascii_case(spark):
    texts = {
        1: "Ab c",
        2: " aB\nC ",
        3: "ab c c",
        4: "É",
        5: "é",
        6: "a a a a a a a",
        7: "a a a a a",
        8: "a a a a",
    }
    roots = {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8}
    assert_rows(
        groups(make_documents(spark, texts)),
        [(n, 1, root, n == root) for n, root in roots.items()],
    )


def test_high_collision_buckets_match_brute_force(spark):
    """With one row per band, most texts share LSH buckets but few are similar to their bucket's representative."""
    rng = random.Random(3)
    texts = [random_text(1, 100)]
    for _ in range(200):
        texts.append(apply_random_edits(rng.choice(texts), rng.randrange(1, 5), rng))
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    expected = brute_force_groups(texts)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 180
    assert_rows(
        groups(
            make_documents(spark, texts), minhash=CirculantMinHash(bands=12, rows=1)
        ),
        expected,
    )


def test_large_groups_avoid_quadratic_comparisons(spark, spread_out, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    rng = random.Random(0)
    texts = {n: random_text(1) for n in range(1000)}
    texts |= {
        n: apply_random_edits(random_text(2, 150), 1, rng) for n in range(1000, 2000)
    }
    texts |= {
        n: f"{random_text(3, 60)} {random_text(n, 25)}" for n in range(2000, 3000)
    }
    actual = groups(make_documents(spark, texts)).select("doc_id", "component_id")
    assert_rows(actual, [(n, n if n >= 2000 else n // 1000 * 1000) for n in texts])
    assert sum(pair_counts) < 10 * len(texts)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    shingle_counts = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 76),
        (4, 76),
        (4, 76),
        (None, 76),
        (7, 119_996),
        (8, 3),
        (9, 1),
    ]
    assert_rows(
        groups(docs),
        [(doc_id, n_shingles, doc_id, True) for doc_id, n_shingles in shingle_counts],
    )


def test_deduplicates_group_with_null_and_duplicate_ids(spark):
    text = random_text(1)
    docs = make_documents(
        spark, [(None, text), (5, text), (5, text), (5, text + " more"), (6, text)]
    )
    assert_rows(drop_near_duplicates(docs).select("doc_id"), [(5,)])


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_preserves_non_orderable_columns(
    spark, spread_out, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", broadcast_rows)
    docs = make_documents(
        spark,
        [
            (1, random_text(1), "fr"),
            (1, random_text(1), "de"),
            (2, random_text(1)),
            (3, random_text(3)),
        ],
    )
    deduplicated = drop_near_duplicates(
        docs.selectExpr("*", "map('lang', lang) AS headers")
    )
    assert_rows(deduplicated.select("doc_id", "headers.lang"), [(1, "de"), (3, "en")])


def test_handles_empty_input(spark):
    assert_rows(groups(make_documents(spark, {})), [])
