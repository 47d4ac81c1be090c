"""Tests for PII detection. All addresses, numbers, keys and passwords are synthetic."""

import itertools
import random
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reeltrack.llm import queries
from reeltrack.llm.corpus import read_corpus
from reeltrack.llm.pii.detection import find_personal_data, mask_spans, train_tagger
from reeltrack.llm.pii.examples import generate_synthetic_examples
from reeltrack.llm.pii.network import Network
from reeltrack.llm.pii.patterns import Span, find_pattern_spans
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_text,
)


@pytest.fixture(scope="module")
def tagger(spark, sample):
    return train_tagger(read_corpus(spark, sample, "documents"))


@pytest.fixture
def small_network() -> Network:
    rng = np.random.default_rng(0)
    initial_params = Network.initial(
        symbols=5, tags=3, inputs=2, hidden=3, chance=rng
    ).parameters
    return Network(*(rng.normal(0, 1, parameter.shape) for parameter in initial_params))


def by_pattern(text: str) -> list[tuple]:
    return [
        (kind, text[start:end])
        for kind, start, end in find_pattern_spans(pa.array([text]))[0]
    ]


def test_patterns_return_only_validated_matches():
    assert by_pattern("😀 a.b@c.example. 1.2.3.255 1.2.3.256 0001.2.3.4.5") == [
        ("email", "a.b@c.example"),
        ("ip", "1.2.3.255"),
        ("ip", "0001.2.3.4"),
    ]
    assert by_pattern("4111 1111-1111 1111, 4111111111111112, 7 4111111111111111") == [
        ("card", "4111 1111-1111 1111")
    ]
    assert by_pattern("+1 (555) 010-0000, +1 555 0100, +1234567890123456") == [
        ("phone", "+1 (555) 010-0000")
    ]
    assert by_pattern("9" * 100_000 + ".1.1.1 " + "a" * 300_000 + " b@c.d") == [
        ("email", "b@c.d")
    ]


def test_skipping_character_runs_matches_reference_regex():
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choices("a1@._- ", [5, 5, 2, 4, 1, 1, 1], k=30))
        emails = re.findall(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text
        )
        ips = [
            ip
            for ip in re.findall(r"\d+\.\d+\.\d+\.\d+", text)
            if max(map(int, ip.split("."))) <= 255
        ]
        assert [value for _, value in by_pattern(text)] == emails + ips


def test_gradients_match_finite_differences(small_network):
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 5, (6, 4))
    tags = rng.integers(0, 3, (6, 4))
    loss, gradients = small_network.gradients(symbols, tags)
    for parameter, gradient in zip(small_network.parameters, gradients):
        for index in np.ndindex(parameter.shape):
            parameter[index] += 1e-6
            numerical_gradient = (
                small_network.gradients(symbols, tags)[0] - loss
            ) / 1e-6
            parameter[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-3)


def test_decode_returns_highest_scoring_tag_sequence(small_network):
    small_network.bias[0] += 1
    symbols = np.random.default_rng(2).integers(0, 5, (5, 200))
    paths = np.array(list(itertools.product(range(3), repeat=5)))
    scores = small_network.emissions(symbols)[np.arange(5), paths].sum(axis=1)
    scores += small_network.transitions[paths[:, :-1], paths[:, 1:]].sum(
        axis=1, keepdims=True
    )
    assert (small_network.decode(symbols).T == paths[scores.argmax(axis=0)]).all()


def test_precision_and_recall_on_held_out_examples(tagger):
    texts, expected = zip(
        *generate_synthetic_examples(random_text(5, 3000).split(), 2000, seed=9)
    )
    predicted = tagger.spans(texts)
    true_positives = sum(
        len(set(pred_spans) & set(true_spans))
        for pred_spans, true_spans in zip(predicted, expected)
    )
    assert true_positives >= 0.96 * sum(
        map(len, expected)
    ) and true_positives >= 0.96 * sum(map(len, predicted))


def test_spans_are_not_split_at_window_boundaries(tagger):
    key = "ghp_" + "aB3xK9mQ2" * 4
    filler = random_text(3, 200)
    texts = [f"{filler[:length]} {key} {filler}" for length in range(380, 540)]
    expected = [
        [Span("secret", text.index(key), text.index(key) + len(key))] for text in texts
    ]
    assert tagger.spans(texts) == replace(tagger, window=128).spans(texts) == expected


def test_tagger_detects_pii_missed_by_patterns(spark, tagger):
    text = "Écris à kim@mail.example or (415) 555-0134 in 2021, then use password=9f8e7d6c5b4a39281706 today"
    pii_df = find_personal_data(
        make_documents(spark, {1: text, 2: None}), tagger, keep=["text"]
    )
    expected = "Écris à [email] or [phone] in 2021, then use password=[secret] today"
    masked_df = pii_df.select(
        mask_spans(F.col("text"), F.col("spans")), "spans.by_pattern"
    )
    assert_rows(masked_df, [(expected, [True, False, False]), (None, [])])


def test_tagger_learns_from_labelled_spans(spark):
    texts = [
        f"{random_text(n, 3)} ~~{n:06}~~ {random_text(-n, 4)}"
        for n in range(0, 10**6, 3331)
    ]
    rows = [
        (text, [("secret", text.index("~"), text.rindex("~") + 1)]) for text in texts
    ] + [(None, None)]
    labelled_df = make_df(
        spark,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
        rows,
    )
    trained_tagger = train_tagger(
        make_documents(spark, {}), labelled_df, planted=0, steps=80
    )
    assert trained_tagger.spans(["some more ~~123456~~ and so on"]) == [
        [Span("secret", 10, 20)]
    ]


def test_sample_documents_without_digits_or_keys_are_not_flagged(spark, sample):
    rows = (
        queries.find_personal_data_spans(spark, sample)
        .join(read_corpus(spark, sample, "documents"), "doc_id")
        .collect()
    )
    assert (
        sum(row.n_email for row in rows) == sum(row.text.count("@") for row in rows) > 0
    )
    assert not any(
        row.spans for row in rows if not re.search("[0-9]{2}|@|AKIA", row.text)
    )


def test_handles_edge_case_rows_and_empty_table(spark, tagger):
    pii_df = find_personal_data(make_edge_case_documents(spark), tagger)
    assert_rows(
        pii_df.select("doc_id", F.size("spans")),
        [(doc_id, 0) for doc_id, *_ in EDGE_CASE_ROWS],
    )
    assert_rows(find_personal_data(make_documents(spark, {}), tagger), [])
