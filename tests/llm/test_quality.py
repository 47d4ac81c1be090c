"""Tests for quality filtering. The low-quality text is deliberately corrupted test data."""

import math
import random

import pytest

from reeltrack.llm import quality, queries
from reeltrack.llm.corpus import read_corpus
from tests.building import make_df
from tests.comparing import assert_rows, data_folder
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_uppercase_text(seed: int, percent: int) -> str:
    words = random_text(seed, 100).split()
    return " ".join([word.upper() for word in words[:percent]] + words[percent:])


def test_count_metrics_match_expected_values(spark):
    text = "a b c d\n \n \na b c\na b c\n#é* | AB\x0bz"
    metrics_df = quality.compute_quality_metrics(make_documents(spark, {1: text}))
    assert_rows(
        metrics_df.select(*quality.COUNT_COLUMNS, "base_failed"),
        [(14, 17, 3, 1, 9, 4, 1, 1, True)],
    )


def test_base_rules_at_boundary_values(spark):
    at_limit, over_limit = (
        random_text(1, 100 - repeats) + " x" * repeats for repeats in (50, 51)
    )
    metrics_df = quality.compute_quality_metrics(
        make_documents(
            spark,
            {1: random_text(1, 49), 2: random_text(1, 50), 3: at_limit, 4: over_limit},
        )
    )
    assert_rows(
        metrics_df.select("key.doc_id", "base_failed"),
        [(1, True), (2, False), (3, False), (4, True)],
    )


@pytest.mark.parametrize(
    "successes, trials, chance",
    [(0, 1, 0.5), (0, 59, 0.05), (7, 300, 0.05), (40, 40, 0.3)],
)
def test_binomial_cdf_matches_exact_sum(successes, trials, chance):
    terms = (
        math.comb(trials, k) * chance**k * (1 - chance) ** (trials - k)
        for k in range(successes + 1)
    )
    assert quality.binomial_cdf(successes, trials, chance) == pytest.approx(sum(terms))


def test_cutoffs_are_calibrated_per_stratum_from_labels(spark):
    rng = random.Random(0)
    rows = [(n, make_uppercase_text(n, rng.randrange(5)), "calm") for n in range(400)]
    rows += [
        (n, make_uppercase_text(n, rng.randrange(70)), "loud") for n in range(400, 800)
    ]
    rows += [(n, make_uppercase_text(n, 0), None) for n in range(800, 820)]
    n_good = len(rows)
    rows += [
        (n, make_uppercase_text(n, 30), "calm") for n in range(n_good, n_good + 30_000)
    ]
    rows += [
        (-1, make_uppercase_text(1, 100), "loud"),
        (-2, make_uppercase_text(2, 100), None),
    ]
    docs_df = make_documents(spark, rows)
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, int(n < n_good)) for n, *_ in rows if n >= 0]
    )

    calibration = quality.calibrate(
        quality.compute_quality_metrics(docs_df),
        labels_df,
        max_false_rejection=0.05,
        risk=0.05,
    )
    strata = {row.stratum.name: row for row in calibration.strata.collect()}
    assert 0.04 < strata["calm"].cutoffs.upper_words < 0.3
    # Uppercase ratios of this stratum's good documents are uniform up to 0.69, so a lower cutoff would reject over 5%.
    assert 0.66 <= strata["loud"].cutoffs.upper_words < 0.75
    assert (
        quality.binomial_cdf(strata["loud"].n_rejected, strata["loud"].n_good, 0.05)
        <= 0.05 / 3
    )
    assert strata[None].cutoffs.upper_words == pytest.approx(1)

    accepted_ids = {
        doc_id
        for (doc_id,) in quality.drop_low_quality(docs_df, labels_df)
        .select("doc_id")
        .collect()
    }
    assert accepted_ids - set(range(400, 800)) == {*range(400), *range(800, 820), -2}


def test_duplicate_rows_do_not_inflate_calibration_sample_size(spark):
    rows = [(n, make_uppercase_text(n, 0)) for n in range(20)] * 50 + [
        (n, make_uppercase_text(n, 60)) for n in range(20, 60)
    ]
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n < 20)) for n in range(60)])
    calibration = quality.calibrate(
        quality.compute_quality_metrics(make_documents(spark, rows)),
        labels_df,
        0.05,
        0.05,
    )
    (stratum,) = calibration.strata.collect()
    assert calibration.proposal["upper_words"] < 0.6
    assert stratum.n_good <= 20 and stratum.cutoffs.upper_words == pytest.approx(1)


def test_held_out_documents_are_classified_correctly(spark):
    docs_df, labels_df = (
        read_corpus(spark, data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    evaluated_df = quality.evaluate_quality(
        docs_df, labels_df.filter("doc_id % 3 > 0")
    ).select("key.doc_id", "base_failed", "kept")
    held_out_df = evaluated_df.join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    ).filter("NOT base_failed")
    pass_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_handles_edge_case_rows_and_labels(spark):
    labels_df = with_clashing_columns(
        make_df(
            spark, LABELS_SCHEMA, [(4, 1), (4, 0), (4, 1), (None, 1), (7, None), (9, 5)]
        )
    )
    docs_df = make_edge_case_documents(spark)
    rejected = [
        (doc_id, n_words, False)
        for doc_id, n_words in [(1, 0), (2, 0), (3, 0), (8, 7), (9, 1)]
    ]
    accepted = [(4, 80, True)] * 3 + [(None, 80, True), (7, 120_000, True)]
    assert_rows(
        quality.evaluate_quality(docs_df, labels_df).select(
            "key.doc_id", "n_words", "kept"
        ),
        rejected + accepted,
    )


def test_handles_empty_tables(spark):
    empty_labels_df = make_df(spark, LABELS_SCHEMA, [])
    assert_rows(
        quality.evaluate_quality(make_documents(spark, {}), empty_labels_df), []
    )
    assert_rows(
        quality.evaluate_quality(
            make_documents(spark, {1: make_uppercase_text(1, 100)}), empty_labels_df
        ).select("kept"),
        [(True,)],
    )


def test_documents_failing_base_rules_are_rejected(spark, sample):
    assert (
        queries.quality_verdicts(spark, sample).filter("base_failed AND kept").isEmpty()
    )
