import math
import random
from collections import Counter

import numpy as np
import pytest

from reeltrack.llm import queries
from reeltrack.llm.ngram.elias_fano import EliasFano, PackedArray
from reeltrack.llm.ngram.model import TrigramModel, score, train
from reeltrack.llm.ngram.smoothing import Smoothing
from tests.comparing import assert_rows, assert_same
from tests.llm.corpora import make_documents, make_edge_case_documents

END_TOKEN = ""


def extract_trigrams(text: str) -> list[tuple]:
    tokens = [END_TOKEN, END_TOKEN, *text.split(), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    """Reference trigram model that applies the same smoothing directly to in-memory n-gram counts."""

    def __init__(self, texts: list[str], smoothing: Smoothing):
        self.smoothing = smoothing
        trigrams = [trigram for text in texts for trigram in extract_trigrams(text)]
        self.endings = Counter(
            trigram[start:] for trigram in trigrams for start in range(4)
        )
        self.contexts = Counter(
            trigram[start:2] for trigram in trigrams for start in range(2)
        )
        self.words = {w for _, _, w in trigrams}

    def probability(self, u: str, v: str, w: str) -> float:
        prob = (self.endings[w,] + 1) / (self.endings[()] + len(self.words) + 1)
        priors = {
            (v,): self.smoothing.bigram_prior
            * (1 + self.contexts[v,]) ** self.smoothing.growth
        }
        if v != END_TOKEN:
            priors[u, v] = self.smoothing.trigram_prior
        for context, prior in priors.items():
            prob = (self.endings[*context, w] + prior * prob) / (
                self.contexts[context] + prior
            )
        return prob


def generate_sentences(seed: int, count: int) -> list[str]:
    """Generate synthetic texts in which most words are determined by the previous two."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = [rng.randrange(12), rng.randrange(12)]
        while rng.random() < 0.95:
            words.append(
                (words[-1] + 2 * words[-2]) % 12
                if rng.random() < 0.8
                else rng.randrange(300)
            )
        texts.append(" ".join(f"w{word}" for word in words[rng.randrange(3) :]))
    return texts


@pytest.mark.parametrize(
    "size, greatest", [(0, 1), (1, 1), (500, 3), (500, 700), (3000, 10**6), (64, 2**50)]
)
def test_elias_fano_indexing_and_search_match_sorted_array(size, greatest):
    rng = np.random.default_rng(size)
    values = np.sort((rng.random(size) ** 4 * greatest).astype(np.int64))
    encoded = EliasFano.encode(values)
    sequence = EliasFano(encoded)
    targets = np.concatenate([values, values + 1, rng.integers(0, 3 * greatest, 500)])
    indexes, is_equal = sequence.successor(targets)
    assert (
        sequence[np.arange(size)].tolist()
        == PackedArray(PackedArray.encode(values))[np.arange(size)].tolist()
    )
    assert sequence[np.arange(size)].tolist() == values.tolist()
    assert indexes.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()
    assert 64 * (len(encoded) - 8) <= size * (
        2 + max(0, math.log2(greatest / max(size, 1)))
    )


@pytest.mark.parametrize("step", [1e-6, Smoothing().step])
def test_scores_match_reference_within_quantisation_error(spark, tmp_path, step):
    smoothing = Smoothing(20, 3, step)
    train_texts = generate_sentences(1, 400)
    reference = ReferenceModel(train_texts, smoothing)
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, "w1"),
        ("w1", "w2"),
        ("new", "w2"),
        ("w1", "new"),
    ]:
        assert sum(
            reference.probability(*context, w) for w in [*reference.words, "new"]
        ) == pytest.approx(1)

    model = train(
        make_documents(spark, list(enumerate(train_texts))),
        str(tmp_path),
        smoothing,
        1500,
        block_bytes=8000,
    )
    texts = [*train_texts[:50], *generate_sentences(2, 150), "", "new w1 new new"]
    scores = (
        score(make_documents(spark, list(enumerate(texts))), model, block_bytes=5000)
        .orderBy("doc_id")
        .collect()
    )
    assert model.n_shards > 3 and len(scores) == len(texts)
    for row, text in zip(scores, texts):
        expected = sum(
            math.log10(reference.probability(*trigram))
            for trigram in extract_trigrams(text)
        )
        assert row.score == pytest.approx(expected, abs=row.n_tokens * step / 2)
    assert sum(row.score for row in scores[50:]) > 0.9 * sum(
        row.base_score for row in scores[50:]
    )


def test_saved_model_scores_are_independent_of_sharding(spark, tmp_path):
    docs = make_documents(spark, {1: "a b c a b", 2: "A b d", 3: "c"})
    unsharded = train(docs, str(tmp_path / "one shard"))
    train(docs, str(tmp_path / "split"), tokens_per_shard=1)
    eval_docs = make_documents(spark, {1: "a b d", 2: "d c b a x"})
    assert_same(
        score(eval_docs, TrigramModel.load(spark, str(tmp_path / "split"))),
        score(eval_docs, unsharded),
    )


def test_handles_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    scores = score(docs, train(docs, str(tmp_path)))
    sizes = [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 81),
        (4, 81),
        (4, 81),
        (None, 81),
        (7, 120_001),
        (8, 8),
        (9, 2),
    ]
    assert_rows(
        scores.selectExpr("doc_id", "n_tokens", "n_known", "score < 0"),
        [(n, k, k, True) for n, k in sizes],
    )


def test_handles_empty_input(spark, tmp_path):
    model = train(make_documents(spark, {}), str(tmp_path))
    assert_rows(score(make_documents(spark, {}), model), [])
    assert_rows(score(make_documents(spark, {1: "a b"}), model), [(1, 3, 0, 0.0, 0.0)])


def test_held_out_likelihood_exceeds_unigram_baseline(spark, sample):
    held_out = queries.language_model_scores(spark, sample).filter("held_out")
    total, base_total = held_out.groupBy().sum("score", "base_score").first()
    assert base_total < total < 0
