"""Smoothed trigram probabilities: build a shard's trie from its counts, and score tokens against that trie.

Each order uses the next lower order as its Dirichlet prior (MacKay and Peto, 1995). For consecutive words u, v, w:

    P(w)       = (c(w) + 1) / (N + V + 1)
    P(w | v)   = (c(v w) + m(v) * P(w)) / (c(v) + m(v)),  m(v) = bigram_prior * (1 + c(v)) ** growth
    P(w | u v) = (c(u v w) + trigram_prior * P(w | v)) / (c(u v) + trigram_prior)

m(v) approximates the growth in a word's number of distinct successors. This behaves like Witten-Bell smoothing, but
needs only the word's count.

Trigrams are sharded by their last two words (Brants et al., 2007) to avoid skew from frequent words. The only
non-local count is then c(u v), which is on the previous token's shard. Each token's cost therefore includes the next
token's denominator, and the terms sum to the exact log probability of the whole text (Heafield et al., 2012).

A shard's trie is keyed by v, then w, then u. A token's cost is the value of the deepest matching node.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reeltrack.llm.arrays import distinct_rows
from reeltrack.llm.ngram.trie import MISSING, TrieLevel

# The end-of-text token id. Each text is also left-padded with two of these; its first word is scored as a bigram only.
BOUNDARY_ID = 0


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded unigram counts. Ids are assigned by descending count, so each distinct count is one run.

    N tokens have fewer than sqrt(2 N) distinct counts, so this is small enough to send to every task.
    """

    counts: np.ndarray
    last_ids: np.ndarray

    @classmethod
    def from_runs(cls, n_texts: int, runs: Sequence[Sequence[int]]) -> "Unigrams":
        """Build from (count, number of words) pairs. The id after the last word is reserved for unknown words."""
        counts, lengths = np.array(
            [(n_texts, 1), *sorted(map(tuple, runs), reverse=True), (0, 1)]
        ).T
        return cls(counts, np.cumsum(lengths) - 1)

    @property
    def unknown(self) -> int:
        return int(self.last_ids[-1])

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ np.diff(self.last_ids, prepend=-1))

    def run_of(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.last_ids, ids)

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[self.run_of(ids)]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        vocab_size = self.unknown if self.n_tokens else 0
        return (counts + 1) / (self.n_tokens + vocab_size + 1)


@dataclass(frozen=True)
class Smoothing:
    """Prior strengths in pseudo-counts. Costs (negative log10 probabilities) are quantised to multiples of ``step``."""

    bigram_prior: float = 16.0
    trigram_prior: float = 100.0
    step: float = 1 / 64
    growth: float = 0.75

    def build(
        self,
        unigrams: Unigrams,
        v: np.ndarray,
        w: np.ndarray,
        u: np.ndarray,
        counts: np.ndarray,
    ) -> list:
        """Encode trie levels from partial trigram counts, which must include all counts for each (v, w) present."""
        trigrams, inverse = distinct_rows(v, w, u)
        v = v[trigrams]
        w = w[trigrams]
        u = u[trigrams]
        counts = np.bincount(inverse, counts)
        bigrams, bigram_idx = distinct_rows(v, w)
        v = v[bigrams]
        w = w[bigrams]
        bigram_counts = np.bincount(bigram_idx, counts)
        contexts, context_idx = np.unique(v, return_inverse=True)

        bigram_probs = self._bigram(unigrams, v, w, bigram_counts)
        next_backoff = np.where(
            w == BOUNDARY_ID,
            1,
            self.trigram_prior / (bigram_counts + self.trigram_prior),
        )
        trigram_weights = (
            counts / self.trigram_prior + bigram_probs[bigram_idx]
        ) * next_backoff[bigram_idx]
        is_trigram = v[bigram_idx] != BOUNDARY_ID
        zeros = np.zeros_like(contexts)
        return [
            *TrieLevel.encode(1, zeros, contexts, zeros),
            *TrieLevel.encode(
                len(contexts),
                context_idx,
                w,
                zigzag_encode(self._cost(bigram_probs * next_backoff)),
            ),
            *TrieLevel.encode(
                len(bigrams),
                bigram_idx[is_trigram],
                u[is_trigram],
                zigzag_encode(self._cost(trigram_weights[is_trigram])),
            ),
        ]

    def costs(
        self,
        unigrams: Unigrams,
        trie: list[TrieLevel],
        v: np.ndarray,
        w: np.ndarray,
        u: np.ndarray,
    ) -> np.ndarray:
        """Return the cost of each token w given the context u, v, in units of ``step``."""
        context_level, bigram_level, trigram_level = trie
        bigrams, bigram_idx = distinct_rows(v, w)
        v, w = v[bigrams], w[bigrams]
        contexts, context_idx = np.unique(v, return_inverse=True)
        bigram_nodes = bigram_level.find(
            context_level.find(np.array([0]), np.zeros_like(contexts), contexts),
            context_idx,
            w,
        )
        seen = bigram_nodes != MISSING
        bigram_costs = np.empty(len(bigrams), np.int64)
        bigram_costs[seen] = zigzag_decode(bigram_level.values[bigram_nodes[seen]])
        bigram_costs[~seen] = self._cost(self._bigram(unigrams, v[~seen], w[~seen], 0))

        costs = bigram_costs[bigram_idx]
        nodes = trigram_level.find(bigram_nodes, bigram_idx, u)
        costs[nodes != MISSING] = zigzag_decode(
            trigram_level.values[nodes[nodes != MISSING]]
        )
        return costs

    def _bigram(
        self, unigrams: Unigrams, v: np.ndarray, w: np.ndarray, counts: np.ndarray | int
    ) -> np.ndarray:
        total = unigrams.count(v)
        prior_strength = self.bigram_prior * (1 + total) ** self.growth
        return (counts + prior_strength * unigrams.probability(unigrams.count(w))) / (
            total + prior_strength
        )

    def _cost(self, probabilities: np.ndarray) -> np.ndarray:
        return np.rint(-np.log10(probabilities) / self.step).astype(np.int64)


def zigzag_encode(costs: np.ndarray) -> np.ndarray:
    """Move the sign to the lowest bit.

    A cost is negative when the previous token's cost, which includes this token's denominator, exceeds their total.
    """
    return (costs << 1) ^ (costs >> 63)


def zigzag_decode(codes: np.ndarray) -> np.ndarray:
    return (codes >> 1) ^ -(codes & 1)
