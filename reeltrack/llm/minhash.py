"""Word shingling for exact set overlap and circulant MinHash (Li and Li, "C-MinHash", 2021).

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text's shingle set holds its distinct sequences
of ``width`` words. A shorter text yields one shingle of all its words, and a text without words yields none.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from reeltrack.llm.arrays import Words, sizes_to_offsets, distinct_rows, concat_ranges

_UNIVERSE_SIZE = 2**20
_SHINGLES_PER_STEP = 512
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ values) * _ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each text's distinct shingles, concatenated in input order, and the exact set sizes."""
    words = Words.split_lower(texts)
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, [*vocab_bytes, b""]), np.uint64
    )
    # Pad short texts to one full shingle with a sentinel token that cannot occur in any text.
    counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    ids = np.full(counts.sum(), len(vocab_bytes), np.int32)
    ids[concat_ranges(sizes_to_offsets(counts)[:-1], words.counts)] = words.ids
    padded = Words(words.vocabulary, ids, counts)

    starts, text_indexes = padded.windows(width), padded.owners()
    starts = starts[
        distinct_rows(
            text_indexes[starts], *(ids[starts + offset] for offset in range(width))
        )[0]
    ]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = _combine_hashes(hashes, word_hashes[ids[starts + offset]])
    return hashes, np.bincount(text_indexes[starts], minlength=len(texts))


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingles of a UTF-8 text, which must contain at least one word."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(width)))) or {tuple(words)}


@dataclass(frozen=True)
class CirculantMinHash:
    """Compute MinHash signatures of length ``bands * rows`` using only two permutations.

    The first permutes the shingles. Coordinate k is their minimum under the second permutation, circularly shifted
    by k. Sets with Jaccard similarity s collide in no band with probability about (1 - s ** rows) ** bands. With the
    defaults, this false negative rate is one in a million at 0.75 and one in a billion at 0.8.
    """

    bands: int = 52
    rows: int = 5
    seed: int = 1

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        return tuple(
            rng.permutation(_UNIVERSE_SIZE).astype(np.uint32) for _ in range(2)
        )

    @cached_property
    def _shifts(self) -> np.ndarray:
        """Lookup table whose row i holds the value of i under every shift, stored contiguously for a single read."""
        _, permutation = self.permutations
        n_hashes = self.bands * self.rows
        return sliding_window_view(
            np.concatenate([permutation, permutation[: n_hashes - 1]]), n_hashes
        )

    def signatures(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one signature row per shingle set, given the sets' concatenated ``hashes`` and their ``sizes``."""
        initial_permutation, _ = self.permutations
        positions = initial_permutation[
            (hashes % np.uint64(_UNIVERSE_SIZE)).astype(np.intp)
        ].astype(np.intp)
        signatures = np.full(
            (len(sizes), self.bands * self.rows), _UNIVERSE_SIZE, np.uint32
        )
        for signature, (start, end) in zip(
            signatures, pairwise(sizes_to_offsets(sizes).tolist())
        ):
            for chunk_start in range(start, end, _SHINGLES_PER_STEP):
                values = self._shifts[
                    positions[chunk_start : min(end, chunk_start + _SHINGLES_PER_STEP)]
                ]
                np.minimum(signature, values.min(axis=0), out=signature)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature and band by hashing the band number and its coordinates."""
        buckets = _combine_hashes(
            np.arange(1, self.bands + 1, dtype=np.uint64), _ODD_MULTIPLIER
        )
        for row in range(self.rows):
            buckets = _combine_hashes(buckets, signatures[:, row :: self.rows])
        return buckets.view(np.int64)
