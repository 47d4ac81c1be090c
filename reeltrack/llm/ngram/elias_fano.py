"""Compressed integer sequences that support vectorised queries without decompression.

Each sequence is a view over a single array of 64-bit words, which may be part of a memory-mapped file.
"""

from functools import cached_property

import numpy as np

from reeltrack.llm.arrays import sizes_to_offsets

# Select lookup table: for each byte value, the positions of its set bits followed by those of its clear bits.
_SET_BITS = np.argsort(
    1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    kind="stable",
)


class PackedArray:
    """Bit-packed array of fixed-width non-negative integers. The first word stores the bit width."""

    def __init__(self, words: np.ndarray):
        self.width = int(words[0])
        self._words = words[1:]

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        width = int(values.max(initial=0)).bit_length() if width is None else width
        words = np.zeros(len(values) * width // 64 + 3, np.uint64)
        words[0] = width
        word_indexes, shift = _split_bit_offsets(np.arange(len(values)) * width)
        np.add.at(words, word_indexes + 1, values.astype(np.uint64) << shift)
        np.add.at(words, word_indexes + 2, values.astype(np.uint64) >> (64 - shift))
        return words

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        word_indexes, shift = _split_bit_offsets(indexes * self.width)
        bits = (self._words[word_indexes] >> shift) | (
            self._words[word_indexes + 1] << (64 - shift)
        )
        return bits.view(np.int64) & ((1 << self.width) - 1)


def _split_bit_offsets(bit_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_offsets >> 6, (bit_offsets & 63).view(np.uint64)


class EliasFano:
    """Non-decreasing integer sequence encoded in about 2 + log2(max value / length) bits per element.

    The low bits of each value are bit-packed. The high bits form its bucket number, which is unary-coded: element i
    sets the bit at position bucket + i, so each clear bit terminates a bucket.
    """

    def __init__(self, words: np.ndarray):
        self.size, self._buckets, n_low_words = map(int, words[:3])
        self._low = PackedArray(words[3 : 3 + n_low_words])
        self._high = words[3 + n_low_words :]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        max_value = int(values.max(initial=0))
        width = max(0, (max_value // max(1, len(values))).bit_length() - 1)
        low_words = PackedArray.encode(values & ((1 << width) - 1), width)
        # The last bucket is an empty sentinel for query values above the maximum.
        n_buckets = (max_value >> width) + 2
        high_bits = np.zeros((n_buckets + len(values) + 63) // 64 * 64, bool)
        high_bits[(values >> width) + np.arange(len(values))] = True
        header = np.array([len(values), n_buckets, len(low_words)], np.uint64)
        return np.concatenate(
            [
                header,
                low_words,
                np.packbits(high_bits, bitorder="little").view(np.uint64),
            ]
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self._high))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self._high) + 1) - self._ones_before

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the set or clear bit at each rank by finding its word, then bisecting to a byte."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_indexes = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._high[word_indexes] if ones else ~self._high[word_indexes]
        ranks = (ranks - prefix_counts[word_indexes]).astype(np.uint8)
        bit_offsets = np.zeros(len(word_indexes), np.uint8)
        for half_width in (32, 16, 8):
            lower_popcount = np.bitwise_count(words & np.uint64((1 << half_width) - 1))
            in_upper_half = ranks >= lower_popcount
            shift = in_upper_half * np.uint8(half_width)
            ranks = ranks - in_upper_half * lower_popcount
            bit_offsets = bit_offsets + shift
            words = words >> shift
        return (
            64 * word_indexes
            + bit_offsets
            + _SET_BITS.ravel()[(words.view(np.int64) & 255) * 8 + ranks]
        )

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return (
            self._select(indexes, ones=True) - indexes
        ) << self._low.width | self._low[indexes]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        buckets = np.minimum(values >> self._low.width, self._buckets - 1)
        target_low_bits = values & ((1 << self._low.width) - 1)
        bucket_end = self._select(buckets, ones=False) - buckets
        prev_bucket = np.maximum(buckets - 1, 0)
        lower = np.where(
            buckets > 0, self._select(prev_bucket, ones=False) - prev_bucket, 0
        )
        upper = bucket_end.copy()
        active = np.flatnonzero(lower < upper)
        while len(active):
            middle = (lower[active] + upper[active]) >> 1
            is_less = self._low[middle] < target_low_bits[active]
            lower[active[is_less]] = middle[is_less] + 1
            upper[active[~is_less]] = middle[~is_less]
            active = active[lower[active] < upper[active]]
        return lower, (lower < bucket_end) & (self._low[lower] == target_low_bits)
