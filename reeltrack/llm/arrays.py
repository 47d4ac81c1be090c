"""Vectorised building blocks for the work inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2**21
_ROW_BYTES = 64


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these sizes starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges from each start, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into runs of about ``limit`` in total size. An item is never divided."""
    firsts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return pairwise([*firsts.tolist(), len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes of a column, which bounds a task's working memory.

    Workers outlive their tasks, so the memory that Arrow has pooled is given back at the end.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        for start, end in chunk_by_size(sizes, limit):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def iter_rows(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[dict]:
    """The rows as dicts, of which only a slice exists at a time. ``column`` is the one with the large values."""
    for batch in slice_batches(batches, column):
        yield from batch.to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, column: str
) -> Iterator[pa.RecordBatch]:
    """The reverse of ``rows_of``."""
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += len(row[column] or "") + _ROW_BYTES
        if size >= _SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, size = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)


def sort_keys(*columns: np.ndarray) -> np.ndarray:
    """One integer per row that compares exactly as the rows of these non-negative columns do."""
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    return keys


def distinct_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of one example of each distinct row, in sorted order, and every row's place in that list."""
    distinct, places = np.unique(sort_keys(*columns), return_inverse=True)
    examples = np.empty(len(distinct), np.int64)
    examples[places] = np.arange(len(places))
    return examples, places


@dataclass(frozen=True)
class Words:
    """The words of some texts, as ``ids`` into a ``vocabulary``. ``counts`` has each text's number of words."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Words":
        """From a list of strings per text. Empty strings are no words."""
        strings = lists.flatten()
        is_word = pc.greater(pc.binary_length(strings), 0)
        encoded = pc.dictionary_encode(strings.filter(is_word))
        owners = pc.list_parent_indices(lists).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.bincount(owners, minlength=len(lists)),
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """The runs of characters between ASCII white space."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def split_lower(cls, texts: pa.Array) -> "Words":
        """Like ``split``, with A to Z in lower case."""
        return cls.split(pc.ascii_lower(texts))

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> np.ndarray:
        """The positions at which ``width`` words of one text start."""
        return concat_ranges(
            sizes_to_offsets(self.counts)[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Add up one integer or flag per word."""
        return np.diff(sizes_to_offsets(values)[sizes_to_offsets(self.counts)])
