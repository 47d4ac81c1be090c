"""An Elias-Fano encoded trie of word ids with a small integer value per node (Pibiri and Venturini, 2017)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs

from reeltrack.llm.arrays import sizes_to_offsets
from reeltrack.llm.ngram.elias_fano import EliasFano, PackedArray

MISSING = -1


@dataclass(frozen=True)
class TrieLevel:
    """The nodes at one depth of the trie, sorted by parent and word id.

    ``pointers`` holds the start offset of each parent's children. ``words`` holds a leading zero, then each child's
    word id plus one, added to the last entry before its parent's range. This keeps both sequences monotonic.
    """

    pointers: EliasFano
    words: EliasFano
    values: PackedArray

    @staticmethod
    def encode(
        n_parents: int, parents: np.ndarray, words: np.ndarray, values: np.ndarray
    ) -> list[np.ndarray]:
        is_first_child = np.diff(parents, prepend=-1) > 0
        gaps = np.where(is_first_child, words + 1, np.diff(words, prepend=0))
        pointers = sizes_to_offsets(np.bincount(parents, minlength=n_parents))
        return [
            EliasFano.encode(pointers),
            EliasFano.encode(sizes_to_offsets(gaps)),
            PackedArray.encode(values),
        ]

    def find(
        self, contexts: np.ndarray, context_idx: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Look up each word's node under the parent ``contexts[context_idx]``, which may itself be ``MISSING``.

        Each context's range is read once, and a word is searched for relative to the entry before that range.
        """
        begin = self.pointers[np.maximum(contexts, 0)]
        end = self.pointers[contexts + 1]
        position, is_equal = self.words.successor(
            self.words[begin][context_idx] + words + 1
        )
        return np.where(
            is_equal & (position <= end[context_idx]), position - 1, MISSING
        )


def write_trie(uri: str, arrays: Sequence[np.ndarray]) -> int:
    """Write a header of array sizes, then the encoded levels from the root down. Return the file size in bytes."""
    filesystem, path = _resolve_file_system(uri)
    with filesystem.open_output_stream(path) as stream:
        for array in (np.array([len(arrays), *map(len, arrays)], np.uint64), *arrays):
            stream.write(array.data)
        return stream.tell()


def open_trie(uri: str) -> list[TrieLevel]:
    """Load a trie's levels. Files on a mounted file system are memory-mapped; all others are read into memory."""
    filesystem, path = _resolve_file_system(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        data = np.frombuffer(file.read_buffer(), np.uint64)
    start = 1 + int(data[0])
    arrays = [
        data[start + begin : start + end]
        for begin, end in pairwise(sizes_to_offsets(data[1:start].view(np.int64)))
    ]
    levels = zip(arrays[0::3], arrays[1::3], arrays[2::3])
    return [
        TrieLevel(EliasFano(pointers), EliasFano(ids), PackedArray(values))
        for pointers, ids, values in levels
    ]


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
