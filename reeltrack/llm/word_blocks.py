"""The distinct-word shuffle: compute a value once per distinct word of a corpus, and map it back to each position.

1. ``split_into_blocks`` splits texts into words, in blocks of a few megabytes. Each block yields one layout, which maps
   positions to the block's distinct words, and one lookup request per vocabulary shard.
2. The caller shuffles the requests by ``shard`` to co-locate all requests for a word, and resolves them.
3. ``reassemble`` joins the lookup results back to their layout.

Words are deduplicated within each block, so frequent words don't become hot keys. A layout is many times larger than
a request, so it is split into stripes that are distributed evenly across the shards.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reeltrack.llm import parcels
from reeltrack.llm.arrays import Words, slice_batches
from reeltrack.llm.corpus import use_small_batches

BLOCK_BYTES = 2**24
_STRIPE_BYTES = 2**14

# A request has ``words`` and, optionally, their counts in ``numbers``. A lookup result has only ``numbers``.
PARTS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "shard": pa.int32(),
        "words": pa.binary(),
        "numbers": pa.binary(),
        "layout": pa.list_(pa.binary()),
    }
)

# A layout encodes each position as one byte: the rank of a frequent word, or one of these reserved codes.
_NEXT_SINGLETON_CODE = 254
_ESCAPE_CODE = 255


@dataclass(frozen=True)
class Block:
    """A block's non-text columns, word count per text, and index into ``answers`` for each word position."""

    number: int
    rows: pa.RecordBatch
    counts: np.ndarray
    positions: np.ndarray
    answers: np.ndarray


def split_into_blocks(
    docs: DataFrame,
    split: Callable[[pa.Array], Words],
    n_shards: int,
    block_bytes: int,
    with_counts: bool = False,
) -> DataFrame:
    """Build the layouts and requests for the ``text`` of ``docs``. A word's shard is its CRC-32 modulo ``n_shards``.

    Partitions are sorted first, so that a retried task produces the same blocks. The session is left configured with
    small Arrow batches, since the blocks are assembled here.
    """
    use_small_batches(docs.sparkSession)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, chunks in enumerate(
            _group_batches(batches, block_bytes), TaskContext.get().partitionId() << 32
        ):
            rows = pa.Table.from_batches(chunks).drop_columns("text").combine_chunks()
            # Pop the chunks so that each text is freed as soon as it is split.
            words = _merge_words(
                [split(chunks.pop(0)["text"]) for _ in range(len(chunks))]
            )
            pa.default_memory_pool().release_unused()
            yield _build_block_parts(block_id, rows, words, n_shards, with_counts)

    return docs.sortWithinPartitions(F.xxhash64(*docs.columns)).mapInArrow(
        build_blocks, from_arrow_schema(PARTS_SCHEMA)
    )


def _group_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    chunks, size = [], 0
    for chunk in slice_batches(batches, "text", max(1, block_bytes // 16)):
        chunks.append(chunk)
        size += chunk.nbytes
        if size >= block_bytes:
            yield chunks
            chunks, size = [], 0
    if chunks:
        yield chunks


def _merge_words(chunks: list[Words]) -> Words:
    merged = pa.concat_arrays(
        [
            pa.DictionaryArray.from_arrays(chunk.ids, chunk.vocabulary)
            for chunk in chunks
        ]
    )
    return Words(
        merged.dictionary,
        merged.indices.to_numpy(),
        np.concatenate([chunk.counts for chunk in chunks]),
    )


def _build_block_parts(
    block_id: int, rows: pa.Table, words: Words, n_shards: int, with_counts: bool
) -> pa.RecordBatch:
    frequencies = np.bincount(words.ids, minlength=len(words.vocabulary))
    by_rank = np.argsort(-frequencies, kind="stable")
    ranks = np.argsort(by_rank).astype(np.int32)[words.ids]
    # The vocabulary is ordered by first occurrence, so words that occur once have consecutive ranks.
    codes = np.where(ranks < _NEXT_SINGLETON_CODE, ranks, _ESCAPE_CODE).astype(np.uint8)
    codes[ranks >= np.count_nonzero(frequencies > 1)] = _NEXT_SINGLETON_CODE

    word_bytes = (
        words.vocabulary.take(by_rank).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_shards = np.fromiter(map(zlib.crc32, word_bytes), np.int64) % n_shards
    by_shard = np.argsort(word_shards, kind="stable")
    request_shards, bounds = parcels.partition_bounds(word_shards[by_shard])
    requests = parcels.pack_words(word_bytes[by_shard].tolist(), bounds)
    counts = (
        parcels.pack_columns([frequencies[by_rank][by_shard]], bounds)
        if with_counts
        else [None] * len(requests)
    )

    arrays = (words.counts, word_shards, codes, ranks[codes == _ESCAPE_CODE])
    stripes = _split_into_stripes(
        [parcels.pack_rows(rows), *map(parcels.pack_array, arrays)], n_shards
    )
    stripe_shards = (
        zlib.crc32(str(block_id).encode())
        + np.arange(len(stripes)) * n_shards // len(stripes)
    ) % n_shards
    parts = {
        "block": [block_id] * (len(requests) + len(stripes)),
        "shard": [*request_shards.tolist(), *sorted(stripe_shards.tolist())],
        "words": requests + [None] * len(stripes),
        "numbers": counts + [None] * len(stripes),
        "layout": [None] * len(requests) + stripes,
    }
    return pa.RecordBatch.from_pydict(parts, PARTS_SCHEMA)


def _split_into_stripes(layout: list[bytes], n_shards: int) -> list[list[bytes]]:
    """Split a layout into at most one stripe per shard, each with an equal slice of every layout buffer."""
    count = min(n_shards, 1 + sum(map(len, layout)) // _STRIPE_BYTES)
    return [
        [part[len(part) * i // count : len(part) * (i + 1) // count] for part in layout]
        for i in range(count)
    ]


def resolve_lookups(
    parts: pa.RecordBatch, lookup: Callable[[list[bytes]], np.ndarray]
) -> pa.RecordBatch:
    """Replace each request with the values that ``lookup`` returns for its words. Layouts pass through unchanged."""
    requests = parts["words"].to_pylist()
    results = [
        request and parcels.pack_array(lookup(parcels.unpack_words(request)))
        for request in requests
    ]
    return pa.record_batch(
        [
            parts["block"],
            parts["shard"],
            [None] * len(results),
            results,
            parts["layout"],
        ],
        PARTS_SCHEMA,
    )


def reassemble(
    parts: DataFrame,
    transform: Callable[[Block], Iterable[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Rebuild each block from its layout and lookup results, and apply ``transform`` to produce the output rows."""

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()
        yield from transform(
            _decode_block(pa.Table.from_batches(batches).sort_by("shard"))
        )

    return parts.groupBy("block").applyInArrow(process_block, schema)


def _decode_block(parts: pa.Table) -> Block:
    rows, counts, *arrays = map(b"".join, zip(*parts["layout"].drop_null().to_pylist()))
    word_shards, ranks, escaped_ranks = (
        parcels.unpack_array(array, narrow=True) for array in arrays
    )
    singletons = np.flatnonzero(ranks == _NEXT_SINGLETON_CODE)
    ranks[ranks == _ESCAPE_CODE] = escaped_ranks
    ranks[singletons] = np.arange(len(word_shards) - len(singletons), len(word_shards))
    rank_to_index = np.argsort(np.argsort(word_shards, kind="stable")).astype(np.int32)
    results = parcels.unpack_array(
        *parts["numbers"].drop_null().to_pylist(), narrow=True
    )
    block_id = parts["block"][0].as_py()
    return Block(
        block_id,
        parcels.unpack_rows(rows),
        parcels.unpack_array(counts),
        rank_to_index[ranks],
        results,
    )
