"""Pack many small values into one compressed binary payload.

Each shuffled row costs about twenty bytes and a microsecond, far more than a word id itself. A task therefore packs
all its values for one destination partition into a single payload. ``bounds`` holds the offsets of those partitions.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from reeltrack.llm.arrays import sizes_to_offsets

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


def pack_columns(columns: Sequence[np.ndarray], bounds: Sequence[int]) -> list[bytes]:
    """Pack non-negative integer columns into one payload per partition, split into byte planes to compress better."""
    width = max(
        1, *((int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns)
    )
    planes = np.stack(
        [
            (column >> 8 * byte_idx).astype(np.uint8)
            for byte_idx in range(width)
            for column in columns
        ]
    )
    # Short matches in this data are coincidental and take more space than entropy coding the literals.
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)
    compress = zstandard.ZstdCompressor(compression_params=params).compress
    return [
        bytes([width]) + compress(planes[:, start:end].tobytes())
        for start, end in pairwise(bounds)
    ]


def unpack_columns(
    payloads: Sequence[bytes], n_columns: int, narrow: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated columns of all payloads, and the row count of each payload.

    Values are int64, or int32 if ``narrow`` is set and they fit in three bytes.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [
        np.frombuffer(decompress(payload[1:]), np.uint8).reshape(
            payload[0], n_columns, -1
        )
        for payload in payloads
    ]
    sizes = np.array([chunk.shape[2] for chunk in chunks], np.int64)
    planes = np.zeros(
        (max(map(len, chunks), default=0), n_columns, sizes.sum()), np.uint8
    )
    for chunk, (start, end) in zip(chunks, pairwise(sizes_to_offsets(sizes))):
        planes[: len(chunk), :, start:end] = chunk
    values = np.zeros(
        (n_columns, sizes.sum()), "<i4" if narrow and len(planes) < 4 else "<i8"
    )
    for byte_idx, plane in enumerate(planes):
        values.view(np.uint8)[:, byte_idx :: values.itemsize] = plane
    return values, sizes


def pack_array(values: np.ndarray) -> bytes:
    return pack_columns([values], [0, len(values)])[0]


def unpack_array(*payloads: bytes, narrow: bool = False) -> np.ndarray:
    (values,), _ = unpack_columns(payloads, 1, narrow)
    return values


def pack_words(words: Sequence[bytes], bounds: Sequence[int]) -> list[bytes]:
    compress = zstandard.ZstdCompressor(level=3).compress
    return [
        compress(_SEPARATOR.join(words[start:end])) for start, end in pairwise(bounds)
    ]


def unpack_words(payload: bytes) -> list[bytes]:
    return zstandard.decompress(payload).split(_SEPARATOR)


def pack_rows(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack_rows(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()


def partition_bounds(partition_ids: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the distinct values of the sorted ``partition_ids`` and the offsets that delimit each partition."""
    starts = np.flatnonzero(np.diff(partition_ids, prepend=-1))
    return partition_ids[starts], [*starts.tolist(), len(partition_ids)]
