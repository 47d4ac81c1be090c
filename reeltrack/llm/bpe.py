"""Byte-level byte-pair encoding (BPE) that encodes each distinct word in the corpus only once."""

import base64
import heapq
import re
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from reeltrack.llm import word_blocks
from reeltrack.llm.arrays import Words, sizes_to_offsets, chunk_by_size
from reeltrack.llm.corpus import sanitise_text
from reeltrack.operators.joins import get_shuffle_partitions

# Splits text into pre-tokens: contractions, then runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORDS_PER_BATCH = 250_000
# Permanently reserved by Unicode, so it will never be assigned as a letter, digit or any other character.
_NONCHARACTER = "\uffff"


@dataclass(frozen=True)
class Vocabulary:
    """Maps each token's bytes to its rank, which is also its id. The size is fixed, so it is safe to broadcast.

    ``pattern`` treats characters newer than ``unicode_version`` as unassigned, and so as neither letters nor digits.
    This keeps token ids stable when a library adds support for new scripts. The default matches tiktoken 0.14.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN
    unicode_version: str = "16.0"

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(self.pattern).groups:
            raise ValueError(
                "a pre-token is a whole match, so the pattern's groups must not capture"
            )

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = word_blocks.BLOCK_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenise each ``text``, without special tokens, and return the ``keep`` columns plus ``token_ids``.

    Pre-tokens are exploded with their positions and partitioned by value. Each distinct pre-token is encoded by a
    single task, and its ids are joined back in position order. A task holds only its shard of the distinct words,
    whose size depends on the number of shuffle partitions.

    ``with_decoded`` adds the output of ``decode`` as a ``decoded`` column, without a second Python worker per task.

    Returns one row per input row, including duplicates and null ids. Null or empty text has no tokens, and long
    texts are never truncated. Other columns are ignored. Empty input produces empty output.
    """
    num_shards = get_shuffle_partitions(docs)
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    pretokenizer = _build_pretokenizer(
        vocabulary.pattern,
        _build_unassigned_char_class(docs.sparkSession, vocabulary.unicode_version),
    )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_word = cache(
            lambda word: _pack_with_end_flag(merge_pairs(word, ranks.value))
        )
        for batch in batches:
            yield word_blocks.resolve_lookups(
                batch,
                lambda words: np.frombuffer(
                    b"".join(map(encode_word, words)), np.uintc
                ),
            )

    texts = docs.select(*keep, sanitise_text())
    block_parts = word_blocks.split_into_blocks(
        texts, pretokenizer, num_shards, block_bytes
    )
    encoded_parts = block_parts.repartitionById(num_shards, "shard").mapInArrow(
        encode_words, block_parts.schema
    )
    schema = StructType(texts.schema.fields[:-1]).add(
        "token_ids", ArrayType(IntegerType())
    )
    if not with_decoded:
        return word_blocks.reassemble(encoded_parts, _build_token_batches, schema)
    token_table = _broadcast_token_table(docs.sparkSession, vocabulary)

    def build_decoded_batches(block: word_blocks.Block) -> Iterator[pa.RecordBatch]:
        for batch in _build_token_batches(block):
            yield batch.append_column(
                "decoded", _decode_to_bytes(batch["token_ids"], token_table.value)
            )

    return word_blocks.reassemble(
        encoded_parts, build_decoded_batches, schema.add("decoded", "binary")
    )


def _build_unassigned_char_class(spark: SparkSession, unicode_version: str) -> str:
    """Build a regex character class of the code points unassigned in ``unicode_version``, using Spark's bundled ICU."""
    code_points = spark._jvm.com.ibm.icu.text.UnicodeSet(
        f"[:Age={unicode_version}:]"
    ).complement()
    return code_points.toPattern(True).encode().decode("unicode_escape")


def _build_pretokenizer(
    pattern: str, unassigned_class: str
) -> Callable[[pa.Array], Words]:
    """Build a function that splits texts into ``pattern`` matches, treating ``unassigned_class`` as noncharacters."""
    compiled_pattern = regex.compile(pattern)

    def split_text(text: str, has_unassigned: bool) -> list[str]:
        if not has_unassigned:
            return compiled_pattern.findall(text)
        matches = compiled_pattern.finditer(
            re.sub(unassigned_class, _NONCHARACTER, text)
        )
        return [text[match.start() : match.end()] for match in matches]

    def pretokenize(texts: pa.Array) -> Words:
        unassigned_flags = pc.match_substring_regex(texts, unassigned_class).to_pylist()
        return Words.of_lists(
            pa.array(
                map(split_text, texts.to_pylist(), unassigned_flags),
                pa.list_(pa.string()),
            )
        )

    return pretokenize


def merge_pairs(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-token by merging the lowest-ranked adjacent pair, leftmost first, until no merges remain.

    Candidate pairs are kept in a heap, so this stays fast even for a million-byte word.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Pieces form a linked list indexed by start offset. An end of 0 marks a piece merged into its left neighbour.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


def _pack_with_end_flag(ids: list[int]) -> bytes:
    """Pack ids shifted left by one bit, with the low bit marking the last, so that words can be concatenated."""
    packed = array("I", [2 * token_id for token_id in ids])
    packed[-1] += 1
    return packed.tobytes()


def _build_token_batches(block: word_blocks.Block) -> Iterator[pa.RecordBatch]:
    word_ends = np.flatnonzero(block.answers & 1) + 1
    ids_by_word = pa.ListArray.from_arrays(
        np.append(0, word_ends), (block.answers >> 1).astype(np.int32)
    )
    word_offsets = sizes_to_offsets(block.counts)
    for start, end in chunk_by_size(block.counts, _WORDS_PER_BATCH):
        ordered_ids = ids_by_word.take(
            block.positions[word_offsets[start] : word_offsets[end]]
        )
        token_offsets = ordered_ids.offsets.take(
            word_offsets[start : end + 1] - word_offsets[start]
        )
        token_ids = pa.ListArray.from_arrays(token_offsets, ordered_ids.values)
        yield block.rows.slice(start, end - start).append_column("token_ids", token_ids)


def decode(
    spark: SparkSession, token_ids: Column | str, vocabulary: Vocabulary
) -> Column:
    """Decode an array of token ids to bytes; null if the array is null or contains a null or unknown id.

    Ids are looked up in the broadcast token table within each batch, which preserves their order without a shuffle.
    """
    token_table = _broadcast_token_table(spark, vocabulary)

    @F.arrow_udf("binary")
    def join_token_bytes(ids: pa.Array) -> pa.Array:
        return _decode_to_bytes(ids, token_table.value)

    return join_token_bytes(
        (F.col(token_ids) if isinstance(token_ids, str) else token_ids).cast(
            "array<int>"
        )
    )


def _broadcast_token_table(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast a lookup table of token bytes indexed by id, with a trailing null entry for invalid ids."""
    tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    return spark.sparkContext.broadcast(
        pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
            pa.binary(),
        )
    )


def _decode_to_bytes(ids: pa.Array, token_table: pa.Array) -> pa.Array:
    # Viewed as unsigned, negative ids are also out of range and get clamped to the trailing null entry.
    indices = np.minimum(
        ids.values.fill_null(-1).to_numpy().view(np.uint32), len(token_table) - 1
    )
    offsets = ids.offsets.to_numpy()
    decoded_chunks = []
    for start, end in chunk_by_size(np.diff(offsets), _WORDS_PER_BATCH):
        tokens = token_table.take(indices[offsets[start] : offsets[end]])
        null_mask = ids[start:end].is_null()
        token_lists = pa.ListArray.from_arrays(
            offsets[start : end + 1] - offsets[start], tokens, mask=null_mask
        )
        decoded_chunks.append(pc.binary_join(token_lists, b""))
    return pa.chunked_array(decoded_chunks, pa.binary()).combine_chunks()
