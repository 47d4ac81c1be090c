"""Train a trigram language model on a full corpus and score texts with it.

Neither the vocabulary nor the model has to fit on one machine. Words are mapped to ids by shuffling only the distinct
words. Trigrams are then shuffled to their shard in packed payloads: counts for training, lookup requests for scoring.
"""

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltrack.llm import parcels, word_blocks
from reeltrack.llm.arrays import (
    Words,
    sizes_to_offsets,
    distinct_rows,
    slice_batches,
    sort_keys,
)
from reeltrack.llm.corpus import sanitise_text, workspace
from reeltrack.llm.ngram.smoothing import (
    BOUNDARY_ID,
    Smoothing,
    Unigrams,
    zigzag_decode,
    zigzag_encode,
)
from reeltrack.llm.ngram.trie import open_trie, write_trie
from reeltrack.operators.joins import (
    broadcast_if_small,
    get_shuffle_partitions,
    union_all,
)
from reeltrack.operators.ranking import with_row_number
from reeltrack.sources import files
from reeltrack.sources.scratch import Scratch, checkpoint

_SETTINGS_FILE = "model.json"
_TOKENS_PER_CHUNK = 2**19
_PAYLOAD_BYTES_PER_LOOKUP = 2**20


@dataclass(frozen=True)
class TrigramModel:
    """A saved model: a folder with the ``vocabulary`` and ``shards`` tables, one trie file per shard, and settings."""

    folder: str
    n_shards: int
    smoothing: Smoothing
    unigrams: Unigrams

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrigramModel":
        settings = json.loads(
            files.read_text(spark, files.join_path(folder, _SETTINGS_FILE))
        )
        unigrams = Unigrams.from_runs(settings["n_texts"], settings["words_per_count"])
        return cls(
            files.qualify_path(spark, folder),
            settings["n_shards"],
            Smoothing(**settings["smoothing"]),
            unigrams,
        )


def train(
    docs: DataFrame,
    folder: str,
    smoothing: Smoothing = Smoothing(),
    tokens_per_shard: int = 1_000_000,
    block_bytes: int = word_blocks.BLOCK_BYTES,
) -> TrigramModel:
    """Train on all unigrams, bigrams and trigrams in ``text`` and write the model to a new folder on shared storage.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. No n-grams are
    pruned. A null or empty text contributes only that token, and duplicate rows each count. A model trained on no rows
    assigns probability 1 to every text. Building a shard takes about 150 bytes per token; set ``tokens_per_shard`` as
    high as executor memory allows, since fewer shards pack the shuffle payloads better. It does not affect the scores.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    with workspace(spark) as scratch:
        with Scratch(spark) as staging:
            parts = staging.store(
                _tokenize_into_blocks(
                    docs.select(sanitise_text()), block_bytes, counted=True
                )
            )
            ranked = with_row_number(
                staging.store(_count_words(parts)),
                [],
                [F.desc("count"), "word"],
                "id",
                kind="long",
            )
            ranked.write.parquet(files.join_path(folder, "vocabulary"))
            vocabulary = spark.read.parquet(files.join_path(folder, "vocabulary"))
            words_per_count = (
                vocabulary.groupBy(F.col("count").alias("times")).count().collect()
            )
            streams = scratch.store(
                _build_id_streams(parts, vocabulary, unknown=BOUNDARY_ID)
            )
        n_texts = streams.agg(F.sum("n_texts")).first()[0] or 0
        unigrams = Unigrams.from_runs(n_texts, words_per_count)
        model = TrigramModel(
            folder,
            max(1, math.ceil(unigrams.n_tokens / tokens_per_shard)),
            smoothing,
            unigrams,
        )
        files.make_folder(spark, files.join_path(folder, "tries"))
        _build_tries(streams, model).write.parquet(files.join_path(folder, "shards"))
    settings = {
        "n_shards": model.n_shards,
        "smoothing": asdict(smoothing),
        "n_texts": n_texts,
        "words_per_count": words_per_count,
    }
    files.write_text_atomically(spark, folder, _SETTINGS_FILE, json.dumps(settings))
    return model


def score(
    docs: DataFrame,
    model: TrigramModel,
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = word_blocks.BLOCK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns, ``n_tokens``, ``n_known``, and the log10 probability of ``text`` as ``score``.

    ``base_score`` is the log10 probability under the unigram model. Quantisation error is at most half a step per
    token. Each input row yields one output row, including duplicates and rows with a null id. A null or empty text is
    scored as a single end-of-text token, and long texts are not truncated. Other columns are ignored, and empty input
    yields an empty DataFrame.
    """
    spark = docs.sparkSession
    unigrams = model.unigrams
    step = model.smoothing.step

    def aggregate_scores(group: pa.Table) -> pa.Table:
        (stream,) = group.filter(group["ids"].is_valid()).to_pylist()
        sizes = parcels.unpack_array(stream["sizes"])
        runs = unigrams.run_of(parcels.unpack_array(stream["ids"], narrow=True))
        starts = sizes_to_offsets(sizes)[:-1]
        (text_idx, costs), _ = parcels.unpack_columns(
            group["costs"].drop_null().to_pylist(), 2
        )
        scores = {
            "n_tokens": sizes,
            "n_known": np.add.reduceat(
                (unigrams.counts > 0)[runs], starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(
                np.log10(unigrams.probability(unigrams.counts))[runs], starts
            ),
            "score": -step * np.bincount(text_idx, zigzag_decode(costs), len(sizes)),
        }
        rows = parcels.unpack_rows(stream["rows"])
        return pa.table(dict(zip(rows.column_names, rows.columns)) | scores)

    texts = docs.select(*keep, sanitise_text())
    score_fields = StructType.fromDDL(
        "n_tokens long, n_known long, base_score double, score double"
    )
    vocabulary = spark.read.parquet(files.join_path(model.folder, "vocabulary"))
    with workspace(spark) as scratch:
        with Scratch(spark) as staging:
            parts = staging.store(_tokenize_into_blocks(texts, block_bytes))
            streams = scratch.store(
                _build_id_streams(parts, vocabulary, model.unigrams.unknown)
            )
        blocks = union_all(
            [streams, scratch.store(_look_up_costs(streams, model))]
        ).groupBy("block")
        return checkpoint(
            blocks.applyInArrow(
                aggregate_scores, StructType([*texts.schema.fields[:-1], *score_fields])
            )
        )


def _tokenize_into_blocks(
    texts: DataFrame, block_bytes: int, counted: bool = False
) -> DataFrame:
    return word_blocks.split_into_blocks(
        texts, Words.split_lower, get_shuffle_partitions(texts), block_bytes, counted
    )


def _count_words(parts: DataFrame) -> DataFrame:
    def sum_counts(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter()
        for batch in requests:
            for words, counts in zip(
                batch["words"].to_pylist(), batch["numbers"].to_pylist()
            ):
                totals.update(
                    dict(
                        zip(
                            parcels.unpack_words(words),
                            parcels.unpack_array(counts).tolist(),
                        )
                    )
                )
        yield pa.record_batch(
            {
                "word": pa.array(list(totals), pa.string()),
                "count": list(totals.values()),
            }
        )

    requests = parts.filter(F.isnotnull("words")).select("shard", "words", "numbers")
    return requests.groupBy("shard").applyInArrow(sum_counts, "word string, count long")


def _build_id_streams(
    parts: DataFrame, vocabulary: DataFrame, unknown: int
) -> DataFrame:
    """Return one row per block with its packed ``rows``, their token ``ids``, and per-row token counts as ``sizes``."""

    def look_up_ids(requests: pa.Table, shard_vocab: pa.Table) -> pa.Table:
        word_to_id = dict(
            zip(
                shard_vocab["word"].cast(pa.binary()).to_numpy(),
                shard_vocab["id"].to_numpy().tolist(),
            )
        )

        def encode_words(words: list[bytes]) -> np.ndarray:
            return np.array([word_to_id.get(word, unknown) for word in words])

        responses = [
            word_blocks.resolve_lookups(batch, encode_words)
            for batch in requests.to_batches()
        ]
        return pa.Table.from_batches(responses, word_blocks.PARTS_SCHEMA)

    def build_stream(block: word_blocks.Block) -> Iterator[pa.RecordBatch]:
        ids = np.insert(
            block.answers[block.positions], np.cumsum(block.counts), BOUNDARY_ID
        )
        stream = {
            "block": block.number,
            "n_texts": len(block.counts),
            "rows": parcels.pack_rows(pa.table(block.rows)),
            "sizes": parcels.pack_array(block.counts + 1),
            "ids": parcels.pack_array(ids),
        }
        yield pa.RecordBatch.from_pylist([stream])

    shard = (F.crc32("word") % get_shuffle_partitions(parts)).cast("int").alias("shard")
    vocab_by_shard = vocabulary.select(shard, "word", "id").groupBy("shard")
    responses = (
        parts.filter(F.isnotnull("words"))
        .groupBy("shard")
        .cogroup(vocab_by_shard)
        .applyInArrow(look_up_ids, parts.schema)
    )
    schema = StructType.fromDDL(
        "block long, n_texts long, rows binary, sizes binary, ids binary"
    )
    return word_blocks.reassemble(
        responses.union(parts.filter(F.isnull("words"))), build_stream, schema
    )


def _iter_trigram_chunks(
    streams: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[tuple]:
    """For each chunk of tokens, yield the block id and per-token arrays of shard, ids v, w and u, and text index."""
    for batch in streams:
        for block, sizes, ids in zip(batch["block"], batch["sizes"], batch["ids"]):
            ends = np.cumsum(parcels.unpack_array(sizes.as_py()))
            padded = np.pad(
                parcels.unpack_array(ids.as_py(), narrow=True),
                (2, 0),
                constant_values=BOUNDARY_ID,
            )
            for start in range(0, ends[-1], _TOKENS_PER_CHUNK):
                chunk = padded[start : start + _TOKENS_PER_CHUNK + 2].astype(np.int64)
                v, w = chunk[1:-1], chunk[2:]
                shards = (
                    (v * 0x2545F4914F6CDD1D + w) * 0x5851F42D4C957F2D >> 32
                ) % n_shards
                text_idx = np.searchsorted(ends, start + np.arange(len(w)), "right")
                yield block.as_py(), shards, v, w, np.where(
                    v == BOUNDARY_ID, BOUNDARY_ID, chunk[:-2]
                ), text_idx


def _pack_trigrams_by_shard(
    block: int, shards: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    target_shards, bounds = parcels.partition_bounds(shards)
    trigrams = parcels.pack_columns(columns, bounds)
    return pa.record_batch(
        {
            "block": [block] * len(target_shards),
            "shard": target_shards,
            "trigrams": trigrams,
        }
    )


def _build_tries(streams: DataFrame, model: TrigramModel) -> DataFrame:
    """Write each shard's trie and return one row per shard with its path as ``file``.

    Each task attempt writes to a unique path, so the result never references a partially written file.
    """
    folder = model.folder
    n_shards = model.n_shards
    smoothing = model.smoothing
    unigrams = model.unigrams

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, *columns, _ in _iter_trigram_chunks(batches, n_shards):
            unique_idx, inverse = distinct_rows(*columns)
            yield _pack_trigrams_by_shard(
                block, *(column[unique_idx] for column in columns), np.bincount(inverse)
            )

    def build_shard_trie(counts: pa.Table) -> pa.Table:
        shard = counts["shard"][0].as_py()
        file = f"tries/{shard}-{uuid.uuid4().hex}.trie"
        columns, _ = parcels.unpack_columns(
            counts["trigrams"].drop_null().to_pylist(), 4
        )
        size = write_trie(f"{folder}/{file}", smoothing.build(unigrams, *columns))
        return pa.table({"shard": [shard], "file": [file], "bytes": [size]})

    counts = streams.select("block", "sizes", "ids").mapInArrow(
        count_trigrams, "block long, shard long, trigrams binary"
    )
    all_shards = streams.sparkSession.range(n_shards).toDF("shard")
    return (
        union_all([counts, all_shards])
        .groupBy("shard")
        .applyInArrow(build_shard_trie, "shard long, file string, bytes long")
    )


def _look_up_costs(streams: DataFrame, model: TrigramModel) -> DataFrame:
    """Return packed partial sums of ``costs`` per text for each ``block``.

    Any task can open any trie, so lookup requests are rebalanced to handle skew: a hot shard is split across tasks.
    """
    spark = streams.sparkSession
    folder = model.folder
    n_shards = model.n_shards
    smoothing = model.smoothing
    unigrams = model.unigrams

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, *columns in _iter_trigram_chunks(batches, n_shards):
            order = np.argsort(sort_keys(*columns[:3]))
            yield _pack_trigrams_by_shard(block, *(column[order] for column in columns))

    def resolve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_trie_cached = lru_cache(1)(open_trie)
        for batch in slice_batches(batches, "trigrams", _PAYLOAD_BYTES_PER_LOOKUP):
            for start, end in pairwise(
                parcels.partition_bounds(batch["shard"].to_numpy())[1]
            ):
                shard_batch = batch.slice(start, end - start)
                (v, w, u, text_idx), sizes = parcels.unpack_columns(
                    shard_batch["trigrams"].to_pylist(), 4
                )
                costs = smoothing.costs(
                    unigrams,
                    open_trie_cached(f"{folder}/{shard_batch['file'][0]}"),
                    v,
                    w,
                    u,
                )
                request_idx = np.repeat(np.arange(len(sizes)), sizes)
                unique_idx, inverse = distinct_rows(request_idx, text_idx)
                partial_sums = [
                    text_idx[unique_idx],
                    zigzag_encode(np.bincount(inverse, costs).astype(np.int64)),
                ]
                responses = parcels.pack_columns(
                    partial_sums, parcels.partition_bounds(request_idx[unique_idx])[1]
                )
                yield pa.record_batch(
                    {"block": shard_batch["block"], "costs": responses}
                )

    shards = broadcast_if_small(
        spark.read.parquet(files.join_path(folder, "shards")).select("shard", "file"),
        n_shards,
    )
    requests = streams.select("block", "sizes", "ids").mapInArrow(
        build_requests, "block long, shard long, trigrams binary"
    )
    requests_by_shard = (
        requests.join(shards, "shard")
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard")
    )
    return requests_by_shard.mapInArrow(resolve_requests, "block long, costs binary")
