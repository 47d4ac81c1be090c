"""Queries that apply each operator to a full corpus table and report one row per input row or per finding.

Long outputs are reported as SHA-256 digests, so that two runs can be compared without storing their full output.
"""

import hashlib
import os
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.llm import (
    boilerplate,
    bpe,
    decontamination,
    near_duplicates,
    quality,
    warc,
)
from reeltrack.llm.corpus import read_corpus
from reeltrack.llm.html import extraction
from reeltrack.llm.ngram import model as trigrams
from reeltrack.llm.pii import detection
from reeltrack.sources.scratch import Scratch, checkpoint

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def load_vocabulary(rank_file: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from a rank file, defaulting to the multilingual one in ``TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def token_digests(
    spark: SparkSession, corpus_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    vocabulary = load_vocabulary(rank_file)
    return bpe.encode(read_corpus(spark, corpus_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _ids_digest("token_ids").alias("ids_sha256"),
        F.sha2(bpe.decode(spark, "token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def _ids_digest(token_ids: str) -> Column:
    """Hash token ids as little-endian unsigned 32-bit integers, matching the format of a training shard."""

    @F.arrow_udf("string")
    def digest(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy()
        rows = (
            values[start:end].astype("<u4")
            for start, end in pairwise(ids.offsets.to_pylist())
        )
        return pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())

    return digest(token_ids)


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules, with cutoffs calibrated per language."""
    results = quality.evaluate_quality(
        read_corpus(spark, corpus_dir, "documents"),
        read_corpus(spark, corpus_dir, "labels"),
    )
    core_columns = quality.COUNT_COLUMNS[:5]
    extra_columns = quality.COUNT_COLUMNS[5:]
    return results.select(
        "key.doc_id", *core_columns, "base_failed", "kept", *extra_columns
    )


def benchmark_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each matching (document, benchmark item) pair, with the fraction of the item found in the document."""
    docs, items = (
        read_corpus(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return (
        decontamination.find_contamination(docs, items)
        .select("key.doc_id", "*")
        .drop("key")
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, with ``kept`` marking the smallest id in the group."""
    groups = near_duplicates.find_near_duplicates(
        read_corpus(spark, corpus_dir, "documents")
    )
    is_canonical = F.col("key.doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return groups.select("key.doc_id", "n_shingles", "component_id", is_canonical)


def texts_without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines repeated within a source, returning each document with its original and dropped line counts."""
    cleaned = boilerplate.drop_boilerplate_lines(
        read_corpus(spark, corpus_dir, "documents")
    )
    return cleaned.select(
        "row.doc_id", "row.source", "text", "n_lines", "n_dropped_lines"
    )


def extract_page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text, excluding menus, adverts, comments and markup."""
    texts = extraction.extract_main_text(
        read_corpus(spark, corpus_dir, "pages"), extraction.train_extractor()
    )
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def find_personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the pattern matches."""
    docs = read_corpus(spark, corpus_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detection.find_personal_data(docs, detection.train_tagger(docs)).select(
        "doc_id",
        *map(count_matches, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def archive_records(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read the archives back and list their records.

    ``archive_dir`` must not exist yet. If omitted, the archives are written to a temporary folder and then deleted.
    """
    with Scratch(spark) as scratch:
        archive_dir = archive_dir or scratch.path()
        warc.write_archives(read_corpus(spark, corpus_dir, "pages"), archive_dir)
        headers = checkpoint(
            warc.read_archives(spark, archive_dir).drop("payload", "date", "url")
        )
    records = warc.resolve_revisits(headers)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(
    spark: SparkSession, corpus_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with a seventh of the corpus held out.

    ``model_dir`` must not exist yet. If omitted, the model is written to a temporary folder and then deleted.
    """
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = read_corpus(spark, corpus_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    with Scratch(spark) as scratch:
        model = trigrams.train(
            docs.filter(~F.col("held_out")), model_dir or scratch.path()
        )
        scores = trigrams.score(docs, model, keep=["doc_id", "held_out"])
    train_tokens = F.lit(model.unigrams.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
