"""Pipeline from raw documents to training token ids: filter, clean, deduplicate, decontaminate and encode.

Each stage takes the previous stage's output and the corpus directory that holds its auxiliary tables. All but the last
preserve the input schema. See each operator's docstring for how it handles nulls, duplicates and ties.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.llm import boilerplate, bpe, decontamination, near_duplicates, quality
from reeltrack.llm.corpus import read_corpus, sanitise_text, use_small_batches
from reeltrack.llm.queries import load_vocabulary
from reeltrack.session import tune_shuffle_partitions
from reeltrack.sources import files
from reeltrack.sources.scratch import new_output_path
from reeltrack.sources.tables import find_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds calibrated on the ``labels`` table."""
    return quality.drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across many documents from the same source, and recompute ``n_chars``."""
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return (
        boilerplate.drop_boilerplate_lines(docs)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and whether they decode to its text (``round_trips``)."""
    vocabulary = load_vocabulary()
    texts = docs.select(
        "doc_id", sanitise_text(), F.xxhash64(sanitise_text()).alias("text_hash")
    )
    return bpe.encode(
        texts, vocabulary, keep=["doc_id", "text_hash"], with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.xxhash64("decoded") == F.col("text_hash")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage is written as Parquet to ``output_dir/<stage name>`` and read back. ``output_dir`` defaults to a new
    directory under the shared checkpoint directory. Nothing is overwritten, so stage directories must not exist yet.
    Also raises the session's shuffle partition count if the input size requires it, and sets a small Arrow batch size.
    """
    output_dir = output_dir or new_output_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    tune_shuffle_partitions(
        spark, files.total_bytes(spark, find_table(spark, sf_dir, "documents"))
    )
    use_small_batches(spark)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = files.join_path(output_dir, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
