"""Detect short benchmark items inside long documents using only DataFrame functions.

An item's containment in a document is the fraction of its distinct word shingles found in the document. Jaccard
similarity would be dominated by document length, so the search uses containment MinHash (Koslicki and Zabeti, 2019):
only the item is reduced to its smallest hashes, which are then matched against all hashes of the document.

As in LSH Ensemble (Zhu et al., 2016) the index is partitioned by size, and each partition is tuned to its bounds. The
upper bound sets the signature length: more hashes than a matching document can miss, so there are no false negatives.
The lower bound prunes documents that are too short. Candidates are then verified on the shingles themselves.

Items often share a prompt template. Its shingles rank last in the hash order and are verified only for a document's
own candidates, so a document containing the template is never joined to every item that uses it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltrack.llm.corpus import row_key, sanitise_text, exclude_keys, workspace
from reeltrack.operators.joins import broadcast_if_small, salted_join, skew_join
from reeltrack.sources.scratch import Scratch, checkpoint

# Signatures are sized so that a contained item matches at least this many hashes; one common phrase is not enough.
_MIN_SIGNATURE_HITS = 3


def find_contamination(
    docs: DataFrame, items: DataFrame, width: int = 5, min_percent: int = 75
) -> DataFrame:
    """Return every (document, item) pair where the document contains at least ``min_percent`` of the item's shingles.

    The columns are the document's ``key``, ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment``.
    Words are lowercased runs of letters and digits, so matching ignores punctuation and spacing. A shingle is
    ``width`` words; a shorter item forms a single shingle and matches wherever it appears in full.

    Texts that are null or have no words match nothing, and long texts are never truncated. Duplicate rows in either
    table count once, and a null id is treated like any other id. Other columns are ignored. If either table is
    empty, so is the result.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    texts = docs.select(row_key(), sanitise_text())
    with workspace(docs.sparkSession) as scratch:
        item_sets = scratch.store(_build_item_shingle_sets(items, width, min_percent))
        index, n_entries = scratch.store_counted(
            _build_signatures(item_sets, min_percent, scratch)
        )
        widths = [
            row.width for row in item_sets.select("width").distinct().collect()
        ] or [width]
        candidates = scratch.store(
            _candidates(
                _explode_shingles(texts, widths), broadcast_if_small(index, n_entries)
            )
        )
        candidate_docs = skew_join(
            texts, candidates.select("key").distinct(), "key", "semi"
        )
        return checkpoint(
            _verify_candidates(
                candidates,
                _explode_shingles(candidate_docs, widths),
                item_sets,
                scratch,
            )
        )


def drop_contaminated(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return exclude_keys(docs, find_contamination(docs, items, **settings))


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias(
        "words"
    )


def _shingle_starts(width: Column) -> Column:
    """Return the 1-based shingle start positions in ``words``, or null if there are none."""
    last_start = F.size("words") - width + 1
    return F.when(last_start > 0, F.sequence(F.lit(1), last_start))


def _shingle_at(start: Column) -> Column:
    return F.concat_ws(" ", F.slice("words", start, F.col("width")))


def _build_shingles() -> Column:
    return F.transform(_shingle_starts(F.col("width")), _shingle_at)


def _min_overlap(size: Column, min_percent: int) -> Column:
    return F.ceil(size.cast("long") * min_percent / 100)


def _build_item_shingle_sets(
    items: DataFrame, width: int, min_percent: int
) -> DataFrame:
    texts = items.select("item_id", sanitise_text()).distinct()
    tokenised = texts.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", _words()
    ).filter(F.size("words") > 0)
    with_width = tokenised.withColumn("width", F.least(F.size("words"), F.lit(width)))
    item_sets = with_width.select(
        "item",
        "item_id",
        "width",
        F.array_distinct(_build_shingles()).alias("shingles"),
    )
    return item_sets.withColumn(
        "least_shared", _min_overlap(F.size("shingles"), min_percent)
    )


def _build_signatures(
    item_sets: DataFrame, min_percent: int, scratch: Scratch
) -> DataFrame:
    """Return one row per item and signature hash. Each size partition spans one power of two to the next.

    Any signature-length subset of an item's hashes finds all its matches, so the rarest across items are chosen first.
    """
    size = F.size("shingles")
    lower_bound = F.pow(F.lit(2), F.length(F.bin(size)) - 1).cast("int")
    upper_bound = 2 * lower_bound - 1
    signature_length = F.least(
        upper_bound - _min_overlap(upper_bound, min_percent) + _MIN_SIGNATURE_HITS, size
    ).cast("int")
    hashes = item_sets.select(
        "item",
        signature_length.alias("length"),
        (signature_length - (size - F.col("least_shared"))).alias("least_hits"),
        _min_overlap(lower_bound, min_percent).alias("least_words"),
        F.explode(F.transform("shingles", lambda shingle: F.xxhash64(shingle))).alias(
            "hash"
        ),
    )
    shared_hashes = scratch.store(
        hashes.groupBy("hash").count().filter(F.col("count") > 1)
    )
    with_counts = salted_join(
        hashes, shared_hashes, "hash", weight="count", spread="item", how="left"
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.asc_nulls_first("count"), "hash")
    )
    signatures = with_counts.withColumn("place", rank).filter(
        F.col("place") <= F.col("length")
    )
    return signatures.select("item", "least_hits", "least_words", "hash")


def _explode_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Explode each text into one row per ``shingle``, with the text's word count as ``size``.

    Outer explodes prevent Spark from inferring filters that would tokenise each text a second time.
    """
    tokenised = texts.select("key", _words()).withColumn(
        "width", F.explode_outer(F.lit(widths))
    )
    with_starts = tokenised.withColumn(
        "start", F.explode_outer(_shingle_starts(F.col("width")))
    )
    return with_starts.select(
        "key",
        F.size("words").alias("size"),
        _shingle_at(F.col("start")).alias("shingle"),
    )


def _candidates(shingles: DataFrame, index: DataFrame) -> DataFrame:
    """Find candidate pairs. Shingling, hashing and lookup run in one codegen stage, and only hits are shuffled."""
    hashes = shingles.select("key", "size", F.xxhash64("shingle").alias("hash"))
    hits = hashes.join(index, "hash").filter(F.col("size") >= F.col("least_words"))
    hit_counts = hits.groupBy("key", "item", "least_hits").agg(
        F.count_distinct("hash").alias("hits")
    )
    return hit_counts.filter(F.col("hits") >= F.col("least_hits")).select("key", "item")


def _verify_candidates(
    candidates: DataFrame, shingles: DataFrame, item_sets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Verify exact containment, scanning each document once and checking only its candidate items' shingles."""
    candidate_items = scratch.store(
        item_sets.join(candidates.groupBy("item").count(), "item")
    )
    shingle_col = F.explode("shingles").alias("shingle")
    target_shingles, n_targets = scratch.store_counted(
        candidate_items.select(shingle_col).distinct()
    )
    doc_shingles = skew_join(
        shingles, broadcast_if_small(target_shingles, n_targets), "shingle", "semi"
    ).select("key", "shingle")

    pair_cols = (
        "key",
        "item",
        "item_id",
        "least_shared",
        F.size("shingles").cast("long").alias("item_shingles"),
    )
    pair_shingles = salted_join(
        candidates, candidate_items, "item", weight="count", spread="key"
    ).select(*pair_cols, shingle_col)
    shared_by_pair = pair_shingles.join(
        doc_shingles.distinct(), ["key", "shingle"], "semi"
    ).groupBy(*pair_shingles.columns[:-1])
    overlap_counts = shared_by_pair.agg(F.count("*").alias("shared_shingles"))
    containment = (F.col("shared_shingles") / F.col("item_shingles")).alias(
        "containment"
    )
    matches = overlap_counts.filter(F.col("shared_shingles") >= F.col("least_shared"))
    return matches.select(
        "key", "item_id", "item_shingles", "shared_shingles", containment
    )
