"""Exact set similarity join that uses prefix filtering to avoid comparing all sets that share an element.

If all sets are sorted by one global ordering, two sets with enough overlap must share an element in their
prefixes. Ordering the most frequent elements last keeps them out of the join (Xiao, Wang, Lin and Yu,
"Efficient similarity joins for near duplicate detection", 2008). No set is ever collected into one row or task.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrack.operators.joins import block_join, skew_join
from reeltrack.operators.ranking import with_row_number
from reeltrack.sources.scratch import Scratch, checkpoint

_SIGNATURE = ("signature0", "signature1")
_WORD_BITS = 64
_PAIR_COLUMNS = ("set_a", "set_b", "size_a", "size_b")


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``members`` holds distinct (``set``, ``element``) rows. The result has ``set_a`` < ``set_b``, ``shared`` and
    ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator()
    overlap = F.col("shared")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    with Scratch(members.sparkSession) as scratch:
        members = scratch.store(members)
        candidates = scratch.store(
            _candidates(
                scratch.store(_get_prefix_elements(members, min_jaccard)), min_jaccard
            )
        )
        similar_pairs = _count_shared_elements(candidates, members).filter(
            _meets_jaccard_threshold(overlap, size_a, size_b, min_jaccard)
        )
        return checkpoint(
            similar_pairs.select(
                F.least("set_a", "set_b").alias("set_a"),
                F.greatest("set_a", "set_b").alias("set_b"),
                overlap,
                (overlap / (size_a + size_b - overlap)).alias("similarity"),
            )
        )


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, min_jaccard: Fraction
) -> Column:
    """Check whether sets with these sizes and this overlap meet the threshold, using exact integer arithmetic."""
    return (
        overlap * min_jaccard.denominator
        >= (size_a + size_b - overlap) * min_jaccard.numerator
    )


def _get_prefix_elements(members: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return each set's prefix elements, along with the set's size and signature.

    A prefix element is one that could be the first match with a similar set. Its ``reach`` is the maximum possible
    overlap in that case. Elements that occur in only one set contribute to its size but are not returned.
    """
    set_stats = members.groupBy("set").agg(F.count("*").alias("size"), *_signature())
    frequencies = (
        members.groupBy("element")
        .agg(F.count("*").alias("spread"))
        .filter(F.col("spread") > 1)
    )
    ranked = with_row_number(
        skew_join(members, frequencies, "element"),
        ["set"],
        [F.desc("spread"), "element"],
        "reach",
    )
    max_overlap = F.col("reach")
    elements = skew_join(
        ranked.select("set", "element", max_overlap.cast("long")), set_stats, "set"
    )
    return elements.filter(
        _meets_jaccard_threshold(max_overlap, F.col("size"), max_overlap, min_jaccard)
    )


def _signature() -> list[Column]:
    """Build the aggregates for a set's XOR bitmap signature.

    Each element flips one bit, so the Hamming distance between two signatures is a lower bound on the size of the
    sets' symmetric difference.
    """
    bit_index = F.pmod(F.xxhash64("element"), F.lit(_WORD_BITS * len(_SIGNATURE))).cast(
        "int"
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index % _WORD_BITS
    )
    return [
        F.bit_xor(
            F.when(F.floor(bit_index / _WORD_BITS) == word_index, bit_mask).otherwise(0)
        ).alias(name)
        for word_index, name in enumerate(_SIGNATURE)
    ]


def _candidates(prefixes: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the pairs that pass the prefix, positional and signature filters, with the smaller set as ``set_a``."""
    short_prefixes = prefixes.filter(
        _meets_jaccard_threshold(
            F.col("reach"), F.col("size"), F.col("size"), min_jaccard
        )
    )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (F.col("set_a") < F.col("set_b"))
    )
    hamming_distance = sum(
        F.bit_count(F.col(f"{word}_a").bitwiseXOR(F.col(f"{word}_b")))
        for word in _SIGNATURE
    )
    max_overlap = F.least(
        "reach_a", "reach_b", F.floor((size_a + size_b - hamming_distance) / 2)
    )
    matches = block_join(
        _add_side_suffix(short_prefixes, "a"),
        _add_side_suffix(prefixes, "b"),
        "element",
    )
    return (
        matches.filter(
            is_ordered
            & _meets_jaccard_threshold(max_overlap, size_a, size_b, min_jaccard)
        )
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def _count_shared_elements(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Count each candidate pair's overlap by looking up the smaller set's elements in the other set."""
    probe_elements = block_join(_add_side_suffix(members, "a"), candidates, "set_a")
    shared_elements = skew_join(
        probe_elements, _add_side_suffix(members, "b"), ["set_b", "element"], "semi"
    )
    return shared_elements.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("shared"))


def _add_side_suffix(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{side}" for name in df.columns if name != "element"}
    )
