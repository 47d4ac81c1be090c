"""Groups of near-duplicate documents, by banded circulant MinHash and exact Jaccard similarity.

The members of a bucket are never all paired up, and no bucket is capped:

1. Copies with the same set of shingles become one node.
2. Each member of a bucket is compared with the bucket's leader, which settles a group of near copies in linear time.
3. Where a bucket's other members still lie in different groups, a prefix filter (Xiao et al., "Efficient similarity
   joins for near duplicate detection", 2008) finds, without loss, the pairs across those groups that may be similar.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltrack.llm.arrays import sizes_to_offsets, slice_batches
from reeltrack.llm.corpus import (
    with_row_key,
    row_key,
    sanitise_text,
    exclude_keys,
    workspace,
)
from reeltrack.llm.minhash import CirculantMinHash, hash_shingles, shingle_set
from reeltrack.operators.graph import connected_components
from reeltrack.operators.joins import (
    block_join,
    broadcast_if_small,
    salted_join,
    skew_join,
    union_all,
)
from reeltrack.sources.scratch import Scratch, checkpoint

_PARITY_WORDS = 16


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are linked if they share ``min_percent`` or more of all their shingles of ``width`` words."""

    width: int = 5
    min_percent: int = 75

    def is_met(self, shared, one_size, other_size):
        """Works on numbers and on columns alike."""
        return 100 * shared >= self.min_percent * (one_size + other_size - shared)


def find_near_duplicates(
    docs: DataFrame,
    likeness: JaccardSimilarity = JaccardSimilarity(),
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Each row's ``key``, ``n_shingles``, the smallest id that its links reach as ``component_id``, and ``kept``.

    ``kept`` marks the document with that id. If several texts of a group have it, one of them is chosen by hash. A
    null id sorts last, and repeated rows each get the same result. A text that is null or has no words is linked with
    nothing, and a text of any length is compared whole. Other columns are ignored, and an empty table gives an empty
    one. For a lower likeness, choose a ``minhash`` with fewer rows or more bands.
    """
    texts = docs.select(row_key(), sanitise_text())
    with workspace(docs.sparkSession) as scratch:
        # Rows are numbered as they are stored, so the numbers hold whichever task has to be repeated later.
        sketches = _compute_sketches(texts, likeness, minhash)
        sketches = scratch.store(
            sketches.withColumn("node", F.monotonically_increasing_id())
        )
        nodes = scratch.store(_deduplicate_shingle_sets(sketches))
        members = _find_bucket_members(sketches.join(nodes, "node", "semi"), scratch)
        suspects = sketches.join(members.select("node").distinct(), "node").select(
            "key", "node"
        )
        suspects = scratch.store(
            skew_join(texts, suspects, "key")
            .select("node", "text")
            .dropDuplicates(["node"])
        )

        followers = _assign_bucket_leaders(members, scratch)
        with_leaders = scratch.store(_deduplicate_pairs(followers, "leader", "node"))
        groups = connected_components(_confirmed(with_leaders, suspects, likeness))
        groups = _merge_linked_components(
            groups, followers, suspects, likeness, scratch
        )
        return checkpoint(
            _assign_component_ids(sketches, _with_component(nodes, groups), scratch)
        )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One row of each group of ``find_near_duplicates``, with all its columns, whatever their types.

    Of rows with the same id and text, the one that is least as JSON stays. Only such rows are grouped.
    """
    groups = find_near_duplicates(docs, **settings).groupBy("key", "kept").count()
    crowded = checkpoint(groups.filter(~F.col("kept") | (F.col("count") > 1)))
    singles = exclude_keys(docs, crowded)
    repeated = crowded.filter("kept").select("key")
    n_repeated = repeated.count()
    if not n_repeated:
        return singles
    repeats = skew_join(
        with_row_key(docs), broadcast_if_small(repeated, n_repeated), "key", "semi"
    )
    return singles.union(
        repeats.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def _compute_sketches(
    texts: DataFrame, likeness: JaccardSimilarity, minhash: CirculantMinHash
) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            hashes, sizes = hash_shingles(batch["text"], likeness.width)
            digests = [
                xxhash.xxh3_128_digest(np.sort(hashes[start:end]))
                for start, end in pairwise(sizes_to_offsets(sizes))
            ]
            buckets = minhash.buckets(minhash.signatures(hashes, sizes))
            lists = pa.ListArray.from_arrays(
                np.arange(len(sizes) + 1) * minhash.bands, buckets.ravel()
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": sizes,
                    "digest": digests,
                    "buckets": lists,
                }
            )

    added = StructType.fromDDL("n_shingles long, digest binary, buckets array<long>")
    return texts.mapInArrow(sketch, StructType([texts.schema["key"], *added]))


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """One ``node`` per set of shingles, with its number of ``copies`` and the ``first`` of them."""
    first = F.min(F.struct(F.isnull("key.doc_id"), "key")).alias("first")
    copies = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
    return copies.agg(F.min("node").alias("node"), F.count("*").alias("copies"), first)


def _find_bucket_members(sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """The ``node``, ``bucket`` and its ``count`` of members, wherever a bucket has several."""
    banded = sketches.select("node", F.explode("buckets").alias("bucket"))
    shared = scratch.store(banded.groupBy("bucket").count().filter(F.col("count") > 1))
    return scratch.store(
        salted_join(banded, shared, "bucket", weight="count", spread="node")
    )


def _assign_bucket_leaders(members: DataFrame, scratch: Scratch) -> DataFrame:
    """The members with their bucket's ``leader``: the one that meets most others, as an original does its copies."""
    meetings = members.withColumn(
        "meetings", F.sum("count").over(Window.partitionBy("node"))
    )
    leader = F.max_by("node", F.struct("meetings", "node")).alias("leader")
    leaders = scratch.store(meetings.groupBy("bucket", "count").agg(leader))
    led = salted_join(
        members.drop("count"), leaders, "bucket", weight="count", spread="node"
    )
    return scratch.store(led.filter(F.col("node") != F.col("leader")))


def _confirmed(
    pairs: DataFrame, texts: DataFrame, likeness: JaccardSimilarity
) -> DataFrame:
    """The pairs of nodes ``a`` and ``b`` whose full sets of shingles are alike."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(4)(partial(shingle_set, width=likeness.width))
        for batch in slice_batches(batches, "a_text"):
            sets = zip(
                *(
                    map(shingles, batch[name].to_pylist())
                    for name in ("a_text", "b_text")
                )
            )
            alike = [
                likeness.is_met(len(one & other), len(one), len(other))
                for one, other in sets
            ]
            yield batch.select(["a", "b"]).filter(alike)

    joined = pairs
    for end, other_end in ("ab", "ba"):
        spelled = texts.select(
            F.col("node").alias(end), F.col("text").cast("binary").alias(f"{end}_text")
        )
        lookup = spelled.join(pairs.groupBy(end).count(), end)
        joined = salted_join(
            joined, lookup, end, weight="count", spread=other_end
        ).drop("count")
    return joined.mapInArrow(confirm, "a long, b long")


def _with_component(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. A node without links is its own."""
    return rows.join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _merge_linked_components(
    groups: DataFrame,
    followers: DataFrame,
    texts: DataFrame,
    likeness: JaccardSimilarity,
    scratch: Scratch,
) -> DataFrame:
    """The groups after adding the links between followers that the comparisons with their leaders left open."""
    placed = _with_component(followers, groups)
    is_mixed = F.min("component") != F.max("component")
    mixed = scratch.store(
        placed.groupBy("bucket", "count")
        .agg(is_mixed.alias("is_mixed"))
        .filter("is_mixed")
    )
    unsettled = salted_join(
        followers.select("bucket", "node"),
        mixed,
        "bucket",
        weight="count",
        spread="node",
    )
    unsettled = _with_component(
        texts.join(unsettled.select("node").distinct(), "node"), groups
    )
    shingles, n_shingles = scratch.store_counted(
        _explode_shingles(unsettled, likeness.width)
    )
    if not n_shingles:
        return groups
    pairs, n_pairs = scratch.store_counted(
        _find_candidate_pairs(shingles, likeness, scratch)
    )
    if not n_pairs:
        return groups
    links, n_links = scratch.store_counted(_confirmed(pairs, texts, likeness))
    return (
        connected_components(links.union(groups.select("node", "component")))
        if n_links
        else groups
    )


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            hashes, sizes = hash_shingles(batch["text"], width)
            owners = batch.select(["node", "component"]).append_column(
                "size", pa.array(sizes)
            )
            repeated = owners.take(np.repeat(np.arange(len(sizes)), sizes))
            yield repeated.append_column("shingle", pa.array(hashes.view(np.int64)))

    return texts.mapInArrow(
        explode, "node long, component long, size long, shingle long"
    )


def _select_prefix_shingles(
    shingles: DataFrame, likeness: JaccardSimilarity, scratch: Scratch
) -> DataFrame:
    """The shingles that can be the rarest which their node shares with a like one.

    With every set in order of rarity, two sets share at most the ``rest`` that starts at their first common shingle.
    A passage that many texts have comes last, and so counts only for those that consist of little else.
    """
    uses = shingles.groupBy("shingle").agg(
        F.count("*").alias("count"), F.min("size").alias("least_size")
    )
    common = scratch.store(uses.filter(F.col("count") > 1))
    from_the_end = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    ordered = salted_join(shingles, common, "shingle", weight="count", spread="node")
    rest = F.col("rest")
    ordered = ordered.withColumn("rest", F.row_number().over(from_the_end).cast("long"))
    early = ordered.filter(
        likeness.is_met(rest, F.col("size"), F.greatest(rest, "least_size"))
    )
    return scratch.store(early.select(*shingles.columns, rest))


def _compute_parity_bitmaps(shingles: DataFrame) -> DataFrame:
    """Each shingle flips one bit of its node, so two sets differ in at least as many shingles as these do in bits."""
    word = F.pmod(F.shiftright("shingle", 6), F.lit(_PARITY_WORDS))
    flipped = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("shingle", F.lit(64)).cast("int")
    )
    words = (
        F.bit_xor(F.when(word == place, flipped).otherwise(0))
        for place in range(_PARITY_WORDS)
    )
    return shingles.groupBy("node").agg(F.array(*words).alias("parity"))


def _find_candidate_pairs(
    shingles: DataFrame, likeness: JaccardSimilarity, scratch: Scratch
) -> DataFrame:
    """The pairs from different components that share a prefix shingle, and that neither rest nor parity rules out.

    One side of the join leaves out the shingle's main component, so the members of a large group never meet each other.
    """
    prefixes = _select_prefix_shingles(shingles, likeness, scratch)
    shares = prefixes.groupBy("shingle", "component").count().groupBy("shingle")
    holders = shares.agg(
        F.max(F.struct("count", "component")).alias("main"),
        F.sum("count").alias("count"),
    )
    holders = scratch.store(holders.filter(F.col("main.count") < F.col("count")))
    contested = salted_join(prefixes, holders, "shingle", weight="count", spread="node")
    contested = scratch.store(contested.join(_compute_parity_bitmaps(shingles), "node"))

    entry = F.struct("node", "component", "size", "rest", "parity")
    outsiders = contested.filter(F.col("component") != F.col("main.component")).select(
        "shingle", entry.alias("other")
    )
    met = block_join(
        contested.select("shingle", entry.alias("one")), outsiders, "shingle"
    )
    one, other = F.col("one"), F.col("other")
    differing = sum(
        F.bit_count(one.parity[place].bitwiseXOR(other.parity[place]))
        for place in range(_PARITY_WORDS)
    )
    most_shared = F.least(
        one.rest, other.rest, F.floor((one.size + other.size - differing) / 2)
    )
    possible = met.filter(
        (one.component != other.component)
        & likeness.is_met(most_shared, one.size, other.size)
    )
    return _deduplicate_pairs(possible, "one.node", "other.node")


def _deduplicate_pairs(rows: DataFrame, *ends: str) -> DataFrame:
    return rows.select(
        F.least(*ends).alias("a"), F.greatest(*ends).alias("b")
    ).distinct()


def _assign_component_ids(
    sketches: DataFrame, nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    sizes = nodes.groupBy("component").agg(
        F.min("first")["key"].alias("first"), F.sum("copies").alias("rows")
    )
    firsts = scratch.store(sizes.filter(F.col("rows") > 1))
    named = salted_join(
        nodes.drop("first"), firsts, "component", weight="rows", spread="node"
    )
    named = scratch.store(named.select("digest", "copies", "first"))
    has_words = F.col("n_shingles") > 0
    grouped = salted_join(
        sketches.filter(has_words),
        named,
        "digest",
        weight="copies",
        spread="node",
        how="left",
    )
    rows = union_all([grouped, sketches.filter(~has_words)])
    first = F.coalesce("first", "key")
    kept = (first == F.col("key")).alias("kept")
    return rows.select("key", "n_shingles", first["doc_id"].alias("component_id"), kept)
