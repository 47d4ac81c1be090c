"""PageRank on a bipartite graph of groups and their members, such as titles and people.

Each side's scores depend only on the other side's scores from the previous iteration. The scores of two consecutive
iterations are therefore propagated together in round trips, from groups to members and back. This gives exactly the
same scores as a synchronous update of all nodes while traversing half as many edges.

Edges are partitioned into blocks by member, so member scores are computed and propagated without a shuffle. A round
trip shuffles one row in each direction per (group, block) pair with an edge, which is at most one row per edge.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltrack.operators.joins import union_all
from reeltrack.sources.scratch import Scratch, checkpoint

_SCORE_COLUMNS = ("older", "newer")
_MIN_HUB_DEGREE = 1_000
# Each task holds one row per group of its block in memory. Edges are streamed.
_EDGES_PER_BLOCK = 4_000_000


class _EdgeBlocks:
    """The edges (``links``), partitioned once and sorted by member, and the ``groups`` with the blocks they span.

    A hub is a member whose degree exceeds half the block size. Its edges are distributed across all blocks instead.
    There are fewer than two hubs per block, so their totals can be broadcast. Each group gets a numeric surrogate key,
    ``node``, which is much cheaper to shuffle than the original id.
    """

    def __init__(self, links: DataFrame, scratch: Scratch):
        links, n_links = scratch.store_counted(links.toDF("group", "member"))
        self._count = max(
            links.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_links / _EDGES_PER_BLOCK),
        )
        is_hub = F.count("*") > max(n_links / (2 * self._count), _MIN_HUB_DEGREE)
        members, n_members = scratch.store_counted(
            links.groupBy("member").agg(is_hub.alias("is_hub"))
        )
        hubs = members.filter("is_hub")
        self._has_hubs = not hubs.isEmpty()

        flagged_links = links.join(F.broadcast(hubs), "member", "left").fillna(
            {"is_hub": False}
        )
        partition_hash = F.when(F.col("is_hub"), F.xxhash64("group")).otherwise(
            F.xxhash64("member")
        )
        block_links = flagged_links.withColumn(
            "block", F.pmod(partition_hash, F.lit(self._count)).cast("int")
        )
        groups = block_links.groupBy("group").agg(
            F.count("*").alias("degree"), F.collect_set("block").alias("blocks")
        )
        self.groups, n_groups = scratch.store_counted(
            groups.withColumn("node", F.monotonically_increasing_id())
        )
        self.n_nodes = n_groups + n_members

        node_ids = self._copied_to_blocks(self.groups.select("group", "node", "blocks"))
        indexed_links = block_links.repartitionById(self._count, "block").join(
            node_ids, ["block", "group"]
        )
        self.links = indexed_links.drop("group").sortWithinPartitions("block", "member")

    def totals_per_member(self, scores: DataFrame) -> DataFrame:
        """Return each member's ``degree`` and the summed contributions from its groups' ``scores``."""
        return _sum_by_member(self._send(scores))

    def totals_per_link(self, scores: DataFrame) -> DataFrame:
        """Return each edge with its member's ``degree`` and summed score contributions."""
        contribs = self._send(scores)
        member_window = Window.partitionBy("block", "member")
        totals = contribs.filter(~F.col("is_hub")).withColumns(
            {
                name: agg.over(member_window)
                for name, agg in _degree_and_score_aggregates()
            }
        )
        if not self._has_hubs:
            return totals
        hub_totals = F.broadcast(_sum_by_member(contribs.filter("is_hub")))
        return totals.unionByName(
            self.links.filter("is_hub").join(hub_totals, "member")
        )

    def _send(self, scores: DataFrame) -> DataFrame:
        contribs = scores.select(
            "node",
            "blocks",
            *((F.col(name) / F.col("degree")).alias(name) for name in _SCORE_COLUMNS),
        )
        return self.links.join(self._copied_to_blocks(contribs), ["block", "node"])

    def _copied_to_blocks(self, groups: DataFrame) -> DataFrame:
        replicated = groups.withColumn("block", F.explode("blocks")).drop("blocks")
        return replicated.repartitionById(self._count, "block").hint("shuffle_hash")


def _degree_and_score_aggregates() -> list[tuple[str, Column]]:
    return [("degree", F.count("*")), *((name, F.sum(name)) for name in _SCORE_COLUMNS)]


def _sum_by_member(contribs: DataFrame) -> DataFrame:
    return contribs.groupBy("member").agg(
        *(agg.alias(name) for name, agg in _degree_and_score_aggregates())
    )


def page_rank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the ``side``, ``id``, ``degree`` and PageRank ``score`` of every node.

    The two columns of ``links`` are the sides of the graph. Edges must be distinct and have non-null endpoints.
    Put the side with fewer nodes first to minimise shuffling.
    """
    with Scratch(links.sparkSession) as scratch:
        blocks = _EdgeBlocks(links, scratch)
        try:
            blocks.links.persist().count()
            sides = zip(
                links.columns,
                _compute_final_scores(blocks, iterations, damping, scratch),
            )
            return checkpoint(
                union_all(
                    scores.select(F.lit(name).alias("side"), "*")
                    for name, scores in sides
                )
            )
        finally:
            blocks.links.unpersist()


def _compute_final_scores(
    blocks: _EdgeBlocks, iterations: int, damping: float, scratch: Scratch
) -> list[DataFrame]:
    """Return the group and member scores. A group's ``older`` score is one iteration behind its ``newer`` score."""
    uniform_score = 1 / max(blocks.n_nodes, 1)

    def apply_damping(contrib_sum: Column) -> Column:
        return F.coalesce(
            (1 - damping) * uniform_score + damping * contrib_sum, F.lit(uniform_score)
        )

    score_aggs = [
        apply_damping(F.sum(apply_damping(F.col(name)) / F.col("degree"))).alias(name)
        for name in _SCORE_COLUMNS
    ]
    group_nodes = blocks.groups.drop("group")
    scores = group_nodes.withColumns(
        {"older": F.lit(None).cast("double"), "newer": F.lit(uniform_score)}
    )
    for iteration in range(2 - iterations % 2, iterations + 1, 2):
        scores = blocks.totals_per_link(scores).groupBy("node").agg(*score_aggs)
        if iteration == 1:
            # A round trip advances two iterations. For an odd count, the first trip keeps only the first of the two.
            scores = scores.withColumns(
                {"older": F.lit(uniform_score), "newer": F.col("older")}
            )
        scores = scratch.store(scores.join(group_nodes.hint("merge"), "node"))
    groups = blocks.groups.join(scores.select("node", "newer"), "node").select(
        "group", "degree", "newer"
    )
    members = blocks.totals_per_member(scores).select(
        "member", "degree", apply_damping(F.col("older"))
    )
    return [side.toDF("id", "degree", "score") for side in (groups, members)]
