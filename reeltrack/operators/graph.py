"""Iterative graph algorithms built from joins and aggregations.

Intermediate results are materialised, so only the last few steps are recomputed after an executor is lost.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltrack.operators.joins import get_shuffle_partitions, skew_join, union_all
from reeltrack.sources.scratch import Scratch, checkpoint

_ITERATIONS_PER_ORDERING = 3
_MIN_EDGES_PER_SHARD = 1_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a ``component``, the id of one of its nodes.

    Each node merges into the lowest-ordered node among itself and its neighbours, and this contraction repeats until
    no edges remain. Reusing an ordering for a few iterations lets a hub's neighbourhood collapse into one node.
    Switching to a new random ordering then shrinks any graph, including long chains, by a constant factor in
    expectation (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.store(edges)
        mappings = []
        for iteration in itertools.count():
            node_key, neighbour_key = (
                _node_sort_key(endpoint, iteration // _ITERATIONS_PER_ORDERING)
                for endpoint in ("node", "neighbour")
            )
            representative = F.when(
                F.min(neighbour_key) < node_key, F.min_by("neighbour", neighbour_key)
            )
            mapping = scratch.store(
                _symmetrize_edges(edges)
                .groupBy("node")
                .agg(F.coalesce(representative, "node").alias("component"))
            )
            mappings.append(mapping)
            contracted_edges = _remap_merged_nodes(
                _remap_merged_nodes(edges, "a", mapping), "b", mapping
            ).filter(F.col("a") != F.col("b"))
            edges, n_edges = scratch.store_counted(
                contracted_edges.select(
                    F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
                ).distinct()
            )
            if not n_edges:
                break
        components = mappings.pop()
        for mapping in reversed(mappings):
            components = _remap_merged_nodes(mapping, "component", components)
        return checkpoint(components)


def _node_sort_key(node_col: str, seed: int) -> Column:
    """Return a node's sort key: its id for seed 0, otherwise a seeded hash that gives a pseudorandom ordering."""
    return F.xxhash64(F.lit(seed), node_col) if seed else F.col(node_col)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = F.struct(F.col("a").alias("node"), F.col("b").alias("neighbour"))
    reverse = F.struct(F.col("b").alias("node"), F.col("a").alias("neighbour"))
    return edges.select(F.inline(F.array(forward, reverse)))


def _remap_merged_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    joined = skew_join(df, mapping.toDF(column, "_into"), column, "left")
    return joined.withColumn(column, F.coalesce("_into", column)).select(*df.columns)


@contextmanager
def _neighbour_lookup(
    links: DataFrame, near: str, far: str, n_links: int, scratch: Scratch
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that maps source nodes (``near``) to their distinct neighbours (``far``).

    The edges are partitioned once and cached, so each lookup shuffles only nodes. A hub's edges are salted into shards
    of at most half the average partition size. There are thus fewer than two hubs per partition, so the hub list can
    be broadcast. Lost partitions are recomputed from ``links``.
    """
    n_partitions = get_shuffle_partitions(links)
    required_shards = F.ceil(
        F.count("*") / max(n_links / (2 * n_partitions), _MIN_EDGES_PER_SHARD)
    )
    hubs = F.broadcast(
        scratch.store(
            links.groupBy(near)
            .agg(required_shards.alias("_shards"))
            .filter(F.col("_shards") > 1)
        )
    )
    n_shards = F.coalesce("_shards", F.lit(1))

    def partition_by_shard(df: DataFrame, shard: Column) -> DataFrame:
        salted = df.join(hubs, near, "left").select(*df.columns, shard.alias("_shard"))
        return salted.repartition(n_partitions, near, "_shard")

    def get_neighbours(nodes: DataFrame) -> DataFrame:
        replicated = partition_by_shard(
            nodes, F.explode(F.sequence(F.lit(0), n_shards - 1))
        )
        return (
            cached_links.join(replicated.hint("shuffle_hash"), [near, "_shard"], "semi")
            .select(far)
            .distinct()
        )

    cached_links = partition_by_shard(
        links.select(near, far), F.pmod(F.xxhash64(far), n_shards)
    ).persist()
    try:
        cached_links.count()
        yield get_neighbours
    finally:
        cached_links.unpersist()


def compute_shortest_distances(
    links: DataFrame, group_col: str, member_col: str, sources: DataFrame
) -> DataFrame:
    """Return the ``distance`` of every member reachable from the members in ``sources`` through shared groups.

    The breadth-first search alternates between members and groups, so it never enumerates pairs within a group. Each
    half step can revisit only the previous frontier on the side it reaches, so older frontiers need not be checked.
    """
    n_links = links.count()
    with (
        Scratch(links.sparkSession) as scratch,
        _neighbour_lookup(links, member_col, group_col, n_links, scratch) as get_groups,
        _neighbour_lookup(
            links, group_col, member_col, n_links, scratch
        ) as get_members,
    ):
        members, frontier_size = scratch.store_counted(sources.select(member_col))
        groups = links.select(group_col).limit(0)
        levels = [members]
        while frontier_size:
            groups, frontier_size = scratch.store_counted(
                get_groups(members).join(groups, group_col, "anti")
            )
            if frontier_size:
                members, frontier_size = scratch.store_counted(
                    get_members(groups).join(members, member_col, "anti")
                )
                levels.append(members)
        return checkpoint(
            union_all(
                level.withColumn("distance", F.lit(distance))
                for distance, level in enumerate(levels)
            )
        )
