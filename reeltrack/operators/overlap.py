"""Exact counts over overlapping groups, where one group may be too large to enumerate its pairs.

Both operators exclude the largest group from their join and account for it afterwards with a lookup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltrack.operators.joins import block_join, skew_join
from reeltrack.sources.scratch import Scratch, checkpoint

# Up to this many owners per group, replicating its members to each owner is cheaper than excluding the largest group.
_MAX_REPLICATION_FACTOR = 20


def find_cooccurring_pairs(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Find all pairs of a lead and a non-lead member that co-occur in at least two groups.

    ``members`` holds distinct (``group``, ``member``, ``is_lead``) rows, and ``groups`` holds one row with a ``value``
    for each group to include. The result has ``lead``, ``other``, ``shared`` and the shared groups' ``mean_value``.

    Each member's largest group is excluded from the join, so a very large group generates pairs only for members that
    also belong to a larger one. No pair is lost: members that share two groups always match in the smaller one.
    """
    with Scratch(members.sparkSession) as scratch:
        members = scratch.store(members)
        group_ranks = scratch.store(_rank_groups_by_size(members, groups))
        memberships = scratch.store(
            skew_join(members, group_ranks, "group").drop("group")
        )
        pairs = _add_excluded_group(
            _count_cooccurrences(scratch.store(_exclude_largest_group(memberships))),
            memberships,
        )
        return checkpoint(pairs.filter(F.col("shared") > 1))


def _rank_groups_by_size(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each group with at least one pair a unique rank, ``place``, that increases with its pair count."""
    is_lead = F.col("is_lead")
    pair_counts = members.groupBy("group").agg(
        (F.count_if(is_lead) * F.count_if(~is_lead).cast("double")).alias("pairs")
    )
    sorted_groups = (
        pair_counts.filter(F.col("pairs") > 0)
        .join(groups, "group")
        .orderBy("pairs", "group")
    )
    return sorted_groups.select(
        "group", "value", F.monotonically_increasing_id().alias("place")
    )


def _exclude_largest_group(memberships: DataFrame) -> DataFrame:
    """Drop each member's largest group and add its rank to the remaining memberships as ``held``."""
    largest = memberships.groupBy("member", "is_lead").agg(
        F.max("place").alias("held"), F.count("*").alias("seats")
    )
    multi_group_memberships = skew_join(
        memberships,
        largest.filter(F.col("seats") > 1).drop("seats"),
        ["member", "is_lead"],
    )
    return multi_group_memberships.filter(F.col("place") < F.col("held"))


def _count_cooccurrences(memberships: DataFrame) -> DataFrame:
    """Count the shared groups of each (lead, other) pair as ``met``, and aggregate those groups' values."""
    leads = memberships.filter("is_lead").selectExpr(
        "place", "value", "member AS lead", "held AS lead_held"
    )
    others = memberships.filter("NOT is_lead").selectExpr(
        "place", "member AS other", "held AS other_held"
    )
    return (
        block_join(others, leads, "place")
        .filter(F.col("lead") != F.col("other"))
        .groupBy("lead", "other", "lead_held", "other_held")
        .agg(
            F.count("*").alias("met"),
            F.sum("value").alias("total"),
            F.count("value").alias("valued"),
        )
    )


def _add_excluded_group(cooccurrences: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add an excluded group to a pair's count and mean if both members belong to it.

    Only the smaller of the pair's two excluded groups can have been missed, so one membership lookup is enough.
    """
    should_check_lead = F.col("lead_held") > F.col("other_held")
    lookup_keys = {
        "place": F.least("lead_held", "other_held"),
        "member": F.when(should_check_lead, F.col("lead")).otherwise(F.col("other")),
        "is_lead": should_check_lead,
    }
    joined = skew_join(
        cooccurrences.withColumns(lookup_keys),
        memberships.withColumn("found", F.lit(1)),
        list(lookup_keys),
        "left",
    )
    total = F.zeroifnull("total") + F.zeroifnull("value")
    return joined.select(
        "lead",
        "other",
        (F.col("met") + F.zeroifnull("found")).alias("shared"),
        F.try_divide(total, F.col("valued") + F.isnotnull("value").cast("int")).alias(
            "mean_value"
        ),
    )


def compute_union_sizes(group_owners: DataFrame, members: DataFrame) -> DataFrame:
    """Return the ``size`` of the union of each ``owner``'s groups. Owners without members are omitted.

    ``group_owners`` holds distinct (``group``, ``owner``) rows and ``members`` holds (``group``, ``member``) rows. If
    any group has many owners, each owner's largest group is counted just once, and only the other groups' members are
    replicated to the owner and anti-joined against that largest group.
    """
    if (
        group_owners.groupBy("group")
        .count()
        .filter(F.col("count") > _MAX_REPLICATION_FACTOR)
        .isEmpty()
    ):
        return (
            skew_join(members, group_owners, "group")
            .groupBy("owner")
            .agg(F.count_distinct("member").alias("size"))
        )
    members = checkpoint(
        skew_join(
            members, group_owners.select("group").distinct(), "group", "semi"
        ).distinct()
    )
    group_sizes = skew_join(
        group_owners, members.groupBy("group").agg(F.count("*").alias("size")), "group"
    )
    largest = group_sizes.groupBy("owner").agg(
        F.max(F.struct("size", "group")).alias("largest")
    )
    other_groups = skew_join(group_owners, largest, "owner").filter(
        F.col("group") != F.col("largest.group")
    )
    candidates = (
        block_join(members, other_groups, "group")
        .select("owner", "largest.group", "member")
        .distinct()
    )
    extra_members = skew_join(candidates, members, ["group", "member"], "anti").select(
        "owner", F.lit(1).alias("size")
    )
    return (
        largest.select("owner", "largest.size")
        .unionByName(extra_members)
        .groupBy("owner")
        .agg(F.sum("size").alias("size"))
    )
