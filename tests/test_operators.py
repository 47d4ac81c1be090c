"""Test the generic operators against plain Python results and Spark's built-in single-task equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reeltrack.operators import joins, ranking
from reeltrack.operators.dedup import deduplicate_by_key
from reeltrack.operators.totals import with_subtotals
from tests.building import make_df
from tests.comparing import assert_rows, assert_same

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def scores(spark):
    """Return a skewed DataFrame where most rows are in one group and about half share one value."""
    rng = random.Random(0)
    groups = ["hot"] * 8 + ["a", "b", None]
    rows = [
        (rng.choice(groups), rng.choice([5, rng.randrange(50)]), i) for i in range(1500)
    ]
    return make_df(spark, "kind string, value int, id int", rows).repartition(5)


def get_max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    ("groups", "few_groups"), [(["kind"], True), (["kind"], False), ([], False)]
)
def test_with_row_number_matches_window_function(scores, groups, few_groups):
    order_by = [F.desc("value"), "id"]
    expected_df = scores.withColumn(
        "n", F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    )
    assert_same(
        ranking.with_row_number(scores, groups, order_by, "n", few_groups), expected_df
    )


def test_with_row_number_splits_skewed_group_across_partitions(scores):
    numbered_df = ranking.with_row_number(
        scores, ["kind"], ["value", "id"], "n", few_groups=True
    )
    assert get_max_partition_size(numbered_df) < 1500 / 4


def test_can_use_window_requires_small_or_many_balanced_groups(scores):
    assert ranking.can_use_window(scores, [1_000])
    assert ranking.can_use_window(scores, [1_000_000] * 60)
    assert not ranking.can_use_window(scores, [1_000_000])
    assert not ranking.can_use_window(scores, [10_000] * 60 + [300_000])
    assert not ranking.can_use_window(scores, [10**9] * 60)


def test_ranks_with_ties_match_window_functions(scores):
    scores = scores.dropna()
    kind_window = Window.partitionBy("kind").orderBy(F.desc("value"))
    assert_same(
        ranking.rank_descending(scores, ["kind"], "value", "id", "n"),
        scores.withColumn("n", F.rank().over(kind_window)),
    )
    assert_same(
        ranking.dense_rank_ascending(scores, F.col("value"), "n"),
        scores.withColumn("n", F.dense_rank().over(Window.orderBy("value"))),
    )


def test_top_per_group_keeps_ties_only_when_requested(spark):
    df = make_df(
        spark,
        "kind string, value int",
        [("a", 1), ("a", 2), ("a", 2), ("a", 3), (None, 9)],
    )
    top_two = [("a", 1, 1), ("a", 2, 2), (None, 9, 1)]
    assert_rows(ranking.top_per_group(df, ["kind"], ["value"], 2, "n"), top_two)
    assert_rows(
        ranking.top_per_group(df, ["kind"], ["value"], 2, "n", keep_ties=True),
        [*top_two, ("a", 2, 2)],
    )


def test_deduplicate_keeps_same_row_per_key_regardless_of_input_order(spark):
    expected = [("a", "x", None, 2), ("b", "z", "z", -(2**31)), (None, "y", "y", None)]
    duplicates = [
        ("a", None, "a", 2),
        ("a", "y", "a", 2),
        ("a", "a", "a", 1),
        ("b", "a", "a", None),
        (None,) * 4,
    ]
    for rows in (expected + duplicates, duplicates + expected * 2):
        df = make_df(spark, "key string, one string, two string, votes int", rows)
        assert_rows(deduplicate_by_key(df, ["key"], greatest="votes"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_plain_join(spark, scores, how):
    names_df = make_df(
        spark,
        "kind string, name string",
        [("hot", "one"), ("hot", "two"), ("a", None), (None, "none")],
    )
    assert_same(
        joins.skew_join(scores, names_df, "kind", how),
        scores.join(names_df, "kind", how),
    )


def test_block_join_matches_plain_join_and_distributes_output(spark, scores):
    partners_df = make_df(
        spark, "kind string, partner int", [*(("hot", i) for i in range(4)), ("a", 0)]
    )
    joined_df = joins.block_join(scores, partners_df, "kind", block_rows=20)
    assert_same(joined_df, scores.join(partners_df, "kind"))
    assert get_max_partition_size(joined_df) < joined_df.count() / 3


def test_block_join_balances_hot_key_across_partitions(spark, spread_out):
    left_df, right_df = (
        spark.range(size).selectExpr("id div 1000000 AS key", f"id AS id_{size}")
        for size in (80_000, 3)
    )
    joined_df = joins.block_join(left_df, right_df, "key")
    assert joined_df.count() == 240_000
    assert get_max_partition_size(
        joined_df
    ) < 1.1 * 240_000 / joins.get_shuffle_partitions(joined_df)


def test_subtotals_always_include_grand_total_distinct_from_null_group(spark):
    df = make_df(spark, "kind string, value int", [("a", 1), (None, 2)])
    assert_rows(
        with_subtotals(df, ["kind"], F.sum("value")),
        [("a", 1, 1), (None, 1, 2), (None, 0, 3)],
    )
    assert_rows(with_subtotals(df.limit(0), ["kind"], F.count("value")), [(None, 0, 0)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(scores, how):
    counts_df = scores.filter("kind <> 'a'").groupBy("kind").count()
    joined_df = joins.salted_join(
        scores, counts_df, "kind", weight="count", spread="id", how=how
    )
    assert_same(joined_df, scores.join(counts_df, "kind", how))
    assert get_max_partition_size(joined_df) < 750


def test_top_per_group_supports_limit_above_window_group_limit_threshold(spark):
    df = spark.range(20_000).select(
        F.lit("hot").alias("kind"), "id", F.floor(F.col("id") / 7).alias("value")
    )
    top_df = ranking.top_per_group(
        df, ["kind"], ["value"], 1500, "place", keep_ties=True
    )
    assert_rows(
        top_df.select("id", "place"), [(i, i // 7 * 7 + 1) for i in range(1505)]
    )
