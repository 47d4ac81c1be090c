"""Tests for the fault tolerance and scalability the corpus operators need on a cluster."""

import re

import pytest

from reeltrack.llm import boilerplate, decontamination, queries
from reeltrack.sources.scratch import Scratch
from tests.comparing import assert_same


def lose_all_shuffle_output(spark) -> None:
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "query",
    [
        queries.token_digests,
        queries.near_duplicate_groups,
        queries.archive_records,
        queries.quality_verdicts,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample, monkeypatch, query
):
    expected = query(spark, sample).toArrow()
    original_store = Scratch.store

    def store_after_shuffle_loss(scratch, df):
        lose_all_shuffle_output(spark)
        return original_store(scratch, df)

    monkeypatch.setattr(Scratch, "store", store_after_shuffle_loss)
    result_df = query(spark, sample)
    result_df.toArrow()
    lose_all_shuffle_output(spark)
    assert_same(result_df, expected)


@pytest.mark.parametrize(
    "query", [queries.benchmark_matches, queries.texts_without_boilerplate]
)
def test_plans_contain_no_python_udfs_or_cross_joins(
    spark, sample, monkeypatch, capsys, query
):
    def wrap_with_explain(func):
        return lambda *args: args[-1].explain() or func(*args)

    for target, name in [
        (Scratch, "store"),
        (boilerplate, "checkpoint"),
        (decontamination, "checkpoint"),
    ]:
        monkeypatch.setattr(target, name, wrap_with_explain(getattr(target, name)))
    query(spark, sample).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 3
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
