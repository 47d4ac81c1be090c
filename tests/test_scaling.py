"""What has to be true of the plans, and of intermediate data, for the jobs to hold up on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reeltrack.definitions import get_definition_sql
from reeltrack.operators.joins import skew_join
from reeltrack.reports import cards, kpis, people, today, trends
from reeltrack.session import tune_shuffle_partitions
from reeltrack.sources import scratch
from reeltrack.warehouse.star import open_star
from tests.building import configured
from tests.comparing import assert_same, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(rows) -> str:
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def small_means_skewed(spark, spread_out):
    """Spark's default handling of skew, at a much smaller size."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, settings):
        yield


def test_a_hot_key_is_split_even_between_two_aggregates_by_that_key(
    spark, small_means_skewed, plan_of
):
    rows = spark.range(200_000).select(
        F.when(F.col("id") < 2_000, F.col("id")).otherwise(0).alias("key"), "id"
    )
    lookup = (
        spark.range(2_000)
        .groupBy(F.col("id").alias("key"))
        .agg(F.count("*").alias("weight"))
    )
    totals = (
        skew_join(rows, lookup, "key")
        .groupBy("key")
        .agg(F.sum(F.col("id") * F.col("weight")))
    )
    assert len(totals.collect()) == 2_000
    assert "skew=true" in plan_of(totals)


@pytest.mark.parametrize(
    "report", [today.landing_page, trends.top_movers, cards.title_top_cast]
)
def test_top_lists_are_cut_before_their_shuffle(spark, sample, plan_of, report):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*Partial", plan_of(report(spark, sample))
    )


@pytest.mark.parametrize(
    "report", [kpis.slicer_cross_filter, kpis.kpi_cards, kpis.totals_display]
)
def test_counters_read_only_the_columns_that_they_need(
    spark, sample, plan_of, monkeypatch, report
):
    monkeypatch.setattr(kpis, "checkpoint", lambda rows: rows)
    scans = re.findall(r"ReadSchema: .*", plan_of(report(spark, sample)))
    assert any("updated_at" in scan for scan in scans)
    assert not any(re.search("overview|poster|character_names", scan) for scan in scans)


def test_a_day_of_snapshots_is_selected_in_the_scan(spark, sample, plan_of):
    star = open_star(spark, sample)
    assert "GreaterThanOrEqual(load_date,2024-02-29)" in plan_of(
        star.listings(star.today)
    )


def test_intermediate_data_goes_to_the_shared_folder_and_is_cleared_away(spark):
    shared = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    with scratch.Scratch(spark) as folder:
        stored = [
            Path(name.removeprefix("file://"))
            for name in folder.store(spark.range(3)).inputFiles()
        ]
        assert stored and all(
            path.exists() and path.is_relative_to(shared) for path in stored
        )
    assert shared.exists() and not any(path.exists() for path in stored)


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_shuffles_grow_with_the_input_and_never_shrink(spark):
    setting = "spark.sql.shuffle.partitions"
    with configured(spark, {setting: "200"}):
        tune_shuffle_partitions(spark, input_bytes=2**20)
        assert spark.conf.get(setting) == "200"
        tune_shuffle_partitions(spark, input_bytes=2**40)
        assert spark.conf.get(setting) == "4096"


@pytest.mark.parametrize(
    "report",
    [today.typewise_rank_change, people.credit_centrality, people.related_titles],
)
def test_results_survive_losing_all_shuffle_output_and_cached_data(
    spark, awkward, spread_out, monkeypatch, report
):
    context = spark.sparkContext._jsc

    def after_a_loss(step):
        def run(*arguments, **keywords):
            environment = context.sc().env()
            environment.mapOutputTracker().removeOutputsOnExecutor(
                environment.executorId()
            )
            for cached in context.getPersistentRDDs():
                environment.blockManager().removeRdd(cached)
            return step(*arguments, **keywords)

        return run

    monkeypatch.setattr(scratch.Scratch, "store", after_a_loss(scratch.Scratch.store))
    result = report(spark, awkward)
    assert_same(
        after_a_loss(result.toArrow)(),
        run_sql(awkward, get_definition_sql(report.__name__)),
    )
