"""Impute revenue for titles that report a budget but no revenue, which would understate return on investment."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.functions.numbers import within
from reeltrack.learning.training import (
    FIRST_TEST_RELEASE,
    TEST,
    TRAIN,
    ModelFolder,
    feature_array,
    split_by_release,
)
from reeltrack.sources.scratch import checkpoint
from reeltrack.warehouse.star import open_star

# Natural log of the largest revenue the tables can store.
_LOG_LARGEST_REVENUE = 43.6


def estimate_revenue(
    spark: SparkSession,
    folder: str,
    model_dir: str | None = None,
    first_test_release: dt.date = FIRST_TEST_RELEASE,
) -> DataFrame:
    """Estimate revenue from budget, rating, vote count and language for every title that has a budget."""
    columns = (
        "release_date",
        "average_rating",
        "vote_count",
        "original_language",
        "budget",
        "revenue",
    )
    titles = open_star(spark, folder).titles(*columns).filter(F.col("budget") > 0)
    split = (
        F.when(F.col("revenue") > 0, split_by_release(first_test_release))
        .otherwise("unknown")
        .alias("split")
    )
    examples = checkpoint(
        titles.select(
            "content_id",
            split,
            "budget",
            "revenue",
            F.ln("revenue").alias("label"),
            _build_features(),
        )
    )

    model = ModelFolder(spark, "revenue", model_dir)
    is_training = F.col("split") == TRAIN
    scored = model.predict_amount(examples, is_training)
    baseline = examples.filter(is_training).agg(_approx_median(F.col("label"))).scalar()
    metrics = (
        scored.filter(F.col("split") == TEST)
        .withColumn("baseline", baseline)
        .agg(
            F.count("*").alias("test_rows"),
            _approx_median(F.abs(F.col("prediction") - F.col("label"))).alias(
                "median_log_error"
            ),
            _approx_median(F.abs(F.col("baseline") - F.col("label"))).alias(
                "baseline_median_log_error"
            ),
        )
    )
    model.report(**metrics.first().asDict())
    estimate = F.exp(within(F.col("prediction"), 0, _LOG_LARGEST_REVENUE))
    return scored.select(
        "content_id", "split", "budget", "revenue", estimate.alias("estimated_revenue")
    )


def _build_features() -> Column:
    rating = F.when(F.col("average_rating").between(0, 10), F.col("average_rating"))
    log_votes = F.log1p("vote_count")
    is_english = F.lower("original_language") == "en"
    return feature_array(
        [
            F.ln("budget"),
            rating,
            rating.isNull(),
            log_votes,
            log_votes.isNull(),
            is_english,
        ]
    )


def _approx_median(value: Column) -> Column:
    """Approximate the median with a sketch, because the exact median collects all distinct values in one task."""
    return F.percentile_approx(value, 0.5)
