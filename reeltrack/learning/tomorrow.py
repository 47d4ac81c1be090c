"""Next-day forecasts: which titles will drop off the list, and how popular the remaining ones will be.

Features are point-in-time correct: they only use data from the listing's date or earlier, so a historical prediction
matches the one that would have been made at the time.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.functions.numbers import within
from reeltrack.learning.training import ModelFolder, feature_array
from reeltrack.schemas import BOOLEAN, DATE, INT, struct
from reeltrack.sources.scratch import checkpoint
from reeltrack.sources.tables import create_small_dataframe
from reeltrack.warehouse.listings import (
    LISTING_COLUMNS,
    next_day_value,
    previous_day_value,
    title_date_window,
)
from reeltrack.warehouse.star import Star, open_star

HOLDOUT_DAYS = 7

_DAYS_PER_WEEK = 7
# Clip log ratios to this magnitude (a factor of about 50) so that a single outlier can't distort a model.
_MAX_ABS_LOG_RATIO = 4
_CALENDAR_SCHEMA = struct(
    load_date=DATE, list_day_before=BOOLEAN, list_day_after=BOOLEAN, lists_in_week=INT
)


def predict_leavers(
    spark: SparkSession, folder: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the next-day drop-off probability for listings from the latest day and the preceding week.

    ``did_leave`` is the observed outcome; it is null if there was no list on the next day.
    """
    star = open_star(spark, folder)
    did_leave = F.when(F.col("list_day_after"), next_day_value("load_date").isNull())
    listings = _enrich_listings(star).select(
        *LISTING_COLUMNS, did_leave.alias("did_leave"), _build_features()
    )
    examples = checkpoint(
        listings.withColumn("label", F.col("did_leave").cast("double"))
    )

    model = ModelFolder(spark, "leavers", model_dir)
    scored = model.predict_chance(examples, ~_is_holdout(star)).filter(
        _is_holdout(star)
    )
    base_rate = examples.filter(~_is_holdout(star)).agg(F.avg("label")).scalar()
    model.report(
        **_evaluate_classifier(
            scored.dropna(subset="label").withColumn("baseline", base_rate)
        )
    )
    return scored.select(
        "load_date",
        "content_id",
        "did_leave",
        F.col("prediction").alias("leave_probability"),
    )


def forecast_popularity(
    spark: SparkSession, folder: str, model_dir: str | None = None
) -> DataFrame:
    """Forecast next-day popularity for listings from the latest day and the preceding week.

    The target is the daily log growth, so listings without a positive popularity are excluded.
    """
    star = open_star(spark, folder)
    next_popularity = next_day_value("popularity")
    actual = F.when(next_popularity > 0, next_popularity).alias("actual")
    listings = (
        _enrich_listings(star)
        .select(*LISTING_COLUMNS, actual, _build_features())
        .filter(F.col("popularity") > 0)
    )
    log_growth = F.ln("actual") - F.ln("popularity")
    examples = checkpoint(listings.withColumn("label", _clip_log_ratio(log_growth)))

    model = ModelFolder(spark, "forecast", model_dir)
    scored = model.predict_amount(examples, ~_is_holdout(star)).filter(
        _is_holdout(star)
    )
    scored = scored.withColumn("prediction", _clip_log_ratio(F.col("prediction")))
    metrics = scored.agg(
        F.count("label").alias("test_rows"),
        F.avg(F.abs(F.col("prediction") - log_growth)).alias("mean_log_error"),
        F.avg(F.abs(log_growth)).alias("baseline_mean_log_error"),
    )
    model.report(**metrics.first().asDict())
    return scored.select(
        *LISTING_COLUMNS,
        "actual",
        (F.col("popularity") * F.exp("prediction")).alias("forecast")
    )


def _clip_log_ratio(log_ratio: Column) -> Column:
    return within(log_ratio, -_MAX_ABS_LOG_RATIO, _MAX_ABS_LOG_RATIO)


def _is_holdout(star: Star) -> Column:
    return F.col("load_date") >= F.date_sub(star.latest_date, HOLDOUT_DAYS)


def _enrich_listings(star: Star) -> DataFrame:
    """Return the listings with calendar attributes and a normalised popularity ``level``.

    The level is log popularity minus its daily mean, which removes weekly seasonality. Both broadcast tables have
    one row per day.
    """
    days_by_ordinal = {day.toordinal(): day for day in star.days}
    calendar = [
        (
            day,
            ordinal - 1 in days_by_ordinal,
            ordinal + 1 in days_by_ordinal,
            sum(ordinal - lag in days_by_ordinal for lag in range(_DAYS_PER_WEEK)),
        )
        for ordinal, day in days_by_ordinal.items()
    ]
    listings = star.listings()
    daily_means = listings.groupBy("load_date").agg(
        F.avg(F.ln("popularity")).alias("usual_level")
    )
    return (
        listings.join(F.broadcast(daily_means), "load_date")
        .join(
            F.broadcast(create_small_dataframe(star.spark, calendar, _CALENDAR_SCHEMA)),
            "load_date",
        )
        .withColumn("level", _clip_log_ratio(F.ln("popularity") - F.col("usual_level")))
    )


def _build_features() -> Column:
    level = F.col("level")
    cumulative_window = title_date_window()
    week_window = cumulative_window.rangeBetween(1 - _DAYS_PER_WEEK, 0)
    is_new_entry = F.col("list_day_before") & previous_day_value("load_date").isNull()
    return feature_array(
        [
            level.isNull(),
            F.least(level, F.lit(0)),
            F.greatest(level, F.lit(0)),
            previous_day_value("level") - level,
            F.avg(level).over(week_window) - level,
            F.avg(level).over(cumulative_window) - level,
            F.count("*").over(week_window) / F.col("lists_in_week"),
            is_new_entry,
            *(
                F.weekday("load_date") == weekday
                for weekday in range(1, _DAYS_PER_WEEK)
            ),
        ]
    )


def _evaluate_classifier(labelled: DataFrame) -> dict[str, float | None]:
    """Compute the mean squared errors of ``prediction`` and ``baseline``, and the area under the ROC curve."""
    metrics = labelled.agg(
        F.count("*").alias("test_rows"),
        F.avg((F.col("prediction") - F.col("label")) ** 2).alias("squared_error"),
        F.avg((F.col("baseline") - F.col("label")) ** 2).alias(
            "baseline_squared_error"
        ),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction")
    return {
        **metrics.asDict(),
        "roc_area": evaluator.evaluate(labelled) if metrics.test_rows else None,
    }
