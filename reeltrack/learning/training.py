"""Shared training utilities: the time-based train/test split, fitting, and persistence of models and metrics."""

import datetime as dt
import json
import logging
from collections.abc import Iterable

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.functions.dates import exact_date
from reeltrack.sources import files
from reeltrack.sources.scratch import new_output_path

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"
FIRST_TEST_RELEASE = dt.date(2022, 1, 1)

# Just enough L2 regularisation to keep the fit stable with collinear features or perfectly separable labels.
_RIDGE_PENALTY = 1e-4
_SCORES_FILE = "scores.json"


def split_by_release(first_test_release: dt.date) -> Column:
    """Assign recent releases to the test split, and older or undated titles to the training split."""
    return F.when(
        exact_date(F.col("release_date")) >= first_test_release, TEST
    ).otherwise(TRAIN)


def feature_array(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean columns into a ``features`` array, replacing nulls with 0."""
    return F.array(
        *(F.zeroifnull(feature.cast("double")) for feature in features)
    ).alias("features")


class ModelFolder:
    """Output folder for one training run's ``model`` and metrics. A run never overwrites an earlier run's output."""

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        self.spark = spark
        self.name = name
        self.folder = folder or new_output_path(spark, name)
        self.model_path = files.join_path(self.folder, "model")

    def predict_amount(self, examples: DataFrame, is_training: Column) -> DataFrame:
        """Fit a linear regression to the training rows and add a ``prediction`` to every row; 0 without training rows."""
        examples = examples.withColumn("features", array_to_vector("features"))
        model = self._fit(
            GeneralizedLinearRegression(regParam=_RIDGE_PENALTY),
            examples.filter(is_training),
        )
        return (
            model.transform(examples)
            if model
            else examples.withColumn("prediction", F.lit(0.0))
        )

    def predict_chance(self, examples: DataFrame, is_training: Column) -> DataFrame:
        """Like ``predict_amount``, but predict the probability that ``label`` is 1; 0.5 without training rows."""
        examples = examples.withColumn("features", array_to_vector("features"))
        model = self._fit(
            LogisticRegression(family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4),
            examples.filter(is_training),
        )
        if not model:
            return examples.withColumn("prediction", F.lit(0.5))
        return model.transform(examples).withColumn(
            "prediction", vector_to_array("probability")[1]
        )

    def report(self, **scores: float | None) -> None:
        """Log the test metrics and save them alongside the model."""
        log.info("%s scored %s", self.name, scores)
        files.write_text_atomically(
            self.spark, self.folder, _SCORES_FILE, json.dumps(scores, indent=2)
        )

    def scores(self) -> dict[str, float | None]:
        return json.loads(
            files.read_text(self.spark, files.join_path(self.folder, _SCORES_FILE))
        )

    def _fit(self, estimator: Estimator, examples: DataFrame) -> Model | None:
        """Fit on the labelled rows, save the model and return the reloaded copy; None if no rows are labelled."""
        labelled = examples.filter(F.isnotnull("label")).select("features", "label")
        if labelled.isEmpty():
            log.warning("%s has no rows to train on", self.name)
            return None
        model = estimator.fit(labelled)
        model.save(self.model_path)
        return model.load(self.model_path)
