"""Predict a genre for untagged titles from the words in their overviews.

The model is a table of discriminative words. Each word votes for the genre whose probability it raises most,
weighted by that increase. Storing it as a table avoids any cap on the vocabulary size or the number of genres.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.functions.text import has_text
from reeltrack.learning.training import (
    FIRST_TEST_RELEASE,
    TEST,
    TRAIN,
    ModelFolder,
    split_by_release,
)
from reeltrack.operators.joins import skew_join, union_all
from reeltrack.sources.scratch import Scratch, checkpoint
from reeltrack.warehouse.star import open_star

UNTAGGED = "untagged"

# Sentinel added to every overview. Its counts give the titles per genre, and its vote is the fallback prediction.
_ANY_WORD = ""
# Additive smoothing: treat each word as if it also appeared in this many titles with the prior genre distribution.
_SMOOTHING_TITLES = 5
# A word is discriminative if its count in a genre exceeds the expected count by this many standard deviations.
_MIN_DEVIATIONS = 2


def suggest_genre(
    spark: SparkSession,
    folder: str,
    model_dir: str | None = None,
    first_test_release: dt.date = FIRST_TEST_RELEASE,
) -> DataFrame:
    """Suggest a genre for every title with an overview and, for tagged titles, flag whether it matches a tag."""
    star = open_star(spark, folder)
    model = ModelFolder(spark, "genres", model_dir)
    tags = (
        star.links("bridge_content_genre")
        .filter(has_text(F.col("genre_name")))
        .distinct()
    )
    tagged = tags.select("content_id").distinct().withColumn("is_tagged", F.lit(True))
    split = F.when(F.col("is_tagged"), split_by_release(first_test_release)).otherwise(
        UNTAGGED
    )
    titles = star.titles("release_date", "overview").filter(has_text(F.col("overview")))
    titles = titles.join(tagged, "content_id", "left")
    with Scratch(spark) as scratch:
        titles = scratch.store(
            titles.select("content_id", split.alias("split"), _words().alias("words"))
        )
        votes = _select_discriminative_words(
            scratch.store(
                _count_titles_by_word(titles.filter(F.col("split") == TRAIN), tags)
            )
        )
        votes.write.parquet(model.model_path)
        votes = spark.read.schema(votes.schema).parquet(model.model_path)
        evaluated = checkpoint(_add_hit_flags(_predict_genres(titles, votes), tags))
    hit_rates = evaluated.filter(F.col("split") == TEST).agg(
        F.count("*").alias("test_rows"),
        F.avg(F.col("is_hit").cast("int")).alias("hit_rate"),
        F.avg(F.col("is_baseline_hit").cast("int")).alias("baseline_hit_rate"),
    )
    model.report(**hit_rates.first().asDict())
    return evaluated.select("content_id", "split", "suggested_genre", "is_hit")


def _words() -> Column:
    """Tokenise the full overview into distinct words. Upper-casing first makes 'ß' and 'SS' match."""
    words = F.regexp_extract_all(
        F.lower(F.upper("overview")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.array_append(F.array_distinct(words), _ANY_WORD)


def _count_titles_by_word(train_titles: DataFrame, tags: DataFrame) -> DataFrame:
    """Count the ``titles`` containing each word, per genre. Rows with a null genre hold the overall counts."""
    title_genres = union_all(
        [skew_join(tags, train_titles, "content_id"), train_titles]
    )
    words = title_genres.select(F.explode("words").alias("word"), "genre_name")
    return words.groupBy("word", "genre_name").agg(F.count("*").alias("titles"))


def _select_discriminative_words(counts: DataFrame) -> DataFrame:
    """Return one row per discriminative ``word``, with the ``genre_name`` it votes for and the vote's ``weight``."""
    is_sentinel = F.col("word") == _ANY_WORD
    is_total = F.isnull("genre_name")
    titles = F.col("titles")
    total_titles = counts.filter(is_sentinel & is_total).select(titles).scalar()
    genre_priors = counts.filter(is_sentinel).select(
        "genre_name", (titles / total_titles).alias("share")
    )
    word_totals = counts.filter(is_total).select("word", titles.alias("with_word"))
    expected = F.col("with_word") * F.col("share")
    is_discriminative = (titles > 1) & (
        titles - expected > _MIN_DEVIATIONS * F.sqrt(expected)
    )
    weight = F.when(is_sentinel, 0.0).otherwise(
        (titles - expected) / (F.col("with_word") + _SMOOTHING_TITLES)
    )
    return (
        skew_join(skew_join(counts, genre_priors, "genre_name"), word_totals, "word")
        .filter(is_discriminative | is_sentinel)
        .groupBy("word")
        .agg(
            F.max(
                F.struct(
                    weight.cast("decimal(7,6)").alias("weight"), titles, "genre_name"
                )
            ).alias("vote")
        )
        .select("word", "vote.genre_name", "vote.weight")
    )


def _predict_genres(titles: DataFrame, votes: DataFrame) -> DataFrame:
    """Predict each title's ``suggested_genre``, with the most common genre as its ``baseline_genre``."""
    is_sentinel = F.col("word") == _ANY_WORD
    words = titles.select("content_id", "split", F.explode("words").alias("word"))
    return (
        skew_join(words, votes, "word", "left")
        .filter(is_sentinel | F.isnotnull("genre_name"))
        .groupBy("content_id", "split", "genre_name")
        .agg(
            F.sum("weight").alias("weight"),
            F.bool_or(is_sentinel).alias("is_most_common"),
        )
        .groupBy("content_id", "split")
        .agg(
            F.max_by("genre_name", F.struct("weight", "genre_name")).alias(
                "suggested_genre"
            ),
            F.max_by("genre_name", "is_most_common").alias("baseline_genre"),
        )
    )


def _add_hit_flags(predictions: DataFrame, tags: DataFrame) -> DataFrame:
    """Flag whether the suggested and baseline genres are among the title's genres; null for untagged titles."""
    genre = F.col("genre_name")
    return (
        predictions.join(tags, "content_id", "left")
        .groupBy(*predictions.columns)
        .agg(
            F.bool_or(
                F.when(genre.isNotNull(), genre.eqNullSafe(F.col("suggested_genre")))
            ).alias("is_hit"),
            F.bool_or(genre == F.col("baseline_genre")).alias("is_baseline_hit"),
        )
    )
