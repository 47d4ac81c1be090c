"""Quality rules with cutoffs calibrated to guarantee a bound on the false rejection rate.

Each rule is a ratio between 0 and 1 that is high for low-quality text. The cutoffs are calibrated in two stages
(Angelopoulos et al., "Learn then Test", 2021):

1. A quarter of the labelled documents is used to propose a cutoff per rule. This defines a sequence of increasingly
   lenient rule sets, from the proposal at step 0 to one that rejects nothing.
2. The rest form the holdout set. Each stratum moves to the next stricter step as long as an exact binomial test shows
   that the step's false rejection rate is low enough. Fixed-sequence testing needs no correction within a stratum, and
   a Bonferroni correction is applied across strata.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reeltrack.llm.arrays import Words, distinct_rows, slice_batches
from reeltrack.llm.corpus import row_key, sanitise_text, exclude_keys
from reeltrack.operators.joins import broadcast_if_small, skew_join
from reeltrack.sources.scratch import checkpoint

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNT_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_upper_words", "n_letterless_words"),
)

# The numerator and denominator columns of each rule's ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "upper_words": ("n_upper_words", "n_words"),
    "letterless_words": ("n_letterless_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}

_HISTOGRAM_BINS = 200
_CALIBRATION_STEPS = 50
_PROPOSAL_SPLIT_MODULUS = 4
# When proposing cutoffs, rejecting one good document costs as much as keeping this many bad ones.
_FALSE_REJECTION_COST = 50


@dataclass(frozen=True)
class Calibration:
    """The proposed cutoff per rule, and a result row for each stratum with good documents in the holdout set.

    ``strata`` holds the selected calibration step (``rung``), its ``cutoffs``, the number of good holdout documents
    (``n_good``) and how many of those are rejected (``n_rejected``).
    """

    proposal: Mapping[str, float]
    strata: DataFrame
    n_strata: int


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return each row's ``key``, ``stratum``, ``COUNT_COLUMNS`` and ``base_failed`` (too short or too repetitive).

    Words are split on ASCII whitespace. ``n_symbols`` counts the characters ``#*$%&|<>``, ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in any trigram that occurs more
    than once in the text.
    """
    texts = docs.select(
        row_key(),
        F.struct(F.col(stratum).cast("string").alias("name")).alias("stratum"),
        sanitise_text(),
    )
    schema = StructType(
        [
            *texts.schema.fields[:-1],
            *(StructField(name, LongType()) for name in COUNT_COLUMNS),
        ]
    )
    metrics = texts.mapInArrow(
        lambda batches: map(_count, slice_batches(batches, "text")), schema
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.split(batch["text"])
    lines = Words.of_lists(pc.split_pattern(batch["text"], "\n"))

    def sum_over_words(values: pa.Array) -> np.ndarray:
        return words.sum_per_text(values.to_numpy(zero_copy_only=False)[words.ids])

    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy()[
            lines.ids
        ]
        > 0
    )
    is_duplicate = has_word.copy()
    is_duplicate[distinct_rows(lines.owners(), lines.ids)[0]] = False

    starts = words.windows(3)
    _, trigram_ids = distinct_rows(
        words.owners()[starts], *(words.ids[starts + offset] for offset in range(3))
    )
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True

    counts = {
        "n_words": words.counts,
        "word_chars": sum_over_words(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_over_words(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_dup_lines": lines.sum_per_text(is_duplicate),
        "n_repeat_words": words.sum_per_text(is_repeated),
        "n_lines": lines.sum_per_text(has_word),
        "n_upper_words": sum_over_words(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": sum_over_words(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
    }
    return pa.record_batch({"key": batch["key"], "stratum": batch["stratum"], **counts})


def calibrate(
    metrics: DataFrame, labels: DataFrame, max_false_rejection: float, risk: float
) -> Calibration:
    """Calibrate the cutoffs on all labelled documents that pass the base rules.

    With probability at least ``1 - risk``, the false rejection rate among documents that pass the base rules is at most
    ``max_false_rejection`` in all strata simultaneously, provided that the labelled documents are a random sample.
    Duplicate rows add no evidence and are counted once.
    """
    doc_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    passing = metrics.where(~F.col("base_failed")).select("*", "key.doc_id")
    labelled = checkpoint(skew_join(passing, doc_labels, "doc_id").distinct())
    # Split by text hash so that duplicates of a document end up in the same split.
    in_proposal_split = F.pmod("key.text_hash", F.lit(_PROPOSAL_SPLIT_MODULUS)) == 0
    proposal = _propose_cutoffs(labelled.where(in_proposal_split))

    holdout = labelled.where(~in_proposal_split & F.col("good"))
    histogram = checkpoint(
        holdout.groupBy(
            "stratum.name", _first_passing_step(proposal).alias("rung")
        ).count()
    )
    n_strata = histogram.select("name").distinct().count()

    def select_step(steps: pd.DataFrame) -> pd.DataFrame:
        n_good = int(steps["count"].sum())
        rejected = n_good - np.cumsum(
            np.bincount(steps["rung"], steps["count"], _CALIBRATION_STEPS + 1)
        ).astype(int)
        step = _CALIBRATION_STEPS
        while (
            step
            and binomial_cdf(rejected[step - 1], n_good, max_false_rejection)
            <= risk / n_strata
        ):
            step -= 1
        return (
            steps[["name"]]
            .head(1)
            .assign(rung=step, n_good=n_good, n_rejected=rejected[step])
        )

    strata = histogram.groupBy("name").applyInPandas(
        select_step, "name string, rung int, n_good long, n_rejected long"
    )
    cutoffs = [
        (cutoff + (1 - cutoff) * F.col("rung") / _CALIBRATION_STEPS).alias(rule)
        for rule, cutoff in proposal.items()
    ]
    with_cutoffs = strata.withColumns(
        {"stratum": F.struct("name"), "cutoffs": F.struct(*cutoffs)}
    )
    return Calibration(proposal, with_cutoffs.drop("name"), n_strata)


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Return the median of the lowest-cost cutoffs for each rule. Only a fixed-size histogram is collected."""
    bins = F.array(*(F.ceil(_rule_ratio(rule) * _HISTOGRAM_BINS) for rule in RULES))
    bin_counts = (
        labelled.select(F.posexplode(bins), F.col("good").cast("int"))
        .groupBy("pos", "good", "col")
        .count()
    )
    histogram = np.zeros((len(RULES), 2, _HISTOGRAM_BINS + 1), np.int64)
    for rule, good, bin_idx, count in bin_counts.collect():
        histogram[rule, good, bin_idx] = count
    proposal = {}
    for rule, (bad_kept, good_kept) in zip(RULES, histogram.cumsum(axis=2)):
        cost = bad_kept + _FALSE_REJECTION_COST * (good_kept[-1] - good_kept)
        best_bins = np.flatnonzero(cost == cost.min())
        proposal[rule] = (
            1.0
            if best_bins[-1] == _HISTOGRAM_BINS
            else int(best_bins[len(best_bins) // 2]) / _HISTOGRAM_BINS
        )
    return proposal


def _first_passing_step(proposal: Mapping[str, float]) -> Column:
    excesses = [
        (_rule_ratio(rule) - cutoff) / (1 - cutoff)
        for rule, cutoff in proposal.items()
        if cutoff < 1
    ]
    return F.ceil(F.array_max(F.array(F.lit(0.0), *excesses)) * _CALIBRATION_STEPS)


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact binomial probability ``P(X <= successes)``."""
    steps = np.arange(1, successes + 1)
    log_ratios = np.log((trials - steps + 1) / steps) + np.log(
        probability / (1 - probability)
    )
    log_terms = trials * np.log1p(-probability) + np.append(0, np.cumsum(log_ratios))
    return float(np.exp(np.logaddexp.reduce(log_terms)))


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
) -> DataFrame:
    """Return the ``compute_quality_metrics`` columns, plus ``kept``: whether the base and calibrated rules pass.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values and null ids are ignored, and a
    document with both labels counts as good. A stratum with too few labels for the guarantee uses only the base rules;
    null is treated as a regular stratum. A ratio equal to its cutoff passes.

    Each input row produces one output row, including duplicates and null ids. Null or empty text fails the base rules,
    and long text is never truncated. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < max_false_rejection < 1 and 0 < risk < 1):
        raise ValueError("max_false_rejection and risk must lie between 0 and 1")
    metrics = checkpoint(compute_quality_metrics(docs, stratum))
    calibration = calibrate(metrics, labels, max_false_rejection, risk)
    stratum_steps = broadcast_if_small(
        calibration.strata.select("stratum", "rung"), calibration.n_strata
    )
    passes = _first_passing_step(calibration.proposal) <= F.coalesce(
        "rung", F.lit(_CALIBRATION_STEPS)
    )
    joined = skew_join(metrics, stratum_steps, "stratum", "left")
    return joined.select(
        *metrics.columns, (~F.col("base_failed") & passes).alias("kept")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    return exclude_keys(
        docs, evaluate_quality(docs, labels, **settings).where(~F.col("kept"))
    )
