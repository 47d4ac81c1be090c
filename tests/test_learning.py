"""Tests that the models beat their baselines on held-out rows without data leakage."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from reeltrack.definitions import get_definition_sql
from reeltrack.learning.genres import suggest_genre
from reeltrack.learning.revenue import estimate_revenue
from reeltrack.learning.tomorrow import forecast_popularity, predict_leavers
from reeltrack.learning.training import ModelFolder
from tests.building import make_snapshot, make_title, write_tables
from tests.comparing import assert_rows, assert_same, run_sql

# Maps each job to its prediction columns and the name of the SQL definition for its remaining columns.
KNOWN_COLUMNS = {
    predict_leavers: (["leave_probability"], "leaver_labels"),
    forecast_popularity: (["forecast"], "next_day_popularity"),
    estimate_revenue: (["estimated_revenue"], "revenue_splits"),
    suggest_genre: (["suggested_genre", "is_hit"], "genre_splits"),
}


def load_saved_scores(spark, model_dir) -> dict:
    return ModelFolder(spark, "any", str(model_dir)).scores()


@pytest.mark.parametrize("job", KNOWN_COLUMNS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_all_edge_case_rows_are_scored(request, spark, tables, job):
    input_dir = request.getfixturevalue(tables)
    prediction_columns, definition_name = KNOWN_COLUMNS[job]
    result = job(spark, input_dir).toArrow()
    assert_same(
        result.drop_columns(prediction_columns),
        run_sql(input_dir, get_definition_sql(definition_name)),
    )
    for value in result[prediction_columns[0]].to_pylist():
        assert value if isinstance(value, str) else 0 <= value < math.inf


def test_leaver_classifier_beats_baseline(spark, sample, tmp_path):
    predictions = predict_leavers(spark, sample, str(tmp_path)).dropna().toArrow()
    did_leave = predictions["did_leave"].to_numpy()
    probabilities = predictions["leave_probability"].to_numpy()
    roc_auc = np.mean(probabilities[did_leave][:, None] > probabilities[~did_leave])
    scores = load_saved_scores(spark, tmp_path)
    assert roc_auc >= 0.8
    assert scores["roc_area"] == pytest.approx(roc_auc, abs=0.005)
    assert scores["squared_error"] == pytest.approx(
        np.mean((probabilities - did_leave) ** 2)
    )
    assert scores["squared_error"] <= 0.9 * scores["baseline_squared_error"]


def test_forecast_beats_naive_baseline(spark, sample, tmp_path):
    rows = forecast_popularity(spark, sample, str(tmp_path)).dropna().collect()
    error = np.mean([abs(math.log(row.forecast / float(row.actual))) for row in rows])
    baseline_error = np.mean(
        [abs(math.log(row.popularity / row.actual)) for row in rows]
    )
    assert error <= 0.97 * baseline_error
    expected = {
        "test_rows": len(rows),
        "mean_log_error": error,
        "baseline_mean_log_error": baseline_error,
    }
    assert load_saved_scores(spark, tmp_path) == pytest.approx(expected)


@pytest.mark.parametrize(
    "job", [predict_leavers, forecast_popularity], ids=lambda job: job.__name__
)
def test_predictions_do_not_depend_on_future_data(spark, sample, tmp_path, job):
    rows = pq.read_table(f"{sample}/stg_popularity.parquet").to_pylist()
    past_rows = [row for row in rows if row["load_date"] < "2024-02-25"]
    altered_future_rows = [
        row | {"popularity": 1.0}
        for row in rows[::2]
        if row["load_date"] >= "2024-02-25"
    ]
    predictions = []
    for input_dir in (
        sample,
        write_tables(tmp_path, stg_popularity=past_rows + altered_future_rows),
    ):
        predictions.append(
            {
                row[:2]: row[-1]
                for row in job(spark, input_dir)
                .filter("load_date < '2024-02-25'")
                .collect()
            }
        )
    assert predictions[0] and predictions[0] == pytest.approx(predictions[1])


def test_short_history_falls_back_to_baseline_predictions(spark, tmp_path):
    input_dir = write_tables(tmp_path, stg_popularity=make_snapshot(1, a=4))
    assert_rows(
        predict_leavers(spark, input_dir).select("did_leave", "leave_probability"),
        [(None, 0.5)],
    )
    assert_rows(
        forecast_popularity(spark, input_dir).select("actual", "forecast"),
        [(None, 4.0)],
    )


def test_constant_history_predicts_no_change(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        stg_popularity=[row for day in range(1, 11) for row in make_snapshot(day, a=4)],
    )
    assert all(
        row.leave_probability < 0.1
        for row in predict_leavers(spark, input_dir).collect()
    )
    assert all(
        row.forecast == pytest.approx(4)
        for row in forecast_popularity(spark, input_dir).collect()
    )


def test_revenue_model_beats_median_baseline_without_label_leakage(
    spark, sample, tmp_path
):
    rows = estimate_revenue(spark, sample, str(tmp_path / "model")).collect()
    train_median = np.median([row.revenue for row in rows if row.split == "train"])
    held_out = {row.content_id: row for row in rows if row.split == "test"}
    error = np.median(
        [
            abs(math.log(row.estimated_revenue / row.revenue))
            for row in held_out.values()
        ]
    )
    assert error <= 0.7 * np.median(
        [abs(math.log(train_median / row.revenue)) for row in held_out.values()]
    )
    assert load_saved_scores(spark, tmp_path / "model")[
        "median_log_error"
    ] == pytest.approx(error, rel=0.1)

    details = pq.read_table(f"{sample}/content_detail.parquet").to_pylist()
    masked_details = [
        row | {"revenue": 1} if row["content_id"] in held_out else row
        for row in details
    ]
    masked_estimates = estimate_revenue(
        spark, write_tables(tmp_path / "hidden", content_detail=masked_details)
    ).collect()
    assert {row[0]: row[-1] for row in masked_estimates} == pytest.approx(
        {row[0]: row[-1] for row in rows}
    )


def test_genre_suggestions_meet_minimum_hit_rate(spark, sample, tmp_path):
    tags = {
        tuple(row.values())
        for row in pq.read_table(f"{sample}/content_genre.parquet").to_pylist()
    }
    rows = (
        suggest_genre(spark, sample, str(tmp_path)).filter("split = 'test'").collect()
    )
    hits = [(row.content_id, row.suggested_genre) in tags for row in rows]
    assert [row.is_hit for row in rows] == hits
    assert load_saved_scores(spark, tmp_path)["hit_rate"] == pytest.approx(
        np.mean(hits)
    )
    assert np.mean(hits) >= 0.6


def test_genre_model_fits_train_split_only_and_reads_full_overview_ignoring_case(
    spark, tmp_path
):
    examples = [("Drama", "a family", None)] * 40 + [("Western", "a horse", None)] * 8
    examples += [("Musical", "a song", "2023-01-01")] * 60
    details = [
        make_title(f"t{n}", overview=text, release_date=date)
        for n, (_, text, date) in enumerate(examples)
    ]
    genres = [
        dict(content_id=f"t{n}", genre_name=genre)
        for n, (genre, _, _) in enumerate(examples)
    ]
    untagged_overviews = {
        "long": "and then " * 5000 + "a HORSE",
        "unseen": "song",
        "wordless": "?!",
    }
    details += [
        make_title(content_id, overview=text)
        for content_id, text in untagged_overviews.items()
    ]
    suggestions_df = suggest_genre(
        spark, write_tables(tmp_path, content_detail=details, content_genre=genres)
    )
    untagged_df = suggestions_df.filter("split = 'untagged'").drop("split")
    assert_rows(
        untagged_df,
        [
            ("long", "Western", None),
            ("unseen", "Drama", None),
            ("wordless", "Drama", None),
        ],
    )
