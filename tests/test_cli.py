"""Tests for the command-line interface."""

import datetime as dt

import pytest

from reeltrack import cli
from reeltrack.plans.runs import run_time
from tests.building import make_snapshot, write_tables
from tests.comparing import assert_rows


def test_runs_job_then_report_on_its_output(spark, tmp_path, capsys):
    raw_dir = write_tables(
        tmp_path / "raw",
        stg_popularity=make_snapshot(1, a=2, b=1) + make_snapshot(2, a=2),
    )
    gold_dir = str(tmp_path / "gold")
    report_dir = str(tmp_path / "streaks")
    cli.main(
        [
            "fact-popularity-backfill",
            raw_dir,
            "--gold-dir",
            gold_dir,
            "--order-by",
            "rank_change:desc",
            "--show=1",
        ],
        spark,
    )
    assert "999" in capsys.readouterr().out
    cli.main(["list-streaks", gold_dir, "--save", report_dir], spark)
    assert_rows(
        spark.read.parquet(report_dir).select("content_id", "days_listed"),
        [("a", 2), ("b", 1)],
    )


def test_options_are_parsed_using_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(["date-table", "gold", "--first", "2024-01-01"]).first == dt.date(
        2024, 1, 1
    )
    assert parse(["related-titles", "gold", "--threshold", "0.8"]).threshold == 0.8
    args = parse(
        [
            "measure-explorer",
            "model",
            "--by",
            "--slicers",
            '{"dim_genre.genre": ["Drama"]}',
        ]
    )
    assert (args.by, args.slicers) == ([], {"dim_genre.genre": ["Drama"]})
    with pytest.raises(SystemExit):
        parse(["landing-page", "gold", "--top", "ten"])


def test_run_start_defaults_to_current_time():
    run_start = run_time(
        cli.build_parser().parse_args(["daily-load", "landing"]).run_start
    ).replace(tzinfo=dt.UTC)
    assert abs(dt.datetime.now(dt.UTC) - run_start) < dt.timedelta(minutes=1)
