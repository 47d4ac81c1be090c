"""End-to-end test of the daily load: failure, recovery and the next day's incremental run."""

from decimal import Decimal

import pytest

from reeltrack.plans import daily, publish
from tests.building import list_data_files, day, responses, make_snapshot, write_tables
from tests.comparing import assert_rows, assert_same


class SimulatedCrash(Exception):
    pass


def cut_power_after_titles(table: str) -> None:
    if table == "dim_content":
        raise SimulatedCrash


def build_raw_responses(**popularity: float) -> list[dict]:
    attempts = [
        ("movie_list", "1", 200, [{"id": name, "type": "movie"} for name in popularity])
    ]
    for name, score in popularity.items():
        attempts += [
            ("id_map", name, 200, {"extId": f"movie/{name}"}),
            (
                "title",
                name,
                200,
                {
                    "primaryTitle": name.upper(),
                    "genres": ["Drama"],
                    "cast": [{"id": "p1"}],
                },
            ),
            ("detail", f"movie/{name}", 200, {"popularity": score}),
        ]
    return responses(*attempts)


def test_daily_load_resumes_after_crash_and_loads_next_day_incrementally(
    spark, tmp_path
):
    day2_dir = write_tables(
        tmp_path / "tuesday",
        api_responses=build_raw_responses(a=5, b=7),
        stg_popularity=make_snapshot(1, a=9, z=1),
    )
    lake = tmp_path / "lake"
    baseline_lake = str(tmp_path / "undisturbed")
    run_start = f"{day(2)}T06:00:00.000Z"

    with pytest.raises(SimulatedCrash):
        daily.daily_load(
            spark,
            day2_dir,
            str(lake),
            run_start,
            "films",
            progress=cut_power_after_titles,
        )
    assert not (lake / "gold" / "fact_popularity").exists()
    assert not spark.catalog.databaseExists("films")
    staged_files = list_data_files(lake / "stg")
    (lake / "gold" / "dim_person" / "part-9.parquet").write_text(
        "a half-written file, made up for the test"
    )

    resumed_df = daily.daily_load(spark, day2_dir, str(lake), run_start, "films")
    assert_rows(
        resumed_df.drop("load_date"),
        [
            ("b", 1, Decimal(7), 0, True, False, True, "B"),
            ("a", 2, Decimal(5), 1, False, False, True, "A"),
            ("z", None, Decimal(0), 999, False, True, False, None),
        ],
    )
    assert list_data_files(lake / "stg") == staged_files
    daily.daily_load(spark, day2_dir, baseline_lake, run_start)
    assert_same(
        daily.lake_inventory(spark, str(lake)),
        daily.lake_inventory(spark, baseline_lake),
    )

    files_before_rerun = list_data_files(lake)
    daily.daily_load(spark, day2_dir, str(lake), run_start, "films")
    assert list_data_files(lake) == files_before_rerun

    day3_dir = write_tables(
        tmp_path / "wednesday", api_responses=build_raw_responses(c=1)
    )
    daily.daily_load(spark, day3_dir, str(lake), f"{day(3)}T06:00:00.000Z", "films")
    assert {
        name for name in files_before_rerun if "fact_popularity" in name
    } < list_data_files(lake)
    assert_rows(spark.sql("SELECT primary_title FROM films.dim_content"), [("C",)])
    daily_counts_df = (
        publish.publish_gold(spark, str(lake / "gold"), "films")
        .dropna()
        .drop("table_name")
    )
    assert_rows(daily_counts_df, [(day(1), 2), (day(2), 3), (day(3), 4)])

    files_before_rerun = list_data_files(lake)
    daily.daily_load(spark, day2_dir, str(lake), run_start, "films")
    with pytest.raises(ValueError, match="later run"):
        daily.daily_load(spark, day2_dir, str(lake), f"{day(2)}T18:00:00.000Z", "films")
    with pytest.raises(ValueError, match="run_start"):
        daily.daily_load(spark, day2_dir, str(lake))
    assert list_data_files(lake) == files_before_rerun

    with pytest.raises(ValueError, match="already names other data"):
        publish.register_gold(spark, f"{baseline_lake}/gold", "films")
