"""Tests for column expressions against hand-written expected values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reeltrack.functions import dates, labels, numbers, payloads, text
from tests.building import make_df


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against cases of the form (*args, expected)."""

    def assert_cases(func, arg_types: str, *cases: tuple) -> None:
        schema = ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(arg_types.split())
        )
        input_df = make_df(spark, schema, [case[:-1] for case in cases])
        results = input_df.select(func(*map(F.col, input_df.columns))).collect()
        assert [result for (result,) in results] == [case[-1] for case in cases]

    return assert_cases


def test_parses_only_complete_valid_dates(check):
    invalid_dates = [
        None,
        "",
        "TBA",
        "2019",
        "2021-07",
        "2023-02-29",
        "2024-2-09",
        "2024-02-09 ",
        "2024-02-09\n",
    ]
    check(
        dates.exact_date,
        "string",
        ("2024-02-29", dt.date(2024, 2, 29)),
        *((value, None) for value in invalid_dates),
    )
    check(
        dates.leading_date,
        "string",
        ("2024-02-29T23:59:59-08:00", dt.date(2024, 2, 29)),
        ("2024-02-1T06", None),
    )


def test_countdown_respects_leap_days_and_month_ends(check):
    check(
        lambda start, end: labels.countdown_label(
            *dates.time_until(start.cast("date"), end.cast("date"))
        ),
        "string string",
        ("2024-02-29", "2024-02-29", "Same Day"),
        ("2024-02-29", "2025-02-28", "11 mths 30 days"),
        ("2024-02-29", "2025-03-01", "1 yrs 1 days"),
        ("2024-02-29", "2028-02-29", "4 yrs"),
        ("2024-01-31", "2024-02-29", "29 days"),
        ("2024-01-31", "2024-03-01", "1 mths 1 days"),
    )


def test_duration_label_formats_hours_and_minutes(check):
    expected_labels = {
        None: "-",
        0: "0m",
        45: "45m",
        60: "1h",
        61: "1h 1m",
        6000: "100h",
    }
    check(labels.duration_label, "int", *expected_labels.items())


def test_change_label_inverts_sign_of_rank_change(check):
    check(
        labels.change_label,
        "int",
        (-3, "+3"),
        (2, "-2"),
        (999, "-999"),
        (0, ""),
        (None, ""),
    )


def test_abbreviated_numbers_round_half_up(check):
    check(
        labels.votes_label,
        "long",
        (999, "999"),
        (1250, "1.3K"),
        (999_999, "1000.0K"),
        (10**9, None),
        (None, None),
    )
    check(
        labels.money_label,
        "long",
        (0, "$0"),
        (1_049_999, "$1.0M"),
        (10**9, None),
        (1_450_000_000, "$1.5B"),
    )
    check(
        labels.episode_votes_label,
        "long",
        (0, "0"),
        (1000, "1.0 K"),
        (3 * 10**9, "3000.0 M"),
    )


def test_return_on_investment(check):
    check(
        numbers.return_on_investment,
        "long long",
        (150, 100, 0.5),
        (None, 10, -1.0),
        (5, 0, None),
        (5, None, None),
    )
    check(
        labels.roi_label,
        "long long",
        (145, 100, "%45.0"),
        (7, 8, "-%12.5"),
        (9_999, 10_000, "%0.0"),
        (1_999, 2_000, "-%0.1"),
        (10**12 + 499_999_999, 10**12, "%0.0"),
        (5, 0, None),
    )


def test_overviews_are_truncated_by_code_points(check):
    emoji = "\U0001f3ac"
    cases = [
        (emoji * 299, emoji * 299),
        *((emoji * length, emoji * 300 + "..") for length in (300, 301)),
    ]
    check(labels.short_overview, "string", (None, None), ("", ""), *cases)


def test_type_role_and_flag_labels(check):
    check(
        labels.type_label,
        "string",
        ("tvMovie", "Movie"),
        ("short", "TV-Series"),
        (None, "TV-Series"),
    )
    roles = {
        "production_designer": "Production Designer",
        "co-producer": "Co-Producer",
        "ACTRESS": "Actress",
    }
    check(
        labels.role_label,
        "string",
        *roles.items(),
        ("éditeur 2nd", "Éditeur 2Nd"),
        ("", ""),
        (None, None),
    )
    check(labels.flag_label, "boolean", (True, "TRUE"), (False, "FALSE"), (None, None))


def test_episode_key_zero_pads_without_truncating(check):
    check(
        text.episode_key,
        "string int int",
        ("ct1", 0, 9, "ct1_S00_E09"),
        ("ct1", 1, 10, "ct1_S01_E10"),
        ("ct1", 1, 100, "ct1_S01_E100"),
        ("ct1", None, 1, None),
    )


def test_numeric_text_parses_only_decimal_numbers(check):
    invalid_numbers = [None, "", "N/A", "7,5", "NaN", "Infinity", "7d", "0x1p3"]
    check(
        numbers.numeric_text,
        "string",
        (" 7.5 ", 7.5),
        ("-1e1", -10.0),
        *((value, None) for value in invalid_numbers),
    )


def test_json_shape_classifies_valid_blank_and_malformed_documents(check):
    # Synthetic, deliberately malformed documents.
    malformed = [
        "",
        "7",
        '"text"',
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        "{'a': 1}",
        '{"a": 1,}',
        "{} {}",
        '{"a": NaN}',
    ]
    check(
        payloads.json_shape,
        "string",
        *(
            (document, payloads.OBJECT)
            for document in ['{"a": null}', '\n{ "": 1 } ', '{"a": 1, "a": 2}']
        ),
        *((document, payloads.ARRAY) for document in ["[]", " [null]"]),
        *((document, payloads.BLANK) for document in [None, " null", "{}", "{\n}"]),
        *(
            (document, payloads.MALFORMED)
            for document in [*malformed, '{"a": 1}, "b": 2']
        ),
    )
