"""Calendars and the year, quarter, month, day drill-down hierarchy. Labels are in English regardless of locale."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrack.functions.dates import format_month_day

FIRST_DATE = dt.date(2020, 1, 1)
LAST_DATE = dt.date(2030, 12, 31)
DATE_LEVELS = ("year", "quarter_no", "quarter", "month_no", "month", "day")


def build_date_dimension(
    spark: SparkSession, start: dt.date = FIRST_DATE, end: dt.date = LAST_DATE
) -> DataFrame:
    """Build a date dimension with one labelled row per ``calendar_date`` from ``start`` to ``end``, inclusive."""
    offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    day = F.col("calendar_date")
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("calendar_date")
    ).select(
        day,
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.date_format(day, "MMM").alias("month_name_short"),
        format_month_day(day).alias("month_day"),
        F.dayofweek(day).alias("day_of_week"),
        F.date_format(day, "EEE").alias("day_name_short"),
    )


def drill_path(day: Column) -> dict[str, Column]:
    """Return the numeric date part for each level of the hierarchy, coarsest first."""
    return {
        "year": F.year(day),
        "quarter_no": F.quarter(day),
        "month_no": F.month(day),
        "day": F.day(day),
    }


def date_levels(day: Column) -> dict[str, Column]:
    """Return the hierarchy's numeric date parts and their labels, keyed by the names in ``DATE_LEVELS``."""
    labels = {
        "quarter": F.concat(F.lit("Qtr "), F.quarter(day)),
        "month": F.date_format(day, "MMMM"),
    }
    return drill_path(day) | labels


def build_full_year_calendars(dates: DataFrame, group: str) -> DataFrame:
    """Build a labelled calendar per ``group``, covering the full years from its first to its last ``calendar_date``."""
    day = F.col("calendar_date")
    year_ranges = dates.groupBy(group).agg(
        F.sequence(F.year(F.min(day)), F.year(F.max(day))).alias("years")
    )
    years = year_ranges.select(group, F.explode("years").alias("year"))
    days_of_year = F.sequence(
        F.make_date("year", F.lit(1), F.lit(1)),
        F.make_date("year", F.lit(12), F.lit(31)),
    )
    days = years.select(group, F.explode(days_of_year).alias("calendar_date"))
    return days.withColumns(date_levels(day)).select(group, day, *DATE_LEVELS)
