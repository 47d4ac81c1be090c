"""Strict date parsing and calendar arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def exact_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid. A plain cast would also accept '2021-07'."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def leading_date(text: Column) -> Column:
    """Parse the yyyy-MM-dd prefix of a timestamp string, returning null if invalid."""
    return exact_date(F.substring(text, 1, 10))


def format_month_day(date: Column) -> Column:
    """Format a date like 'Feb 09', in English regardless of locale."""
    return F.date_format(date, "MMM dd")


def time_until(start: Column, end: Column) -> tuple[Column, Column, Column]:
    """Return the interval from ``start`` to ``end`` as (years, months, days). Requires ``end >= start``."""
    calendar_months = F.months_between(
        F.trunc(end, "month"), F.trunc(start, "month")
    ).cast("int")
    months = calendar_months - (F.day(end) < F.day(start)).cast("int")
    return (
        F.floor(months / 12).cast("int"),
        F.pmod(months, F.lit(12)),
        F.datediff(end, F.add_months(start, months)),
    )
