"""Display formatting for report values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltrack.functions.numbers import WHOLE_DECIMAL_TYPE, profit, divide_and_round
from reeltrack.functions.text import capitalise_words

MOVIE = "Movie"
SERIES = "TV-Series"
NO_VALUE = "-"
OVERVIEW_LENGTH = 300

THOUSAND = 1_000
MILLION = 1_000_000
BILLION = 1_000_000_000


def _concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and string literals; null if any column is null."""
    return F.concat(
        *(
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        )
    )


def coalesce_with_dash(text: Column) -> Column:
    return F.coalesce(text, F.lit(NO_VALUE))


def type_label(content_type: Column) -> Column:
    """Label content types containing 'movie' as movies and everything else as series."""
    return F.when(F.lower(content_type).contains("movie"), MOVIE).otherwise(SERIES)


def role_label(role_type: Column) -> Column:
    """Like 'Production Designer'."""
    return capitalise_words(F.replace(role_type, F.lit("_"), F.lit(" ")))


def episode_label(episode_type: Column, is_series_finale: Column) -> Column:
    """Map an episode type to its display label; null for unrecognised types."""
    normalised_type = F.lower(episode_type)
    return (
        F.when(
            normalised_type == "finale",
            F.when(is_series_finale, "Final").otherwise("Season Final"),
        )
        .when(normalised_type == "mid_season", "Mid-Season")
        .when(normalised_type == "standard", "Normal")
        .when(normalised_type.isNull(), NO_VALUE)
    )


def flag_label(flag: Column) -> Column:
    """Format a boolean as 'TRUE' or 'FALSE'."""
    return F.when(flag, "TRUE").when(~flag, "FALSE")


def date_label(date: Column, separator: str = "/") -> Column:
    """Format a date with the day first, e.g. '09/02/2024'."""
    return F.date_format(date, separator.join(["dd", "MM", "yyyy"]))


def short_overview(overview: Column) -> Column:
    """Truncate a card's overview to ``OVERVIEW_LENGTH``, appending '..' if it reaches that limit."""
    truncated = F.substring(overview, 1, OVERVIEW_LENGTH)
    return F.when(
        F.length(truncated) == OVERVIEW_LENGTH, _concat_parts(truncated, "..")
    ).otherwise(overview)


def duration_label(minutes: Column) -> Column:
    """Format a duration, e.g. '45m', '2h' or '1h 5m'; a dash if null."""
    hours_part = F.when(
        minutes >= 60, _concat_parts(F.call_function("div", minutes, F.lit(60)), "h")
    )
    minutes_part = F.when(minutes < 60, _concat_parts(minutes, "m")).when(
        minutes % 60 != 0, _concat_parts(minutes % 60, "m")
    )
    return F.when(minutes.isNull(), NO_VALUE).otherwise(
        F.concat_ws(" ", hours_part, minutes_part)
    )


def countdown_label(years: Column, months: Column, days: Column) -> Column:
    """Format a countdown, e.g. '1 yrs 12 days' or 'Same Day'."""
    units = {"yrs": years, "mths": months, "days": days}
    parts = [
        F.when(amount > 0, _concat_parts(amount, " ", unit))
        for unit, amount in units.items()
    ]
    return F.when(
        F.greatest(years, months, days) > 0, F.concat_ws(" ", *parts)
    ).otherwise("Same Day")


def change_label(rank_change: Column) -> Column:
    """Format positions gained, e.g. '+3' or '-2'; empty if unchanged. A negative ``rank_change`` is a gain."""
    gain = _concat_parts("+", -rank_change)
    loss = _concat_parts("-", rank_change)
    return F.when(rank_change < 0, gain).when(rank_change > 0, loss).otherwise("")


def _tenths_to_decimal(tenths: Column) -> Column:
    return (tenths.cast(WHOLE_DECIMAL_TYPE) / 10).cast("decimal(20,1)")


def _format_in_units(amount: Column, unit: int, suffix: str) -> Column:
    return _concat_parts(
        _tenths_to_decimal(
            divide_and_round(amount.cast(WHOLE_DECIMAL_TYPE), F.lit(unit // 10))
        ),
        suffix,
    )


def votes_label(votes: Column) -> Column:
    """Format a vote count, e.g. '950', '1.3K' or '2.0M'. The report defines no format for a billion or more."""
    return (
        F.when(votes < THOUSAND, _concat_parts(votes))
        .when(votes < MILLION, _format_in_units(votes, THOUSAND, "K"))
        .when(votes < BILLION, _format_in_units(votes, MILLION, "M"))
    )


def money_label(amount: Column) -> Column:
    """Format an amount, e.g. '$1.3K', '$2.0M' or '$1.5B'. The report defines no format for exactly one billion."""
    return _concat_parts(
        "$",
        F.when(amount > BILLION, _format_in_units(amount, BILLION, "B")).otherwise(
            votes_label(amount)
        ),
    )


def episode_votes_label(votes: Column) -> Column:
    """Format an episode's vote count, e.g. '950', '1.3 K' or '2.0 M'."""
    return (
        F.when(votes < THOUSAND, _concat_parts(votes))
        .when(votes < MILLION, _format_in_units(votes, THOUSAND, " K"))
        .otherwise(_format_in_units(votes, MILLION, " M"))
    )


def roi_label(revenue: Column, budget: Column) -> Column:
    """Format return on investment with a leading percent sign, e.g. '%45.0' or '-%12.5'."""
    numerator = profit(revenue, budget) * F.signum(budget).cast("byte")
    tenths = divide_and_round(numerator * 1000, F.abs(budget.cast(WHOLE_DECIMAL_TYPE)))
    return _concat_parts(
        F.when(tenths < 0, "-%").otherwise("%"), _tenths_to_decimal(F.abs(tenths))
    )


def decimal_label(number: Column, scale: int) -> Column:
    """Format a number to ``scale`` decimal places, rounding half away from zero, e.g. '7.0' or '-0.25'."""
    return number.try_cast(f"decimal(38,{scale})").cast("string")
