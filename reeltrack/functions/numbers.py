"""Error-tolerant numeric parsing and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

# Wide enough for sums and differences of two bigint values.
WHOLE_DECIMAL_TYPE = "decimal(20,0)"
# Preserves a rating's full precision, with headroom to multiply a sum of ratings without rounding.
_EXACT_DECIMAL_TYPE = "decimal(32,16)"


def numeric_text(text: Column) -> Column:
    """Parse a numeric string as a double; null if invalid. A plain cast would also accept 'NaN' and '7d'."""
    return F.when(text.rlike(_NUMERIC_TEXT), text.try_cast("double"))


def divide_and_round(dividend: Column, divisor: Column) -> Column:
    """Divide a decimal by a positive integer, rounding half away from zero; null if the divisor is 0.

    Dividing and then rounding would round twice, because Spark limits a decimal quotient to six decimal places.
    """
    divisor = F.nullif(divisor, F.lit(0)).cast(WHOLE_DECIMAL_TYPE)
    magnitude = F.call_function("div", F.abs(dividend) * 2 + divisor, divisor * 2)
    return magnitude * F.signum(dividend).cast("long")


def exact_sum(value: Column) -> Column:
    """Sum ratings, or partial sums of them, exactly. Doubles are cast to decimal by their string representation."""
    return F.sum(value.try_cast(_EXACT_DECIMAL_TYPE)).try_cast(_EXACT_DECIMAL_TYPE)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return the exact mean, rounded half up to one decimal place."""
    return divide_and_round(total * 10, count) / 10


def return_on_investment(revenue: Column, budget: Column) -> Column:
    """Return profit divided by budget. Null revenue counts as zero; a null or zero budget gives null."""
    return F.try_divide(profit(revenue, budget).cast("double"), budget.cast("double"))


def profit(revenue: Column, budget: Column) -> Column:
    return F.coalesce(revenue, F.lit(0)).cast(WHOLE_DECIMAL_TYPE) - budget.cast(
        WHOLE_DECIMAL_TYPE
    )


def within(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to the range [``lower``, ``upper``], preserving nulls."""
    return (
        F.when(value < lower, float(lower))
        .when(value > upper, float(upper))
        .otherwise(value)
    )
