"""Money and ratio expressions. Monetary amounts stay decimal, and ratios are null on division by zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif, try_divide

from payerlake.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(22,2)"


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum a monetary column, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_money_or_zero(amount: ColumnOrName) -> Column:
    """Sum a monetary column, returning 0 if there are no non-null values."""
    return zero_if_null(sum_money(amount))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio of two exact values, using a single floating-point division."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def growth_rate(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Return the change as a fraction of the prior value."""
    return ratio(as_column(current) - as_column(prior), prior)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, precision: int, scale: int
) -> Column:
    """Return the exact quotient rounded once, half away from zero, to ``scale`` decimal places.

    Decimal division already rounds, and double rounding can make the last digit wrong. Integer division instead
    truncates the quotient after one guard digit, which is all that the final rounding needs.
    """
    scaled_numerator = as_column(numerator).cast("decimal(26,2)") * 10 ** (scale + 1)
    truncated_quotient = call_function(
        "div", scaled_numerator, nullif(as_column(denominator), lit(0))
    )
    return (truncated_quotient * Decimal(1).scaleb(-scale - 1)).cast(
        f"decimal({precision},{scale})"
    )


def percent(part: ColumnOrName, total: ColumnOrName, precision: int = 4) -> Column:
    """Return ``part`` as a percentage of ``total`` on a 0 to 100 scale, rounded to one decimal place."""
    return rounded_ratio(as_column(part) * 100, total, precision, 1)


def percent_of_count(count: ColumnOrName, percentage: Column | int) -> Column:
    """Return the given integer percentage of a count, rounded up."""
    return call_function("div", as_column(count) * percentage + 99, lit(100))
