"""Field types and validation rules for building record contracts.

Spark's casts accept extra whitespace, partial dates and literals such as ``inf``, so every type first checks the
text against its exact format.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    datediff,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring,
    upper,
    when,
)

from payerlake.functions.numbers import MONEY_TYPE
from payerlake.operators.validation import TEXT, Cell, FieldType, Rule

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_MIDNIGHT = r"[T ]00:00:00"
_UNSIGNED_NUMBER = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NEGATIVE_NUMBER = r"-[0.]*+[1-9]"
# Matches everything except significant digits: sign, leading and trailing zeros, exponent and decimal point.
_INSIGNIFICANT_CHARS = r"\A[-+0.]++|(?<![0.])[0.]++(?![1-9])|[eE].*|\."


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def _date_type(pattern: str) -> FieldType:
    def parse(text: Column) -> Column:
        return when(
            text.rlike(_anchor_pattern(pattern)),
            substring(text, 1, 10).try_cast("date"),
        )

    return FieldType(parse, "Input should be a valid date")


def _parse_amount(text: Column) -> Column:
    # Rounding 1e-999999999 as a decimal would expand its exponent, so short-circuit values far below a cent to 0.
    is_negligible = (text.contains("e") | text.contains("E")) & (
        text.try_cast("double") < 0.001
    )
    is_well_formed = text.rlike(
        _anchor_pattern(f"(?!{_NEGATIVE_NUMBER})[+-]?{_UNSIGNED_NUMBER}")
    )
    return when(is_well_formed, when(is_negligible, "0").otherwise(text)).try_cast(
        MONEY_TYPE
    )


def _amount_message(text: Column) -> Column:
    is_negative = text.rlike(
        _anchor_pattern(f"(?={_NEGATIVE_NUMBER})-{_UNSIGNED_NUMBER}")
    )
    return when(is_negative, "Input should be greater than or equal to 0").otherwise(
        "Input should be a valid number"
    )


UPPER_TEXT = FieldType(upper, TEXT.message)
"""Text converted to uppercase."""

LOWER_TEXT = FieldType(lower, TEXT.message)
"""Text converted to lowercase."""

STRICT_DATE = _date_type(_DATE_PATTERN)
"""A valid calendar date in yyyy-MM-dd format."""

DATE = _date_type(f"{_DATE_PATTERN}(?:{_MIDNIGHT})?")
"""A valid calendar date in yyyy-MM-dd format, with an optional 00:00:00 time component."""

AMOUNT = FieldType(_parse_amount, _amount_message)
"""A non-negative decimal that fits `MONEY_TYPE` after rounding half up to cents."""

FLAG = FieldType(
    lambda text: lower(coalesce(text, lit(""))).isin("true", "1"),
    "Input should be a valid boolean",
)
"""True for ``true`` (case-insensitive) and ``1``; false for everything else, including null."""


def one_of(field: str, allowed: Sequence[str]) -> Rule:
    def format_message(text: Column) -> Column:
        return concat(lit(f"Value error, invalid {field} '"), text, lit("'"))

    return Rule("allowed", lambda cell: ~cell.value.isin(*allowed), format_message)


def min_length(length: int) -> Rule:
    message = (
        f"String should have at least {length} character{'s' if length > 1 else ''}"
    )
    return Rule("length", lambda cell: F.length(cell.text) < length, message)


def max_length(length: int) -> Rule:
    message = (
        f"String should have at most {length} character{'s' if length > 1 else ''}"
    )
    return Rule("length", lambda cell: F.length(cell.text) > length, message)


def matches(pattern: str) -> Rule:
    """Require the entire text to match a Java regular expression."""
    return Rule(
        "format",
        lambda cell: ~cell.text.rlike(_anchor_pattern(pattern)),
        f"String should match pattern '{pattern}'",
    )


def not_before(field: str, start_field: str) -> Rule:
    message = f"Value error, {field} precedes {start_field}"
    return Rule(
        "range", lambda cell, start: cell.value < start.value, message, (start_field,)
    )


def days_after(start_field: str, min_days: int, max_days: int) -> Rule:
    def is_violated(cell: Cell, start: Cell) -> Column:
        return ~datediff(cell.value, start.value).between(min_days, max_days)

    return Rule(
        "range",
        is_violated,
        f"Value error, not {min_days} to {max_days} days after {start_field}",
        (start_field,),
    )


def _numeric_sort_key(text: Column) -> Column:
    """Return a sort key that orders non-negative numeric strings by value, at arbitrary precision."""
    digits = regexp_replace(text, _INSIGNIFICANT_CHARS, "")
    exponent = coalesce(
        regexp_extract(text, "[eE](.*)", 1).try_cast("decimal(37,0)"), lit(0)
    )
    # Count the digits before the decimal point, minus the leading zeros on either side of it.
    leading_zeros = F.length(replace(regexp_extract(text, "[-+0.]*", 0), lit(".")))
    point_offset = F.length(regexp_extract(text, r"[-+\d]*", 0)) - leading_zeros
    return struct(
        when(digits != "", exponent + point_offset).alias("magnitude"),
        digits.alias("digits"),
    )


def amount_at_most(field: str, limit_field: str) -> Rule:
    """Require ``field <= limit_field``. Compares unrounded amounts, so an excess of a fraction of a cent fails."""

    def is_violated(cell: Cell, limit: Cell) -> Column:
        needs_tiebreak = (cell.value == limit.value) & (cell.text != limit.text)
        return when(
            needs_tiebreak, _numeric_sort_key(cell.text) > _numeric_sort_key(limit.text)
        ).otherwise(cell.value > limit.value)

    return Rule(
        "range",
        is_violated,
        f"Value error, {field} exceeds {limit_field}",
        (limit_field,),
    )
