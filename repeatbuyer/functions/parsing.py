"""Parse exported strings into typed columns. Unparseable values become null instead of raising."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    substr,
    try_to_timestamp,
    when,
)

from repeatbuyer.functions.dates import utc_time

# Missing-value markers written by spreadsheets and DataFrame libraries. Matched exactly, untrimmed.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts are too lenient ('6d', '0x1p3', '2011-3-7'), so values are validated by regex first.
# _NUMBER captures the sign, integer digits, fractional digits and exponent.
_NUMBER = r"\A\s*([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d+))?\s*\z"
_INTEGER = r"\A-?\d+\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_PADDING = r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"

_BIGINT_DIGITS = 19


def null_if_marker(column: str) -> Column:
    """Replace missing-value markers in a string column with null."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return expr(f"if({column} IN ({markers}), NULL, {column})")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(text, _PADDING, "")


def parse_double(text: Column) -> Column:
    """Parse a decimal number as a double; null if it is invalid or not finite."""
    number = when(text.rlike(_NUMBER), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def parse_integer(text: Column) -> Column:
    """A decimal number cut toward zero; null beyond 64 bits."""
    integer_part, _ = _split_at_decimal_point(text)
    return (
        when(text.rlike(_INTEGER), text)
        .when(text.rlike(_NUMBER), integer_part)
        .try_cast("bigint")
    )


def has_fraction(text: Column) -> Column:
    """Check whether ``parse_integer`` would truncate a non-zero fractional part."""
    _, fraction = _split_at_decimal_point(text)
    return ~text.rlike(_INTEGER) & fraction.rlike("[1-9]")


def parse_timestamp(text: Column, patterns: Sequence[str] = ()) -> Column:
    """A timestamp without time zone, written like ``2011-03-07 09:05:00`` or by ``patterns``."""
    standard = when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))
    # Parse as UTC to preserve times that fall in a DST gap of the session time zone.
    fallbacks = (
        try_to_timestamp(concat(text, lit(" Z")), lit(f"{p} X")) for p in patterns
    )
    return coalesce(standard, *map(utc_time, fallbacks))


def _split_at_decimal_point(number: Column) -> tuple[Column, Column]:
    """Split a numeric string into signed integer and fractional parts, after applying its exponent.

    The decimal point is shifted within the string because a double loses precision above 2**53.
    """
    sign, int_digits, frac_digits, exponent = (
        regexp_extract(number, _NUMBER, i) for i in (1, 2, 3, 4)
    )
    digits = concat(int_digits, frac_digits)
    shifted_pos = length(int_digits) + coalesce(exponent.try_cast("double"), lit(0.0))
    point_pos = greatest(
        lit(0), least(shifted_pos, length(digits) + _BIGINT_DIGITS)
    ).cast("int")
    integer_part = concat(sign, lit("0"), rpad(digits, point_pos, lit("0")))
    return integer_part, substr(digits, point_pos + 1)
