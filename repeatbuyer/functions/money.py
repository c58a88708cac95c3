"""Exact monetary sums, rounding and ratios.

Floating-point sums depend on row order, which can move a total across a half-cent rounding boundary
and a customer into another quartile. Totals that are rounded or ranked are therefore summed in
fixed-point *ticks*: integer ten-thousandths of a currency unit.
"""

from decimal import MAX_PREC, Decimal, localcontext

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    floor,
    lit,
    try_divide,
    when,
)

TICKS_PER_UNIT = 10_000
TICKS_TYPE = "decimal(38,0)"

# Doubles of this magnitude or greater have no fractional part.
_DOUBLE_INTEGER_THRESHOLD = 2**52

# Below this price, a double has enough precision to round safely to ticks.
_FAST_PATH_PRICE_LIMIT = 1e9


def line_revenue() -> Column:
    """Return quantity times unit price as a double, for totals that are reported unrounded."""
    return expr("quantity * unit_price")


def revenue_ticks(condition: str = "true") -> Column:
    """Sum revenue in ticks over the lines matching the SQL ``condition``. Expects clean lines.

    Prices are rounded to four decimals, and all later arithmetic is exact. The sum is null if no
    line matches. Overflow beyond 38 digits raises an error instead of losing precision.
    """
    # Spark casts double to decimal via string formatting, so only cast the prices that need it.
    price_ticks = (
        f"if(unit_price < {_FAST_PATH_PRICE_LIMIT}, floor(unit_price * {TICKS_PER_UNIT} + 0.5), "
        f"CAST(CAST(unit_price AS decimal(32,4)) * {TICKS_PER_UNIT} AS {TICKS_TYPE}))"
    )
    return expr(f"sum(if({condition}, quantity * {price_ticks}, NULL))")


def exact_revenue(quantities: Column, unit_prices: Column) -> Column:
    """Sum quantity times price over two arrays, skipping nulls, and return the nearest double.

    Prices keep their full decimal precision. No SQL decimal type can represent every double, so
    the sum is computed in a Python UDF.
    """

    def sum_row(row_quantities: list | None, row_prices: list | None) -> float:
        pairs = zip(row_quantities or (), row_prices or ())
        return float(
            sum(
                qty * Decimal(repr(price))
                for qty, price in pairs
                if None not in (qty, price)
            )
        )

    def sum_batch(batch_quantities: pa.Array, batch_prices: pa.Array) -> pa.Array:
        with localcontext(prec=MAX_PREC):
            revenues = map(
                sum_row, batch_quantities.to_pylist(), batch_prices.to_pylist()
            )
            return pa.array(revenues, pa.float64())

    return arrow_udf(sum_batch, "double")(quantities, unit_prices)


def from_ticks(ticks: Column) -> Column:
    """Convert ticks to currency units, as the nearest double."""
    # Both paths agree when a double holds the ticks exactly, but double division is far cheaper.
    double_result = ticks.cast("double") / TICKS_PER_UNIT
    decimal_result = ticks / TICKS_PER_UNIT
    return when(F.abs(ticks) < _DOUBLE_INTEGER_THRESHOLD, double_result).otherwise(
        decimal_result.cast("double")
    )


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round half up in floating point, e.g. ``floor(100x + 0.5) / 100`` for two places.

    Spark's ``round`` uses the decimal string representation instead: it rounds 1.005 to 1.01,
    although that double is just below 1.005.
    """
    scaled = value * 10**places + 0.5
    return (
        when(F.abs(scaled) < _DOUBLE_INTEGER_THRESHOLD, floor(scaled)).otherwise(scaled)
        / 10**places
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    numerator = col(numerator) if isinstance(numerator, str) else numerator
    return try_divide(numerator * 100.0, denominator)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or zero if the ratio is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
