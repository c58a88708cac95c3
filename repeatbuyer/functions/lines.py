"""Predicates and data quality rules for classifying staged invoice lines."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

CANCELLATION_PREFIX = "C"


def is_cancellation() -> Column:
    """Check whether the invoice is a cancellation; null if the invoice number is null."""
    return col("invoice_no").startswith(CANCELLATION_PREFIX)


def cleaning_steps() -> dict[str, Column]:
    """Return the cleaning rules in order, as cumulative predicates. A null fails a rule."""
    with_customer = col("customer_id").isNotNull()
    not_cancelled = with_customer & ~is_cancellation()
    with_quantity = not_cancelled & (col("quantity") > 0)
    return {
        "with_customer": with_customer,
        "not_cancelled": not_cancelled,
        "with_quantity": with_quantity,
        "clean_lines": with_quantity & (col("unit_price") > 0),
    }


def is_clean() -> Column:
    """Check whether the line is a valid purchase by a known customer."""
    return cleaning_steps()["clean_lines"]


def is_clean_and_dated() -> Column:
    """Check whether the line is clean and has an invoice date."""
    return is_clean() & col("invoice_date").isNotNull()


def quality_status() -> Column:
    """Return the first data quality issue found in the line, or ``clean`` if there is none.

    A null invoice number, quantity or price is not flagged, so such a line can have the status
    ``clean`` even though ``is_clean`` filters it out.
    """
    return (
        when(col("customer_id").isNull(), "null_customer_id")
        .when(is_cancellation(), "cancellation")
        .when(col("quantity") <= 0, "non_positive_qty")
        .when(col("unit_price") <= 0, "non_positive_price")
        .otherwise("clean")
    )
