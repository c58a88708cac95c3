"""Column expression helpers for processing an entire text within a single row."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    log2,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from repeatbuyer.operators.joins import broadcast_if_small


def text_or_empty(column_name: str) -> Column:
    return coalesce(col(column_name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_key(text: Column) -> Column:
    """Hash a text to a 128-bit join key, for use where ids may be null or duplicated."""
    return unhex(substring(sha2(text, 256), 1, 32))


def row_key(id_column: str, text: Column) -> Column:
    """Like ``text_key``, but salted with the id so that duplicate texts do not cause skew."""
    return text_key(concat_ws(" ", xxhash64(id_column), text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, which inside an array function means once
    per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine``.

    Each pass doubles the range that an element covers. Appending to an array of running totals
    instead would copy it for every element.
    """

    def scan_step(totals: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            totals,
            lambda x, i: when(i < stride, x).otherwise(combine(totals[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        max_power = log2(size(items) + 1).cast("int")
        return aggregate(sequence(lit(0), max_power), items, scan_step)

    return let(values, scan)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of ``struct_expr`` to ``df`` as top-level columns.

    The struct is passed through a generator, so a later filter on a field reads the computed value
    instead of being pushed down with its own copy of the whole expression.
    """
    struct_column = temp_column_name()
    struct_df = df.withColumn(struct_column, explode(array(struct_expr)))
    fields = struct_df.schema[struct_column].dataType.names
    return struct_df.drop(*fields).select("*", f"{struct_column}.*").drop(struct_column)


def with_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``df`` to a materialised ``lookup_df`` that has one row per ``key``.

    Returns the joined DataFrame and the name of the added struct column, which is null for
    unmatched rows. The lookup table is broadcast if its measured size is small enough. Otherwise
    ``df`` is shuffled once, pruned to the columns used downstream.
    """
    struct_column = temp_column_name()
    key_column = temp_column_name()
    fields = [column for column in lookup_df.columns if column != "key"]
    entries = broadcast_if_small(lookup_df).select(
        col("key").alias(key_column), struct(*fields).alias(struct_column)
    )
    return (
        df.withColumn(key_column, key)
        .join(entries, key_column, "left")
        .drop(key_column),
        struct_column,
    )
