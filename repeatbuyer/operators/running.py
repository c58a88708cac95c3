"""Running sums and minima over groups of any size.

A window function processes each group in a single task. Here the rows are first range-partitioned
by sort order into slices of similar size, so a large group spans many slices. Running values are
computed within each slice and then adjusted by the carry-over from the group's preceding slices,
which needs only one row per group and slice.

Group columns must not be null, and the sort key must be unique within a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from repeatbuyer.operators.joins import broadcast_if_small
from repeatbuyer.session import materialise

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carry"


def with_running_sums(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add each amount's running sum, including the current row, as ``<name>`` and its group
    total as ``<name>_total``.
    """
    slice_keys = [*group_by, _SLICE_COLUMN]
    running_window = _running_slice_window(group_by, order_by)
    slice_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_sums, carry_exprs = {}, {}
    for name, amount in amounts.items():
        total_col = f"{name}_total"
        slice_sums |= {
            name: F.sum(amount).over(running_window),
            total_col: F.sum(amount).over(slice_window),
        }
        carry_exprs[name] = F.sum(total_col).over(_preceding_slices_window(group_by))
        carry_exprs[total_col] = F.sum(total_col).over(
            Window.partitionBy(*group_by)
        ) - col(total_col)
    partial_df = materialise(
        _partition_into_slices(df, group_by, order_by).withColumns(slice_sums)
    )
    slice_totals = partial_df.select(
        *slice_keys, *(f"{name}_total" for name in amounts)
    ).distinct()
    final_sums = {
        name: col(name) + zeroifnull(col(_CARRY_COLUMN)[name]) for name in carry_exprs
    }
    return (
        _with_carry(partial_df, slice_totals, group_by, carry_exprs)
        .withColumns(final_sums)
        .drop(_SLICE_COLUMN, _CARRY_COLUMN)
    )


def with_floored_balance(
    df: DataFrame,
    output_col: str,
    amount_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
) -> DataFrame:
    """Add the running balance *before* each row, starting at zero and floored at zero.

    The recurrence ``balance = max(0, balance + amount)`` has a closed form: the running sum minus
    the running minimum of that sum, including the initial zero.
    """
    running_window = _running_slice_window(group_by, order_by)
    preceding_window = _preceding_slices_window(group_by)
    partial_df = materialise(
        _partition_into_slices(df, group_by, order_by)
        .withColumn("_before", F.sum(amount_col).over(running_window) - col(amount_col))
        .withColumn("_low", F.min("_before").over(running_window))
    )
    slice_totals = (
        partial_df.groupBy(*group_by, _SLICE_COLUMN)
        .agg(
            F.sum(amount_col).alias("_total"),
            F.min(col("_before") + col(amount_col)).alias("_low"),
        )
        .withColumn("_start", zeroifnull(F.sum("_total").over(preceding_window)))
    )
    carry_exprs = {
        "start": col("_start"),
        "low": F.min(F.expr("_start + _low")).over(preceding_window),
    }
    offset = zeroifnull(col(_CARRY_COLUMN)["start"])
    running_min = least(lit(0), col(_CARRY_COLUMN)["low"], offset + col("_low"))
    balance = offset + col("_before") - running_min
    return _with_carry(partial_df, slice_totals, group_by, carry_exprs).select(
        *df.columns, balance.alias(output_col)
    )


def _partition_into_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition into numbered slices, one per task. Adaptive execution sets their count."""
    # Range bounds come from a random sample, so materialise the slice ids to keep them stable.
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    sliced_df = materialise(
        partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())
    )
    # Hash partitioning on so few slice ids would give some tasks several slices and others none.
    return sliced_df.repartitionById(
        max(sliced_df.rdd.getNumPartitions(), 1), _SLICE_COLUMN
    )


def _with_carry(
    partial_df: DataFrame,
    slice_totals: DataFrame,
    group_by: Sequence[str],
    carry_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a struct of ``carry_exprs`` evaluated on ``slice_totals`` (one row per group and slice).

    The struct is null for groups contained in a single slice. At most two groups per slice cross
    its boundaries, so the carry table stays small regardless of the number of groups.
    """
    join_keys = [*group_by, _SLICE_COLUMN]
    carry_df = slice_totals.select(
        *join_keys,
        struct(*(expr.alias(name) for name, expr in carry_exprs.items())).alias(
            _CARRY_COLUMN
        ),
        count("*").over(Window.partitionBy(*group_by)).alias("_slices"),
    )
    multi_slice_df = materialise(carry_df.filter("_slices > 1").drop("_slices"))
    return partial_df.join(broadcast_if_small(multi_slice_df), join_keys, "left")


def _running_slice_window(
    group_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    window = Window.partitionBy(*group_by, _SLICE_COLUMN).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_slices_window(group_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
