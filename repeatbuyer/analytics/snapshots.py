"""Point-in-time customer snapshots and segment changes over time."""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    when,
)

from repeatbuyer.analytics.customers import rollup_aggregates, with_derived_metrics
from repeatbuyer.analytics.increments import increments, sightings
from repeatbuyer.analytics.rfm import SEGMENTS, with_segments
from repeatbuyer.functions.dates import as_date, day_start
from repeatbuyer.functions.money import percent
from repeatbuyer.operators.frames import create_local_df
from repeatbuyer.session import materialise, limit_task_size
from repeatbuyer.settings import DEFAULTS, Settings

NOT_YET_ACQUIRED = "Not Yet Acquired"


def customer_snapshots(
    lines: DataFrame,
    days: Sequence[date],
    settings: Settings = DEFAULTS,
    distinct_counts: Sequence[str] = ("frequency",),
) -> DataFrame:
    """Compute customer metrics as of the end of each of ``days``.

    Returns one row per ``as_of_date`` and customer acquired by then. The lines are read and
    shuffled once, regardless of the number of days: each is assigned to the period ending at the
    next snapshot, and a window over each customer's periods (at most one row per snapshot) computes
    running totals, which are then materialised.
    """
    if not days:
        raise ValueError("There is no day to take a snapshot on")
    days = sorted(set(days))
    sale_day = as_date("invoice_date")
    period = coalesce(*(when(sale_day <= day, index) for index, day in enumerate(days)))
    lines_to_date = lines.filter(
        col("invoice_date") < day_start(days[-1] + timedelta(days=1))
    )

    customer_window = Window.partitionBy("customer_id").orderBy("period")
    totals = increments(
        sightings(lines_to_date, period, distinct_counts), distinct_counts
    ).select(
        "customer_id",
        "period",
        lead("period", default=len(days)).over(customer_window).alias("next_period"),
        *(
            agg.over(customer_window).alias(name)
            for name, agg in rollup_aggregates(distinct_counts).items()
        ),
    )
    with limit_task_size(lines):
        totals = materialise(totals)
    forward_fill_days = F.slice(
        lit(days), col("period") + 1, expr("next_period - period")
    )
    snapshots = totals.withColumn("as_of_date", explode(forward_fill_days)).drop(
        "period", "next_period"
    )
    return with_derived_metrics(snapshots, col("as_of_date"), settings)


def segment_snapshots(
    lines: DataFrame, days: Sequence[date], settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's segment on each of ``days``, recomputing quartiles per snapshot."""
    metrics = customer_snapshots(lines, days, settings).select(
        "as_of_date", "customer_id", "recency_days", "frequency", "monetary"
    )
    return with_segments(materialise(metrics), settings, group="as_of_date")


def segment_trends(snapshots: DataFrame) -> DataFrame:
    """Summarise the size, share and spend of each segment per snapshot date."""
    customer_count = count("*")
    snapshot_total = F.sum(customer_count).over(Window.partitionBy("as_of_date"))
    return snapshots.groupBy("as_of_date", "segment").agg(
        customer_count.alias("customers"),
        percent(customer_count, snapshot_total).alias("share_pct"),
        F.sum("monetary").alias("total_monetary"),
    )


def segment_migration(snapshots: DataFrame, first_day: date) -> DataFrame:
    """Count customer transitions between segments, including self-transitions, for each snapshot
    date after ``first_day``.
    """
    from_segment_total = F.sum("customers").over(
        Window.partitionBy("as_of_date", "from_segment")
    )
    return (
        _count_transitions(snapshots)
        .filter(col("as_of_date") > first_day)
        .withColumn("move_share", col("customers") / from_segment_total)
    )


def segment_forecast(
    snapshots: DataFrame, last_day: date, months: int = 12
) -> DataFrame:
    """Forecast segment sizes from ``last_day`` with a Markov chain of the observed transitions.

    A segment with no observed outgoing transitions is treated as an absorbing state.
    """
    last_day_customers = when(
        col("as_of_date") == last_day, col("customers")
    ).otherwise(0)
    by_transition = _count_transitions(snapshots).groupBy("from_segment", "to_segment")
    pooled_transitions = by_transition.agg(
        F.sum("customers"), F.sum(last_day_customers)
    )

    transition_counts = np.zeros((len(SEGMENTS), len(SEGMENTS)))
    segment_sizes = np.zeros(len(SEGMENTS))
    for (
        from_segment,
        to_segment,
        total_count,
        latest_count,
    ) in pooled_transitions.collect():
        segment_sizes[SEGMENTS.index(to_segment)] += latest_count
        if from_segment != NOT_YET_ACQUIRED:
            transition_counts[
                SEGMENTS.index(from_segment), SEGMENTS.index(to_segment)
            ] = total_count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = [
        (step, segment, expected)
        for step in range(months + 1)
        for segment, expected in zip(
            SEGMENTS, segment_sizes @ np.linalg.matrix_power(transition_matrix, step)
        )
    ]
    schema = "months_ahead bigint, segment string, expected_customers double"
    return create_local_df(snapshots.sparkSession, rows, schema)


def segment_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer segments. Current rows have a null ``valid_to``."""
    customer_window = Window.partitionBy("customer_id").orderBy("as_of_date")
    valid_to = lead("as_of_date").over(customer_window)
    return (
        _with_previous_segment(snapshots)
        .filter("segment != from_segment")
        .select(
            "customer_id",
            col("as_of_date").alias("valid_from"),
            valid_to.alias("valid_to"),
            "segment",
            valid_to.isNull().alias("is_current"),
        )
    )


def _with_previous_segment(snapshots: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("as_of_date")
    previous_segment = lag("segment", default=NOT_YET_ACQUIRED).over(customer_window)
    return snapshots.withColumn("from_segment", previous_segment)


def _count_transitions(snapshots: DataFrame) -> DataFrame:
    return (
        _with_previous_segment(snapshots)
        .groupBy("as_of_date", "from_segment", col("segment").alias("to_segment"))
        .agg(count("*").alias("customers"))
    )
