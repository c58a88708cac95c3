"""Cheaper, approximate versions of the most expensive tables.

Distinct counts use HyperLogLog sketches. A sketch has a bounded size, is nearly exact at low
cardinality and can be merged with others. Its estimate depends only on the set of values, not on
their order or on duplicates.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lag,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from repeatbuyer.analytics import cohorts, rfm
from repeatbuyer.analytics.activity import INACTIVITY_THRESHOLDS, trading_calendar
from repeatbuyer.analytics.customers import (
    CUSTOMER_COLUMNS,
    DISTINCT_COUNTS,
    customer_metrics,
    line_totals,
    with_derived_metrics,
)
from repeatbuyer.analytics.staging import invoice_totals
from repeatbuyer.functions.dates import as_date, month_start, in_date_range
from repeatbuyer.functions.lines import is_clean, is_clean_and_dated
from repeatbuyer.operators.frames import global_window
from repeatbuyer.operators.tiles import equal_tiles, nulls_last
from repeatbuyer.session import materialise
from repeatbuyer.settings import DEFAULTS, Settings

# A sketch has 2**HLL_LG_CONFIG_K registers, which gives a relative standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

ORDER_VALUE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def approx_customer_metrics(
    lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute customer metrics with approximate distinct counts, in one shuffle by customer."""
    counts = (
        _hll_estimate(_hll_sketch(column)).alias(name)
        for name, column in DISTINCT_COUNTS.items()
    )
    totals = (
        lines.filter(is_clean()).groupBy("customer_id").agg(*line_totals(), *counts)
    )
    return with_derived_metrics(totals, settings.as_of, settings).select(
        *CUSTOMER_COLUMNS
    )


def approx_rfm_scores(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute RFM scores from single-pass approximate quantiles. Equal values get equal scores."""
    customers = materialise(
        customer_metrics(lines, settings, ["frequency"]).select(
            "customer_id", "recency_days", "frequency", "monetary"
        )
    )
    row_count = max(customers.count(), 1)
    # Target the midpoint of each tile's last row, so that rounding cannot select an adjacent row.
    probabilities = [
        (start - 0.5) / row_count for start in equal_tiles(rfm.SCORE_LEVELS)(row_count)
    ]
    sort_keys = {
        score: expr(nulls_last(key)) for score, key in rfm.SCORE_SORT_KEYS.items()
    }
    cut_points = customers.agg(
        *(
            percentile_approx(k, probabilities, QUANTILE_ACCURACY).alias(s)
            for s, k in sort_keys.items()
        )
    ).first()
    scores = {
        score: sum(
            ((key > cut).cast("bigint") for cut in cut_points[score] or ()), expr("1L")
        )
        for score, key in sort_keys.items()
    }
    combined = rfm.combined_score(settings.rfm_weights)
    return customers.withColumns(scores).withColumn("rfm_score", combined)


def cohort_sketches(lines: DataFrame) -> DataFrame:
    """Build a ``sketch`` of active customers per cohort and period, with an exact period 0 count.

    Unlike counts, stored sketches can be rolled up to quarters or other spans without rereading
    the lines. Only one row per customer is shuffled, holding their active months, whereas the
    exact table shuffles one row per customer and month twice.
    """
    months = collect_set(month_start("invoice_date")).alias("months")
    return (
        cohorts.explode_months(
            lines.filter(is_clean_and_dated()).groupBy("customer_id").agg(months)
        )
        .groupBy(*cohorts.CELL_KEYS)
        .agg(
            _hll_sketch("customer_id").alias("sketch"),
            count_if(col("period_number") == 0).alias("acquired"),
        )
    )


def approx_cohort_retention(sketches: DataFrame) -> DataFrame:
    """Compute retention from ``cohort_sketches``, with exact cohort sizes and estimated activity."""
    cohort_size = F.max("acquired").over(Window.partitionBy("cohort_month"))
    estimate = least(_hll_estimate(col("sketch")), cohort_size)
    active_count = when(col("period_number") == 0, cohort_size).otherwise(estimate)
    return cohorts.retention_table(
        sketches.withColumn("active_customers", active_count)
    )


def approx_rolling_active_customers(
    lines: DataFrame,
    settings: Settings = DEFAULTS,
    limits: Sequence[int] = INACTIVITY_THRESHOLDS,
) -> DataFrame:
    """Estimate active customers per trading day for each inclusive lookback in ``limits`` (days).

    The lines are aggregated to one sketch per day, and only those are shuffled. Daily sketches are
    merged into spans of 2, 4, 8... days, and two such spans cover any window. The spans may
    overlap, since a sketch union counts each customer only once.
    """
    lookback_settings = replace(
        settings, trading_start=settings.trading_start - timedelta(days=max(limits))
    )
    daily_sketches = (
        lines.filter(
            is_clean()
            & in_date_range(
                "invoice_date", lookback_settings.trading_start, lookback_settings.as_of
            )
        )
        .select(as_date("invoice_date").alias("as_of_date"), "customer_id")
        .unionByName(
            trading_calendar(lines.sparkSession, lookback_settings),
            allowMissingColumns=True,
        )
        .groupBy("as_of_date")
        .agg(_hll_sketch("customer_id").alias("last_1"))
    )
    date_window = global_window().orderBy("as_of_date")

    def union_spans(span: int, days: int) -> Column:
        return hll_union(
            f"last_{span}", lag(f"last_{span}", days - span).over(date_window)
        )

    def estimate_window(limit: int) -> Column:
        span = 2 ** (max(limit, 1).bit_length() - 1)
        return struct(
            lit(limit).cast("bigint").alias("window_days"),
            _hll_estimate(union_spans(span, limit + 1)).alias("active_customers"),
        )

    for span in (2**power for power in range(max(limits).bit_length() - 1)):
        daily_sketches = daily_sketches.withColumn(
            f"last_{2 * span}", union_spans(span, 2 * span)
        )
    return (
        daily_sketches.withColumn("windows", array(*map(estimate_window, limits)))
        .filter(col("as_of_date") >= settings.trading_start)
        .select("as_of_date", inline("windows"))
    )


def approx_order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile of order value per month."""
    probabilities = list(ORDER_VALUE_QUANTILES.values())
    quantiles = percentile_approx("order_value", probabilities, QUANTILE_ACCURACY)
    return (
        invoice_totals(lines)
        .filter("order_date IS NOT NULL")
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            count("*").alias("order_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(ORDER_VALUE_QUANTILES)),
        )
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first: sketches ignore empty strings, which must be counted here.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, HLL_LG_CONFIG_K)


def _hll_estimate(sketch: Column) -> Column:
    # Union the sketch with itself to make the estimate independent of insertion order.
    return hll_sketch_estimate(hll_union(sketch, sketch))
