"""Churn over time: purchase gaps, rolling churn labels, survival analysis and activity spells.

Invoice lines are aggregated to one row per customer and day before any window function is applied,
so window partition size is bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lag,
    lead,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from repeatbuyer.analytics.customers import has_churned
from repeatbuyer.functions.dates import as_date, days_between
from repeatbuyer.functions.lines import is_clean_and_dated
from repeatbuyer.functions.money import line_revenue
from repeatbuyer.operators.frames import create_local_df, global_window
from repeatbuyer.settings import DEFAULTS, Settings

INACTIVITY_THRESHOLDS = (30, 60, 90)

# Floating-point tolerance: a product that is exactly 0.5 can evaluate slightly higher in doubles.
_SURVIVAL_TOLERANCE = 1e-12


def trading_calendar(spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per ``as_of_date`` in the trading period."""
    return create_local_df(
        spark, [(day,) for day in settings.trading_days], "as_of_date date"
    )


def purchase_days(lines: DataFrame) -> DataFrame:
    """Return one row per customer and purchase ``day``.

    ``is_first`` flags the customer's first purchase day. ``gap`` is the number of days until their
    next purchase, or null if there is none.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    return (
        lines.filter(is_clean_and_dated())
        .select("customer_id", as_date("invoice_date").alias("day"))
        .distinct()
        .withColumns(
            {
                "is_first": lag("day").over(customer_window).isNull(),
                "gap": days_between("day", lead("day").over(customer_window)),
            }
        )
    )


def rolling_churn(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute churn counts and the churn rate as of each trading day.

    To avoid labelling every customer on every day, derive events (acquired, churned, won back) from
    each purchase day and take cumulative sums of the daily event counts.
    """
    offset = settings.churn_days + 1
    event_dates = {
        "acquired": "if(is_first, day, NULL)",
        "newly_churned": f"if(gap IS NULL OR gap > {offset}, day + {offset}, NULL)",
        "won_back": f"if(gap > {offset}, day + int(gap), NULL)",
    }
    events = (
        purchase_days(lines)
        .selectExpr(
            *(f"{date_expr} AS {event}" for event, date_expr in event_dates.items())
        )
        .unpivot([], list(event_dates), "event", "as_of_date")
        .filter(col("as_of_date") <= settings.as_of)
    )
    running_window = global_window().orderBy("as_of_date")
    return (
        events.unionByName(
            trading_calendar(lines.sparkSession, settings), allowMissingColumns=True
        )
        .groupBy("as_of_date")
        .agg(*(count_if(col("event") == event).alias(event) for event in event_dates))
        .select(
            "as_of_date",
            F.sum("acquired").over(running_window).alias("customers"),
            F.sum(expr("newly_churned - won_back"))
            .over(running_window)
            .alias("churned"),
            "newly_churned",
            "won_back",
        )
        .withColumn("churn_rate", try_divide("churned", "customers"))
        .filter(col("as_of_date") >= settings.trading_start)
    )


def churn_threshold_comparison(
    lines: DataFrame,
    settings: Settings = DEFAULTS,
    thresholds: Sequence[int] = INACTIVITY_THRESHOLDS,
) -> DataFrame:
    """For each candidate threshold, count the customers labelled as churned and the false
    positives: purchase gaps that exceeded the threshold but ended in another purchase.
    """
    is_last = col("gap").isNull()
    inactive_days = days_between("day", settings.as_of)
    threshold_aggs = [
        struct(
            lit(threshold).cast("bigint").alias("threshold_days"),
            count_if(is_last).alias("customers"),
            count_if(is_last & (inactive_days > threshold)).alias("churned"),
            count_if(col("gap") > threshold).alias("comebacks"),
        )
        for threshold in thresholds
    ]
    return (
        purchase_days(lines.filter(as_date("invoice_date") <= settings.as_of))
        .agg(array(*threshold_aggs).alias("tallies"))
        .select(inline("tallies"))
        .selectExpr(
            "threshold_days",
            "customers",
            "churned",
            "try_divide(churned, customers) AS churn_rate",
            "comebacks",
            "try_divide(comebacks, comebacks + churned) AS comeback_rate",
        )
    )


def purchase_gaps(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of days between purchases per segment.

    Percentiles are exact and computed from a histogram to avoid sorting the individual gaps.
    """
    histogram = (
        purchase_days(lines)
        .filter("gap IS NOT NULL")
        .join(segments.select("customer_id", "segment"), "customer_id")
        .groupBy("segment", "gap")
        .agg(count("*").alias("gaps"), count_if("is_first").alias("first_gaps"))
    )
    segment_window = Window.partitionBy("segment")
    return (
        histogram.withColumn(
            "reached", F.sum("gaps").over(segment_window.orderBy("gap"))
        )
        .withColumn("total", F.sum("gaps").over(segment_window))
        .groupBy("segment")
        .agg(
            F.sum("first_gaps").alias("repeat_customers"),
            F.sum("gaps").alias("gap_count"),
            expr("sum(gap * gaps) / sum(gaps)").alias("mean_gap_days"),
            expr("min(gap) FILTER (WHERE 2 * reached >= total)").alias(
                "median_gap_days"
            ),
            expr("min(gap) FILTER (WHERE 10 * reached >= 9 * total)").alias(
                "p90_gap_days"
            ),
        )
    )


def survival_by_segment(segments: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier curves of customer lifetime per segment.

    A churned customer's lifetime ends at their last purchase. All other customers are
    right-censored at their current tenure.
    """
    lifetimes = segments.filter("customer_age_days > 0").selectExpr(
        "segment",
        "customer_age_days - if(is_churned, recency_days, 0) AS duration_days",
        "is_churned AS ended",
    )
    return kaplan_meier(lifetimes, "segment").withColumnRenamed("ended", "churned")


def segment_lifetimes(curves: DataFrame, horizon_days: int = 365) -> DataFrame:
    """Compute the median and restricted mean lifetime of each ``survival_by_segment`` curve.

    The median is null if survival stays above 50%. The mean is restricted to ``horizon_days`` so
    that segments are comparable; a curve that ends earlier has its last value carried forward.
    """
    prev_survival = lag("survival", default=1.0).over(
        Window.partitionBy("segment").orderBy("duration_days")
    )
    remaining_days = greatest(horizon_days - col("duration_days"), lit(0))
    is_median_reached = col("survival") <= 0.5 + _SURVIVAL_TOLERANCE
    return (
        curves.withColumn(
            "days_lost", (prev_survival - col("survival")) * remaining_days
        )
        .groupBy("segment")
        .agg(
            F.max("at_risk").alias("customers"),
            F.sum("churned").alias("churned"),
            F.min(when(is_median_reached, col("duration_days"))).alias(
                "median_lifetime_days"
            ),
            (horizon_days - F.sum("days_lost")).alias("mean_lifetime_days"),
        )
    )


def kaplan_meier(durations: DataFrame, group_col: str) -> DataFrame:
    """Estimate each group's survival curve from observations that ``ended`` or were censored at
    ``duration_days``. Censored observations remain in the risk set on the day of censoring.
    """
    survival_window = Window.partitionBy(group_col).orderBy("duration_days")
    at_risk_window = Window.partitionBy(group_col).orderBy(desc("duration_days"))
    return (
        durations.groupBy(group_col, "duration_days")
        .agg(
            F.sum(count("*")).over(at_risk_window).alias("at_risk"),
            count_if("ended").alias("ended"),
            count_if(~col("ended")).alias("censored"),
        )
        .withColumn(
            "survival", product(expr("1 - ended / at_risk")).over(survival_window)
        )
    )


def daily_activity_spells(lines: DataFrame) -> DataFrame:
    """Build a single-day spell per customer and purchase day, as input to ``merge_spells``."""
    return (
        lines.filter(is_clean_and_dated())
        .groupBy("customer_id", as_date("invoice_date").alias("spell_start"))
        .agg(count("*").alias("line_count"), F.sum(line_revenue()).alias("revenue"))
        .withColumn("spell_end", col("spell_start"))
    )


def merge_spells(spells: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge a customer's spells that overlap or are within the churn threshold of each other.

    ``is_last`` flags each customer's latest spell.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        "spell_start", "spell_end"
    )
    prev_end = F.max("spell_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "is_return", has_churned(days_between(prev_end, "spell_start"), settings)
        )
        .withColumn("returns", count_if("is_return").over(customer_window))
        .groupBy("customer_id", "returns")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("is_last", lead("spell_start").over(customer_window).isNull())
        .drop("returns")
    )


def with_spell_outcome(spells: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the ``outcome`` of each merged spell: ``won_back``, ``churned`` or ``active``."""
    outcome = (
        when(~col("is_last"), "won_back")
        .when(
            has_churned(days_between("spell_end", settings.as_of), settings), "churned"
        )
        .otherwise("active")
    )
    return spells.withColumn("outcome", outcome).drop("is_last")
