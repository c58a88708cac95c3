"""The customer table: one row per customer with recency, frequency, spend and churn label."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from repeatbuyer.functions.dates import days_between, month_start
from repeatbuyer.functions.lines import is_clean
from repeatbuyer.functions.money import from_ticks, revenue_ticks, round_half_up
from repeatbuyer.settings import DEFAULTS, Settings

# Maps each distinct-count metric to its source column in the invoice lines.
DISTINCT_COUNTS = {
    "frequency": "invoice_no",
    "unique_products": "stock_code",
    "countries_count": "country",
}
ALL_COUNTS = tuple(DISTINCT_COUNTS)

CUSTOMER_COLUMNS = (
    "customer_id",
    "cohort_month",
    "first_purchase_date",
    "last_purchase_date",
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "unique_products",
    "countries_count",
    "customer_age_days",
    "is_churned",
)


def customer_metrics(
    lines: DataFrame, settings: Settings = DEFAULTS, counts: Sequence[str] = ALL_COUNTS
) -> DataFrame:
    """Return one row of metrics per customer with at least one clean line.

    Undated lines are included in sums and counts; a customer with no dated lines has null dates and
    is not labelled as churned. ``avg_order_value`` is the mean revenue per *line*; see
    ``invoice_totals`` for order-level values.

    To avoid skew from large customers, each distinct count in ``counts`` is shuffled by customer
    *and* value. ``counts`` must include ``frequency``, because sums and dates are aggregated from
    that metric's rows.
    """
    base_cols = ["customer_id", "invoice_date", "quantity", "unit_price"]
    totals = (
        lines.filter(is_clean())
        .selectExpr(
            *base_cols, *(f"{DISTINCT_COUNTS[name]} AS {name}" for name in counts)
        )
        .unpivot(base_cols, None, "metric", "value")
        .filter("value IS NOT NULL")
        .groupBy("customer_id", "metric", "value")
        .agg(*line_totals("metric = 'frequency'"))
        .groupBy("customer_id")
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in rollup_aggregates(()).items()),
            *(expr(f"count_if(metric = '{name}') AS {name}") for name in counts),
        )
    )
    metrics = with_derived_metrics(totals, settings.as_of, settings)
    return metrics.select(
        *(name for name in CUSTOMER_COLUMNS if name in metrics.columns)
    )


def line_totals(condition: str = "true") -> list[Column]:
    """Build date range, count and exact spend aggregates for clean lines matching ``condition``."""
    return [
        expr(f"min(if({condition}, invoice_date, NULL)) AS first_purchase_date"),
        expr(f"max(if({condition}, invoice_date, NULL)) AS last_purchase_date"),
        expr(f"count_if({condition}) AS line_count"),
        revenue_ticks(condition).alias("spend_ticks"),
    ]


def rollup_aggregates(counts: Sequence[str] = ALL_COUNTS) -> dict[str, Column]:
    """Return aggregates that roll up ``line_totals`` and ``counts``, keyed by output column."""
    return {
        "first_purchase_date": F.min("first_purchase_date"),
        "last_purchase_date": F.max("last_purchase_date"),
        **{name: F.sum(name) for name in ("line_count", "spend_ticks", *counts)},
    }


def with_derived_metrics(
    totals: DataFrame, as_of: Column | date, settings: Settings
) -> DataFrame:
    """Add metrics derived from first and last purchase dates, line count and exact spend."""
    spend = from_ticks(col("spend_ticks"))
    recency = days_between("last_purchase_date", as_of)
    return totals.withColumns(
        {
            "cohort_month": month_start("first_purchase_date"),
            "recency_days": recency,
            "monetary": round_half_up(spend),
            "avg_order_value": round_half_up(spend / col("line_count")),
            "customer_age_days": days_between("first_purchase_date", as_of),
            "is_churned": has_churned(recency, settings),
        }
    )


def has_churned(inactive_days: Column, settings: Settings) -> Column:
    """Return whether ``inactive_days`` exceeds the churn threshold, or false if it is null."""
    return coalesce(inactive_days > settings.churn_days, lit(False))
