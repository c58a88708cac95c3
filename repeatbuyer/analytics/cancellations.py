"""Net cancellations against the purchases they reverse instead of dropping them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    least,
    lit,
    when,
)

from repeatbuyer.analytics.customers import has_churned
from repeatbuyer.functions.dates import days_between
from repeatbuyer.functions.lines import is_cancellation, is_clean
from repeatbuyer.functions.money import line_revenue
from repeatbuyer.operators.joins import broadcast_if_small
from repeatbuyer.operators.running import with_floored_balance
from repeatbuyer.session import materialise
from repeatbuyer.settings import DEFAULTS, Settings

_NETTING_KEYS = ["customer_id", "stock_code"]


def net_purchases(lines: DataFrame) -> DataFrame:
    """Return units and revenue net of cancellations, one row per customer, invoice and product.

    Cancellations do not reference the original invoice, so they are allocated LIFO to the remaining
    units of the customer's earlier purchases of the product. Unmatched units are discarded.

    Allocation uses a running balance per customer and product in reverse chronological order:
    cancellations increase it and purchases reduce it, floored at zero. This avoids a pairwise join
    of purchases to cancellations, and only keys with a cancellation are materialised and sorted.
    """
    purchases = (
        lines.filter(is_clean())
        .groupBy("customer_id", "invoice_no", "stock_code")
        .agg(
            F.min("invoice_date").alias("purchase_date"),
            F.sum("quantity").alias("gross_units"),
            F.sum(line_revenue()).alias("gross_revenue"),
        )
    )
    cancellations = materialise(
        lines.filter(is_cancellation() & (col("quantity") < 0))
        .dropna(subset=[*_NETTING_KEYS, "invoice_date"])
        .groupBy(*_NETTING_KEYS, col("invoice_date").alias("moment"))
        .agg((-F.sum("quantity")).alias("units"))
    )
    affected_keys = broadcast_if_small(
        materialise(cancellations.select(*_NETTING_KEYS).distinct())
    )
    candidates = materialise(purchases.join(affected_keys, _NETTING_KEYS, "semi"))
    has_purchase_date = col("purchase_date").isNotNull()

    purchase_entries = candidates.filter(has_purchase_date).withColumns(
        {"moment": col("purchase_date"), "units": -col("gross_units")}
    )
    # Cancellation rows have a null invoice_no, so they sort before purchases on timestamp ties.
    newest_first = [desc("moment"), desc_nulls_first("invoice_no")]
    entries = purchase_entries.unionByName(cancellations, allowMissingColumns=True)
    allocated = (
        with_floored_balance(
            entries, "open_claim", "units", newest_first, _NETTING_KEYS
        )
        .filter("invoice_no IS NOT NULL")
        .select(
            *purchases.columns,
            least("open_claim", "gross_units").alias("cancelled_units"),
        )
    )
    unaffected = (
        purchases.join(affected_keys, _NETTING_KEYS, "anti")
        .unionByName(candidates.filter(~has_purchase_date))
        .withColumn("cancelled_units", lit(0))
    )
    return (
        allocated.unionByName(unaffected)
        .withColumn("net_units", expr("gross_units - cancelled_units"))
        .withColumn("net_revenue", expr("gross_revenue * (net_units / gross_units)"))
    )


def net_customer_metrics(
    purchases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's orders, spend, recency and churn label from ``net_purchases``."""
    has_net_units = col("net_units") > 0
    recency = days_between(F.max("last_kept"), settings.as_of)
    revenue_aggs = [
        F.sum(name).alias(name) for name in ("gross_revenue", "net_revenue")
    ]
    return (
        purchases.groupBy("customer_id", "invoice_no")
        .agg(
            bool_or(has_net_units).alias("is_kept"),
            F.max(when(has_net_units, col("purchase_date"))).alias("last_kept"),
            *revenue_aggs,
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("gross_orders"),
            count_if("is_kept").alias("net_orders"),
            *revenue_aggs,
            recency.alias("net_recency_days"),
            has_churned(recency, settings).alias("net_is_churned"),
        )
    )
