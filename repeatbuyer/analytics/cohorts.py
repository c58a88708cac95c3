"""Retention and revenue by monthly acquisition cohort.

Invoice lines are aggregated to one row per customer and month before a window function finds the
cohort month, so window partition size is bounded by the number of calendar months.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    expr,
    first,
    lag,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
    zeroifnull,
)

from repeatbuyer.functions.dates import as_date, day_start, month_start, months_between
from repeatbuyer.functions.lines import is_clean, is_clean_and_dated
from repeatbuyer.functions.money import line_revenue, percent, round_half_up
from repeatbuyer.operators.frames import global_window
from repeatbuyer.operators.repeat import repeat_rows
from repeatbuyer.settings import DEFAULTS, Settings

CELL_KEYS = ("cohort_month", "period_number")
RETENTION_SCHEMA = (
    "cohort_month timestamp_ntz, cohort_label string, period_number bigint, "
    "cohort_size bigint, active_customers bigint, retention_rate double"
)


def cohort_orders(lines: DataFrame) -> DataFrame:
    """Return one row per customer, invoice and month, with cohort and months since acquisition.

    The invoice number is dropped, so multiple invoices in a month produce duplicate rows. An
    invoice's undated lines produce a row with a null month and period.
    """
    orders = repeat_rows(_monthly_orders(lines.filter(is_clean())), "order_count")
    return orders.select("customer_id", "cohort_month", "order_month", "period_number")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention rates per cohort. Months without purchases are omitted."""
    months = with_cohort(active_months(lines))
    return retention_table(
        months.groupBy(*CELL_KEYS).agg(count("*").alias("active_customers"))
    )


def retention_from_orders(orders: DataFrame) -> DataFrame:
    """Compute ``cohort_retention`` from a stored ``cohort_orders`` table instead of all lines."""
    active = count_distinct("customer_id").alias("active_customers")
    return retention_table(
        orders.filter("order_month IS NOT NULL").groupBy(*CELL_KEYS).agg(active)
    )


def retention_table(counts: DataFrame) -> DataFrame:
    """Add label, size and retention rate to ``active_customers`` counts per cohort and period.

    The output does not grow with data volume, so it is one partition sorted by cohort and period.
    """
    ordered = _with_cohort_size(counts).coalesce(1).sortWithinPartitions(*CELL_KEYS)
    return ordered.select(
        "cohort_month",
        date_format(as_date("cohort_month"), "MMM yyyy").alias("cohort_label"),
        "period_number",
        "cohort_size",
        "active_customers",
        round_half_up(percent("active_customers", "cohort_size")).alias(
            "retention_rate"
        ),
    )


def active_months(lines: DataFrame) -> DataFrame:
    """Return the distinct (customer, month) pairs with a purchase."""
    month = month_start("invoice_date").alias("order_month")
    return lines.filter(is_clean_and_dated()).select("customer_id", month).distinct()


def with_cohort(customer_months: DataFrame) -> DataFrame:
    """Add cohort and period to rows that are unique per customer and ``order_month``."""
    cohort_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    return _with_period(customer_months.withColumn("cohort_month", cohort_month))


def explode_months(customers: DataFrame) -> DataFrame:
    """Explode each customer's array of active ``months`` into rows with cohort and period."""
    cohorts = customers.withColumn("cohort_month", array_min("months"))
    return _with_period(cohorts.withColumn("order_month", explode("months")))


def retention_matrix(retention: DataFrame) -> DataFrame:
    """Collect each cohort's rates into an array indexed by period; missing periods are null."""
    last_period = F.max(F.max("period_number")).over(global_window())
    rate_map = map_from_entries(collect_list(struct("period_number", "retention_rate")))
    rate_array = expr("transform(sequence(0, last_period), period -> rates[period])")
    return (
        retention.groupBy("cohort_month", "cohort_label", "cohort_size")
        .agg(rate_map.alias("rates"), last_period.alias("last_period"))
        .select(
            "cohort_month",
            "cohort_label",
            "cohort_size",
            rate_array.alias("retention_rates"),
        )
    )


def retention_curve(retention: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the pooled, minimum and maximum retention rate across cohorts for each period.

    Only a cohort's completed periods are included, since a partial month understates retention.
    """
    completed_periods = months_between(
        "cohort_month", settings.as_of + timedelta(days=1)
    )
    count_map = map_from_entries(
        collect_list(struct("period_number", "active_customers"))
    )
    active = expr("coalesce(by_period[period_number], 0)")
    return (
        retention.groupBy("cohort_month", "cohort_size")
        .agg(count_map.alias("by_period"))
        .filter(completed_periods > 0)
        .withColumn("period_number", explode(sequence(lit(0), completed_periods - 1)))
        .groupBy("period_number")
        .agg(
            count("*").alias("cohorts"),
            F.sum("cohort_size").alias("customers"),
            F.sum(active).alias("active_customers"),
            percent(F.sum(active), F.sum("cohort_size")).alias("pooled_rate"),
            F.min(percent(active, "cohort_size")).alias("min_rate"),
            F.max(percent(active, "cohort_size")).alias("max_rate"),
        )
    )


def cohort_revenue(lines: DataFrame) -> DataFrame:
    """Compute orders, revenue, revenue retention and cumulative customer value by cohort period."""
    totals = (
        _monthly_orders(lines.filter(is_clean_and_dated()))
        .groupBy(*CELL_KEYS)
        .agg(
            count("*").alias("active_customers"),
            F.sum("order_count").alias("order_count"),
            F.sum("revenue").alias("revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("period_number")
    return _with_cohort_size(totals).select(
        *CELL_KEYS,
        "cohort_size",
        "order_count",
        "revenue",
        percent("revenue", first("revenue").over(cohort_window)).alias(
            "revenue_retention_pct"
        ),
        (F.sum("revenue").over(cohort_window) / col("cohort_size")).alias(
            "cumulative_value"
        ),
    )


def retention_by_country(lines: DataFrame) -> DataFrame:
    """Compute cohort retention by acquisition country, regardless of where later purchases occur.

    The acquisition country is taken from the customer's earliest lines. Ties resolve to the minimum
    non-null country, or null if all are null.
    """
    earliest = F.min(struct("first_seen", col("country").isNull(), "country"))
    customers = (
        lines.filter(is_clean_and_dated())
        .groupBy(
            "customer_id", "country", month_start("invoice_date").alias("order_month")
        )
        .agg(F.min("invoice_date").alias("first_seen"))
        .groupBy("customer_id")
        .agg(
            earliest["country"].alias("country"),
            collect_set("order_month").alias("months"),
        )
    )
    grouped = explode_months(customers).groupBy("country", *CELL_KEYS)
    return _with_cohort_size(
        grouped.agg(count("*").alias("active_customers")), ["country"]
    ).select(
        "country",
        *CELL_KEYS,
        "cohort_size",
        "active_customers",
        percent("active_customers", "cohort_size").alias("retention_rate"),
    )


def monthly_customer_flows(lines: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lost customers month over month. Months without
    purchases between the first and last active month are included.
    """
    prev_month = lag("order_month").over(
        Window.partitionBy("customer_id").orderBy("order_month")
    )
    monthly_counts = (
        active_months(lines)
        .withColumn("previous", prev_month)
        .groupBy("order_month")
        .agg(
            count("*").alias("active_customers"),
            count_if(col("previous").isNull()).alias("new_customers"),
            count_if(months_between("previous", "order_month") == 1).alias(
                "retained_customers"
            ),
        )
    )
    month_window = global_window().orderBy("order_month")
    gap_months = zeroifnull(months_between("order_month", "next_month") - 1)
    count_cols = ("active_customers", "new_customers", "retained_customers")
    gap_filled = (
        monthly_counts.withColumn("next_month", lead("order_month").over(month_window))
        .withColumn("step", explode(sequence(lit(0), gap_months.cast("int"))))
        .select(
            day_start(add_months(as_date("order_month"), "step")).alias("order_month"),
            *(when(col("step") == 0, col(c)).otherwise(0).alias(c) for c in count_cols),
        )
    )
    prev_active = lag("active_customers", default=0).over(month_window)
    returning = col("active_customers") - col("new_customers")
    return gap_filled.withColumns(
        {
            "reactivated_customers": returning - col("retained_customers"),
            "lost_customers": prev_active - col("retained_customers"),
        }
    )


def _monthly_orders(purchases: DataFrame) -> DataFrame:
    """Aggregate orders and revenue per customer and month, and add cohort and period."""
    months = purchases.groupBy(
        "customer_id", month_start("invoice_date").alias("order_month")
    ).agg(
        count_distinct("invoice_no").alias("order_count"),
        F.sum(line_revenue()).alias("revenue"),
    )
    return with_cohort(months)


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period_number", months_between("cohort_month", "order_month"))


def _with_cohort_size(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``cohort_size`` from the first period, in which every cohort member is active."""
    cohort_window = Window.partitionBy(*group_cols, "cohort_month").orderBy(
        "period_number"
    )
    return counts.withColumn(
        "cohort_size", first("active_customers").over(cohort_window)
    )
