"""Pre/post analysis of customer purchases around a campaign launch.

These comparisons show correlation only; see ``experiments`` for causal effects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    lit,
    sequence,
    when,
    zeroifnull,
)

from repeatbuyer.functions.dates import (
    DateLike,
    days_between,
    day_start,
    months_between,
    in_date_range,
)
from repeatbuyer.functions.lines import is_clean, is_clean_and_dated
from repeatbuyer.functions.money import (
    from_ticks,
    line_revenue,
    ratio_or_zero,
    revenue_ticks,
    round_half_up,
)
from repeatbuyer.operators.joins import broadcast_if_small
from repeatbuyer.settings import DEFAULTS, Settings

WINDOWS = ("pre", "post")


def campaign_uplift(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare each customer's orders and revenue in the pre/post windows of ``settings.campaign``.

    Returns one row per customer with a purchase in either window. Metrics are zero for a window
    without purchases, and ``avg_order`` is the mean revenue per line. ``new_post`` means only that
    the customer had no purchases in the pre window; they may have purchased earlier.
    """
    purchases = lines.filter(is_clean()).withColumns(_fixed_window_flags(settings))
    return _compare_windows(purchases.filter("in_pre OR in_post"), ["customer_id"])


def all_campaigns_uplift(
    lines: DataFrame, campaigns: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``campaign_uplift`` in a single pass for every campaign with all window dates set."""
    purchases = campaign_purchases(
        lines, filter_scheduled_campaigns(campaigns), WINDOWS, settings
    )
    return _compare_windows(purchases, ["campaign_id", "customer_id"])


def filter_scheduled_campaigns(campaigns: DataFrame) -> DataFrame:
    """Drop draft campaigns, which have at least one null window date."""
    return campaigns.dropna(subset=["pre_start", "pre_end", "post_start", "post_end"])


def campaign_purchases(
    lines: DataFrame,
    campaigns: DataFrame,
    windows: Sequence[str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per clean line and campaign where the line falls in any of ``windows``,
    adding an ``in_<window>`` flag for each window.

    Campaigns are exploded by the months they span, which turns the range join into an equi-join.
    The overall date range of the campaign calendar is pushed down to the scan.
    """

    def month_index(date_col: str) -> Column:
        return months_between(settings.trading_start, date_col)

    def month_range(window: str) -> Column:
        start = month_index(f"{window}_start")
        end = month_index(f"{window}_end")
        return when(start <= end, sequence(start, end)).otherwise(array())

    months = array_distinct(concat(*map(month_range, windows)))
    bounds = (
        array(*_window_bounds(f"{w}_start", f"{w}_end", settings)).alias(w)
        for w in windows
    )
    calendar = campaigns.select("campaign_id", *bounds, explode(months).alias("month"))
    window_flags = {
        f"in_{w}": expr(f"invoice_date BETWEEN {w}[0] AND {w}[1]") for w in windows
    }
    endpoints = concat(*windows)
    start, end = calendar.agg(
        F.min(array_min(endpoints)), F.max(array_max(endpoints))
    ).first()
    in_calendar = (
        in_date_range("invoice_date", start.date(), end.date()) if start else lit(False)
    )
    return (
        lines.filter(is_clean() & in_calendar)
        .withColumn("month", month_index("invoice_date"))
        .join(broadcast_if_small(calendar), "month")
        .withColumns(window_flags)
        .filter(" OR ".join(window_flags))
    )


def campaign_summary(uplift: DataFrame) -> DataFrame:
    """Aggregate customer count, revenue and uplift by campaign response."""
    return uplift.groupBy("campaign_response").agg(
        count("*").alias("customers"),
        F.sum("pre_revenue").alias("pre_revenue"),
        F.sum("post_revenue").alias("post_revenue"),
        *_uplift_totals(),
    )


def uplift_by_segment(
    uplift: DataFrame, segments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate uplift and count post-launch first-time buyers by segment and response."""
    is_new_buyer = col("first_purchase_date") >= day_start(settings.campaign.post_start)
    return (
        uplift.join(
            segments.select("customer_id", "segment", "first_purchase_date"),
            "customer_id",
        )
        .groupBy("segment", "campaign_response")
        .agg(
            count("*").alias("customers"),
            count_if(is_new_buyer).alias("first_time_buyers"),
            *_uplift_totals(),
        )
    )


def pull_forward(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute weekly spend per response group over the full history; week 0 starts at launch.

    A post-launch peak followed by a dip indicates pulled-forward rather than incremental spend.
    """
    week_offset = floor(days_between(settings.campaign.post_start, "invoice_date") / 7)
    customer_weeks = (
        lines.filter(is_clean_and_dated())
        .groupBy("customer_id", week_offset.alias("week_offset"))
        .agg(
            count_distinct("invoice_no").alias("order_count"),
            F.sum(line_revenue()).alias("revenue"),
            *(
                F.max(flag).alias(name)
                for name, flag in _fixed_window_flags(settings).items()
            ),
        )
    )
    customer_window = Window.partitionBy("customer_id")
    response = _classify_response(
        F.max("in_pre").over(customer_window), F.max("in_post").over(customer_window)
    )
    weekly_totals = (
        customer_weeks.withColumns(
            {
                "campaign_response": response,
                "first_week": F.min("week_offset").over(customer_window),
            }
        )
        .filter("campaign_response IS NOT NULL")
        .groupBy("campaign_response", "week_offset")
        .agg(
            count("*").alias("buyers"),
            count_if(expr("week_offset = first_week")).alias("newcomers"),
            F.sum("order_count").alias("order_count"),
            F.sum("revenue").alias("revenue"),
        )
    )
    response_window = Window.partitionBy("campaign_response")
    return weekly_totals.withColumns(
        {
            "revenue_per_member": col("revenue")
            / F.sum("newcomers").over(response_window),
            "cumulative_revenue": F.sum("revenue").over(
                response_window.orderBy("week_offset")
            ),
        }
    ).drop("newcomers")


def _window_bounds(
    start: DateLike, end: DateLike, settings: Settings
) -> tuple[Column, Column]:
    """Return the inclusive start and end timestamps of a campaign window."""
    if settings.whole_end_days:
        return day_start(start), day_start(end) + expr(
            "INTERVAL '23:59:59.999999' HOUR TO SECOND"
        )
    return day_start(start), day_start(end)


def _fixed_window_flags(settings: Settings) -> dict[str, Column]:
    campaign = settings.campaign
    ts = col("invoice_date")
    return {
        "in_pre": ts.between(
            *_window_bounds(campaign.pre_start, campaign.pre_end, settings)
        ),
        "in_post": ts.between(
            *_window_bounds(campaign.post_start, campaign.post_end, settings)
        ),
    }


def _compare_windows(purchases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute pre/post metrics and uplift, using conditional aggregation to avoid a join.

    Lines are pre-aggregated per invoice because two distinct counts would triple the row count.
    """
    invoice_aggs, total_aggs, metrics = [], [], []
    for window in WINDOWS:
        invoice_aggs += [
            expr(f"count_if(in_{window}) AS {window}_lines"),
            revenue_ticks(f"in_{window}").alias(f"{window}_ticks"),
        ]
        total_aggs += [
            expr(f"count_if({window}_lines > 0) AS {window}_orders"),
            expr(f"sum({window}_lines) AS {window}_lines"),
            expr(f"sum({window}_ticks) AS {window}_ticks"),
        ]
        revenue = from_ticks(zeroifnull(f"{window}_ticks"))
        metrics += [
            f"{window}_orders",
            round_half_up(revenue).alias(f"{window}_revenue"),
            round_half_up(ratio_or_zero(revenue, f"{window}_lines")).alias(
                f"{window}_avg_order"
            ),
        ]
    uplift_cols = {
        "order_uplift": expr("post_orders - pre_orders"),
        "revenue_uplift": expr("post_revenue - pre_revenue"),
        "campaign_response": _classify_response(
            expr("pre_orders > 0"), expr("post_orders > 0")
        ),
    }
    invoices = purchases.groupBy(*keys, "invoice_no").agg(*invoice_aggs)
    return (
        invoices.groupBy(*keys)
        .agg(*total_aggs)
        .select(*keys, *metrics)
        .withColumns(uplift_cols)
    )


def _classify_response(has_pre_orders: Column, has_post_orders: Column) -> Column:
    return (
        when(has_pre_orders & has_post_orders, "retained")
        .when(has_pre_orders, "lapsed_post")
        .when(has_post_orders, "new_post")
    )


def _uplift_totals() -> list[Column]:
    return [
        F.sum("order_uplift").alias("total_order_uplift"),
        F.sum("revenue_uplift").alias("total_revenue_uplift"),
        avg("revenue_uplift").alias("avg_revenue_uplift"),
    ]
