"""A/B test analysis of campaigns: treatment versus control."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    expr,
    sqrt,
    try_divide,
    zeroifnull,
)

from repeatbuyer.analytics.campaigns import (
    all_campaigns_uplift,
    filter_scheduled_campaigns,
)
from repeatbuyer.analytics.snapshots import customer_snapshots
from repeatbuyer.operators.joins import broadcast_if_small
from repeatbuyer.settings import DEFAULTS, Settings

ARMS = ("treatment", "control")

_ARM_METRICS = {
    "customers": "count(*)",
    "conversion": "avg(int(post_orders > 0))",
    "revenue": "avg(post_revenue)",
    "variance": "var_samp(post_revenue)",
    "change": "avg(revenue_uplift)",
    "pre_revenue": "avg(pre_revenue)",
    "pre_variance": "var_samp(pre_revenue)",
    "covariance": "covar_samp(pre_revenue, post_revenue)",
}

_BALANCE_METRICS = {
    "customers": "count(value)",
    "mean": "avg(value)",
    "variance": "var_samp(value)",
}


def arm_members(assignments: DataFrame) -> DataFrame:
    """Deduplicate assignments per campaign and customer, keeping customers in exactly one arm."""
    is_treatment = col("arm") == "treatment"
    return (
        assignments.filter(col("customer_id").isNotNull() & col("arm").isin(*ARMS))
        .groupBy("campaign_id", "customer_id")
        .agg(
            bool_and(is_treatment).alias("always"), bool_or(is_treatment).alias("ever")
        )
        .filter("always = ever")
        .selectExpr(
            "campaign_id", "customer_id", "if(always, 'treatment', 'control') AS arm"
        )
    )


def ab_test_uplift(
    lines: DataFrame,
    campaigns: DataFrame,
    assignments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate each campaign's incremental revenue per member, with its standard error.

    Members without purchases are included as zeros. ``diff_in_diff`` first subtracts each member's
    pre-launch revenue, which corrects for baseline imbalance between the arms.
    """
    return _arm_metrics(lines, campaigns, assignments, settings).select(
        "campaign_id",
        *(
            f"{arm}_{name}"
            for name in ("customers", "conversion", "revenue")
            for arm in ARMS
        ),
        _arm_difference("revenue").alias("revenue_uplift"),
        sqrt(_sum_over_arms("try_divide({arm}_variance, {arm}_customers)")).alias(
            "standard_error"
        ),
        _arm_difference("change").alias("diff_in_diff"),
    )


def adjusted_uplift(
    lines: DataFrame,
    campaigns: DataFrame,
    assignments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Adjust ``ab_test_uplift`` using pre-launch revenue as a covariate, which reduces the
    standard error and corrects for chance imbalance (CUPED; Deng et al., 2013).

    ``head_start`` is the difference in mean pre-launch revenue, treatment minus control.
    ``carry_over`` is the pooled within-arm regression slope of post-launch on pre-launch revenue.
    """
    slope = try_divide(
        _sum_over_arms("zeroifnull({arm}_covariance * ({arm}_customers - 1))"),
        _sum_over_arms("zeroifnull({arm}_pre_variance * ({arm}_customers - 1))"),
    )
    residual_variance = "{arm}_variance + carry_over * (carry_over * {arm}_pre_variance - 2 * {arm}_covariance)"
    variance = _sum_over_arms(
        "try_divide(abs(" + residual_variance + "), {arm}_customers)"
    )
    return (
        _arm_metrics(lines, campaigns, assignments, settings)
        .withColumns(
            {
                "head_start": _arm_difference("pre_revenue"),
                "carry_over": zeroifnull(slope),
            }
        )
        .select(
            "campaign_id",
            "head_start",
            "carry_over",
            (_arm_difference("revenue") - expr("carry_over * head_start")).alias(
                "revenue_uplift"
            ),
            sqrt(variance).alias("standard_error"),
        )
    )


def arm_balance(
    lines: DataFrame,
    campaigns: DataFrame,
    assignments: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure covariate balance (recency, frequency, spend) between each campaign's arms at launch.

    Only lines dated before the launch count. A member without any has null recency, and zero orders
    and spend. ``standardised_difference`` is the difference in means divided by the pooled standard
    deviation; beyond about 0.1 the uplift should not be read as causal without adjustment. It is
    null if an arm has fewer than two values, or if the pooled variance is zero.
    """
    schedule = filter_scheduled_campaigns(campaigns).select("campaign_id", "post_start")
    launches = schedule.select("post_start").distinct().collect()
    snapshot_dates = [launch - timedelta(days=1) for (launch,) in launches] or [
        settings.as_of
    ]
    baseline = customer_snapshots(lines, snapshot_dates, settings).selectExpr(
        "customer_id",
        "date_add(as_of_date, 1) AS post_start",
        "double(recency_days + 1) AS recency_days",
        "double(frequency) AS frequency",
        "monetary",
    )
    pooled_stddev = sqrt(_sum_over_arms("{arm}_variance") / 2)
    return (
        arm_members(assignments)
        .join(broadcast_if_small(schedule), "campaign_id")
        .join(baseline, ["customer_id", "post_start"], "left")
        .fillna(0, ["frequency", "monetary"])
        .unpivot(["campaign_id", "arm"], baseline.columns[2:], "feature", "value")
        .groupBy("campaign_id", "feature")
        .agg(*_aggregate_per_arm(_BALANCE_METRICS))
        .select(
            "campaign_id",
            "feature",
            *(f"{arm}_{name}" for name in ("customers", "mean") for arm in ARMS),
            try_divide(_arm_difference("mean"), pooled_stddev).alias(
                "standardised_difference"
            ),
        )
    )


def _arm_metrics(
    lines: DataFrame, campaigns: DataFrame, assignments: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per fully dated campaign with members, with ``<arm>_<metric>`` for both arms."""
    customer_uplift = all_campaigns_uplift(lines, campaigns, settings)
    return (
        arm_members(assignments)
        .join(customer_uplift, ["campaign_id", "customer_id"], "left")
        .fillna(0, ["pre_revenue", "post_orders", "post_revenue", "revenue_uplift"])
        .groupBy("campaign_id")
        .agg(*_aggregate_per_arm(_ARM_METRICS))
        .join(filter_scheduled_campaigns(campaigns), "campaign_id", "left_semi")
    )


def _aggregate_per_arm(metrics: dict[str, str]) -> list[Column]:
    """Return each SQL aggregate filtered to each arm, aliased as ``<arm>_<name>``."""
    return [
        expr(f"{agg_expr} FILTER (WHERE arm = '{arm}') AS {arm}_{name}")
        for arm in ARMS
        for name, agg_expr in metrics.items()
    ]


def _arm_difference(metric: str) -> Column:
    return expr(f"treatment_{metric} - control_{metric}")


def _sum_over_arms(template: str) -> Column:
    """Sum a SQL expression over both arms, substituting each arm's name for ``{arm}``."""
    return expr(" + ".join(template.format(arm=arm) for arm in ARMS))
