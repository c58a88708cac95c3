"""Dashboard views that combine churn predictions with segments and campaign responses.

``scored`` is the segment table plus the columns added by ``models.churn.with_predictions``, which
are null for customers without history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit, try_divide

from repeatbuyer.analytics.rfm import SCORE_LEVELS
from repeatbuyer.operators.frames import global_window
from repeatbuyer.operators.running import with_running_sums


def churn_risk(scored: DataFrame) -> DataFrame:
    """Return the spend, frequency, segment and churn probability of each scored customer."""
    return scored.filter("churn_probability IS NOT NULL").select(
        "customer_id", "segment", "monetary", "frequency", "churn_probability"
    )


def retention_targets(scored: DataFrame) -> DataFrame:
    """Return top-quartile spenders who are predicted to churn, ranked by spend at risk."""
    targets = churn_risk(
        scored.filter((col("m_score") == SCORE_LEVELS) & (col("churn_predicted") == 1))
    ).withColumn("value_at_risk", col("monetary") * col("churn_probability"))
    # Decimal sums are independent of partition boundaries, so the final share is exactly 1.
    sum_exprs = {
        "priority": lit(1),
        "covered": col("value_at_risk").cast("decimal(37,12)"),
    }
    ranked = with_running_sums(
        targets, sum_exprs, [desc("value_at_risk"), "customer_id"]
    )
    return ranked.selectExpr(
        "customer_id",
        "priority",
        "segment",
        "monetary",
        "churn_probability",
        "value_at_risk",
        "try_divide(double(covered), double(covered_total)) AS cumulative_share",
    )


def customer_health(scored: DataFrame, uplift: DataFrame) -> DataFrame:
    """Return each customer's segment, with churn prediction and campaign response if available."""
    customers = scored.select(
        "customer_id",
        "segment",
        "cohort_month",
        "recency_days",
        "frequency",
        "monetary",
        "rfm_score",
        "is_churned",
        "churn_probability",
        "churn_predicted",
    )
    responses = uplift.select(
        "customer_id", "campaign_response", "order_uplift", "revenue_uplift"
    )
    return customers.join(responses, "customer_id", "left")


def segment_lifetime_value(scored: DataFrame) -> DataFrame:
    """Aggregate value scores by segment: mean order value * frequency * retention probability."""
    value_score = expr("avg_order_value * frequency * (1 - churn_probability)")
    grand_total = F.sum("total_value_score").over(global_window())
    return (
        scored.filter("churn_probability IS NOT NULL")
        .groupBy("segment")
        .agg(
            count("*").alias("customers"),
            avg("churn_probability").alias("avg_churn_probability"),
            avg("avg_order_value").alias("avg_order_value"),
            avg(value_score).alias("avg_value_score"),
            F.sum(value_score).alias("total_value_score"),
        )
        .withColumn("value_share", try_divide("total_value_score", grand_total))
    )
