"""Recency, frequency and monetary (RFM) scoring and customer segmentation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from repeatbuyer.analytics.customers import customer_metrics
from repeatbuyer.functions.money import percent
from repeatbuyer.operators.frames import global_window
from repeatbuyer.operators.tiles import equal_tiles, with_tiles
from repeatbuyer.session import materialise
from repeatbuyer.settings import DEFAULTS, Settings

SCORE_LEVELS = 4

# Maps each dimension to its score column and metric column.
DIMENSIONS = {
    "recency": ("r_score", "recency_days"),
    "frequency": ("f_score", "frequency"),
    "monetary": ("m_score", "monetary"),
}

# Ascending sort key for each score. Recency is negated because fewer days should score higher.
SCORE_SORT_KEYS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}

# Normalised weights are scaled to integers by this factor, so equal combined scores tie exactly.
_WEIGHT_SCALE = 10**9

# The segment labels.
SEGMENTS = (
    "High Value",
    "Loyal",
    "At-Risk",
    "Lapsed",
    "Promising",
    "New",
    "Needs Attention",
)

_SCORED_COLUMNS = (
    "customer_id",
    "recency_days",
    "frequency",
    "monetary",
    *SCORE_SORT_KEYS,
)
SCORE_COLUMNS = (*_SCORED_COLUMNS, "rfm_cell", "rfm_score")
SEGMENT_COLUMNS = (
    *_SCORED_COLUMNS,
    "rfm_score",
    "cohort_month",
    "first_purchase_date",
    "last_purchase_date",
    "avg_order_value",
    "unique_products",
    "customer_age_days",
    "is_churned",
    "segment",
)


def combined_score(weights: Sequence[float]) -> Column:
    """Return the weighted mean of the three scores, using integer weights to keep the sum exact."""
    scaled_weights = [
        round(_WEIGHT_SCALE * weight / sum(map(abs, weights))) for weight in weights
    ]
    weighted_sum = expr(
        " + ".join(
            f"{weight}L * {score}"
            for weight, score in zip(scaled_weights, SCORE_SORT_KEYS)
        )
    )
    return weighted_sum / sum(map(abs, scaled_weights))


def assign_segment() -> Column:
    """Return the segment label of the first matching rule."""
    r_score, f_score, m_score = map(col, SCORE_SORT_KEYS)
    return (
        when((r_score >= 3) & (f_score >= 3) & (m_score >= 3), "High Value")
        .when((r_score >= 3) & (f_score >= 3), "Loyal")
        .when((r_score <= 2) & (f_score >= 3), "At-Risk")
        .when(r_score == 1, "Lapsed")
        .when((r_score >= 3) & (f_score <= 2), "Promising")
        .when(col("frequency") <= 2, "New")
        .otherwise("Needs Attention")
    )


def with_segments(
    customers: DataFrame, settings: Settings = DEFAULTS, group: str | None = None
) -> DataFrame:
    """Add scores and segment to a stored or materialised customer table, per ``group`` if given.

    Scores are exact quartiles. Ties are broken by customer id, so equal values can get different
    scores. Customers without a dated purchase sort last and so get the highest recency score.
    """
    scored = with_tiles(
        customers, SCORE_SORT_KEYS, equal_tiles(SCORE_LEVELS), "customer_id", group
    )
    return scored.withColumns(
        {
            "rfm_cell": expr("concat(r_score, f_score, m_score)"),
            "rfm_score": combined_score(settings.rfm_weights),
            "segment": assign_segment(),
        }
    )


def segmented_customers(
    lines: DataFrame, settings: Settings = DEFAULTS, *, count_products: bool = False
) -> DataFrame:
    """Compute each customer's metrics, scores and segment from staged lines.

    ``unique_products`` is opt-in because it costs more than all other metrics combined.
    """
    distinct_counts = (
        ["frequency", "unique_products"] if count_products else ["frequency"]
    )
    return with_segments(
        materialise(customer_metrics(lines, settings, distinct_counts)), settings
    )


def rfm_scores(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each customer's three quartile scores, RFM cell and combined score."""
    return segmented_customers(lines, settings).select(*SCORE_COLUMNS)


def rfm_segments(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each customer's segment with their scores and metrics."""
    return segmented_customers(lines, settings, count_products=True).select(
        *SEGMENT_COLUMNS
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Summarise the size, share, spend and churn of each segment."""
    return segments.groupBy("segment").agg(
        count("*").alias("customers"),
        percent(count("*"), F.sum(count("*")).over(global_window())).alias("share_pct"),
        F.sum("monetary").alias("total_monetary"),
        avg("frequency").alias("avg_frequency"),
        avg("recency_days").alias("avg_recency_days"),
        count_if("is_churned").alias("churned"),
    )


def score_bounds(scores: DataFrame) -> DataFrame:
    """Return the customer count and the metric's min, max and mean per dimension and score."""
    dimension_structs = [
        struct(
            lit(dimension).alias("dimension"),
            col(score).alias("score"),
            col(metric).cast("double").alias("value"),
        )
        for dimension, (score, metric) in DIMENSIONS.items()
    ]
    return (
        scores.select(inline(array(*dimension_structs)))
        .groupBy("dimension", "score")
        .agg(
            count("*").alias("customers"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
        )
    )
