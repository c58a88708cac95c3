"""Queries for customer metrics, RFM scores and segments."""

from pyspark.sql import DataFrame, SparkSession

from repeatbuyer.analytics import rfm, snapshots
from repeatbuyer.analytics.customers import customer_metrics
from repeatbuyer.models import clusters
from repeatbuyer.plans import marts
from repeatbuyer.plans.segment_history import update_segment_history
from repeatbuyer.queries.common import read_lines, build_segments, write_scratch_table
from repeatbuyer.session import new_scratch_path
from repeatbuyer.settings import DEFAULTS, Settings


def int_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the customer table: cohort, recency, frequency, spend, variety and churn label."""
    return write_scratch_table(
        marts.CUSTOMERS_TABLE, customer_metrics(read_lines(spark, data_dir), settings)
    )


def fct_rfm_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the score table: exact quartiles of recency, frequency and spend."""
    return write_scratch_table(
        marts.SCORES_TABLE, rfm.rfm_scores(read_lines(spark, data_dir), settings)
    )


def rfm_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the segment table, assigning each customer to one of seven marketing segments."""
    return write_scratch_table(
        marts.SEGMENTS_TABLE, rfm.rfm_segments(read_lines(spark, data_dir), settings)
    )


def segment_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customer count, share, spend and churn for each segment."""
    return rfm.segment_distribution(build_segments(spark, data_dir, settings))


def rfm_score_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the recency, order count and spend ranges for each RFM score."""
    return rfm.score_bounds(build_segments(spark, data_dir, settings))


def rfm_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group customers into seven k-means clusters, alongside their rule-based segments."""
    return clusters.rfm_clusters(build_segments(spark, data_dir, settings), settings)


def segment_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the size and spend of each segment, rescoring customers at every month end."""
    return snapshots.segment_trends(
        _build_month_end_segments(spark, data_dir, settings)
    )


def segment_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customer segment transitions between consecutive month ends."""
    monthly_segments = _build_month_end_segments(spark, data_dir, settings)
    return snapshots.segment_migration(
        monthly_segments, first_day=settings.month_ends[0]
    )


def segment_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the segment distribution of current customers twelve months ahead."""
    monthly_segments = _build_month_end_segments(spark, data_dir, settings)
    return snapshots.segment_forecast(
        monthly_segments, last_day=settings.month_ends[-1]
    )


def segment_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's segment history after merging all month-end snapshots."""
    history_path = new_scratch_path(spark, "segment-history")
    return update_segment_history(read_lines(spark, data_dir), history_path, settings)


def _build_month_end_segments(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return snapshots.segment_snapshots(
        read_lines(spark, data_dir), settings.month_ends, settings
    )
