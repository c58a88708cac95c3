"""Approximate queries that trade a small, bounded error for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from repeatbuyer.analytics import estimates
from repeatbuyer.queries.common import read_lines
from repeatbuyer.settings import DEFAULTS, Settings


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute RFM scores from approximate quartile boundaries."""
    return estimates.approx_rfm_scores(read_lines(spark, data_dir), settings)


def approx_customer_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute customer metrics, approximating the three distinct counts."""
    return estimates.approx_customer_metrics(read_lines(spark, data_dir), settings)


def approx_cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cohort retention from approximate active customer counts."""
    return estimates.approx_cohort_retention(
        estimates.cohort_sketches(read_lines(spark, data_dir))
    )


def approx_rolling_active_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate rolling 30-, 60- and 90-day active customer counts for each day."""
    return estimates.approx_rolling_active_customers(
        read_lines(spark, data_dir), settings
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the quartiles and tail quantiles of order value per month."""
    return estimates.approx_order_value_quantiles(read_lines(spark, data_dir))
