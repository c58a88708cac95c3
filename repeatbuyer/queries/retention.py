"""Customer retention queries: cohorts, inactivity and survival analysis."""

from pyspark.sql import DataFrame, SparkSession

from repeatbuyer.analytics import activity, cohorts
from repeatbuyer.plans import marts
from repeatbuyer.queries.common import read_lines, build_segments, write_scratch_table
from repeatbuyer.settings import DEFAULTS, Settings


def int_cohort_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the monthly order table, with each order's cohort and months since acquisition."""
    return write_scratch_table(
        marts.COHORT_ORDERS_TABLE, cohorts.cohort_orders(read_lines(spark, data_dir))
    )


def fct_cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the retention table: the share of each cohort that buys in each later month."""
    return write_scratch_table(
        marts.RETENTION_TABLE, cohorts.cohort_retention(read_lines(spark, data_dir))
    )


def retention_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot retention rates to one row per cohort for the heatmap."""
    return cohorts.retention_matrix(
        cohorts.cohort_retention(read_lines(spark, data_dir))
    )


def retention_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate all cohorts into a single retention curve."""
    return cohorts.retention_curve(
        cohorts.cohort_retention(read_lines(spark, data_dir)), settings
    )


def retention_by_country(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cohort retention by acquisition country."""
    return cohorts.retention_by_country(read_lines(spark, data_dir))


def cohort_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each cohort's revenue by age and its cumulative value per customer."""
    return cohorts.cohort_revenue(read_lines(spark, data_dir))


def monthly_customer_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count new, retained, reactivated and lost customers per month."""
    return cohorts.monthly_customer_flows(read_lines(spark, data_dir))


def rolling_churn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute churn as of each trading day."""
    return activity.rolling_churn(read_lines(spark, data_dir), settings)


def churn_threshold_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare churn thresholds of 30, 60 and 90 days of inactivity."""
    return activity.churn_threshold_comparison(read_lines(spark, data_dir), settings)


def purchase_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the days between repeat purchases per segment."""
    return activity.purchase_gaps(
        read_lines(spark, data_dir), build_segments(spark, data_dir, settings)
    )


def survival_by_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute Kaplan-Meier curves of customer lifetime per segment."""
    return activity.survival_by_segment(build_segments(spark, data_dir, settings))


def segment_lifetimes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the median and mean customer lifetime per segment."""
    return activity.segment_lifetimes(survival_by_segment(spark, data_dir, settings))
