"""Campaign performance, A/B test and uplift queries."""

from pyspark.sql import DataFrame, SparkSession

from repeatbuyer.analytics import campaigns, experiments
from repeatbuyer.models import uplift
from repeatbuyer.plans import marts
from repeatbuyer.queries.common import read_lines, build_segments, write_scratch_table
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.tables import read_input


def fct_campaign_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the uplift table comparing each customer before and after the holiday campaign."""
    return write_scratch_table(marts.UPLIFT_TABLE, _uplift(spark, data_dir, settings))


def campaign_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise customer counts and revenue uplift by campaign response."""
    return campaigns.campaign_summary(_uplift(spark, data_dir, settings))


def campaign_uplift_by_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute campaign uplift per segment, separating first-time and returning buyers."""
    responses = _uplift(spark, data_dir, settings)
    return campaigns.uplift_by_segment(
        responses, build_segments(spark, data_dir, settings), settings
    )


def campaign_pull_forward(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekly spend per response group to distinguish growth from pull-forward."""
    return campaigns.pull_forward(read_lines(spark, data_dir), settings)


def all_campaigns_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pre/post uplift for every campaign in the calendar."""
    calendar = read_input(spark, data_dir, "campaigns")
    return campaigns.all_campaigns_uplift(
        read_lines(spark, data_dir), calendar, settings
    )


def ab_test_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each campaign's causal uplift from its treatment and control groups."""
    return experiments.ab_test_uplift(
        *_read_experiment_tables(spark, data_dir), settings
    )


def ab_test_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each campaign's treatment/control balance on recency, frequency and spend at launch."""
    return experiments.arm_balance(*_read_experiment_tables(spark, data_dir), settings)


def ab_test_adjusted_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each campaign's causal uplift, using pre-campaign spend to reduce variance."""
    return experiments.adjusted_uplift(
        *_read_experiment_tables(spark, data_dir), settings
    )


def campaign_uplift_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each customer's uplift in purchase probability for the next campaign."""
    dataset = uplift.build_uplift_dataset(
        *_read_experiment_tables(spark, data_dir), settings
    )
    return uplift.predict_uplift(dataset)


def campaign_uplift_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted uplift with observed outcomes on the holdout set."""
    dataset = uplift.build_uplift_dataset(
        *_read_experiment_tables(spark, data_dir), settings
    )
    return uplift.validate_uplift_model(dataset, settings)


def _uplift(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return campaigns.campaign_uplift(read_lines(spark, data_dir), settings)


def _read_experiment_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    names = ("invoice_lines", "campaigns", "campaign_assignments")
    return [read_input(spark, data_dir, name) for name in names]
