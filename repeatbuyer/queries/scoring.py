"""Queries that apply saved churn models, without retraining."""

from pyspark.sql import DataFrame, SparkSession

from repeatbuyer.analytics import dashboard
from repeatbuyer.analytics.campaigns import campaign_uplift
from repeatbuyer.models import churn, evaluation, registry
from repeatbuyer.models.linear import LinearModel
from repeatbuyer.plans import training
from repeatbuyer.queries.common import (
    build_full_segments,
    create_scratch_warehouse,
    read_lines,
)
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.tables import input_path, read_input


def score_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the predictions table with the latest saved model."""
    customers = build_full_segments(spark, data_dir, settings)
    models_path = input_path(data_dir, "saved_models")
    return training.score_customers(
        customers, models_path, create_scratch_warehouse(spark)
    )


def classification_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for each saved model against current labels."""
    saved_models = read_input(spark, data_dir, "saved_models")
    return registry.classification_reports(
        _build_features(spark, data_dir, settings), saved_models
    )


def roc_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact ROC-AUC of each saved model."""
    saved_models = read_input(spark, data_dir, "saved_models")
    return registry.roc_aucs(_build_features(spark, data_dir, settings), saved_models)


def churn_lift_deciles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the latest model's predicted churn with actual churn by risk decile."""
    return evaluation.lift_deciles(_predict_churn(spark, data_dir, settings))


def churn_cutoffs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the latest model's precision and recall at thresholds other than 0.5."""
    return evaluation.threshold_metrics(_predict_churn(spark, data_dir, settings))


def churn_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each scored customer's spend, frequency, segment and churn probability."""
    return dashboard.churn_risk(_build_scored_customers(spark, data_dir, settings))


def customer_churn_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank features by their contribution to each customer's churn risk."""
    return churn.churn_drivers(
        _build_features(spark, data_dir, settings), _load_latest_model(spark, data_dir)
    )


def retention_targets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return high-spending customers who are likely to churn, ranked by priority."""
    return dashboard.retention_targets(
        _build_scored_customers(spark, data_dir, settings)
    )


def segment_lifetime_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a lifetime value score for each segment."""
    return dashboard.segment_lifetime_value(
        _build_scored_customers(spark, data_dir, settings)
    )


def customer_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one wide row per customer with segment, churn prediction and campaign response."""
    uplift = campaign_uplift(read_lines(spark, data_dir), settings)
    return dashboard.customer_health(
        _build_scored_customers(spark, data_dir, settings), uplift
    )


def _load_latest_model(spark: SparkSession, data_dir: str) -> LinearModel:
    return registry.get_latest_model(read_input(spark, data_dir, "saved_models"))


def _build_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return churn.churn_features(build_full_segments(spark, data_dir, settings))


def _predict_churn(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return churn.predictions(
        _build_features(spark, data_dir, settings), _load_latest_model(spark, data_dir)
    )


def _build_scored_customers(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    customers = build_full_segments(spark, data_dir, settings)
    return churn.with_predictions(customers, _load_latest_model(spark, data_dir))
