"""Queries that train and evaluate predictive models."""

from pyspark.sql import DataFrame, SparkSession

from repeatbuyer.analytics.customers import customer_metrics
from repeatbuyer.models import churn, diagnostics, evaluation, forest, spend, validation
from repeatbuyer.plans import training
from repeatbuyer.queries.common import (
    build_full_segments,
    create_scratch_warehouse,
    read_lines,
)
from repeatbuyer.session import materialise
from repeatbuyer.settings import DEFAULTS, Settings


def churn_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the churn feature table: one labelled row per customer with purchase history."""
    return churn.churn_features(build_full_segments(spark, data_dir, settings))


def churn_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the size and churn rate of the modelling population."""
    return churn.churn_rate(
        customer_metrics(read_lines(spark, data_dir), settings, ["frequency"])
    )


def churn_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign customers to a deterministic, stratified train/test split."""
    customers = customer_metrics(read_lines(spark, data_dir), settings, ["frequency"])
    labelled = customers.filter(churn.has_history()).selectExpr(
        "customer_id", "is_churned AS label"
    )
    return churn.with_split(materialise(labelled), settings)


def scaled_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardise the model's features using training set statistics."""
    return churn.scaled_features(_build_split_features(spark, data_dir, settings))


def train_churn_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train, evaluate and save the churn model, and return its predictions with the split."""
    customers = build_full_segments(spark, data_dir, settings)
    warehouse = create_scratch_warehouse(spark)
    models_path = warehouse.path(training.MODELS_TABLE)
    return training.train_churn_model(
        customers, models_path, warehouse, settings
    ).predictions


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the churn model and return its scaler statistics and coefficients."""
    model = churn.fit_churn_model(_build_split_features(spark, data_dir, settings))
    return churn.build_coefficient_table(spark, model)


def churn_holdout_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a new model and return its holdout confusion counts, accuracy and ROC-AUC."""
    return evaluation.holdout_metrics(_fit_and_predict(spark, data_dir, settings))


def churn_holdout_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a new model and return its holdout precision, recall and F1 per class."""
    holdout = churn.held_out_rows(_fit_and_predict(spark, data_dir, settings))
    return evaluation.classification_report(evaluation.confusion_counts(holdout))


def churn_cross_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run five-fold cross-validation of the churn model over four regularisation strengths."""
    return validation.cross_validate(churn_features(spark, data_dir, settings))


def churn_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the churn model out of time: train on one snapshot and evaluate on a later one."""
    return validation.backtest(_build_snapshots(spark, data_dir, settings))


def churn_forest_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare a random forest with logistic regression on the same holdout set."""
    return forest.compare_forest_to_logistic(
        _build_split_features(spark, data_dir, settings), settings
    )


def forest_importance_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare churn feature importances between the random forest and logistic regression."""
    return forest.compare_feature_importances(
        _build_split_features(spark, data_dir, settings), settings
    )


def future_spend_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's predicted and actual spend over the following quarter."""
    return spend.future_spend(_build_snapshots(spark, data_dir, settings))


def churn_leakage_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit the churn feature columns for target leakage."""
    return diagnostics.audit_leakage(churn_features(spark, data_dir, settings))


def churn_feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure drift in each churn model feature over one churn period."""
    return diagnostics.compute_feature_drift(
        _build_snapshots(spark, data_dir, settings)
    )


def rfm_weight_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest how well the configured and alternative RFM weights predict repeat purchases."""
    return diagnostics.rfm_weight_backtest(
        _build_snapshots(spark, data_dir, settings), settings
    )


def _build_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings
) -> validation.Snapshots:
    return validation.past_snapshots(read_lines(spark, data_dir), settings)


def _build_split_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return churn.with_split(churn_features(spark, data_dir, settings), settings)


def _fit_and_predict(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    features = _build_split_features(spark, data_dir, settings)
    return churn.predictions(features, churn.fit_churn_model(features), "split")
