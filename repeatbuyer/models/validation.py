"""Churn model validation beyond a single holdout: cross-validation and out-of-time backtesting."""

from datetime import timedelta
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from repeatbuyer.analytics.rfm import with_segments
from repeatbuyer.analytics.snapshots import customer_snapshots
from repeatbuyer.functions.dates import as_date, in_date_range
from repeatbuyer.functions.lines import is_clean
from repeatbuyer.functions.money import from_ticks, revenue_ticks
from repeatbuyer.models.churn import FEATURES, has_history, predictions
from repeatbuyer.models.evaluation import roc_auc
from repeatbuyer.models.linear import LinearModel, Scaler
from repeatbuyer.models.logistic import ModelSpec, fit_classifier, fit_logistic_models
from repeatbuyer.operators.frames import create_local_df
from repeatbuyer.operators.running import with_running_sums
from repeatbuyer.session import run_concurrently, materialise, limit_task_size
from repeatbuyer.settings import DEFAULTS, Settings

FOLDS = (1, 2, 3, 4, 5)
C_VALUES = (0.01, 0.1, 1.0, 10.0)


def cross_validate(features: DataFrame) -> DataFrame:
    """Compute Brier score and ROC-AUC per fold and ``c_value`` (inverse regularisation strength).

    Folds are stratified by label and assigned round-robin in customer id order. Scores are null
    for a fold that is empty or whose training rows lack a class.
    """
    labelled_df = features.select("customer_id", "label", *FEATURES)
    numbered_df = with_running_sums(
        labelled_df, {"turn": lit(1)}, ["customer_id"], ["label"]
    )
    fold = (col("turn") - 1) % len(FOLDS) + 1
    folds_df = materialise(numbered_df.select("label", *FEATURES, fold.alias("fold")))

    class_counts = (
        folds_df.groupBy("fold", "label").agg(count("*").alias("rows")).collect()
    )
    fold_sizes = {
        fold: sum(row.rows for row in class_counts if row.fold == fold)
        for fold in FOLDS
    }
    trainable_folds = [
        f
        for f in FOLDS
        if len({row.label for row in class_counts if row.fold != f}) == 2
    ]
    models = _fit_folds(
        folds_df, [fold for fold in trainable_folds if fold_sizes[fold]]
    )

    grid_keys = ["c_value", "fold"]
    scored_df = _score_folds(folds_df, models)
    squared_error = expr("pow(churn_probability - int(churn_actual), 2)")
    brier_scores = scored_df.groupBy(*grid_keys).agg(
        avg(squared_error).alias("brier_score")
    )
    total = sum(fold_sizes.values())
    grid = create_local_df(
        features.sparkSession,
        [
            (c, fold, total - fold_sizes[fold], fold_sizes[fold])
            for c, fold in product(C_VALUES, FOLDS)
        ],
        "c_value double, fold bigint, train_rows bigint, test_rows bigint",
    )
    auc_scores = roc_auc(scored_df, grid_keys).select(*grid_keys, "roc_auc")
    return grid.join(brier_scores, grid_keys, "left").join(
        auc_scores, grid_keys, "left"
    )


class Snapshots(NamedTuple):
    """Point-in-time customer features on two past dates, with their subsequent outcomes.

    ``future_spend`` is the customer's revenue over the following churn period, and ``label`` is
    true if they made no purchases in that period.
    """

    earlier: DataFrame
    later: DataFrame


def past_snapshots(lines: DataFrame, settings: Settings = DEFAULTS) -> Snapshots:
    """Build snapshots two churn periods and one churn period before ``as_of``.

    The earlier snapshot's label window ends on the later snapshot's date, so no data from after
    that date leaks into training.
    """
    horizon = timedelta(days=settings.churn_days + 1)
    earlier_date = settings.as_of - 2 * horizon
    later_date = settings.as_of - horizon
    count_cols = ("frequency", "unique_products")
    metrics = customer_snapshots(
        lines, [earlier_date, later_date], settings, count_cols
    )

    snapshot_date = when(as_date("invoice_date") <= later_date, earlier_date).otherwise(
        later_date
    )
    in_label_window = in_date_range(
        "invoice_date", earlier_date + timedelta(days=1), settings.as_of
    )
    future_spend_df = (
        lines.filter(is_clean() & in_label_window)
        .groupBy("customer_id", snapshot_date.alias("as_of_date"))
        .agg(from_ticks(revenue_ticks()).alias("future_spend"))
    )
    labelled_df = metrics.join(
        future_spend_df, ["customer_id", "as_of_date"], "left"
    ).select(
        "customer_id",
        "as_of_date",
        "recency_days",
        "monetary",
        "avg_order_value",
        "customer_age_days",
        *count_cols,
        col("future_spend").isNull().alias("label"),
        zeroifnull("future_spend").alias("future_spend"),
    )
    with limit_task_size(lines):
        labelled_df = materialise(labelled_df)
    with limit_task_size(labelled_df):
        features = with_segments(labelled_df, settings, group="as_of_date").filter(
            has_history()
        )
    return Snapshots(
        *(
            features.filter(col("as_of_date") == day)
            for day in (earlier_date, later_date)
        )
    )


def backtest(snapshots: Snapshots) -> DataFrame:
    """Train on the earlier snapshot and predict churn for customers in the later one."""
    return predictions(snapshots.later, fit_classifier(snapshots.earlier, FEATURES))


def _fit_folds(
    folds_df: DataFrame, folds: list[int]
) -> dict[tuple[float, int], LinearModel]:
    """Fit one model per ``(c_value, fold)`` pair, excluding that fold from training."""
    scaler_jobs = (
        partial(Scaler.fit, folds_df.filter(f"fold != {fold}"), FEATURES)
        for fold in folds
    )
    scalers = dict(zip(folds, run_concurrently(folds_df.sparkSession, *scaler_jobs)))
    specs = {
        (c_value, fold): ModelSpec(scalers[fold], c_value, weight=f"fold != {fold}")
        for c_value, fold in product(C_VALUES, folds)
    }
    return dict(zip(specs, fit_logistic_models(folds_df, list(specs.values()))))


def _score_folds(
    folds_df: DataFrame, models: dict[tuple[float, int], LinearModel]
) -> DataFrame:
    """Return out-of-fold predictions, one row per customer and ``c_value``."""
    scores = []
    for c_value in C_VALUES:
        fold_scores = [
            when(col("fold") == fold, model.probability())
            for (c, fold), model in models.items()
            if c == c_value
        ]
        probability = coalesce(*fold_scores, lit(None).cast("double")).alias(
            "churn_probability"
        )
        scores.append(struct(lit(c_value).alias("c_value"), probability))
    scored_df = folds_df.select(
        "fold", col("label").alias("churn_actual"), inline(array(scores))
    )
    return scored_df.filter("churn_probability IS NOT NULL")
