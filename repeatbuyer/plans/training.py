"""Jobs that train a churn model and score customers with a saved model."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from repeatbuyer.models import churn, evaluation
from repeatbuyer.models.linear import LinearModel
from repeatbuyer.models.registry import get_latest_model, save_model
from repeatbuyer.session import run_concurrently
from repeatbuyer.settings import DEFAULTS, Settings
from repeatbuyer.sources.schemas import SAVED_MODELS_SCHEMA
from repeatbuyer.sources.tables import Warehouse, read_table

log = logging.getLogger(__name__)

PREDICTIONS_TABLE = "churn_predictions"
SPLIT_TABLE = "churn_split"
MODELS_TABLE = "saved_models"


@dataclass(frozen=True)
class TrainingResult:
    """A trained model, its holdout metrics, and its stored predictions with
    each customer's ``split``.
    """

    model_id: int
    model: LinearModel
    population: Row
    class_scores: list[Row]
    roc_auc: float | None
    predictions: DataFrame


def train_churn_model(
    segments: DataFrame,
    models_path: str,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
) -> TrainingResult:
    """Train and evaluate a churn model, save it to ``models_path`` and score all customers.

    Overwrites ``churn_predictions`` and ``churn_split``, which records the train/test assignment.
    """
    features = churn.with_split(churn.churn_features(segments), settings)
    model = churn.fit_churn_model(features)

    holdout = churn.predictions(churn.held_out_rows(features), model)
    population, class_scores, roc_auc, model_id = run_concurrently(
        warehouse.spark,
        lambda: churn.churn_rate(segments).first(),
        lambda: evaluation.classification_report(
            evaluation.confusion_counts(holdout)
        ).collect(),
        lambda: evaluation.roc_auc(holdout).first().roc_auc,
        lambda: save_model(warehouse.spark, model, models_path),
    )
    log.info("Modelled %d customers, of whom %d have churned (rate %s)", *population)
    for scores in class_scores:
        log.info(
            "%s: precision %.3f, recall %.3f, F1 %.3f, support %d, accuracy %.3f",
            *scores
        )
    log.info("ROC-AUC on the held-out customers: %s", roc_auc)
    for term in churn.rank_terms(model):
        log.info("Coefficient of %s: %+.4f", term.feature, term.coefficient)
    log.info("Saved as model %d in %s", model_id, models_path)

    split, predictions = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(SPLIT_TABLE, features.select("customer_id", "split")),
        lambda: warehouse.replace(
            PREDICTIONS_TABLE, churn.predictions(features, model)
        ),
    )
    return TrainingResult(
        model_id,
        model,
        population,
        class_scores,
        roc_auc,
        predictions.join(split, "customer_id"),
    )


def score_customers(
    segments: DataFrame, models_path: str, warehouse: Warehouse
) -> DataFrame:
    """Overwrite ``churn_predictions`` using the latest model in the table at ``models_path``."""
    model = get_latest_model(
        read_table(warehouse.spark, models_path, SAVED_MODELS_SCHEMA)
    )
    predictions = churn.predictions(churn.churn_features(segments), model)
    return warehouse.replace(PREDICTIONS_TABLE, predictions)
