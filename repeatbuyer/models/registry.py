"""Churn model registry: one table row per training run, with the model, scaler and feature list."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from repeatbuyer.models import evaluation
from repeatbuyer.models.churn import FEATURES, predicted_class
from repeatbuyer.models.linear import LinearModel, Term
from repeatbuyer.operators.frames import create_local_df
from repeatbuyer.sources.schemas import SAVED_MODELS_SCHEMA
from repeatbuyer.sources.tables import read_table, replace_table, table_exists

# Models evaluated per scan of the customers; more would exceed Spark's codegen size limits.
MODELS_PER_SCAN = 16

_MODEL_KEYS = ["model_id"]


class NoModelError(LookupError):
    """Raised when no saved model is available for scoring."""


def get_latest_model(saved_models: DataFrame) -> LinearModel:
    """Return the most recently saved model, breaking ties by highest id."""
    latest_row = _get_latest_row(saved_models)
    if latest_row is None:
        raise NoModelError("No churn model has been saved yet")
    return _row_to_model(latest_row)


def save_model(spark: SparkSession, model: LinearModel, path: str) -> int:
    """Save ``model`` as the latest entry in the table at ``path`` and return its id.

    Saving the latest model again is a no-op, so job restarts are idempotent.
    """
    model_id = 1
    saved_models = create_local_df(spark, [], SAVED_MODELS_SCHEMA)
    saved_at = datetime.now(UTC).replace(tzinfo=None)
    if table_exists(spark, path):
        saved_models = read_table(spark, path, SAVED_MODELS_SCHEMA)
        latest_row = _get_latest_row(saved_models)
        if latest_row is not None:
            if _row_to_model(latest_row) == model:
                return latest_row.model_id
            model_id += saved_models.agg(F.max("model_id")).first()[0]
            # Guard against clock skew: the previous writer's clock may have been ahead.
            saved_at = max(saved_at, latest_row.saved_at)
    row = (
        model_id,
        saved_at,
        model.intercept,
        [term._asdict() for term in model.terms],
    )
    replace_table(
        saved_models.unionByName(create_local_df(spark, [row], SAVED_MODELS_SCHEMA)),
        path,
    )
    return model_id


def classification_reports(features: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for each saved model on labelled customers."""
    confusion = evaluation.confusion_counts(
        _predict_with_all_models(features, saved_models), _MODEL_KEYS
    )
    return evaluation.classification_report(
        _fill_missing_models(confusion, saved_models), _MODEL_KEYS
    )


def roc_aucs(features: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Compute the exact ROC-AUC for each saved model on labelled customers."""
    auc_scores = evaluation.roc_auc(
        _predict_with_all_models(features, saved_models), _MODEL_KEYS
    )
    return _fill_missing_models(auc_scores, saved_models)


def _fill_missing_models(metrics: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Ensure every model has a row, with zero counts if there are no customers to score."""
    count_cols = [name for name, dtype in metrics.dtypes if dtype == "bigint"]
    return (
        saved_models.select(*_MODEL_KEYS)
        .join(metrics, _MODEL_KEYS, "left")
        .fillna(0, count_cols)
    )


def _predict_with_all_models(features: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Score labelled customers with every saved model, one row per customer and ``model_id``."""
    schema = "churn_actual boolean, model_id bigint, churn_probability double"
    batch_dfs = [create_local_df(features.sparkSession, [], schema)]
    for model_batch in batched(_iter_models(saved_models), MODELS_PER_SCAN):
        scores = [
            struct(
                lit(model_id).cast("bigint").alias("model_id"),
                model.probability().alias("churn_probability"),
            )
            for model_id, model in model_batch
        ]
        actual = col("label").alias("churn_actual")
        batch_dfs.append(features.select(actual, inline(array(scores))))
    scored_df = reduce(DataFrame.unionByName, batch_dfs)
    return scored_df.withColumn(
        "churn_predicted", predicted_class(col("churn_probability"))
    )


def _iter_models(saved_models: DataFrame) -> Iterator[tuple[int, LinearModel]]:
    return (
        (row.model_id, _row_to_model(row)) for row in saved_models.toLocalIterator()
    )


def _get_latest_row(saved_models: DataFrame) -> Row | None:
    return saved_models.orderBy(desc("saved_at"), desc("model_id")).first()


def _row_to_model(row: Row) -> LinearModel:
    """Convert a registry row to a model, skipping incomplete terms and unknown features."""
    complete_terms = (t for t in row.terms if t is not None and None not in tuple(t))
    return LinearModel(
        row.intercept, tuple(Term(*t) for t in complete_terms if t.feature in FEATURES)
    )
