"""A random forest challenger to the logistic churn model."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, corr, desc, lit, row_number, zeroifnull

from repeatbuyer.functions.money import ratio_or_zero
from repeatbuyer.models.churn import (
    FEATURES,
    fit_churn_model,
    held_out_rows,
    training_rows,
)
from repeatbuyer.models.evaluation import roc_auc
from repeatbuyer.models.layout import repartition_deterministically
from repeatbuyer.models.linear import LinearModel
from repeatbuyer.operators.frames import create_local_df, global_window
from repeatbuyer.session import run_concurrently, materialise
from repeatbuyer.settings import DEFAULTS, Settings

TREES = 40
MAX_DEPTH = 7
MIN_LEAF_ROWS = 5


def fit_forest(
    split_features: DataFrame, settings: Settings = DEFAULTS
) -> RandomForestClassificationModel:
    """Fit a random forest on the same training set and features as the logistic model."""
    train_df = training_rows(split_features).select(
        "customer_id", col("label").cast("double"), *FEATURES
    )
    forest = RandomForestClassifier(
        numTrees=TREES,
        maxDepth=MAX_DEPTH,
        minInstancesPerNode=MIN_LEAF_ROWS,
        seed=settings.seed,
    )
    model = forest.fit(
        _with_feature_vector(repartition_deterministically(train_df, train_df.count()))
    )
    # Copy the model to drop its training summary. The summary references the SparkSession, which
    # cannot be serialised to scoring tasks once it has observed a metric.
    return model.copy()


def compare_forest_to_logistic(
    split_features: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every held-out customer with both models and add each model's holdout ROC-AUC."""
    logistic, forest = _fit_logistic_and_forest(split_features, settings)
    scored = materialise(
        forest.transform(_with_feature_vector(held_out_rows(split_features))).select(
            "customer_id",
            "label",
            logistic.probability().alias("logistic_probability"),
            vector_to_array("probability")[1].alias("forest_probability"),
        )
    )
    columns = {
        f"{model}_auc": f"{model}_probability" for model in ("logistic", "forest")
    }
    unpivoted = scored.withColumnRenamed("label", "churn_actual").unpivot(
        "churn_actual", list(columns.values()), "model", "churn_probability"
    )
    auc_by_model = {
        row.model: row.roc_auc for row in roc_auc(unpivoted, ["model"]).collect()
    }
    return scored.withColumns(
        {
            name: lit(auc_by_model.get(model)).cast("double")
            for name, model in columns.items()
        }
    )


def compare_feature_importances(
    split_features: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the feature importances of the logistic model and the random forest.

    The logistic importance is the feature's share of the absolute standardised coefficients; the
    forest's is its share of the impurity reduction. ``rank_correlation``, identical in all rows, is
    the Spearman correlation of the two rankings.
    """
    logistic, forest = _fit_logistic_and_forest(split_features, settings)
    terms = logistic.terms
    importances = forest.featureImportances.toArray()
    features = create_local_df(
        split_features.sparkSession,
        [
            (term.feature, term.coefficient, importance)
            for term, importance in zip(terms, importances)
        ],
        "feature string, coefficient double, forest_importance double",
    )
    weight = F.abs("coefficient")
    ranks = {
        f"{model}_rank": row_number()
        .over(global_window().orderBy(desc(f"{model}_importance"), "feature"))
        .cast("bigint")
        for model in ("forest", "logistic")
    }
    return (
        features.withColumn(
            "logistic_importance",
            ratio_or_zero(weight, F.sum(weight).over(global_window())),
        )
        .withColumns(ranks)
        .withColumn("rank_gap", F.abs(col("forest_rank") - col("logistic_rank")))
        .withColumn(
            "rank_correlation",
            corr("forest_rank", "logistic_rank").over(global_window()),
        )
    )


def _fit_logistic_and_forest(
    split_features: DataFrame, settings: Settings
) -> list[LinearModel | RandomForestClassificationModel]:
    return run_concurrently(
        split_features.sparkSession,
        lambda: fit_churn_model(split_features),
        lambda: fit_forest(split_features, settings),
    )


def _with_feature_vector(customers: DataFrame) -> DataFrame:
    values = (zeroifnull(col(feature).cast("double")) for feature in FEATURES)
    return customers.withColumn("features", array_to_vector(array(*values)))
