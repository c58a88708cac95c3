"""Churn model features, train/test split, training and prediction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from repeatbuyer.models.linear import LinearModel, Scaler, Term
from repeatbuyer.models.logistic import fit_classifier
from repeatbuyer.operators.frames import create_local_df
from repeatbuyer.operators.tiles import with_tiles
from repeatbuyer.settings import DEFAULTS, Settings

# Model inputs. The label is a threshold on recency, so recency and any score derived from it
# must be excluded to avoid target leakage.
FEATURES = (
    "frequency",
    "monetary",
    "avg_order_value",
    "unique_products",
    "customer_age_days",
    "f_score",
    "m_score",
)

PREDICTION_COLUMNS = (
    "customer_id",
    "churn_probability",
    "churn_predicted",
    "churn_actual",
)

_CONTRIBUTION_SCHEMA = (
    "struct<sort_key double, feature string, feature_value double, contribution double>"
)


def has_history() -> Column:
    """Check whether the customer first purchased before the analysis date and so can be modelled."""
    return col("customer_age_days") > 0


def churn_features(segments: DataFrame) -> DataFrame:
    """Build one labelled row per customer in the segment table who has purchase history."""
    behaviour_columns = [
        "frequency",
        "monetary",
        "avg_order_value",
        "unique_products",
        "customer_age_days",
    ]
    score_columns = ["r_score", "f_score", "m_score", "rfm_score"]
    return segments.filter(has_history()).select(
        "customer_id",
        "recency_days",
        *behaviour_columns,
        *score_columns,
        col("is_churned").alias("label"),
    )


def churn_rate(customers: DataFrame) -> DataFrame:
    """Compute the size and churn rate of the population the model is trained on."""
    return customers.filter(has_history()).agg(
        count("*").alias("customers"),
        count_if("is_churned").alias("churned"),
        try_divide(count_if("is_churned"), count("*")).alias("churn_rate"),
    )


def with_split(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add a stratified ``split`` column: ``test`` for exactly ``test_share`` of each label, rounded
    to the nearest customer, and ``train`` for the rest.

    The test set holds the customers with the lowest seeded hash of their ID, so the split is
    independent of row order and partitioning, and few customers are reassigned as the base grows.
    """
    bucketed = with_tiles(
        features,
        {"split": f"xxhash64({settings.seed}, customer_id)"},
        starts=lambda size: [int(size * settings.test_share + 0.5)],
        tie_break="customer_id",
        group="label",
    )
    return bucketed.withColumn(
        "split", when(col("split") == 1, "test").otherwise("train")
    )


def training_rows(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train'")


def held_out_rows(df: DataFrame) -> DataFrame:
    return df.filter("split = 'test'")


def scaled_features(split_features: DataFrame) -> DataFrame:
    """Standardise every customer's model inputs using a scaler fitted on the training set only."""
    scaled = Scaler.fit(training_rows(split_features), FEATURES).standardised()
    return split_features.select(
        "customer_id",
        "label",
        "split",
        *(z.alias(f"z_{name}") for name, z in scaled.items()),
    )


def fit_churn_model(split_features: DataFrame) -> LinearModel:
    """Fit the scaler and logistic regression on the training set."""
    return fit_classifier(training_rows(split_features), FEATURES)


def predicted_class(probability: Column) -> Column:
    """Return 1 if the churn probability exceeds 0.5, else 0."""
    return (probability > 0.5).cast("bigint")


def with_predictions(customers: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``churn_probability`` and ``churn_predicted``; null for customers without history."""
    scored = customers.withColumn(
        "churn_probability", when(has_history(), model.probability())
    )
    return scored.withColumn(
        "churn_predicted", predicted_class(col("churn_probability"))
    )


def predictions(
    features: DataFrame, model: LinearModel, *extra_columns: str
) -> DataFrame:
    """Score labelled feature rows and return the prediction columns plus ``extra_columns``."""
    scored = with_predictions(features, model).withColumnRenamed(
        "label", "churn_actual"
    )
    return scored.select(*PREDICTION_COLUMNS, *extra_columns)


def churn_drivers(features: DataFrame, model: LinearModel) -> DataFrame:
    """Return one row per customer and feature, with its contribution to the log-odds of churn.

    ``driver_rank`` 1 is the largest signed contribution, with ties broken by feature name. The few
    features are ranked within each customer's row, which avoids a shuffle.
    """
    contributions = (
        struct(-contribution, lit(feature), col(feature), contribution).cast(
            _CONTRIBUTION_SCHEMA
        )
        for feature, contribution in model.contributions().items()
    )
    ranked = sort_array(array(*contributions).cast(f"array<{_CONTRIBUTION_SCHEMA}>"))
    return features.select(
        "customer_id",
        model.probability().alias("churn_probability"),
        posexplode(ranked).alias("place", "push"),
    ).selectExpr(
        "customer_id",
        "push.feature",
        "push.feature_value",
        "push.contribution",
        "place + 1L AS driver_rank",
        "churn_probability",
    )


def rank_terms(model: LinearModel) -> list[Term]:
    """Sort the model's terms by descending coefficient, breaking ties by feature name."""
    return sorted(model.terms, key=lambda term: (-term.coefficient, term.feature))


def build_coefficient_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return each feature's scale, coefficient (log-odds per standard deviation) and rank."""
    return create_local_df(
        spark,
        [
            (*term, model.intercept, rank)
            for rank, term in enumerate(rank_terms(model), start=1)
        ],
        "feature string, center double, spread double, coefficient double, "
        "intercept double, coefficient_rank bigint",
    )
