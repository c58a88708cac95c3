"""Tests for trained models against an exact single-node reference fit and held-out customers."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, lit

from repeatbuyer import Settings
from repeatbuyer.models import (
    churn,
    clusters,
    diagnostics,
    forest,
    registry,
    spend,
    uplift,
    validation,
)
from repeatbuyer.models.churn import FEATURES
from repeatbuyer.models.linear import LinearModel, Scaler, Term
from repeatbuyer.models.logistic import SingleClassError, fit_classifier
from repeatbuyer.queries import modelling
from repeatbuyer.queries.common import read_lines
from repeatbuyer.sources import schemas
from repeatbuyer.sources.tables import read_input, read_table
from tests.brute_force import logistic_probabilities, pairwise_auc
from tests.builders import make_df, make_line
from tests.compare import assert_same_rows, get_reference_df

EXAMPLES_SCHEMA = f"customer_id string, label boolean, {', '.join(f'{name} double' for name in FEATURES)}"


def to_pandas_by_customer(df):
    """Convert a Spark or pandas DataFrame to pandas, indexed and sorted by customer ID."""
    pdf = df.toPandas() if hasattr(df, "toPandas") else df
    return pdf.set_index("customer_id").sort_index()


def assert_close(actual, expected, tolerance=1e-4):
    np.testing.assert_allclose(actual, expected, rtol=tolerance, atol=tolerance)


@pytest.fixture(scope="module", params=["small_data", "dirty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def exact(spark, data_dir):
    """Return the feature table with each customer's split and reference model probability."""
    features = to_pandas_by_customer(get_reference_df(data_dir, "churn_features"))
    features["split"] = to_pandas_by_customer(modelling.churn_split(spark, data_dir))[
        "split"
    ]
    features["probability"] = logistic_probabilities(
        features.query("split == 'train'"), features
    )
    return features


@pytest.fixture(scope="module")
def split_features(spark, small_data):
    return churn.with_split(modelling.churn_features(spark, small_data))


@pytest.fixture(scope="module")
def snapshots(spark, small_data):
    return validation.past_snapshots(read_lines(spark, small_data))


@pytest.fixture(scope="module")
def exact_snapshots(small_data):
    snapshots_by_date = get_reference_df(small_data, "past_snapshots").groupby(
        "as_of_date"
    )
    return [
        to_pandas_by_customer(snapshot_pdf) for _, snapshot_pdf in snapshots_by_date
    ]


def test_split_is_unbiased_and_depends_on_seed_not_partitioning(split_features):
    customers_pdf = split_features.toPandas()
    for column in ("customer_id", "monetary"):
        is_test = customers_pdf.sort_values(column)["split"].eq("test").to_numpy()
        assert all(0.14 < half.mean() < 0.26 for half in np.array_split(is_test, 2))
    shuffled_df = split_features.drop("split").repartition(5)
    assert_same_rows(churn.with_split(shuffled_df), split_features)
    assert (
        not churn.with_split(shuffled_df, Settings(seed=1))
        .exceptAll(split_features)
        .isEmpty()
    )


def test_fit_matches_mllib_and_is_independent_of_partitioning(split_features):
    model = fit_classifier(split_features, FEATURES)
    scaler = Scaler.fit(split_features, FEATURES)
    features_col = array_to_vector(array(*scaler.standardised().values())).alias(
        "features"
    )
    estimator = LogisticRegression(
        regParam=1 / scaler.rows, standardization=False, tol=1e-7
    )
    mllib_model = estimator.fit(
        split_features.select(features_col, col("label").cast("double"))
    )
    assert_close([term.coefficient for term in model.terms], mllib_model.coefficients)
    assert fit_classifier(split_features.repartition(7), FEATURES) == model


def test_degenerate_folds_have_null_scores(spark):
    rows = [(str(i), i == 0, *[float(i)] * 7) for i in range(4)]
    cv_results = (
        validation.cross_validate(make_df(spark, rows, EXAMPLES_SCHEMA))
        .where("c_value = 1")
        .collect()
    )
    by_fold = {
        r.fold: (r.test_rows, r.brier_score is not None, r.roc_auc) for r in cv_results
    }
    one_class_train = (2, False, None)
    one_class_test = (1, True, None)
    empty = (0, False, None)
    assert by_fold == {
        1: one_class_train,
        2: one_class_test,
        3: one_class_test,
        4: empty,
        5: empty,
    }
    assert validation.cross_validate(make_df(spark, [], EXAMPLES_SCHEMA)).count() == 20


@pytest.mark.parametrize(
    "features_of",
    [
        lambda x, y: (x, 2 * x, -x, y, x + y, 4.0, 0.1),
        lambda x, y: (x, y, *[1e9 if x > 2.5 else x * y] * 3, 1e9 + y, 1e-9 * x),
        lambda x, y: (1.0,) * 7,
        lambda x, y: tuple(10 ** (power * x + y) for power in range(-3, 4)),
    ],
    ids=["collinear", "outliers", "constant", "heavy tails"],
)
def test_fit_handles_degenerate_features(spark, features_of):
    rng = random.Random(4)
    points = [(rng.gauss(), rng.gauss()) for _ in range(400)]
    rows = [(str(x), x + rng.gauss() > 0.5, *features_of(x, y)) for x, y in points]
    train_df = make_df(spark, rows, EXAMPLES_SCHEMA)
    scored_pdf = train_df.withColumn(
        "p", fit_classifier(train_df, FEATURES).probability()
    ).toPandas()
    assert_close(scored_pdf["p"], logistic_probabilities(scored_pdf, scored_pdf))


@pytest.mark.parametrize("labels", [[], [True, True], [False, False]])
def test_fit_raises_without_both_classes(spark, labels):
    rows = [(str(i), label, *[float(i)] * 7) for i, label in enumerate(labels)]
    with pytest.raises(SingleClassError, match="both classes"):
        fit_classifier(make_df(spark, rows, EXAMPLES_SCHEMA), FEATURES)


def test_save_model_round_trips_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "models")
    first = LinearModel(0.5)
    second = LinearModel(-0.1, (Term("monetary", 1 / 3, 2.0, -0.7),))
    model_ids = [
        registry.save_model(spark, model, path) for model in (first, second, second)
    ]
    assert model_ids == [1, 2, 2]
    assert registry.get_latest_model(read_table(spark, path)) == second
    with pytest.raises(registry.NoModelError):
        registry.get_latest_model(make_df(spark, [], schemas.SAVED_MODELS_SCHEMA))


def test_backtest_trains_on_one_snapshot_and_scores_the_next(
    snapshots, exact_snapshots
):
    train_pdf, test_pdf = exact_snapshots
    scored_pdf = to_pandas_by_customer(validation.backtest(snapshots))
    assert scored_pdf["churn_actual"].equals(test_pdf["label"])
    assert_close(
        scored_pdf["churn_probability"], logistic_probabilities(train_pdf, test_pdf)
    )


def test_spend_model_beats_mean_baseline_and_ranks_as_well_as_past_spend(
    snapshots, exact_snapshots
):
    train_pdf, test_pdf = exact_snapshots
    scored_pdf = to_pandas_by_customer(spend.future_spend(snapshots))
    actual = scored_pdf["actual_spend"]
    predicted = scored_pdf["predicted_spend"]
    assert_close(
        scored_pdf[["monetary", "actual_spend"]],
        test_pdf[["monetary", "future_spend"]],
        1e-9,
    )
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    mean_spend = train_pdf["future_spend"].mean()
    assert (predicted - actual).abs().median() < (mean_spend - actual).abs().median()
    rank_correlation = scored_pdf.rank().corr()["actual_spend"]
    assert rank_correlation["predicted_spend"] > rank_correlation["monetary"] - 0.05


def test_future_data_does_not_leak_into_predictions(spark, small_data, snapshots):
    truncated_snapshots = validation.past_snapshots(
        read_lines(spark, small_data).where("invoice_date < TIMESTAMP_NTZ '2011-09-10'")
    )
    target_columns = {
        validation.backtest: "churn_actual",
        spend.future_spend: "actual_spend",
    }
    for predict, target in target_columns.items():
        assert_same_rows(
            predict(truncated_snapshots).drop(target), predict(snapshots).drop(target)
        )


def test_rfm_weightings_are_evaluated_on_later_snapshot(snapshots, exact_snapshots):
    train_pdf, test_pdf = (pdf.assign(label=~pdf["label"]) for pdf in exact_snapshots)
    score_columns = ["r_score", "f_score", "m_score"]
    weightings = diagnostics.rfm_weight_backtest(snapshots).collect()
    results = {row.weighting: row[1:] for row in weightings}
    configured_auc = pairwise_auc(
        test_pdf[score_columns] @ [4, 3, 3], test_pdf["label"]
    )
    fitted_auc = pairwise_auc(
        logistic_probabilities(train_pdf, test_pdf, features=score_columns),
        test_pdf["label"],
    )
    assert_close(results["configured"], [0.4, 0.3, 0.3, configured_auc])
    assert_close(
        results["recency_only"],
        [1, 0, 0, pairwise_auc(test_pdf["r_score"], test_pdf["label"])],
    )
    assert_close(results["learnt"][3], fitted_auc, 1e-3)


def test_forest_scoring_works_after_table_write_in_same_session(
    spark, warehouse, tiny_data
):
    warehouse.replace("numbers", spark.range(3))
    assert (
        modelling.churn_forest_comparison(spark, tiny_data).first().forest_auc
        is not None
    )


def test_forest_auc_is_comparable_to_logistic_and_independent_of_partitioning(
    split_features,
):
    comparison_df = forest.compare_forest_to_logistic(split_features)
    scored_pdf = comparison_df.toPandas()
    for model in ("logistic", "forest"):
        expected_auc = pairwise_auc(
            scored_pdf[f"{model}_probability"], scored_pdf["label"]
        )
        assert_close(scored_pdf[f"{model}_auc"], expected_auc, 1e-9)
    assert scored_pdf["forest_auc"][0] > scored_pdf["logistic_auc"][0] - 0.05
    assert_same_rows(
        forest.compare_forest_to_logistic(split_features.repartition(3)), comparison_df
    )


def test_both_models_rank_predictive_feature_first(spark):
    rng = random.Random(6)
    points = [[rng.random() for _ in FEATURES] for _ in range(500)]
    rows = [(str(i), point[4] > 0.5, *point) for i, point in enumerate(points)]
    train_df = make_df(spark, rows, EXAMPLES_SCHEMA).withColumn("split", lit("train"))
    importances = (
        forest.compare_feature_importances(train_df).toPandas().set_index("feature")
    )
    predictive_feature = importances.loc[FEATURES[4]]
    assert predictive_feature[
        ["forest_rank", "logistic_rank", "rank_gap"]
    ].tolist() == [1, 1, 0]
    assert_close(importances[["forest_importance", "logistic_importance"]].sum(), 1)
    assert_close(
        importances["rank_correlation"],
        importances["forest_rank"].corr(importances["logistic_rank"]),
    )


@pytest.mark.parametrize(
    ("points", "copies"), [(0, 1), (1, 20), (3, 1), (3, 10), (8, 2)]
)
def test_cluster_count_is_capped_by_distinct_points(spark, points, copies):
    rows = [(str(n), "New", n % points, 1, 1.0) for n in range(points * copies)]
    schema = "customer_id string, segment string, recency_days int, frequency int, monetary double"
    assignments = clusters.rfm_clusters(make_df(spark, rows, schema)).collect()
    assert {row.cluster_number for row in assignments} == set(
        range(1, min(points, 7) + 1)
    )


def test_uplift_model_identifies_customers_who_respond_to_treatment(spark):
    rng = random.Random(7)
    lines, assignments = [], []
    for i in range(1_500):
        is_low_spender = i % 2 == 0
        arm = rng.choice(["treatment", "treatment", "control"])
        customer_id = f"{'small' if is_low_spender else 'large'} {i}"
        price = rng.uniform(1, 2) * (1 if is_low_spender else 100)
        lines.append(make_line(customer_id, when="2011-03-01", price=price))
        assignments.append((1, customer_id, arm, None))
        if rng.random() < (0.7 if is_low_spender and arm == "treatment" else 0.2):
            lines.append(make_line(customer_id, when="2011-06-15", price=0.01))
    campaign = (
        1,
        "June",
        date(2011, 5, 1),
        date(2011, 5, 31),
        date(2011, 6, 1),
        date(2011, 7, 1),
    )
    uplift_dataset = uplift.build_uplift_dataset(
        make_df(spark, lines),
        make_df(spark, [campaign], schemas.CAMPAIGNS_SCHEMA),
        make_df(spark, assignments, schemas.CAMPAIGN_ASSIGNMENTS_SCHEMA),
    )

    scored_pdf = uplift.predict_uplift(uplift_dataset).toPandas()
    is_low_spender = scored_pdf["customer_id"].str.startswith("small")
    assert_close(scored_pdf["uplift"].groupby(is_low_spender).mean(), [0, 0.5], 0.08)
    assert is_low_spender[scored_pdf["target_decile"] <= 5].all()
    groups_pdf = (
        uplift.validate_uplift_model(uplift_dataset, groups=2)
        .toPandas()
        .set_index("uplift_group")
    )
    assert groups_pdf["observed_uplift"][1] > groups_pdf["observed_uplift"][2] + 0.25


def test_uplift_scores_ignore_lines_after_as_of_date(spark, dirty_data):
    lines_df = read_lines(spark, dirty_data)
    settings = Settings(as_of=date(2011, 11, 10))
    tables = [
        read_input(spark, dirty_data, name)
        for name in ("campaigns", "campaign_assignments")
    ]
    full_scores_df, truncated_scores_df = (
        uplift.predict_uplift(uplift.build_uplift_dataset(input_df, *tables, settings))
        for input_df in (
            lines_df,
            lines_df.where("date(invoice_date) <= DATE '2011-11-10'"),
        )
    )
    assert_same_rows(full_scores_df, truncated_scores_df)
