"""Customer value prediction: expected spend over the next quarter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    var_pop,
    zeroifnull,
)

from repeatbuyer.models.linear import STABLE_DECIMALS, fit_ridge
from repeatbuyer.models.logistic import chance_of_label
from repeatbuyer.models.validation import Snapshots

BEHAVIOUR_FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "unique_products",
    "customer_age_days",
)

# Cap log spend so that exponentiating it does not overflow a double.
_MAX_LOG_SPEND = 709.0


def future_spend(snapshots: Snapshots) -> DataFrame:
    """Train on the earlier snapshot and predict future spend for customers in the later one.

    Spend is zero-inflated and heavy-tailed, so this uses a two-part (hurdle) model: the purchase
    probability times a log-normal estimate of spend given a purchase. Both parts use
    log-transformed features, so outliers such as wholesalers do not dominate the fit.
    """
    log_features = {f"log_{name}": log1p(name) for name in BEHAVIOUR_FEATURES}
    train_df = snapshots.earlier.withColumns({**log_features, "label": ~col("label")})
    purchase_probability = chance_of_label(train_df, list(log_features))

    buyers = train_df.filter("label")
    log_spend = log1p("future_spend")
    predicted_log_spend = fit_ridge(buyers, list(log_features), log_spend).value()
    (residual_variance,) = buyers.agg(
        zeroifnull(var_pop(log_spend - predicted_log_spend))
    ).first()
    log_mean = predicted_log_spend + round(residual_variance / 2, STABLE_DECIMALS)
    conditional_spend = expm1(greatest(lit(0.0), least(log_mean, lit(_MAX_LOG_SPEND))))

    return snapshots.later.withColumns(log_features).select(
        "customer_id",
        "monetary",
        col("future_spend").alias("actual_spend"),
        (purchase_probability * conditional_spend).alias("predicted_spend"),
    )
