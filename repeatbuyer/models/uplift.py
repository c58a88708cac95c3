"""Campaign uplift model (T-learner), trained on past treatment and control groups.

Two logistic regressions estimate the probability of purchasing during a campaign: one is trained
on the treatment group and one on the control group. Their difference is the customer's uplift. It
is near zero both for customers who would buy anyway and for those who would not buy either way.
"""

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count_if,
    date_sub,
    expr,
    least,
    lit,
    log1p,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from repeatbuyer.analytics.campaigns import (
    campaign_purchases,
    filter_scheduled_campaigns,
)
from repeatbuyer.analytics.experiments import ARMS, arm_members
from repeatbuyer.analytics.snapshots import customer_snapshots
from repeatbuyer.functions.dates import days_between
from repeatbuyer.models.churn import held_out_rows, training_rows
from repeatbuyer.models.logistic import chance_of_label
from repeatbuyer.operators.joins import broadcast_if_small
from repeatbuyer.operators.tiles import equal_tiles, with_tiles
from repeatbuyer.session import run_concurrently, materialise
from repeatbuyer.settings import DEFAULTS, Settings

BEHAVIOUR_FEATURES = ("recency_days", "frequency", "monetary", "customer_age_days")
NEXT_CAMPAIGN_DAYS = 30

_MODEL_FEATURES = (*BEHAVIOUR_FEATURES, "campaign_days")
_HOLDOUT_BUCKETS = 10_000


class UpliftDataset(NamedTuple):
    """Training data from past campaigns, and the customers to score.

    Attributes:
        trials: One row per campaign and member, with ``arm``, behaviour features as of the day
            before launch, ``label`` (purchased during the campaign) and ``weight``.
        customers: Behaviour features for every customer on ``as_of``.
    """

    trials: DataFrame
    customers: DataFrame


def build_uplift_dataset(
    lines: DataFrame,
    campaigns: DataFrame,
    assignments: DataFrame,
    settings: Settings = DEFAULTS,
) -> UpliftDataset:
    """Build the dataset from campaigns that launched in the trading period and had both arms.

    Campaigns still running are truncated at ``as_of``. Members with no prior purchases are excluded
    because they have no features. Sample weights balance the two arms of each campaign, so that
    seasonality in an imbalanced campaign is not mistaken for a treatment effect.
    """
    launched_df = filter_scheduled_campaigns(campaigns).filter(
        col("post_start").between(settings.trading_start, settings.as_of)
        & (col("post_start") <= col("post_end"))
    )
    launched_df = launched_df.withColumn(
        "post_end", least("post_end", lit(settings.as_of))
    )
    launch_dates = launched_df.select("post_start").distinct().collect()
    pre_launch_dates = [row.post_start - timedelta(days=1) for row in launch_dates]
    features = materialise(
        customer_snapshots(lines, [*pre_launch_dates, settings.as_of], settings).select(
            "customer_id", "as_of_date", *BEHAVIOUR_FEATURES
        )
    )

    campaign_schedule = launched_df.select(
        "campaign_id",
        date_sub("post_start", 1).alias("as_of_date"),
        days_between("post_start", "post_end").alias("campaign_days"),
    )
    join_keys = ["campaign_id", "customer_id"]
    buyers = (
        campaign_purchases(lines, launched_df, ["post"], settings)
        .select(*join_keys)
        .distinct()
    )
    labelled_df = materialise(
        arm_members(assignments)
        .join(buyers.withColumn("label", lit(True)), join_keys, "left")
        .fillna({"label": False})
        .join(broadcast_if_small(campaign_schedule), "campaign_id")
        .join(features, ["customer_id", "as_of_date"])
    )

    treatment_rates = labelled_df.groupBy("campaign_id").agg(
        expr("avg(int(arm = 'treatment')) AS treated")
    )
    two_arm_campaigns = broadcast_if_small(
        materialise(treatment_rates.filter("treated > 0 AND treated < 1"))
    )
    weight = expr("0.5 / if(arm = 'treatment', treated, 1 - treated)")
    return UpliftDataset(
        labelled_df.join(two_arm_campaigns, "campaign_id").withColumn("weight", weight),
        features.filter(col("as_of_date") == settings.as_of),
    )


def predict_uplift(
    dataset: UpliftDataset, campaign_days: int = NEXT_CAMPAIGN_DAYS
) -> DataFrame:
    """Predict each customer's uplift and purchase probability with and without the next campaign.

    ``target_decile`` 1 contains the 10% of customers with the highest predicted uplift.
    """
    audience = dataset.customers.withColumn("campaign_days", lit(campaign_days))
    scores = _with_uplift(audience, dataset.trials).select(
        "customer_id", "treatment_probability", "control_probability", "uplift"
    )
    return with_tiles(
        scores, {"target_decile": "-uplift"}, equal_tiles(10), "customer_id"
    )


def validate_uplift_model(
    dataset: UpliftDataset, settings: Settings = DEFAULTS, groups: int = 5
) -> DataFrame:
    """Compare predicted and observed uplift on held-out customers.

    Held-out rows are split into equal-sized groups, with the highest predicted uplift in group 1.
    The model is useful if observed uplift decreases from the first group to the last.
    """
    hash_bucket = pmod(
        xxhash64(lit(settings.seed), "customer_id"), lit(_HOLDOUT_BUCKETS)
    )
    split_df = dataset.trials.withColumns(
        {
            "split": when(
                hash_bucket < settings.test_share * _HOLDOUT_BUCKETS, "test"
            ).otherwise("train"),
            "trial": concat_ws(":", "campaign_id", "customer_id"),
        }
    )
    scored_df = materialise(
        _with_uplift(held_out_rows(split_df), training_rows(split_df))
    )

    def conversion_rate(arm: str) -> Column:
        weight = when(col("arm") == arm, col("weight"))
        return try_divide(F.sum(weight * col("label").cast("int")), F.sum(weight))

    return (
        with_tiles(scored_df, {"uplift_group": "-uplift"}, equal_tiles(groups), "trial")
        .groupBy("uplift_group")
        .agg(
            *(count_if(col("arm") == arm).alias(f"{arm}_members") for arm in ARMS),
            *(conversion_rate(arm).alias(f"{arm}_conversion") for arm in ARMS),
            avg("uplift").alias("predicted_uplift"),
            (conversion_rate("treatment") - conversion_rate("control")).alias(
                "observed_uplift"
            ),
        )
    )


def _with_uplift(df: DataFrame, train_df: DataFrame) -> DataFrame:
    log_features = {f"log_{name}": log1p(name) for name in _MODEL_FEATURES}
    train_features = train_df.withColumns(log_features)
    arm_dfs = (train_features.filter(col("arm") == arm) for arm in ARMS)
    fit_jobs = (
        partial(chance_of_label, arm_df, list(log_features), "weight")
        for arm_df in arm_dfs
    )
    probabilities = run_concurrently(df.sparkSession, *fit_jobs)
    probability_cols = {
        f"{arm}_probability": probability
        for arm, probability in zip(ARMS, probabilities)
    }
    uplift = expr("treatment_probability - control_probability")
    return (
        df.withColumns(log_features)
        .withColumns(probability_cols)
        .withColumn("uplift", uplift)
    )
