"""Model input diagnostics: target leakage, feature drift and RFM weight backtesting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    inline,
    lit,
    ln,
    struct,
    when,
)

from repeatbuyer.analytics.rfm import SCORE_LEVELS, SCORE_SORT_KEYS, combined_score
from repeatbuyer.models.churn import FEATURES
from repeatbuyer.models.evaluation import roc_auc
from repeatbuyer.models.logistic import fit_classifier
from repeatbuyer.models.validation import Snapshots
from repeatbuyer.operators.frames import create_local_df
from repeatbuyer.operators.tiles import equal_tiles, with_tiles
from repeatbuyer.settings import DEFAULTS, Settings

# A column that reaches this ROC-AUC on its own is considered to leak the label.
LEAKAGE_AUC_THRESHOLD = 0.95

# By convention, a population stability index (PSI) above this calls for retraining.
DRIFT_PSI_THRESHOLD = 0.25
DRIFT_BINS = 10


def audit_leakage(features: DataFrame) -> DataFrame:
    """Measure how well each feature column alone separates churned from active customers.

    ``separation`` is max(AUC, 1 - AUC). Recency defines the label and so reaches 1; a model input
    flagged in ``leaks`` invalidates the model's test metrics.
    """
    candidates = [
        name for name in features.columns if name not in ("customer_id", "label")
    ]
    separation = greatest("roc_auc", 1 - col("roc_auc"))
    return _compute_column_aucs(features, candidates, "feature").withColumns(
        {
            "separation": separation,
            "leaks": separation >= LEAKAGE_AUC_THRESHOLD,
            "is_model_input": col("feature").isin(*FEATURES),
        }
    )


def compute_feature_drift(snapshots: Snapshots) -> DataFrame:
    """Compute the population stability index of each model input between two snapshots.

    Values are binned by the earlier snapshot's deciles, plus an underflow and an overflow bin.
    Every bin populated in either snapshot gets a pseudocount of 0.5 in both, so no proportion is
    zero. Scores are quartiles and would barely drift if each snapshot were ranked separately, so
    both are scored with the earlier snapshot's cut points.
    """
    scores = {
        name: SCORE_SORT_KEYS[name] for name in FEATURES if name in SCORE_SORT_KEYS
    }
    cut_points = _get_tile_upper_bounds(snapshots.earlier, scores, SCORE_LEVELS - 1)
    rescored = {
        name: 1 + _bin_index(metric, cut_points[name])
        for name, metric in scores.items()
    }
    earlier, later = (df.withColumns(rescored) for df in snapshots)

    deciles = {f"{name}_decile": name for name in FEATURES}
    tiled = with_tiles(earlier, deciles, equal_tiles(DRIFT_BINS), "customer_id")
    upper_bounds = _get_tile_upper_bounds(tiled, deciles, DRIFT_BINS)
    min_values = earlier.agg(*map(F.min, FEATURES)).first()
    binned_features = (
        struct(
            lit(name).alias("feature"),
            col(name).cast("double").alias("value"),
            when(col(name) < min_value, -1)
            .otherwise(_bin_index(name, bounds))
            .alias("bin"),
        )
        for name, bounds, min_value in zip(FEATURES, upper_bounds.values(), min_values)
    )
    combined = earlier.selectExpr("*", "false AS is_later").unionByName(
        later.selectExpr("*", "true AS is_later")
    )
    bins = (
        combined.select("is_later", inline(array(*binned_features)))
        .groupBy("feature", "bin")
        .agg(
            expr("count_if(NOT is_later) AS earlier"),
            expr("count_if(is_later) AS later"),
            expr("sum(value) FILTER (WHERE NOT is_later) AS earlier_sum"),
            expr("sum(value) FILTER (WHERE is_later) AS later_sum"),
        )
    )
    smoothed_counts = (col("earlier") + 0.5, col("later") + 0.5)
    expected, actual = (
        n / F.sum(n).over(Window.partitionBy("feature")) for n in smoothed_counts
    )
    return (
        bins.withColumn("shift", (actual - expected) * ln(actual / expected))
        .groupBy("feature")
        .agg(
            expr("try_divide(sum(earlier_sum), sum(earlier)) AS earlier_mean"),
            expr("try_divide(sum(later_sum), sum(later)) AS later_mean"),
            F.sum("shift").alias("stability_index"),
            (F.sum("shift") > DRIFT_PSI_THRESHOLD).alias("has_drifted"),
        )
    )


def rfm_weight_backtest(
    snapshots: Snapshots, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest how well different weightings of the combined RFM score predict repeat purchases.

    Returns one row per ``weighting``: configured, equal, each score alone, and learnt by logistic
    regression on the earlier snapshot. Each row has its ROC-AUC on the later snapshot and three
    weights that can be used as ``Settings.rfm_weights``.
    """
    earlier, later = (df.withColumn("label", ~col("label")) for df in snapshots)
    terms = fit_classifier(earlier, list(SCORE_SORT_KEYS)).terms
    fitted_weights = [round(term.coefficient / term.spread, 3) for term in terms]
    weightings = {
        "configured": settings.rfm_weights,
        "equal": (1, 1, 1),
        "recency_only": (1, 0, 0),
        "frequency_only": (0, 1, 0),
        "monetary_only": (0, 0, 1),
        "learnt": fitted_weights if any(fitted_weights) else (1, 1, 1),
    }
    scores = {name: combined_score(weights) for name, weights in weightings.items()}
    weights_df = create_local_df(
        later.sparkSession,
        [
            (name, *(w / sum(map(abs, weights)) for w in weights))
            for name, weights in weightings.items()
        ],
        "weighting string, r_weight double, f_weight double, m_weight double",
    )
    auc_df = _compute_column_aucs(later.withColumns(scores), list(scores), "weighting")
    return weights_df.join(auc_df, "weighting", "left")


def _get_tile_upper_bounds(
    df: DataFrame, tiles: Mapping[str, str], n_tiles: int
) -> dict[str, list[float]]:
    """For each tile column, return the maximum value in each of its first ``n_tiles`` tiles."""
    max_exprs = (
        f"array({', '.join(f'max(if({tile} = {n + 1}, {value}, NULL))' for n in range(n_tiles))})"
        for tile, value in tiles.items()
    )
    row = df.selectExpr(*max_exprs).first()
    return {
        tile: [bound for bound in bounds if bound is not None]
        for tile, bounds in zip(tiles, row)
    }


def _bin_index(column: str, upper_bounds: Sequence[float]) -> Column:
    return sum(((col(column) > bound).cast("int") for bound in upper_bounds), lit(0))


def _compute_column_aucs(
    df: DataFrame, columns: Sequence[str], variable_column: str
) -> DataFrame:
    """Compute the ROC-AUC of each of ``columns`` as a predictor of ``label``."""
    labelled = df.withColumnRenamed("label", "churn_actual")
    unpivoted = labelled.unpivot(
        "churn_actual", list(columns), variable_column, "churn_probability"
    )
    return roc_auc(unpivoted, [variable_column]).select(variable_column, "roc_auc")
