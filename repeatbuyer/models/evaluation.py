"""Evaluation metrics for churn predictions.

Predictions must have ``churn_actual`` and ``churn_probability`` or ``churn_predicted``. Functions
that accept ``groups`` evaluate each group separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    spark_partition_id,
    struct,
    try_divide,
    zeroifnull,
)

from repeatbuyer.functions.money import ratio_or_zero
from repeatbuyer.operators.frames import global_window
from repeatbuyer.operators.tiles import equal_tiles, with_tiles

_CONFUSION_CONDITIONS = {
    "true_positives": "churn_actual AND churn_predicted = 1",
    "false_positives": "NOT churn_actual AND churn_predicted = 1",
    "false_negatives": "churn_actual AND churn_predicted = 0",
    "true_negatives": "NOT churn_actual AND churn_predicted = 0",
}
_CLASS_METRICS = ("precision_score", "recall_score", "f1_score")


def confusion_counts(predictions: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix counts, with churn as the positive class."""
    counts = (
        count_if(expr(cond)).alias(name) for name, cond in _CONFUSION_CONDITIONS.items()
    )
    return predictions.groupBy(*groups).agg(*counts)


def classification_report(
    confusion: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, macro and weighted averages, and
    accuracy from the output of ``confusion_counts``. A zero denominator gives 0.
    """

    def class_scores(tp_column: str, fp_column: str, fn_column: str) -> Column:
        tp = col(tp_column)
        predicted = tp + col(fp_column)
        actual = tp + col(fn_column)
        return struct(
            ratio_or_zero(tp, predicted).alias("precision_score"),
            ratio_or_zero(tp, actual).alias("recall_score"),
            ratio_or_zero(2 * tp, predicted + actual).alias("f1_score"),
            actual.alias("support"),
        )

    total = expr("active.support + churned.support")

    def average_scores(active_weight: str, churned_weight: str) -> Column:
        total_weight = expr(f"{active_weight} + {churned_weight}")
        sums = {
            name: expr(
                f"{active_weight} * active.{name} + {churned_weight} * churned.{name}"
            )
            for name in _CLASS_METRICS
        }
        means = (
            ratio_or_zero(weighted, total_weight).alias(name)
            for name, weighted in sums.items()
        )
        return struct(*means, total.alias("support"))

    class_metrics = confusion.withColumns(
        {
            "active": class_scores(
                "true_negatives", "false_negatives", "false_positives"
            ),
            "churned": class_scores(
                "true_positives", "false_positives", "false_negatives"
            ),
        }
    )
    report_rows = {
        "Active": col("active"),
        "Churned": col("churned"),
        "macro avg": average_scores("1", "1"),
        "weighted avg": average_scores("active.support", "churned.support"),
    }
    scores_by_name = map_from_arrays(
        lit(list(report_rows)), array(*report_rows.values())
    )
    return class_metrics.select(
        *groups,
        explode(scores_by_name).alias("class_name", "scores"),
        ratio_or_zero(expr("true_positives + true_negatives"), total).alias("accuracy"),
    ).select(*groups, "class_name", "scores.*", "accuracy")


def roc_auc(predictions: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC-AUC and both class counts. The AUC is null if either class is empty.

    AUC is the fraction of (churned, active) pairs that are concordant, meaning the churned customer
    scores higher, with ties counting half. Pairs are never materialised: each distinct score needs
    only the number of active customers below it. Scores are range-partitioned, pairs are counted
    within each partition, and the same count over partition totals adds the cross-partition pairs.
    """

    def count_concordant(
        order_by: str, partition_by: Sequence[str], ties: Column
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            col("churned").cast("double") * zeroifnull(F.sum("active").over(preceding))
            + ties
        )

    totals = [
        zeroifnull(F.sum(name)).alias(name) for name in ("churned", "active", "wins")
    ]
    range_keys = [*groups, "range"]
    return (
        predictions.groupBy(*groups, "churn_probability")
        .agg(
            count_if("churn_actual").alias("churned"),
            count_if(~col("churn_actual")).alias("active"),
        )
        .repartitionByRange(*groups, "churn_probability")
        .withColumn("range", spark_partition_id())
        .withColumn(
            "wins",
            count_concordant(
                "churn_probability", range_keys, expr("churned / 2 * active")
            ),
        )
        .groupBy(*range_keys)
        .agg(*totals)
        .withColumn("wins", count_concordant("range", groups, col("wins")))
        .groupBy(*groups)
        .agg(*totals)
        .withColumn("roc_auc", expr("try_divide(wins, double(churned) * active)"))
        .drop("wins")
    )


def holdout_metrics(split_predictions: DataFrame) -> DataFrame:
    """Compute both split sizes and the test set's confusion counts, accuracy and ROC-AUC."""
    is_test = col("split") == "test"
    is_correct = expr("churn_actual = (churn_predicted = 1)")
    auc = roc_auc(split_predictions.filter(is_test)).first().roc_auc
    return split_predictions.agg(
        count_if(~is_test).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
        count_if(is_test & col("churn_actual")).alias("test_churned"),
        *(
            count_if(is_test & expr(cond)).alias(name)
            for name, cond in _CONFUSION_CONDITIONS.items()
        ),
        try_divide(count_if(is_test & is_correct), count_if(is_test)).alias("accuracy"),
        lit(auc).cast("double").alias("roc_auc"),
    )


def threshold_metrics(predictions: DataFrame, steps: int = 20) -> DataFrame:
    """Compute the number of flagged customers, precision, recall and F1 at the decision thresholds
    ``1 / steps``, ``2 / steps`` and so on. A probability must exceed the threshold to be flagged.
    """
    count_exprs = (
        f"struct({step / steps}D AS cutoff, count_if(churn_actual) AS churned, "
        f"count_if(churn_probability > {step / steps}D) AS flagged, "
        f"count_if(churn_probability > {step / steps}D AND churn_actual) AS true_positives)"
        for step in range(1, steps)
    )
    counts = predictions.agg(array(*map(expr, count_exprs)).alias("all")).select(
        inline("all")
    )
    scores = {
        "precision_score": ratio_or_zero("true_positives", "flagged"),
        "recall_score": ratio_or_zero("true_positives", "churned"),
        "f1_score": ratio_or_zero(
            expr("2 * true_positives"), expr("flagged + churned")
        ),
    }
    return counts.withColumns(scores).drop("churned")


def lift_deciles(predictions: DataFrame) -> DataFrame:
    """Compare predicted and actual churn by decile, highest risk first, with each decile's lift and
    cumulative gain (the share of all churned customers captured so far).
    """
    sort_keys = {"decile": "-churn_probability"}
    total_churned = F.sum("churned").over(global_window())
    base_rate = total_churned / F.sum("customers").over(global_window())
    cumulative_churned = F.sum("churned").over(global_window().orderBy("decile"))
    return (
        with_tiles(predictions, sort_keys, equal_tiles(10), "customer_id")
        .groupBy("decile")
        .agg(
            count("*").alias("customers"),
            count_if("churn_actual").alias("churned"),
            avg("churn_probability").alias("mean_probability"),
            (count_if("churn_actual") / count("*")).alias("churn_rate"),
        )
        .withColumns(
            {
                "lift": try_divide("churn_rate", base_rate),
                "captured_share": try_divide(cumulative_churned, total_churned),
            }
        )
    )
