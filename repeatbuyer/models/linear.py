"""Feature standardisation and linear models.

A fitted model is a small set of parameters applied as a native column expression, so scoring
stays in the JVM and is fused with the scan.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, expr, when

MIN_PROBABILITY = 1e-300

# Partial sums are merged in nondeterministic order, which adds floating-point noise to any fit.
# Parameters are rounded to this many decimals of a standard deviation to make reruns reproducible.
STABLE_DECIMALS = 8


class FeatureScale(NamedTuple):
    feature: str
    center: float
    spread: float


class Term(NamedTuple):
    feature: str
    center: float
    spread: float
    coefficient: float

    def sql(self) -> str:
        """Return the SQL expression for this term's contribution. A spread of 0 is treated as 1."""
        centered = f"{feature_sql(self.feature)} - {self.center!r}D"
        return f"{self.coefficient!r}D * ({centered}) / {self.spread or 1.0!r}D"


@dataclass(frozen=True)
class LinearModel:
    """An intercept plus weighted, standardised features. Bundles model, scaler and feature list."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def value(self) -> Column:
        """Return the linear predictor, which is the log-odds for a logistic model."""
        return expr(
            " + ".join([f"{self.intercept!r}D", *map(Term.sql, sorted(self.terms))])
        )

    def contributions(self) -> dict[str, Column]:
        """Return each feature's contribution to ``value``, summed over its terms."""
        by_feature = groupby(sorted(self.terms), key=lambda term: term.feature)
        return {
            feature: expr(" + ".join(map(Term.sql, terms)))
            for feature, terms in by_feature
        }

    def probability(self) -> Column:
        """Apply the logistic function to ``value``."""
        probability = 1 / (1 + exp(-self.value()))
        return when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation (1 if zero). Nulls are treated as 0."""

    scales: tuple[FeatureScale, ...]
    rows: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute the feature statistics and row count in a single pass."""
        values = map(feature_sql, features)
        stat_exprs = (
            f"array(avg({v}), stddev_pop({v}), min({v}), max({v}))" for v in values
        )
        count, *all_stats = df.selectExpr("count(*)", *stat_exprs).first()
        return cls(
            tuple(
                _build_feature_scale(name, *stats)
                for name, stats in zip(features, all_stats)
            ),
            count,
        )

    def standardised(self) -> dict[str, Column]:
        """Return a z-score expression for each feature."""
        return {
            feature: expr(f"({feature_sql(feature)} - {mean!r}D) / {stddev!r}D")
            for feature, mean, stddev in self.scales
        }

    def model(self, intercept: float, coefficients: Sequence[float]) -> LinearModel:
        """Build a linear model from coefficients on the standardised features."""
        weights = (round(float(weight), STABLE_DECIMALS) for weight in coefficients)
        terms = tuple(
            Term(*scale, weight) for scale, weight in zip(self.scales, weights)
        )
        return LinearModel(round(float(intercept), STABLE_DECIMALS), terms)


def fit_ridge(df: DataFrame, features: Sequence[str], target: Column) -> LinearModel:
    """Fit ``target`` by least squares, with light L2 regularisation so a solution always exists."""
    scaler = Scaler.fit(df, features)
    if not scaler.rows:
        return LinearModel(0.0)
    vector = array_to_vector(array(*scaler.standardised().values()))
    train_df = df.select(vector.alias("features"), target.alias("label"))
    model = LinearRegression(regParam=1 / scaler.rows, solver="normal").fit(train_df)
    return scaler.model(model.intercept, model.coefficients)


def feature_sql(feature: str) -> str:
    """Return SQL that casts a feature to double and fills nulls with 0, as all models expect."""
    return f"coalesce(double({feature}), 0)"


def _build_feature_scale(
    feature: str, mean: float, stddev: float, minimum: float, maximum: float
) -> FeatureScale:
    if minimum == maximum:
        return FeatureScale(feature, minimum or 0.0, 1.0)
    decimals = STABLE_DECIMALS + 2 - math.floor(math.log10(stddev))
    return FeatureScale(feature, round(mean, decimals), round(stddev, decimals))
