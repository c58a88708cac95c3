"""Logistic regression using Newton's method, with the gradient and Hessian summed per partition.

With a handful of features this takes about ten passes over the data, which any number of models
can share. MLlib's L-BFGS converges to the same model, but takes forty to seventy passes per model
when an outlier customer makes the features nearly collinear.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from repeatbuyer.models.linear import LinearModel, Scaler, feature_sql
from repeatbuyer.session import materialise

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 1000

# Each task returns under a kilobyte per model, so this bounds the data collected per pass.
_MAX_TASKS = 4000

# Newton's method converges quadratically, so the error after a step this small is far smaller.
_STEP_TOLERANCE = 1e-4

# A relative loss increase below this is floating-point noise from the summation order.
_LOSS_TOLERANCE = 1e-10


class SingleClassError(ValueError):
    """Raised when the training data does not contain both classes."""


class ModelSpec(NamedTuple):
    """Specification of one model to fit.

    Attributes:
        scaler: The feature scaler, fitted on the model's training rows.
        c_value: Inverse regularisation strength.
        weight: SQL expression for the sample weight; 0 excludes the row from training.
    """

    scaler: Scaler
    c_value: float = 1.0
    weight: str = "1"


def fit_classifier(
    rows: DataFrame, features: Sequence[str], weight: str = "1"
) -> LinearModel:
    """Check that both classes are present, then fit one model on the standardised features."""
    train_df = materialise(rows.selectExpr("label", *features, f"{weight} AS weight"))
    scaler = Scaler.fit(train_df, [*features, "label"])
    *scales, label_scale = scaler.scales
    positives = round(label_scale.center * scaler.rows)
    total = scaler.rows
    if not 0 < positives < total:
        raise SingleClassError(
            f"Training needs both classes, but {positives} of {total} training rows are positive"
        )
    return fit_logistic_models(
        train_df, [ModelSpec(Scaler(tuple(scales), total), weight="weight")]
    )[0]


def chance_of_label(
    rows: DataFrame, features: Sequence[str], weight: str = "1"
) -> Column:
    """Return the predicted probability of ``label``, or a constant for single-class data."""
    try:
        return fit_classifier(rows, features, weight).probability()
    except SingleClassError:
        return lit(0.0 if rows.filter("label").isEmpty() else 1.0)


def fit_logistic_models(
    rows: DataFrame, specs: Sequence[ModelSpec]
) -> list[LinearModel]:
    """Fit one model of the boolean ``label`` per spec, on a stored or materialised DataFrame.

    Each model minimises the weighted sum of the log loss plus an L2 penalty of
    ``1 / (2 * c_value)`` times its squared coefficients; the intercept is not regularised. All
    specs must use the same features, and each spec's training rows must contain both classes.
    """
    solvers = [_NewtonSolver(spec) for spec in specs]
    for _ in range(MAX_ITERATIONS):
        active_solvers = [solver for solver in solvers if not solver.is_done]
        if not active_solvers:
            return [s.trial.scaler.model(s.point[0], s.point[1:]) for s in solvers]
        for solver, loss_terms in zip(
            active_solvers, _aggregate_loss_terms(rows, active_solvers)
        ):
            solver.advance(loss_terms)
    raise ArithmeticError(f"The fit has not converged in {MAX_ITERATIONS} passes")


class _NewtonSolver:
    """Newton solver for one model. ``point`` holds the intercept followed by the coefficients."""

    def __init__(self, trial: ModelSpec) -> None:
        self.trial = trial
        self.penalty = np.array([0.0] + [1 / trial.c_value] * len(trial.scaler.scales))
        self.point = self.step = np.zeros_like(self.penalty)
        self.loss = np.inf
        self.is_done = False

    def advance(self, loss_terms: np.ndarray) -> None:
        """Take a Newton step, or backtrack by half of the last step if it increased the loss."""
        num_params = len(self.point)
        (loss,), gradient, hessian = np.split(loss_terms, [1, 1 + num_params])
        loss += self.penalty @ self.point**2 / 2
        if loss > self.loss * (1 + _LOSS_TOLERANCE):
            self.step = self.step / 2
            self.point = self.point - self.step
            return
        hessian = hessian.reshape(num_params, num_params) + np.diag(self.penalty)
        self.step = -np.linalg.solve(hessian, gradient + self.penalty * self.point)
        self.point, self.loss = self.point + self.step, loss
        self.is_done = np.abs(self.step).max() < _STEP_TOLERANCE


def _aggregate_loss_terms(
    rows: DataFrame, solvers: Sequence[_NewtonSolver]
) -> np.ndarray:
    """Compute the log loss, gradient and Hessian in one pass, as one flattened row per solver."""
    weight_exprs = sorted({solver.trial.weight for solver in solvers})
    models = []
    for solver in solvers:
        features, centers, spreads = zip(*solver.trial.scaler.scales)
        models.append(
            (weight_exprs.index(solver.trial.weight), centers, spreads, solver.point)
        )
    partition_sums = (
        rows.selectExpr(*map(feature_sql, ["label", *features, *weight_exprs]))
        .coalesce(_MAX_TASKS)
        .mapInArrow(partial(_sum_partition_loss_terms, models), "sums binary")
    )
    return sum(np.frombuffer(row.sums) for row in partition_sums.collect()).reshape(
        len(solvers), -1
    )


def _sum_partition_loss_terms(
    models: Sequence[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        rows = batch.to_tensor().to_numpy()
        total += np.concatenate(
            [_sum_batch_loss_terms(rows, *model) for model in models]
        )
    if np.ndim(total):
        yield pa.record_batch({"sums": [total.tobytes()]})


def _sum_batch_loss_terms(
    rows: np.ndarray,
    weight_index: int,
    centers: tuple,
    spreads: tuple,
    params: np.ndarray,
) -> np.ndarray:
    num_params = len(params)
    labels = rows[:, 0]
    features = rows[:, 1:num_params]
    weights = rows[:, num_params + weight_index]
    design_matrix = np.column_stack(
        [np.ones_like(labels), (features - centers) / spreads]
    )
    log_odds = design_matrix @ params
    softplus = np.logaddexp(0, log_odds)
    probabilities = np.exp(log_odds - softplus)
    loss = weights @ (softplus - labels * log_odds)
    gradient = (weights * (probabilities - labels)) @ design_matrix
    hessian = (
        design_matrix.T * (weights * probabilities * (1 - probabilities))
    ) @ design_matrix
    return np.concatenate([[loss], gradient, hessian.ravel()])
