"""Linear and logistic regression on a small number of features, using Newton's method.

Each step is one Spark aggregation of the gradient and Hessian over all rows, so only a few dozen
values reach the driver. Least squares takes one step and logistic regression about five; with so
few features this is several times faster than converting every row to an MLlib vector.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOLERANCE = 1e-3


def fit_linear(
    train_df: DataFrame, label: str, features: Sequence[str], offset: str, ridge: float
) -> Column:
    """Fit ``label`` by least squares and return the prediction: ``offset`` plus a linear term.

    ``ridge`` shrinks the weights towards zero, so with little or no data it falls back to the offset.
    """
    weights = np.zeros(len(features) + 1)
    weights += _newton_step(
        train_df, features, weights, f"{label} - {offset}", "1", ridge
    )
    return F.expr(_linear_predictor_sql(features, weights, offset))


def fit_logistic(
    train_df: DataFrame,
    label: str,
    features: Sequence[str],
    offset: str,
    ridge: float,
    max_steps: int = 100,
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true.

    The log odds are ``offset`` plus a linear term. Raises ``RuntimeError`` if the fit does not
    converge within ``max_steps``.
    """
    weights = np.zeros(len(features) + 1)

    def predict_probability() -> Column:
        return F.expr(
            f"1 / (1 + exp(-({_linear_predictor_sql(features, weights, offset)})))"
        )

    for _ in range(max_steps):
        scored = train_df.withColumn("_chance", predict_probability())
        residual_sql = f"int({label}) - _chance"
        curvature_sql = "_chance * (1 - _chance)"
        step = _newton_step(
            scored, features, weights, residual_sql, curvature_sql, ridge
        )
        weights += step / max(1, np.abs(step).max() / 2)
        if np.abs(step).max() < _TOLERANCE:
            return predict_probability()
    raise RuntimeError(f"the logistic fit did not converge in {max_steps} steps")


def _newton_step(
    train_df: DataFrame,
    features: Sequence[str],
    weights: np.ndarray,
    residual_sql: str,
    curvature_sql: str,
    ridge: float,
) -> np.ndarray:
    inputs = ["1D", *features]
    index_pairs = list(zip(*np.triu_indices(len(inputs))))
    sums = train_df.selectExpr(
        *[f"sum(({residual_sql}) * {name})" for name in inputs],
        *[f"sum({curvature_sql} * {inputs[i]} * {inputs[j]})" for i, j in index_pairs],
    )
    totals = np.array([total or 0.0 for total in sums.collect()[0]])
    hessian = np.zeros((len(inputs), len(inputs)))
    for (i, j), total in zip(index_pairs, totals[len(inputs) :]):
        hessian[i, j] = hessian[j, i] = total
    gradient = totals[: len(inputs)] - ridge * weights
    return np.linalg.solve(hessian + ridge * np.eye(len(inputs)), gradient)


def _linear_predictor_sql(
    features: Sequence[str], weights: np.ndarray, offset: str
) -> str:
    products = [
        f"{weight:.17e} * {name}" for weight, name in zip(weights, ["1", *features])
    ]
    return " + ".join([offset, *products])
