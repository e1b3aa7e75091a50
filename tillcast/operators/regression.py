"""Linear models fitted with plain aggregations.

Tasks only emit sums of products, a few dozen numbers per model.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, expr

MAX_NEWTON_STEPS = 200

# Errors below this threshold are floating-point noise.
_EXACT_FIT_TOLERANCE = 1e-10

# Damping factors compared in one pass, from a guaranteed descent step to a full Newton step.
_DAMPING_FACTORS = 4.0 ** -np.arange(18)


def fit_ridge_by_group(
    df: DataFrame,
    group_col: str,
    feature_cols: Sequence[str],
    target: str,
    ridge: float,
) -> DataFrame:
    """Return each group's `case_count`, `mean_target` and ridge `weights` (intercept first).

    Rows are partially aggregated within each partition, so large groups do not cause skew.
    """
    terms = ["1D", *(f"double({name})" for name in feature_cols)]
    penalty = np.diag([0.0] + [ridge] * len(feature_cols)).ravel()

    @arrow_udf("array<double>")
    def solve(gram_matrices: pa.Array, moments: pa.Array) -> pa.Array:
        groups = zip(gram_matrices.to_pylist(), moments.to_pylist(), strict=True)
        return pa.array(
            [_solve_normal_equations(penalty + gram, rhs) for gram, rhs in groups]
        )

    stats_df = df.groupBy(group_col).agg(
        count("*").alias("case_count"),
        avg(target).alias("mean_target"),
        _gram_matrix(terms).alias("products"),
        _sums(f"{term} * {target}" for term in terms).alias("moments"),
    )
    return stats_df.withColumn("weights", solve("products", "moments")).drop(
        "products", "moments"
    )


def linear_prediction(
    weights: Column | Sequence[float], feature_cols: Iterable[str]
) -> Column:
    """Return the intercept (`weights[0]`) plus the weighted sum of the features."""
    return sum(
        (weights[i] * col(name) for i, name in enumerate(feature_cols, 1)),
        start=weights[0],
    )


def fit_least_absolute_error(
    df: DataFrame, feature_cols: Sequence[str], target: str, tolerance: float = 0.003
) -> tuple[list[float], float]:
    """Return the weights (intercept first) that minimise mean absolute error, and that error.

    Each row represents `count` samples, and at least one is required. The loss |r| is smoothed to
    sqrt(r^2 + s^2) and minimised with damped Newton steps, while s is gradually reduced. At each
    smoothed minimum, the mean of r^2 / sqrt(r^2 + s^2) is a lower bound on the optimal error, and
    the fit stops once the error is within a relative `tolerance` of that bound.
    """
    loss = _SmoothedLoss(df, ["1D", *feature_cols], target)
    weights = loss.least_squares()
    smoothing = loss.mean_error(weights)
    for _ in range(MAX_NEWTON_STEPS):
        if smoothing < _EXACT_FIT_TOLERANCE:
            return weights.tolist(), loss.mean_error(weights)
        approx = loss.around(weights, smoothing)
        steps = [
            _solve_normal_equations(
                approx.curvature + damping * approx.ceiling, approx.descent
            )
            for damping in _DAMPING_FACTORS
        ]
        if approx.descent @ steps[-1] > 0.1 * tolerance * smoothing:
            weights = loss.best_of([weights + step for step in steps], smoothing)
        elif approx.error <= (1 + tolerance) * approx.lower_bound:
            return weights.tolist(), float(approx.error)
        else:
            smoothing /= 8
    raise RuntimeError(f"the fit did not converge in {MAX_NEWTON_STEPS} steps")


class _LocalLossApproximation(NamedTuple):
    """A quadratic approximation of the smoothed loss at given weights.

    `descent` is the negative gradient, `curvature` is the Hessian, and `ceiling` is the Hessian of
    a quadratic upper bound on the loss.
    """

    error: float
    lower_bound: float
    descent: np.ndarray
    curvature: np.ndarray
    ceiling: np.ndarray


class _SmoothedLoss:
    """Loss computations for `fit_least_absolute_error`, each a single aggregation over the data."""

    def __init__(self, df: DataFrame, terms: Sequence[str], target: str) -> None:
        self.cases = df
        self.terms = [f"double({term})" for term in terms]
        self.target = target

    def least_squares(self) -> np.ndarray:
        moments = _sums(f"count * {term} * {self.target}" for term in self.terms)
        return _solve_normal_equations(
            *self.cases.agg(_gram_matrix(self.terms, "count"), moments).first()
        )

    def mean_error(self, weights: np.ndarray) -> float:
        mae_expr = f"sum(count * abs({self._residual(weights)})) / sum(count)"
        return self.cases.selectExpr(mae_expr).first()[0]

    def around(self, weights: np.ndarray, smoothing: float) -> _LocalLossApproximation:
        s_squared = _double_literal(smoothing**2)
        sample_count, *totals = (
            self.cases.selectExpr("*", f"{self._residual(weights)} AS r")
            .selectExpr("*", f"sqrt(r * r + {s_squared}) AS smooth")
            .selectExpr("*", "count / smooth AS pull")
            .selectExpr("*", f"pull * {s_squared} / smooth / smooth AS bend")
            .agg(
                F.sum("count"),
                expr("sum(count * abs(r))"),
                expr("sum(pull * r * r)"),
                _sums(f"pull * r * {term}" for term in self.terms),
                _gram_matrix(self.terms, "bend"),
                _gram_matrix(self.terms, "pull"),
            )
            .first()
        )
        return _LocalLossApproximation(
            *(np.divide(total, sample_count) for total in totals)
        )

    def best_of(self, candidates: list[np.ndarray], smoothing: float) -> np.ndarray:
        residuals = map(self._residual, candidates)
        losses = _sums(
            f"count * sqrt(pow({r}, 2) + {_double_literal(smoothing**2)})"
            for r in residuals
        )
        return candidates[np.argmin(self.cases.agg(losses).first()[0])]

    def _residual(self, weights: np.ndarray) -> str:
        products = (
            f"{_double_literal(weight)} * {term}"
            for weight, term in zip(weights, self.terms)
        )
        return f"({self.target} - ({' + '.join(products)}))"


def _solve_normal_equations(gram: Sequence[float], rhs: Sequence[float]) -> np.ndarray:
    """Solve the normal equations, handling constant, duplicate or poorly scaled features."""
    matrix = np.reshape(gram, (len(rhs), -1))
    scale = np.sqrt(np.where(matrix.diagonal() > 0, matrix.diagonal(), 1.0))
    return (
        np.linalg.lstsq(matrix / np.outer(scale, scale), rhs / scale, rcond=1e-13)[0]
        / scale
    )


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"


def _sums(expressions: Iterable[str]) -> Column:
    return expr(
        f"array({', '.join(f'sum({expression})' for expression in expressions)})"
    )


def _gram_matrix(terms: Sequence[str], weight: str = "1D") -> Column:
    """Build the flattened Gram matrix. Symmetric entries share a single aggregate."""
    return _sums(f"{weight} * {min(a, b)} * {max(a, b)}" for a in terms for b in terms)
