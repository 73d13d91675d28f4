"""Ridge-regularised linear models on column expressions, fitted with Newton's method.

Each iteration runs one aggregation. Regularising towards a prior keeps the fit well defined for
any number of rows, from a handful to billions. With no rows, the weights equal the prior.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Partial sums are merged in nondeterministic order. Rounding makes the fit reproducible.
_DECIMALS = 7
_MAX_ITERATIONS = 25
# Larger steps can overshoot while the fit is still far from converging.
_MAX_STEP_SIZE = 2.0


def fit_linear(
    df: DataFrame,
    features: Sequence[Column],
    loss_derivatives: Callable[[Column], tuple[Column, Column]],
    *,
    prior: Sequence[float],
    firmness: float,
    tolerance: float = 0.02,
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression.

    Minimises the loss plus an L2 penalty of strength ``firmness`` centred on ``prior``.
    ``loss_derivatives`` returns the first and second derivatives of a row's loss with respect to
    the prediction. The fit converges once a step changes every weight by less than ``tolerance``.
    """
    num_features = len(features)
    features_df = df.withColumns(
        {f"_x{i}": x.cast("double") for i, x in enumerate(features)}
    )
    index_pairs = combinations_with_replacement(range(num_features), 2)
    agg_exprs = [f"sum(_slope * _x{i})" for i in range(num_features)]
    agg_exprs += [f"sum(_curve * _x{i} * _x{j})" for i, j in index_pairs]
    weights = np.array(prior, float)
    for _ in range(_MAX_ITERATIONS):
        grad, hess = loss_derivatives(
            _weighted_sum([col(f"_x{i}") for i in range(num_features)], weights)
        )
        agg_row = (
            features_df.withColumns({"_slope": grad, "_curve": hess})
            .selectExpr(*agg_exprs)
            .first()
        )
        totals = np.array([total or 0.0 for total in agg_row])
        upper = np.zeros((num_features, num_features))
        upper[np.triu_indices(num_features)] = totals[num_features:]
        hessian = upper + np.triu(upper, 1).T + firmness * np.eye(num_features)
        step = np.linalg.solve(
            hessian, totals[:num_features] + firmness * (weights - prior)
        )
        step_size = np.abs(step).max()
        weights = (weights - step / max(step_size / _MAX_STEP_SIZE, 1)).round(_DECIMALS)
        if step_size < tolerance:
            break
    return _weighted_sum(features, weights)


def _weighted_sum(features: Sequence[Column], weights: np.ndarray) -> Column:
    terms = (
        feature * weight
        for feature, weight in zip(features, weights.tolist(), strict=True)
    )
    return sum(terms, lit(0.0))
