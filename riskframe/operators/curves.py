"""Least-squares polynomial fitting from power sums aggregated in Spark."""

from collections.abc import Sequence

import numpy as np
from numpy.polynomial import Polynomial
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_polynomials(
    df: DataFrame, x: str, targets: Sequence[str], degree: int
) -> dict[str, Polynomial]:
    """Fit one ordinary least-squares polynomial in ``x`` for each of the ``targets`` columns.

    The result is empty if there are too few distinct ``x`` values to determine the curves. ``x`` is
    scaled to [-1, 1] first, which keeps the normal equations well conditioned.
    """
    x_min, x_max, distinct_count = df.agg(
        F.min(x), F.max(x), F.count_distinct(x)
    ).first()
    if distinct_count <= degree:
        return {}

    scaled_x = (F.col(x).cast("double") * 2 - float(x_min + x_max)) / float(
        x_max - x_min
    )
    powers = [F.pow(scaled_x, exponent) for exponent in range(2 * degree + 1)]
    terms = range(degree + 1)
    sums = df.agg(
        F.array(*map(F.sum, powers)).alias(x),
        *(
            F.array(*(F.sum(powers[i] * F.col(y)) for i in terms)).alias(y)
            for y in targets
        ),
    ).first()
    normal_matrix = np.array([[sums[x][i + j] for j in terms] for i in terms])
    return {
        y: Polynomial(np.linalg.solve(normal_matrix, sums[y]), [x_min, x_max])
        for y in targets
    }
