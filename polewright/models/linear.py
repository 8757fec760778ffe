"""Ridge regression on the same features: a yardstick for the trees that has one exact answer."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polewright.columns import FEATURE_COLUMNS, LABEL_COLUMN, PREDICTED_COLUMN
from polewright.errors import MissingDataError
from polewright.runtime.scratch import materialize


def fit_ridge(
    matrix: DataFrame, penalty: float = 1.0, features: Sequence[str] = FEATURE_COLUMNS
) -> PipelineModel:
    """Minimise the sum of squared errors plus ``penalty`` times the squared coefficients.

    The intercept is free and nothing is scaled. A null feature counts as its training mean, or as
    0 if it has none. The cluster reduces the rows to one small matrix of sums, which is solved
    directly; MLlib's solver would rescale the penalty and turn iterative on a constant feature.
    """
    columns = [*features, LABEL_COLUMN]
    rows = materialize(matrix.select(*columns))
    total, *means = rows.agg(
        F.count("*"), *(F.zeroifnull(F.avg(column)) for column in columns)
    ).first()
    if not total:
        raise MissingDataError("There are no training rows to fit a model on")

    centred = [
        f"coalesce({column} - ({mean!r}D), 0D)" for column, mean in zip(columns, means)
    ]
    cells = list(combinations_with_replacement(range(len(columns)), 2))
    sums = rows.selectExpr(
        *(f"sum({centred[i]} * {centred[j]})" for i, j in cells)
    ).first()
    products = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(cells, sums):
        products[i, j] = products[j, i] = value
    slopes = np.linalg.solve(
        products[:-1, :-1] + penalty * np.eye(len(features)), products[:-1, -1]
    )

    terms = [
        f"({slope!r}D) * {value}" for slope, value in zip(slopes.tolist(), centred)
    ]
    formula = " + ".join([f"{means[-1]!r}D", *terms])
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {formula} AS {PREDICTED_COLUMN} FROM __THIS__"
            )
        ]
    )
