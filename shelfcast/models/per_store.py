"""Per-store ridge regression, fitted from aggregates without collecting any store's rows.

Least squares needs only sums of products, which Spark aggregates on the map side. A skewed store
with a third of all rows therefore costs no more than its share of the scan, and only one small
matrix per store is passed to Python.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import add
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import PREDICTION, TARGET
from shelfcast.functions.numbers import clip_at_zero
from shelfcast.models.base import (
    POSITIVE_RANGE,
    SalesRegressor,
    matrix_to_list_column,
    list_column_to_matrix,
)
from shelfcast.operators.accuracy import SEASONAL_NAIVE
from shelfcast.operators.joins import salted_left_join
from shelfcast.sources.workspace import checkpointed


def _regression_terms(features: Sequence[str]) -> list[Column]:
    return [F.lit(1.0), *(F.col(name).cast("double") for name in features)]


class StoreModels(Model):
    """Fitted per-store linear models.

    ``coefficients`` has one row per store, with ``store_train_rows`` and ``weights``.
    ``transform`` adds ``predicted_sales`` and ``store_train_rows``. Stores with no training
    rows fall back to the seasonal naive forecast.
    """

    def __init__(self, coefficients: DataFrame, features: Sequence[str]):
        super().__init__()
        self.coefficients = coefficients
        self.features = tuple(features)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = _regression_terms(self.features)
        weighted_terms = [
            F.get("weights", index) * term for index, term in enumerate(terms)
        ]
        prediction = F.when(F.isnull("weights"), F.col(SEASONAL_NAIVE)).otherwise(
            reduce(add, weighted_terms)
        )
        joined_df = salted_left_join(
            dataset, self.coefficients, ["store_id"], ["item_id", "date"]
        )
        return joined_df.select(
            *dataset.columns,
            clip_at_zero(prediction).alias(PREDICTION),
            F.coalesce("store_train_rows", F.lit(0)).alias("store_train_rows"),
        )


@dataclass(eq=False, kw_only=True)
class PerStoreRidge(SalesRegressor):
    """Per-store linear regression with an L2 ``penalty`` on all coefficients but the intercept.

    Features aren't standardised, so one with low variance within a store (often the price) gets
    a coefficient near 0 instead of an unstable one.
    """

    limits: ClassVar = {"penalty": POSITIVE_RANGE}

    penalty: float = 50.0

    def _fit(self, dataset: DataFrame) -> StoreModels:
        terms = [*_regression_terms(self.features), F.col(TARGET).cast("double")]
        num_terms = len(terms)
        penalty_matrix = np.diag([0.0] + [self.penalty] * len(self.features))

        @F.arrow_udf("array<double>")
        def solve(sums: pa.Array) -> pa.Array:
            rows, columns = np.triu_indices(num_terms)
            moments = np.empty((len(sums), num_terms, num_terms))
            moments[:, rows, columns] = moments[:, columns, rows] = (
                list_column_to_matrix(sums, len(rows))
            )
            return matrix_to_list_column(
                np.linalg.solve(
                    moments[:, :-1, :-1] + penalty_matrix, moments[:, :-1, -1:]
                )
            )

        product_sums = [
            F.sum(a * b) for a, b in combinations_with_replacement(terms, 2)
        ]
        coefficients_df = dataset.groupBy("store_id").agg(
            F.count("*").alias("store_train_rows"),
            solve(F.array(*product_sums)).alias("weights"),
        )
        return StoreModels(checkpointed(coefficients_df), self.features)
