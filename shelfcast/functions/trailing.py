"""Shared definition of sales lag and rolling window features.

Each feature is plain arithmetic on ``get_lag(k)``, the sales ``k`` rows before the current one.
Callers supply ``get_lag`` for their data layout: a window lag over a long panel, an index into a
series' array, or a NumPy row during multi-day forecasting. This prevents training-serving skew.
Nulls propagate, so a statistic is non-null only when its window is complete. The current day is
always excluded.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import TypeVar

from pyspark.sql import functions as F

# A Spark column, a NumPy array or a scalar.
Value = TypeVar("Value")


def _sample_variance(values: Sequence[Value]) -> Value:
    # Shifting by the first value keeps integers exact and gives exactly 0 for constant input.
    count = len(values)
    deltas = [value - values[0] for value in values[1:]]
    delta_sum = reduce(add, deltas)
    sum_of_squares = reduce(add, [delta * delta for delta in deltas])
    return (sum_of_squares * count - delta_sum * delta_sum) / (count * (count - 1))


@dataclass(frozen=True)
class TrailingFeatures:
    """Lag offsets and window sizes for rolling means and standard deviations, in rows."""

    lags: tuple[int, ...] = (1, 7, 14, 28)
    means: tuple[int, ...] = (7, 28)
    deviations: tuple[int, ...] = (7,)

    def __post_init__(self) -> None:
        if (
            min((*self.lags, *self.means), default=1) < 1
            or min(self.deviations, default=2) < 2
        ):
            raise ValueError(
                "Lags and means need at least one row, deviations at least two."
            )

    @property
    def offsets(self) -> list[int]:
        """All lag offsets required by the features, in ascending order."""
        longest_window = max((*self.means, *self.deviations), default=0)
        return sorted({*self.lags, *range(1, longest_window + 1)})

    @property
    def reach(self) -> int:
        """The maximum lookback of any feature, in rows."""
        return max(self.offsets, default=0)

    @property
    def names(self) -> list[str]:
        """The column names of the features, in order."""
        return list(self.derive(lambda offset: 0.0, math.sqrt))

    def derive(
        self, get_lag: Callable[[int], Value], sqrt: Callable = F.sqrt
    ) -> dict[str, Value]:
        """Compute features keyed by column name. ``get_lag`` must return floating-point values."""
        lagged = {offset: get_lag(offset) for offset in self.offsets}
        features = {f"lag_{lag}": lagged[lag] for lag in self.lags}
        for window_size in sorted({*self.means, *self.deviations}):
            window = [lagged[offset] for offset in range(1, window_size + 1)]
            if window_size in self.means:
                features[f"rolling_mean_{window_size}"] = (
                    reduce(add, window) / window_size
                )
            if window_size in self.deviations:
                features[f"rolling_std_{window_size}"] = sqrt(_sample_variance(window))
        return features


DEFAULT_TRAILING_FEATURES = TrailingFeatures()

# The subset of the default features that models use.
MODEL_TRAILING_FEATURES = TrailingFeatures(lags=(1, 7, 28), means=(7,), deviations=(7,))
