"""The three stock policies, as expressions on a forecast and recent demand's standard deviation.

A missing standard deviation is treated as 0, while a missing forecast gives a null stock level:
unknown demand must not be interpreted as "stock nothing".
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.functions.numbers import ColumnOrName, clip_at_zero, finite_or_null


def are_valid_rates(*rates: float | None) -> bool:
    """Return whether every rate is a positive, finite number."""
    return all(rate is not None and 0 < rate < math.inf for rate in rates)


@dataclass(frozen=True)
class Costs:
    """Per-unit overage and underage costs, as fractions of the shelf price.

    Both costs scale with the price, so it cancels out of their ratio. The ratio and its normal
    quantile are therefore computed once here rather than on every row.
    """

    holding_cost_rate: float = defaults.HOLDING_COST_RATE
    lost_margin_rate: float = defaults.LOST_MARGIN_RATE

    def __post_init__(self) -> None:
        if not are_valid_rates(self.holding_cost_rate, self.lost_margin_rate):
            raise ValueError(f"Both cost rates must be positive, got {self}.")

    @property
    def critical_ratio(self) -> float:
        """The probability of meeting demand that minimises expected cost."""
        return self.lost_margin_rate / (self.lost_margin_rate + self.holding_cost_rate)

    @property
    def safety_factor(self) -> float:
        """The safety stock z-score; negative if the holding cost exceeds the lost margin."""
        # Use the smaller tail probability for precision, since a ratio near 1 rounds to 1.
        low, high = sorted((self.holding_cost_rate, self.lost_margin_rate))
        lower_tail_z = NormalDist().inv_cdf(max(low / (low + high), math.ulp(0)))
        return (
            -lower_tail_z
            if self.lost_margin_rate > self.holding_cost_rate
            else lower_tail_z
        )


DEFAULT_COST_RATES = Costs()


def _safety_stock(demand_std: ColumnOrName, factor: Column | float) -> Column:
    return F.coalesce(finite_or_null(demand_std), F.lit(0.0)) * factor


def has_valid_price(price: ColumnOrName) -> Column:
    """Check that a price is finite and non-zero, since the cost ratio is otherwise undefined."""
    return finite_or_null(price) != 0


def service_level_stock(
    forecast: ColumnOrName,
    demand_std: ColumnOrName,
    z: float = defaults.SERVICE_LEVEL_Z,
) -> Column:
    """Clip the forecast at 0, add ``z`` standard deviations and round up."""
    return F.ceil(clip_at_zero(finite_or_null(forecast)) + _safety_stock(demand_std, z))


def multiplier_stock(
    forecast: ColumnOrName, multiplier: float = defaults.STOCK_MULTIPLIER
) -> Column:
    """Clip the forecast at 0, scale it by ``multiplier`` and round half to even."""
    return F.rint(clip_at_zero(finite_or_null(forecast)) * multiplier).try_cast("long")


def newsvendor_stock(
    forecast: ColumnOrName,
    demand_std: ColumnOrName,
    price: ColumnOrName,
    safety_factor: Column | float,
) -> Column:
    """Add ``safety_factor`` standard deviations to the forecast, clip at 0 and round up.

    Returns null if the price is missing or zero.
    """
    stock_level = finite_or_null(forecast) + _safety_stock(demand_std, safety_factor)
    return F.when(has_valid_price(price), F.ceil(clip_at_zero(stock_level)))
