"""Numeric expressions and aggregates for data with null, NaN or infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def clip_at_zero(value: ColumnOrName) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < 0, 0).otherwise(value)


def total(value: ColumnOrName) -> Column:
    """Return the sum of a group's non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return whether a group has at least two distinct values.

    Checking the variance is unreliable: merging partial aggregates introduces floating-point error.
    """
    return F.min(value) < F.max(value)


def pair_count(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Count the rows in a group where both values are non-null."""
    return F.count_if(as_column(left).isNotNull() & as_column(right).isNotNull())


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute a group's Pearson correlation over rows where both values are non-null.

    Returns null if either side is constant, a case where Spark's ``corr`` fails in ANSI mode.
    """
    left, right = as_column(left), as_column(right)
    x = F.when(right.isNotNull(), left.cast("double"))
    y = F.when(left.isNotNull(), right.cast("double"))
    corr = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr),
    )
