"""Time-based train/holdout splits, so that models are never evaluated on training dates."""

import datetime
import math
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.functions.trailing import MODEL_TRAILING_FEATURES
from shelfcast.operators.features import labelled_days
from shelfcast.operators.history import build_priced_history
from shelfcast.operators.wide import get_ordered_days
from shelfcast.sources.tables import RawInputs


@dataclass(frozen=True)
class TimeSplit:
    """A split at one cutoff date for all series. ``cut_date`` is ``None`` for empty input."""

    rows: DataFrame
    cut_date: datetime.date | None

    @property
    def in_train(self) -> Column:
        """Whether a row is dated before the cutoff."""
        return F.col("date") < F.lit(self.cut_date).cast("date")

    @property
    def train(self) -> DataFrame:
        """The rows dated before the cutoff."""
        return self.rows.filter(self.in_train)

    @property
    def holdout(self) -> DataFrame:
        """The rows dated on or after the cutoff."""
        return self.rows.filter(~self.in_train)

    def sizes(self) -> tuple[int, int]:
        """Return the train and holdout row counts."""
        return tuple(
            self.rows.agg(F.count_if(self.in_train), F.count_if(~self.in_train)).first()
        )

    def marked(self) -> DataFrame:
        """Return all rows with ``cut_date`` and a ``split`` column of 'train' or 'holdout'."""
        split = F.when(self.in_train, "train").otherwise("holdout")
        return self.rows.withColumns(
            {"cut_date": F.lit(self.cut_date).cast("date"), "split": split}
        )


def split_by_time(
    df: DataFrame, holdout_days: int = defaults.HOLDOUT_DAYS
) -> TimeSplit:
    """Split at a cutoff ``holdout_days`` before the latest date.

    The holdout range is inclusive at both ends, so 28 days yields 29 dates. The cutoff is collected
    once and used as a literal, so both filters can be pushed down when reading a stored table.
    """
    return TimeSplit(df, df.agg(F.date_sub(F.max("date"), holdout_days)).first()[0])


def holdout_rows(
    inputs: RawInputs, holdout_days: int = defaults.HOLDOUT_DAYS
) -> DataFrame:
    """Build the labelled holdout set, reading only the required day columns and price weeks.

    Searches backwards for the last labelled date, doubling the search window each time.
    """
    dated_days = [
        day for day in get_ordered_days(inputs.sales, inputs.calendar) if day.date
    ]
    dates = [day.date for day in dated_days]

    def build_labelled_rows(start: int, stop: int) -> DataFrame:
        lookback_start = max(start - MODEL_TRAILING_FEATURES.reach, 0)
        return labelled_days(
            build_priced_history(inputs, dated_days[lookback_start:stop])
        )

    stop, window_size = len(dated_days), 1
    while stop > 0:
        last_date = (
            build_labelled_rows(stop - window_size, stop).agg(F.max("date")).first()[0]
        )
        if last_date is not None:
            cutoff = last_date - datetime.timedelta(days=holdout_days)
            return build_labelled_rows(
                bisect_left(dates, cutoff), bisect_right(dates, last_date)
            )
        stop, window_size = stop - window_size, max(2 * window_size, holdout_days)
    return build_labelled_rows(0, 0)


def get_date_quantile(df: DataFrame, quantile: float) -> datetime.date | None:
    """Return the earliest date at which the cumulative fraction of rows reaches ``quantile``."""
    # Safe to collect: there is only one row per calendar day.
    daily_counts = sorted(
        df.filter(F.col("date").isNotNull()).groupBy("date").count().collect()
    )
    rank = math.ceil(Fraction(str(quantile)) * sum(count for _, count in daily_counts))
    cumulative_counts = accumulate(count for _, count in daily_counts)
    return next(
        (
            day
            for (day, _), count in zip(daily_counts, cumulative_counts)
            if count >= rank
        ),
        None,
    )
