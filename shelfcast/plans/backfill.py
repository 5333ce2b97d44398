"""Resumable backfill of the panel, partitioned by state and month."""

import datetime
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY
from shelfcast.functions.numbers import total
from shelfcast.operators.history import build_priced_history
from shelfcast.operators.panel import explode_history
from shelfcast.operators.wide import get_ordered_days
from shelfcast.sources.files import RecordLog
from shelfcast.sources.parquet import MAX_WRITERS_KEY, WRITE_OPTIONS, at_least
from shelfcast.sources.tables import RawInputs

# Enough for 12 months of two states. Above this limit, a task sorts its remaining rows instead.
_MAX_OPEN_PARTITIONS = 25


class PanelPartition(NamedTuple):
    """Identifies the panel partition for one state and calendar month."""

    state_id: str
    month_start: datetime.date


class PanelBackfill:
    """Backfills dated panel rows to ``<folder>/panel``, with one directory per partition.

    Partitions are written in batches of months, and each batch is logged in ``<folder>/finished``
    after Spark commits it. A batch reads only its own day columns, so batching costs little more
    than a single write. Rewriting a partition overwrites only its own directory.
    """

    def __init__(self, inputs: RawInputs, folder: str, months_per_batch: int = 12):
        self._spark = inputs.sales.sparkSession
        self._inputs = inputs
        self._months_per_wave = months_per_batch
        self._days = [
            day for day in get_ordered_days(inputs.sales, inputs.calendar) if day.date
        ]
        self._ledger = RecordLog(self._spark, f"{folder}/finished")
        self.path = f"{folder}/panel"

    def finished(self) -> set[PanelPartition]:
        """Return the partitions logged as complete."""
        return {
            PanelPartition(state, datetime.date.fromisoformat(month))
            for batch in self._ledger.read_all()
            for state in batch["states"]
            for month in batch["months"]
        }

    def pending(self) -> set[PanelPartition]:
        """Return the partitions left to write. The set is small: one per output directory."""
        states = self._inputs.sales.select("state_id").distinct().collect()
        months = {day.date.replace(day=1) for day in self._days}
        return {
            PanelPartition(state, month) for (state,) in states for month in months
        } - self.finished()

    def run(self) -> None:
        """Write all pending partitions."""
        self.write(self.pending())

    def write(self, partitions: Iterable[PanelPartition]) -> None:
        """Write the given partitions, overwriting any that already exist."""
        states_by_month = defaultdict(set)
        for state, month in partitions:
            states_by_month[month].add(state)
        months_by_states = defaultdict(list)
        for month, states in sorted(states_by_month.items()):
            months_by_states[frozenset(states)].append(month)
        for states, months in months_by_states.items():
            for start in range(0, len(months), self._months_per_wave):
                self._write_wave(
                    sorted(states), months[start : start + self._months_per_wave]
                )

    def read(self) -> DataFrame:
        """Read the panel rows written so far."""
        if not len(self._ledger):
            return self._panel(states=[], months=[])
        return self._spark.read.option("recursiveFileLookup", True).parquet(self.path)

    def account(self) -> DataFrame:
        """Compute row count, priced row count and total sales per partition from stored data."""
        return (
            self.read()
            .groupBy("state_id", F.trunc("date", "month").alias("month_start"))
            .agg(
                F.count("*").alias("row_count"),
                F.count("sell_price").alias("priced_rows"),
                total("sales").alias("total_sales"),
            )
        )

    def _panel(self, states: list[str], months: list[datetime.date]) -> DataFrame:
        sales = self._inputs.sales.filter(F.col("state_id").isin(states))
        days = [day for day in self._days if day.date.replace(day=1) in months]
        history = build_priced_history(self._inputs._replace(sales=sales), days)
        # Range partitioning balances the tasks and limits each to a few output directories.
        by_state = history.frame.repartitionByRange(
            history.partitions, "state_id", *SERIES_KEY
        )
        return explode_history(replace(history, frame=by_state), self._inputs.calendar)

    def _write_wave(self, states: list[str], months: list[datetime.date]) -> None:
        # Keep state_id as a data column too, as not every string round-trips through a partition path.
        partition_columns = {
            "state": F.col("state_id"),
            "month_start": F.trunc("date", "month"),
        }
        writer = self._panel(states, months).withColumns(partition_columns).write
        with at_least(self._spark, {MAX_WRITERS_KEY: _MAX_OPEN_PARTITIONS}):
            writer.options(partitionOverwriteMode="dynamic", **WRITE_OPTIONS).parquet(
                self.path, mode="overwrite", partitionBy=list(partition_columns)
            )
        batch = {"states": states, "months": [month.isoformat() for month in months]}
        self._ledger.publish(len(self._ledger) + 1, batch)
