"""Streaming jobs that consume the forecasts produced by scoring runs."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import PREDICTION, SERIES_KEY, TARGET
from shelfcast.functions.stock import DEFAULT_COST_RATES, Costs
from shelfcast.operators.accuracy import FORECAST_KEY, daily_errors
from shelfcast.operators.stock import plan_inventory
from shelfcast.plans.merges import KeyedLog, merge_newest
from shelfcast.sources import schemas
from shelfcast.sources.sliced import by_date, by_hash
from shelfcast.streaming.jobs import FileStreamJob


class CurrentRecommendations(FileStreamJob):
    """Upserts one newsvendor stock row per series. Older forecasts never overwrite newer ones."""

    schema = schemas.DELIVERED_FORECASTS

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        costs: Costs = DEFAULT_COST_RATES,
        buckets: int = 8,
    ):
        super().__init__(spark, inbox, folder)
        self.current = self.table("current", by_hash(*SERIES_KEY, buckets=buckets))
        self._log = KeyedLog(self.current, SERIES_KEY, ["date", "forecast_id"])
        self._costs = costs

    def process(self, batch_df: DataFrame) -> None:
        plan_df = plan_inventory(batch_df, self._costs).select(
            *SERIES_KEY, "forecast_id", "date", PREDICTION, "optimized_inventory"
        )
        self._log.merge(plan_df)

    def read(self) -> DataFrame:
        return self._log.read()


class ForecastErrorMonitor(FileStreamJob):
    """Maintains each model's daily error, recomputing it when a rerun supersedes a forecast."""

    schema = schemas.DELIVERED_FORECASTS

    def __init__(
        self, spark: SparkSession, inbox: str, folder: str, period: str = "week"
    ):
        super().__init__(spark, inbox, folder)
        self.runs = self.table("runs", by_date("date", period))
        self.errors = self.table("errors", by_date("date", period))

    def process(self, batch_df: DataFrame) -> None:
        runs_df = batch_df.select(*FORECAST_KEY, "forecast_id", TARGET, PREDICTION)
        partitions = merge_newest(self.runs, runs_df, FORECAST_KEY, ["forecast_id"])
        self.errors.replace(daily_errors(self.runs.read(partitions)), partitions)

    def read(self) -> DataFrame:
        return self.errors.read()
