"""Streaming job that consumes the recommendation request log."""

from pyspark.sql import DataFrame

from shelfcast.columns import SERIES_KEY
from shelfcast.operators.recommendations import hourly_traffic
from shelfcast.plans.merges import insert_new
from shelfcast.sources import schemas
from shelfcast.sources.sliced import by_time
from shelfcast.sources.workspace import checkpointed
from shelfcast.streaming.jobs import FileStreamJob


class LookupTrafficMonitor(FileStreamJob):
    """Maintains hourly counts of requests, misses against ``known_series`` and matched series.

    Distinct counts are not additive across batches, so the job stores the deduplicated requests
    and recomputes the hourly counts for the partitions that each batch affects.
    """

    schema = schemas.STOCK_REQUESTS

    def __init__(
        self, inbox: str, folder: str, known_series: DataFrame, period: str = "week"
    ):
        super().__init__(known_series.sparkSession, inbox, folder)
        self.requests = self.table("requests", by_time("requested_at", period))
        self.hours = self.table("hours", by_time("hour_start", period))
        self._known = checkpointed(known_series.select(*SERIES_KEY).distinct())

    def process(self, batch_df: DataFrame) -> None:
        requests_df = batch_df.select(
            "request_id", *SERIES_KEY, "requested_at"
        ).distinct()
        partitions = insert_new(self.requests, requests_df, ["request_id"])
        self.hours.replace(
            hourly_traffic(self.requests.read(partitions), self._known), partitions
        )

    def read(self) -> DataFrame:
        return self.hours.read()
