"""Daily sales history table, updated from late-arriving and corrected store reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import SERIES_DAY_KEY
from shelfcast.operators import feed
from shelfcast.operators.history import SeriesHistory
from shelfcast.plans.merges import load_history, merge_newest, slice_spans
from shelfcast.sources.sliced import SlicedTable, by_date, period_for


class SalesHistory:
    """Sales table with one row per series and day. Each row records its source report, if any."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SlicedTable(spark, path, by_date("date", "month"))

    def initialize(self, history: SeriesHistory) -> None:
        """Load the unpivoted wide history, dropping null dates but keeping null sales."""
        period = period_for(history.series_count)
        daily_sales = (
            history.in_pieces(slice_spans(history, period))
            .cells()
            .dropna(subset="date")
        )
        snapshot = daily_sales.select(*SERIES_DAY_KEY, "sales", *feed.unreported())
        load_history(self.table, snapshot, period)

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of ``feed.sales_figures``. Idempotent and independent of batch order."""
        merge_newest(self.table, updates, SERIES_DAY_KEY, feed.REPORT_ORDER)

    def read(self) -> DataFrame:
        """Return the series key, date, sales and ``report_id`` (null if no report has arrived)."""
        return self.table.read().drop("reported_at")
