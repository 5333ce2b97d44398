"""Streaming jobs that consume the stores' daily unit sales reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY, SERIES_DAY_KEY, SERIES_WEEK_KEY
from shelfcast.functions.arrays import array_index_of
from shelfcast.functions.trailing import DEFAULT_TRAILING_FEATURES, TrailingFeatures
from shelfcast.operators import feed
from shelfcast.operators.joins import salted_left_join
from shelfcast.operators.panel import deduplicate_prices
from shelfcast.plans.merges import KeyedLog, insert_new, merge_newest
from shelfcast.sources import schemas
from shelfcast.sources.sliced import by_date, by_hash, by_time
from shelfcast.streaming.jobs import FileStreamJob

_CALENDAR_FIELDS = ("wm_yr_wk", "event_name_1")


class ReportIngestJob(FileStreamJob):
    """Ingests deduplicated reports with calendar fields and prices, and quarantines invalid ones.

    A redelivered report is an exact duplicate, so it maps to the same partition as the original.
    Deduplication scans only that partition, however late the duplicate arrives. The calendar and
    prices are snapshots from when they were loaded; restart the job to pick up newer data.
    """

    schema = schemas.SALES_FEED

    def __init__(
        self,
        inbox: str,
        folder: str,
        calendar: DataFrame,
        prices: DataFrame,
        period: str = "week",
    ):
        super().__init__(calendar.sparkSession, inbox, folder)
        self.landed = self.table("landed", by_time("reported_at", period))
        self.quarantine = self.table("quarantine", by_time("reported_at", period))
        self._days = feed.calendar_by_date(calendar, _CALENDAR_FIELDS)
        self._prices = prices.select(*schemas.PRICES)

    def process(self, batch_df: DataFrame) -> None:
        checked_df = feed.check_reports(batch_df, self._days)
        invalid_df = checked_df.filter(F.isnotnull("reason")).select(
            *self.schema, "reason"
        )
        insert_new(self.quarantine, invalid_df.distinct(), ["report_id"])

        valid_df = feed.accepted_reports(checked_df.drop("note"))
        # Prune the price scan to the batch's retail weeks. The calendar bounds this small collect.
        weeks = [week for (week,) in valid_df.select("wm_yr_wk").distinct().collect()]
        prices_df = deduplicate_prices(
            self._prices.filter(F.col("wm_yr_wk").isin(weeks))
        )
        joined_df = salted_left_join(
            valid_df, prices_df, SERIES_WEEK_KEY, spread_by=["report_id"]
        )
        insert_new(
            self.landed,
            joined_df.select(*valid_df.columns, "sell_price"),
            ["report_id"],
        )

    def read(self) -> DataFrame:
        return self.landed.read()


class StoreDailySales(FileStreamJob):
    """Maintains daily sales totals per store. A correction replaces the earlier report."""

    schema = schemas.SALES_FEED

    def __init__(
        self, inbox: str, folder: str, calendar: DataFrame, period: str = "week"
    ):
        super().__init__(calendar.sparkSession, inbox, folder)
        self.winners = self.table("winners", by_date("date", period))
        self.totals = self.table("totals", by_date("date", period))
        self._days = feed.calendar_by_date(calendar)

    def process(self, batch_df: DataFrame) -> None:
        sales_df = feed.sales_figures(batch_df, self._days)
        partitions = merge_newest(
            self.winners, sales_df, SERIES_DAY_KEY, feed.REPORT_ORDER
        )
        self.totals.replace(
            feed.store_day_totals(self.winners.read(partitions)), partitions
        )

    def read(self) -> DataFrame:
        return self.totals.read()


class NextDayFeatures(FileStreamJob):
    """Maintains each series' scoring features for the day after its last reported date.

    State is one row per series: its first reported date and the latest report for each day in the
    feature lookback window. The last date never decreases, so older reports can be evicted safely.
    A batch writes state only for the series it affects.
    """

    schema = schemas.SALES_FEED

    def __init__(
        self,
        inbox: str,
        folder: str,
        calendar: DataFrame,
        features: TrailingFeatures = DEFAULT_TRAILING_FEATURES,
        buckets: int = 8,
    ):
        super().__init__(calendar.sparkSession, inbox, folder)
        self.series = self.table("series", by_hash(*SERIES_KEY, buckets=buckets))
        self._log = KeyedLog(self.series, SERIES_KEY, ["revision"])
        self._days = feed.calendar_by_date(calendar)
        self._features = features

    def process(self, batch_df: DataFrame) -> None:
        sales_df = feed.sales_figures(batch_df, self._days).withColumn(
            "first_date", F.col("date")
        )
        if self.series.version:
            history_df = self._log.read(sales_df).select(
                *SERIES_KEY, "first_date", F.inline("recent")
            )
            sales_df = sales_df.unionByName(history_df)
        self._log.merge(
            self._state_of(sales_df).withColumn("revision", F.lit(self.series.version))
        )

    def read(self) -> DataFrame:
        return self._log.read().drop("first_date", "recent", "revision")

    def _state_of(self, sales_df: DataFrame) -> DataFrame:
        report = F.struct(*feed.REPORT_ORDER, "date", "sales")
        latest_df = sales_df.groupBy(*SERIES_DAY_KEY).agg(
            F.max(report).alias("report"), F.min("first_date").alias("first_date")
        )
        # A series now has at most one row per calendar day.
        series_window = Window.partitionBy(*SERIES_KEY)
        date_bounds = {
            "first_date": F.min("first_date").over(series_window),
            "next_date": F.date_add(F.max("date").over(series_window), 1),
        }
        state_df = (
            latest_df.withColumns(date_bounds)
            .filter(F.datediff("next_date", "date") <= self._features.reach)
            .groupBy(*SERIES_KEY, *date_bounds)
            .agg(F.collect_list("report").alias("recent"))
        )

        def get_lagged_sales(lag_days: Column) -> Column:
            date = F.date_sub("next_date", lag_days)
            sales = F.get("recent", array_index_of(F.col("recent.date"), date))[
                "sales"
            ].cast("double")
            return F.when(date >= F.col("first_date"), F.coalesce(sales, F.lit(0.0)))

        lags = F.transform(
            F.sequence(F.lit(1), F.lit(self._features.reach)), get_lagged_sales
        )
        feature_columns = self._features.derive(
            lambda lag_days: F.get("earlier", lag_days - 1)
        )
        return (
            state_df.withColumn("earlier", lags)
            .withColumns(feature_columns)
            .drop("earlier")
        )
