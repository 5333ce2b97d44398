"""Apply a price change log to the stored price table and panel."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY, SERIES_WEEK_KEY
from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.panel import deduplicate_prices
from shelfcast.operators.ranking import get_latest_records
from shelfcast.plans.merges import KeyedLog
from shelfcast.plans.stages import read_panel, write_panel
from shelfcast.sources import schemas
from shelfcast.sources.bucketed import get_bucket_count, write_bucketed
from shelfcast.sources.files import RecordLog
from shelfcast.sources.literal import create_local_dataframe
from shelfcast.sources.sliced import SlicedTable, by_hash, gathered
from shelfcast.sources.tables import RawInputs
from shelfcast.sources.workspace import checkpointed

# Ordering columns for changes to the same price; the latest change takes precedence.
CHANGE_ORDER = ("changed_at", "change_id")

# Compact corrections into the panel once they amount to this fraction of its daily rows.
COMPACTION_THRESHOLD = 0.25

_DAYS_PER_WEEK = 7


def _to_price_updates(changes: DataFrame) -> DataFrame:
    price = F.when(~F.col("withdrawn"), finite_or_null("sell_price"))
    return changes.select(
        *SERIES_WEEK_KEY, price.alias("sell_price"), "withdrawn", *CHANGE_ORDER
    )


class PriceTable:
    """Weekly price table, hash-partitioned by week into ``buckets`` partitions.

    A withdrawn price is kept as a tombstone so that an older, late-arriving change cannot
    restore it.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8):
        self.table = SlicedTable(spark, path, by_hash("wm_yr_wk", buckets=buckets))
        self._log = KeyedLog(self.table, SERIES_WEEK_KEY, CHANGE_ORDER)

    def initialize(self, prices: DataFrame) -> None:
        """Initialize the table with deduplicated ``prices``."""
        null_order_cols = {
            name: F.lit(None).cast(schemas.PRICE_CHANGES[name]) for name in CHANGE_ORDER
        }
        snapshot = deduplicate_prices(prices).withColumns(
            {"withdrawn": F.lit(False), **null_order_cols}
        )
        self.table.overwrite(gathered(_to_price_updates(snapshot), self.table.slice_by))

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch, writing only its changes. Idempotent and independent of batch order."""
        self._log.merge(_to_price_updates(changes))

    def read(self) -> DataFrame:
        """Return the active prices with the ``change_id`` that set each (null if never changed)."""
        active_prices = self._log.read().filter(~F.col("withdrawn"))
        return active_prices.select(*SERIES_WEEK_KEY, "sell_price", "change_id")


def _join_price_updates(panel: DataFrame, updates: DataFrame) -> DataFrame:
    """Left-join price updates to the panel, adding their non-key columns as an ``edit`` struct.

    ``updates`` must have at most one row per series and week. It is aggregated to one row per
    series before the join, which avoids shuffling a panel that is bucketed by series.
    """
    update = F.struct(*updates.drop(*SERIES_WEEK_KEY).columns)
    by_week = F.map_from_entries(F.collect_list(F.struct("wm_yr_wk", update)))
    by_series = (
        updates.groupBy(*SERIES_KEY).agg(by_week.alias("edit")).hint("shuffle_hash")
    )
    joined = panel.join(by_series, list(SERIES_KEY), "left")
    return joined.select(panel["*"], F.try_element_at("edit", "wm_yr_wk").alias("edit"))


class RepricedPanel:
    """A merge-on-read panel whose prices can be corrected without shuffling its rows.

    Price changes touch all of the panel's files, so weekly corrections are stored separately and
    applied at read time. They are compacted into the panel once their share of its daily rows
    reaches ``compaction_threshold``. This keeps reads cheap and the number of rows written
    proportional to the number of changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compaction_threshold: float = COMPACTION_THRESHOLD,
    ):
        self._spark = spark
        self._path = path
        self._fold_share = compaction_threshold
        self._editions = RecordLog(spark, f"{path}/editions")
        table = SlicedTable(
            spark, f"{path}/corrections", by_hash("wm_yr_wk", buckets=1)
        )
        self.corrections = KeyedLog(table, SERIES_WEEK_KEY, ["revision"])

    @property
    def panel_path(self) -> str:
        """Path to the panel's base Parquet table as of the last compaction."""
        return f"{self._path}/{self._edition()['folder']}"

    def initialize(self, inputs: RawInputs) -> None:
        """Write the initial panel from ``inputs``, with no corrections."""
        self._start_edition(lambda path: write_panel(inputs, path))

    def fold(self) -> None:
        """Compact the corrections into a new panel version, bucket by bucket, then clear them.

        An interrupted compaction does not affect readers, because applying a correction is
        idempotent.
        """
        buckets = get_bucket_count(self._spark, self.panel_path)
        self._start_edition(
            lambda path: write_bucketed(self.read(), path, SERIES_KEY, buckets)
        )

    def superseded(self) -> list[str]:
        """Return the paths of superseded panel versions for a retention job to delete."""
        return [
            f"{self._path}/{record['folder']}"
            for record in self._editions.read_all()[:-1]
        ]

    def moved_by(self, changes: DataFrame) -> DataFrame:
        """Return the rows the cumulative change log would reprice, reading only needed columns."""
        updates = get_latest_records(
            _to_price_updates(changes), SERIES_WEEK_KEY, CHANGE_ORDER
        ).select(*schemas.PRICES)
        min_week, max_week = changes.agg(F.min("wm_yr_wk"), F.max("wm_yr_wk")).first()
        joined = _join_price_updates(
            self.read().filter(F.col("wm_yr_wk").between(min_week, max_week)), updates
        )
        old_price = F.col("sell_price")
        new_price = F.col("edit.sell_price")
        return joined.filter(
            F.isnotnull("edit") & ~old_price.eqNullSafe(new_price)
        ).select(
            *SERIES_WEEK_KEY,
            "d",
            "date",
            "sales",
            old_price.alias("old_price"),
            new_price.alias("new_price"),
        )

    def reprice(self, changes: DataFrame) -> DataFrame:
        """Apply the cumulative change log and return the daily rows whose price changed."""
        repriced = checkpointed(self.moved_by(changes))
        if not repriced.isEmpty():
            revision = F.lit(self.corrections.table.version).alias("revision")
            price = F.col("new_price").alias("sell_price")
            self.corrections.merge(repriced.select(*SERIES_WEEK_KEY, price, revision))
            corrected_days = self.corrections.table.read().count() * _DAYS_PER_WEEK
            if corrected_days >= self._fold_share * self._edition()["rows"]:
                self.fold()
        return repriced.drop("wm_yr_wk")

    def read(self) -> DataFrame:
        """Return the panel with all corrections applied."""
        joined = _join_price_updates(
            read_panel(self._spark, self.panel_path), self.corrections.read()
        )
        price = F.when(F.isnull("edit"), F.col("sell_price")).otherwise(
            F.col("edit.sell_price")
        )
        return joined.withColumn("sell_price", price).drop("edit")

    def _edition(self) -> dict:
        if not (version := len(self._editions)):
            raise FileNotFoundError(f"Cannot find a complete panel at {self._path}.")
        return self._editions.read(version)

    def _start_edition(self, write_fn: Callable[[str], DataFrame]) -> None:
        folder = f"panel/{uuid.uuid4().hex}"
        row_count = write_fn(f"{self._path}/{folder}").count()
        self._editions.publish(
            len(self._editions) + 1, {"folder": folder, "rows": row_count}
        )
        schema = schemas.to_ddl({**schemas.PRICES, "revision": "int"})
        self.corrections.table.overwrite(
            create_local_dataframe(self._spark, [], schema)
        )
