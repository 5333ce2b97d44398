"""A retail chain's input tables, stored as Parquet under one directory."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import schemas
from shelfcast.sources.files import require_path
from shelfcast.sources.parquet import read_table


class RawInputs(NamedTuple):
    """The three source tables of the daily panel."""

    sales: DataFrame
    calendar: DataFrame
    prices: DataFrame


@dataclass(frozen=True)
class RetailTables:
    """Readers for ``<folder>/<table>.parquet``."""

    spark: SparkSession
    folder: str

    def sales_wide(self) -> DataFrame:
        """Read unit sales in wide format: one row per series, one column per day."""
        return self.as_stored("sales_wide", schemas.SALES_IDS)

    def calendar(self) -> DataFrame:
        """Read the calendar: one row per day label, with its date, retail week and events."""
        return self.as_stored("retail_calendar", schemas.CALENDAR_KEYS)

    def prices(self) -> DataFrame:
        """Read the selling price per series and retail week."""
        return self.as_stored("sell_prices", schemas.PRICES)

    def raw_inputs(self) -> RawInputs:
        """Read the sales, calendar and price tables."""
        return RawInputs(self.sales_wide(), self.calendar(), self.prices())

    def forecasts(self) -> DataFrame:
        """Read daily forecasts from external systems, including reruns and competing models."""
        return self.as_stored("outside_forecasts", schemas.DELIVERED_FORECASTS)

    def sales_feed(self) -> DataFrame:
        """Read the log of daily unit sales reports from the stores."""
        return self._declared("sales_feed", schemas.SALES_FEED)

    def price_changes(self) -> DataFrame:
        """Read the change log of price inserts, updates and deletes."""
        return self._declared("price_changes", schemas.PRICE_CHANGES)

    def stock_requests(self) -> DataFrame:
        """Read the recommendation request log."""
        return self._declared("stock_requests", schemas.STOCK_REQUESTS)

    def export_lines(self) -> DataFrame:
        """Read the raw lines of the wide sales CSV files sent by franchise stores."""
        return self._declared("export_lines", schemas.EXPORT_LINES)

    def cost_scenarios(self) -> DataFrame:
        """Read the cost scenarios that planners compare."""
        return self._declared("cost_scenarios", schemas.COST_SCENARIOS)

    def path(self, table_name: str) -> str:
        """Return a table's storage path."""
        return f"{self.folder}/{table_name}.parquet"

    def as_stored(self, table_name: str, required: Iterable[str] = ()) -> DataFrame:
        """Read a table with its stored schema, checking that the ``required`` columns exist."""
        return read_table(self.spark, self.path(table_name), table_name, required)

    def _declared(self, table_name: str, schema: schemas.Schema) -> DataFrame:
        path = require_path(self.spark, self.path(table_name), table_name)
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(path)
