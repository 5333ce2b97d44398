"""DuckDB reference SQL for jobs in :mod:`shelfcast.queries.panel`."""

from shelfcast.queries import shared_sql as shared

RETAIL_PANEL = shared.PANEL

STATE_PANEL_FROM_CSV = f"""
SELECT * REPLACE (CASE WHEN starts_with(store_id, 'CA') THEN sell_price END AS sell_price)
FROM ({shared.PANEL}) WHERE state_id = 'CA'
"""

FEATURE_TABLE = shared.FEATURES

FEATURE_COMPLETE_ROWS = shared.SCORABLE_ROWS

FULLY_COMPLETE_ROWS = f"""
SELECT store_id, item_id, date, sales, {shared.MODEL_FEATURE_COLUMNS}
FROM ({shared.FEATURES}) WHERE COLUMNS(*) IS NOT NULL
"""

TEMPORAL_SPLIT = shared.SPLIT_ROWS

FILTER_STATE = "SELECT * FROM sales_wide WHERE state_id = 'CA'"

FILTER_STORE_PREFIX = "SELECT * FROM sell_prices WHERE starts_with(store_id, 'CA')"

MELT_SALES = shared.LONG_SALES

JOIN_CALENDAR = (
    f"SELECT * FROM ({shared.LONG_SALES}) LEFT JOIN retail_calendar USING (d)"
)

JOIN_PRICES = (
    f"SELECT store_id, item_id, d, wm_yr_wk, sales, sell_price FROM ({shared.PANEL})"
)

PARQUET_ROUNDTRIP = shared.DISTINCT_PRICES

CALENDAR_FEATURES = f"""
SELECT store_id, item_id, d, date, sales, month, week, weekday, is_weekend FROM ({shared.FEATURES})
"""

LAG_FEATURES = f"""
SELECT store_id, item_id, d, date, sales, lag_1, lag_7, lag_14, lag_28 FROM ({shared.FEATURES})
"""

ROLLING_FEATURES = f"""
SELECT store_id, item_id, d, date, sales, rolling_mean_7, rolling_std_7, rolling_mean_28
FROM ({shared.FEATURES})
"""
