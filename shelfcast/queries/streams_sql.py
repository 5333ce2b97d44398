"""DuckDB reference SQL for the final results of the jobs in :mod:`shelfcast.queries.streams`."""

from shelfcast.queries import shared_sql as shared

STREAM_FEED_LANDING = f"""
SELECT report_id, store_id, item_id, date, sales, reported_at, d, wm_yr_wk, event_name_1, sell_price
FROM ({shared.VALID_REPORTS}) JOIN retail_calendar USING (date)
LEFT JOIN ({shared.DISTINCT_PRICES}) USING (store_id, item_id, wm_yr_wk)
"""

STREAM_DAILY_SALES = f"""
SELECT store_id, date, sum(sales)::BIGINT AS total_sales, count(*) AS items_reported,
    count(*) FILTER (sales > 0) AS items_sold
FROM ({shared.LATEST_REPORTS}) GROUP BY ALL
"""

_DAYS_THROUGH_TOMORROW = f"""
WITH winners AS ({shared.LATEST_REPORTS}),
    spans AS (
        SELECT store_id, item_id, min(date) AS low, max(date) AS high FROM winners GROUP BY ALL)
SELECT store_id, item_id, date, coalesce(sales, 0) AS sales, date > high AS is_next
FROM (SELECT *, low + unnest(range(high - low + 2))::INT AS date FROM spans)
LEFT JOIN winners USING (store_id, item_id, date)
"""

STREAM_SERIES_FEATURES = f"""
SELECT * EXCLUDE (sales, is_next) RENAME (date AS next_date)
FROM ({shared.WITH_TRAILING_FEATURES.format(rows=_DAYS_THROUGH_TOMORROW)}) WHERE is_next
"""

STREAM_RECOMMENDATIONS = f"""
SELECT store_id, item_id, forecast_id, date, predicted_sales, newsvendor AS optimized_inventory
FROM ({shared.CURRENT_FORECASTS})
"""

STREAM_FORECAST_ERROR = f"""
SELECT model_name, date, count(clipped - sales) AS scored_rows,
    count(*) - count(clipped - sales) AS skipped_rows, avg(abs(clipped - sales)) AS mae
FROM ({shared.LATEST_RUNS}) GROUP BY ALL
"""

STREAM_LOOKUP_TRAFFIC = """
SELECT to_timestamp(floor(epoch_us(requested_at) / 3600000000) * 3600) AS hour_start,
    count(*) AS requests, count(*) - count(known) AS misses, count(DISTINCT known) AS series_found
FROM (SELECT DISTINCT * FROM stock_requests)
LEFT JOIN (SELECT DISTINCT store_id, item_id, [store_id, item_id] AS known FROM outside_forecasts)
    USING (store_id, item_id)
GROUP BY ALL
"""
