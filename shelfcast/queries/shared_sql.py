"""DuckDB SQL for intermediate tables shared by the reference queries.

All SQL in this package is written for readability rather than speed. It unpivots first and uses
joins and window functions where the Spark code uses arrays, so the two are unlikely to share a bug.
"""

MODEL_FEATURE_COLUMNS = "lag_1, lag_7, lag_28, rolling_mean_7, rolling_std_7, sell_price, month, weekday, is_weekend"

LONG_SALES = """
SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, sales
FROM sales_wide UNPIVOT INCLUDE NULLS (
    sales FOR d IN (COLUMNS(* EXCLUDE (id, item_id, dept_id, cat_id, store_id, state_id))))
"""

DATED_SALES = f"SELECT * FROM ({LONG_SALES}) JOIN retail_calendar USING (d)"

DISTINCT_PRICES = """
SELECT DISTINCT store_id, item_id, wm_yr_wk,
    CASE WHEN isfinite(sell_price) THEN sell_price END AS sell_price
FROM sell_prices
"""

PANEL = f"""
SELECT * FROM ({LONG_SALES})
LEFT JOIN retail_calendar USING (d)
LEFT JOIN ({DISTINCT_PRICES}) USING (store_id, item_id, wm_yr_wk)
"""

# Adds the lags and rolling statistics to a query with store_id, item_id, date and sales.
WITH_TRAILING_FEATURES = """
SELECT * EXCLUDE (x),
    lag(x, 1) OVER series::DOUBLE AS lag_1,
    lag(x, 7) OVER series::DOUBLE AS lag_7,
    lag(x, 14) OVER series::DOUBLE AS lag_14,
    lag(x, 28) OVER series::DOUBLE AS lag_28,
    CASE WHEN count(x) OVER last_7 = 7 THEN sum(x) OVER last_7 / 7 END AS rolling_mean_7,
    CASE WHEN count(x) OVER last_7 = 7
        THEN sqrt((7 * sum(x * x) OVER last_7 - sum(x) OVER last_7 * sum(x) OVER last_7) / 42)
    END AS rolling_std_7,
    CASE WHEN count(x) OVER last_28 = 28 THEN sum(x) OVER last_28 / 28 END AS rolling_mean_28
FROM (SELECT *, CASE WHEN date IS NOT NULL THEN sales::BIGINT END AS x FROM ({rows}))
WINDOW series AS (PARTITION BY store_id, item_id, date IS NULL ORDER BY date),
    last_7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    last_28 AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
"""

FEATURES = WITH_TRAILING_FEATURES.format(rows=f"""
    SELECT * REPLACE (month(date)::INT AS month, (isodow(date) - 1)::INT AS weekday),
        weekofyear(date)::INT AS week, (isodow(date) > 5)::INT AS is_weekend
    FROM ({PANEL})
    """)

SCORABLE_ROWS = f"""
SELECT * FROM (SELECT store_id, item_id, date, sales, {MODEL_FEATURE_COLUMNS} FROM ({FEATURES}))
WHERE COLUMNS(* EXCLUDE (sales)) IS NOT NULL
"""

SPLIT_ROWS = f"""
SELECT *, max(date) OVER () - 28 AS cut_date,
    CASE WHEN date < max(date) OVER () - 28 THEN 'train' ELSE 'holdout' END AS split
FROM ({SCORABLE_ROWS}) WHERE sales IS NOT NULL
"""

VALID_REPORTS = """
SELECT DISTINCT * FROM sales_feed
WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND sales IS NOT NULL
    AND date IN (SELECT date FROM retail_calendar)
"""

LATEST_REPORTS = f"""
SELECT store_id, item_id, date, sales, report_id FROM ({VALID_REPORTS})
QUALIFY row_number() OVER (
    PARTITION BY store_id, item_id, date ORDER BY reported_at DESC, report_id DESC) = 1
"""

FINITE_FORECASTS = """
SELECT * REPLACE (
    CASE WHEN isfinite(predicted_sales) THEN predicted_sales END AS predicted_sales,
    CASE WHEN isfinite(rolling_std_7) THEN rolling_std_7 END AS rolling_std_7,
    CASE WHEN isfinite(sell_price) THEN sell_price END AS sell_price)
FROM outside_forecasts
"""

# External forecasts with the prediction clipped at zero and the stock level under each policy.
FORECASTS_WITH_STOCK = f"""
SELECT *,
    CASE WHEN predicted_sales < 0 THEN 0 ELSE predicted_sales END AS clipped,
    ceil(clipped + 1.65e0 * coalesce(rolling_std_7, 0))::BIGINT AS service_level,
    round_even(clipped * 1.2e0, 0)::BIGINT AS multiplier,
    CASE WHEN sell_price <> 0 AND predicted_sales IS NOT NULL THEN ceil(greatest(
        predicted_sales + 1.5341205443525459e0 * coalesce(rolling_std_7, 0), 0))::BIGINT
    END AS newsvendor
FROM ({FINITE_FORECASTS})
"""

LATEST_RUNS = f"""
SELECT * FROM ({FORECASTS_WITH_STOCK})
QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY model_name, store_id, item_id, date)
"""

CURRENT_FORECASTS = f"""
SELECT * FROM ({FORECASTS_WITH_STOCK})
QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY date DESC, forecast_id DESC) = 1
"""
