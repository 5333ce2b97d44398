"""DuckDB reference SQL for the exact results of the jobs in :mod:`shelfcast.queries.stock`."""

from shelfcast.queries import shared_sql as shared

_FORECAST_KEY_COLUMNS = "forecast_id, store_id, item_id, date"

# Formats rows of series key, date, sales, forecast and stock as recommendations. The forecast is
# cast through VARCHAR so that half-even rounding applies to its shortest decimal representation.
_RECOMMENDATIONS_TEMPLATE = """
SELECT store_id, item_id, date::TIMESTAMP::VARCHAR AS date_consulted,
    sales::DOUBLE AS historical_sales_sample,
    (CASE WHEN abs(cents % 2) = 0.5 THEN trunc(cents) ELSE round(cents) END)::DOUBLE / 100
        AS predicted_sales,
    stock AS optimized_inventory_to_stock,
    'El sistema recomienda mantener ' || stock || ' unidades en stock.' AS business_action
FROM (SELECT *, forecast::VARCHAR::DECIMAL(34, 22) * 100 AS cents FROM ({rows}))
"""

RAW_TO_RECOMMENDATIONS = _RECOMMENDATIONS_TEMPLATE.format(rows=f"""
    SELECT *, greatest(rolling_mean_7, 0) AS forecast, CASE WHEN sell_price <> 0
        THEN ceil(forecast + 1.5341205443525459e0 * rolling_std_7)::BIGINT END AS stock
    FROM ({shared.SCORABLE_ROWS}) QUALIFY date = max(date) OVER (PARTITION BY store_id, item_id)
    """)

SERVICE_LEVEL_STOCK = f"""
SELECT {_FORECAST_KEY_COLUMNS}, clipped AS predicted_sales, service_level AS recommended_stock
FROM ({shared.FORECASTS_WITH_STOCK})
"""

MULTIPLIER_STOCK = f"""
SELECT {_FORECAST_KEY_COLUMNS}, clipped AS predicted_sales, multiplier AS recommended_stock
FROM ({shared.FORECASTS_WITH_STOCK})
"""

INVENTORY_PLAN = f"""
SELECT * EXCLUDE (clipped, service_level, multiplier, newsvendor),
    newsvendor AS optimized_inventory,
    CASE WHEN sell_price <> 0 THEN 0.938e0 END AS critical_ratio,
    CASE WHEN sell_price <> 0 THEN 1.534e0 END AS safety_factor_z
FROM ({shared.FORECASTS_WITH_STOCK})
"""

NEWSVENDOR_STOCK = f"""
SELECT {_FORECAST_KEY_COLUMNS}, predicted_sales, optimized_inventory FROM ({INVENTORY_PLAN})
"""

CRITICAL_RATIO = f"""
SELECT {_FORECAST_KEY_COLUMNS}, sell_price, critical_ratio, safety_factor_z FROM ({INVENTORY_PLAN})
"""

LATEST_RECOMMENDATIONS = _RECOMMENDATIONS_TEMPLATE.format(rows=f"""
    SELECT store_id, item_id, date, sales, predicted_sales AS forecast, newsvendor AS stock
    FROM ({shared.CURRENT_FORECASTS})
    """)

RECOMMENDATION_LOOKUP = f"""
SELECT asked.*, known.store_id IS NOT NULL AS found, known.* EXCLUDE (store_id, item_id)
FROM (SELECT DISTINCT request_id, store_id, item_id FROM stock_requests) AS asked
LEFT JOIN ({LATEST_RECOMMENDATIONS}) AS known
    ON asked.store_id = known.store_id AND asked.item_id = known.item_id
"""

HOT_LOOKUPS = """
SELECT *, (sum(request_estimate) OVER ())::BIGINT AS total_requests
FROM (
    SELECT store_id, item_id, count(DISTINCT request_id) AS request_estimate FROM stock_requests
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL)
QUALIFY request_estimate * 200 >= total_requests
"""

STORE_STOCK_VALUE = f"""
SELECT store_id, coalesce(cat_id, 'UNKNOWN') AS cat_id, count(*) AS series_count,
    count(*) - count(newsvendor) AS unplanned_series,
    coalesce(sum(newsvendor), 0)::BIGINT AS total_stock,
    coalesce(sum(newsvendor * sell_price), 0) AS stock_value
FROM ({shared.CURRENT_FORECASTS}) LEFT JOIN sales_wide USING (store_id, item_id) GROUP BY ALL
"""

# DuckDB has no inverse normal CDF, so compute it with Newton's method on the CDF's power series.
COST_SCENARIO_PLAN = f"""
WITH RECURSIVE newton AS (
        SELECT scenario, CASE WHEN holding_cost_rate > 0 AND lost_margin_rate > 0
                AND isfinite(holding_cost_rate + lost_margin_rate)
            THEN lost_margin_rate / (lost_margin_rate + holding_cost_rate) END AS critical_ratio,
            0e0 AS z, 0 AS step
        FROM cost_scenarios
        UNION ALL
        SELECT scenario, critical_ratio,
            z + (critical_ratio - 0.5) * sqrt(2 * pi()) * exp(z * z / 2) - list_sum([
                pow(z, 2 * k + 1) * pow(2, k) * gamma(k + 1) / gamma(2 * k + 2)
                FOR k IN range(80)]),
            step + 1
        FROM newton WHERE step < 40),
    settings AS (SELECT list(newton) FROM newton WHERE step = 40),
    counted AS (
        FROM ({shared.FINITE_FORECASTS})
        QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY store_id, item_id, date)),
    stocked AS (
        SELECT *, CASE WHEN predicted_sales IS NOT NULL AND sell_price <> 0
            THEN ceil(greatest(predicted_sales + z * coalesce(rolling_std_7, 0), 0)) END AS stock
        FROM (SELECT *, unnest((FROM settings), recursive := true) FROM counted))
SELECT scenario, store_id, critical_ratio, z AS safety_factor_z,
    CASE WHEN z IS NOT NULL THEN count(stock) END AS planned_rows,
    CASE WHEN z IS NOT NULL THEN coalesce(sum(stock), 0)::BIGINT END AS total_stock
FROM stocked GROUP BY scenario, store_id, critical_ratio, z
"""

STOCK_POLICY_COSTS = f"""
SELECT model_name, policy, count(*) AS row_count, sum(stock)::BIGINT AS units_stocked,
    sum(greatest(stock - sales, 0))::BIGINT AS units_over,
    sum(greatest(sales - stock, 0))::BIGINT AS units_short,
    avg((stock >= sales)::INT) AS covered_share,
    sum(0.02e0 * sell_price * greatest(stock - sales, 0)) AS holding_cost,
    sum(0.30e0 * sell_price * greatest(sales - stock, 0)) AS lost_margin
FROM ({shared.LATEST_RUNS}) UNPIVOT (stock FOR policy IN (service_level, multiplier, newsvendor))
WHERE sales IS NOT NULL AND sell_price > 0 GROUP BY ALL
"""
