"""DuckDB reference queries for the jobs in :mod:`shelfcast.queries.demand`."""

from shelfcast.queries import shared_sql as shared

_UNITS = "coalesce(sum(sales), 0)::BIGINT"

# Expects x and y to come only from rows where both are non-null.
_CORRELATION = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"

DAILY_SALES = (
    f"SELECT date, {_UNITS} AS total_sales FROM ({shared.DATED_SALES}) GROUP BY date"
)

LOWEST_SALES_DAYS = f"""
SELECT date, (row_number() OVER (ORDER BY total_sales, date))::INT AS place, total_sales,
    event_name_1
FROM ({DAILY_SALES}) JOIN retail_calendar USING (date) QUALIFY place <= 15
"""

WEEKDAY_SALES = f"""
SELECT days.weekday, day_name, avg(sales) AS mean_sales
FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
    (5, 'Saturday'), (6, 'Sunday')) AS days(weekday, day_name)
LEFT JOIN ({shared.DATED_SALES}) ON dayname(date) = day_name GROUP BY ALL
"""

EVENT_SALES = f"""
SELECT event_name_1, avg(sales) AS mean_sales,
    (row_number() OVER (ORDER BY avg(sales) DESC NULLS LAST, event_name_1))::INT AS place
FROM ({shared.DATED_SALES}) WHERE event_name_1 IS NOT NULL GROUP BY event_name_1
"""

MONTHLY_SEASONALITY = f"""
WITH months AS (
    SELECT cat_id, year(date)::INT AS year, month(date)::INT AS month, {_UNITS} AS total_sales,
        avg(sales) AS mean_sales
    FROM ({shared.DATED_SALES}) GROUP BY ALL)
SELECT this.*, earlier.mean_sales AS previous_year_mean,
    this.mean_sales / nullif(earlier.mean_sales, 0) AS growth_ratio
FROM months AS this LEFT JOIN months AS earlier
    ON (this.cat_id, this.year - 1, this.month) = (earlier.cat_id, earlier.year, earlier.month)
"""

EVENT_LIFT = f"""
WITH cells AS ({shared.DATED_SALES}),
    event_days AS (
        SELECT d, event_name_1 AS event_name FROM retail_calendar
        UNION SELECT d, event_name_2 FROM retail_calendar),
    ordinary AS (
        SELECT cat_id, avg(sales) AS ordinary_mean FROM cells
        WHERE event_name_1 IS NULL AND event_name_2 IS NULL GROUP BY cat_id)
SELECT *, event_mean / nullif(ordinary_mean, 0) AS lift
FROM (
    SELECT event_name, cat_id, avg(sales) AS event_mean FROM cells JOIN event_days USING (d)
    WHERE event_name IS NOT NULL GROUP BY ALL
) LEFT JOIN ordinary USING (cat_id)
"""

ZERO_SALES_RATIO = f"""
SELECT count(*) AS row_count, count(*) FILTER (sales = 0) AS zero_rows,
    zero_rows / nullif(row_count, 0) AS zero_ratio
FROM ({shared.LONG_SALES})
"""

CATEGORY_SALES = f"""
SELECT *, (row_number() OVER (ORDER BY total_sales DESC, cat_id))::INT AS place
FROM (SELECT cat_id, {_UNITS} AS total_sales FROM ({shared.LONG_SALES}) GROUP BY cat_id)
"""

STORE_SALES = f"""
SELECT *, total_sales / item_count AS sales_per_item,
    (row_number() OVER (ORDER BY total_sales DESC, store_id))::INT AS place
FROM (
    SELECT store_id, {_UNITS} AS total_sales, count(DISTINCT id) AS item_count
    FROM ({shared.LONG_SALES}) GROUP BY store_id)
"""

TOP_ITEMS_PER_STORE = f"""
SELECT store_id, item_id,
    (row_number() OVER (PARTITION BY store_id ORDER BY total_sales DESC, item_id))::INT AS place,
    total_sales,
    total_sales / nullif(sum(total_sales) OVER (PARTITION BY store_id), 0) AS store_share
FROM (SELECT store_id, item_id, {_UNITS} AS total_sales FROM ({shared.LONG_SALES}) GROUP BY ALL)
QUALIFY place <= 10
"""

PRICE_CORRELATION = f"WITH panel AS ({shared.PANEL})" + " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        {_CORRELATION} AS correlation
    FROM (SELECT {a} AS x, {b} AS y FROM panel) WHERE x IS NOT NULL AND y IS NOT NULL
    """ for a in ("sales", "sell_price") for b in ("sales", "sell_price"))

CATEGORY_PRICE_CORRELATION = f"""
SELECT cat_id, count(x) AS pair_count, {_CORRELATION} AS correlation
FROM (
    SELECT cat_id, CASE WHEN sell_price IS NOT NULL THEN sales END AS x,
        CASE WHEN sales IS NOT NULL THEN sell_price END AS y
    FROM ({shared.PANEL}))
GROUP BY cat_id
"""

PROMOTION_EFFECT = f"""
WITH usable AS (FROM ({shared.PANEL}) WHERE sales IS NOT NULL AND sell_price > 0)
SELECT later.cat_id, CASE WHEN later.sell_price < earlier.sell_price THEN 'cut'
        WHEN later.sell_price > earlier.sell_price THEN 'rise' ELSE 'same' END AS price_move,
    count(*) AS pair_count, sum(earlier.sales)::BIGINT AS units_before,
    sum(later.sales)::BIGINT AS units_after,
    sum(later.sales) / nullif(sum(earlier.sales), 0) AS sales_ratio
FROM usable AS later JOIN usable AS earlier ON later.store_id = earlier.store_id
    AND later.item_id = earlier.item_id AND later.date - 7 = earlier.date
GROUP BY ALL
"""

PRICE_ELASTICITY = f"""
WITH weeks AS (
        SELECT dept_id, id, wm_yr_wk, sell_price, sum(sales) AS units FROM ({shared.PANEL})
        WHERE sell_price > 0 GROUP BY ALL HAVING units > 0),
    centred AS (
        SELECT dept_id, id, ln(sell_price) - avg(ln(sell_price)) OVER series AS x,
            ln(units) - avg(ln(units)) OVER series AS y,
            min(sell_price) OVER series < max(sell_price) OVER series AS varies
        FROM weeks WINDOW series AS (PARTITION BY id))
SELECT dept_id, count(DISTINCT id) AS series_count, count(*) AS week_count,
    CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY dept_id
"""

_LOCATION_IDS = {"all": "'ALL'", "state": "state_id", "store": "store_id"}
_PRODUCT_IDS = {"all": "'ALL'", "category": "cat_id", "department": "dept_id"}

HIERARCHY_TOTALS = f"WITH panel AS ({shared.PANEL})" + " UNION ALL ".join(
    f"""
    SELECT '{location_level}' AS location_level, {location} AS location_id,
        '{product_level}' AS product_level, {product} AS product_id, wm_yr_wk,
        {_UNITS} AS units, coalesce(sum(sales * sell_price), 0) AS revenue
    FROM panel WHERE wm_yr_wk IS NOT NULL GROUP BY ALL
    """
    for location_level, location in _LOCATION_IDS.items()
    for product_level, product in _PRODUCT_IDS.items()
)

DEMAND_REPORT = f"""
SELECT 'daily' AS section, date::VARCHAR AS label, total_sales::DOUBLE AS value FROM ({DAILY_SALES})
UNION ALL SELECT 'lowest_days', date::VARCHAR, total_sales FROM ({LOWEST_SALES_DAYS})
UNION ALL SELECT 'weekday', day_name, mean_sales FROM ({WEEKDAY_SALES})
UNION ALL SELECT 'category', cat_id, total_sales FROM ({CATEGORY_SALES})
UNION ALL SELECT 'store', store_id, total_sales FROM ({STORE_SALES})
UNION ALL SELECT 'event', event_name_1, mean_sales FROM ({EVENT_SALES})
UNION ALL SELECT 'zero_ratio', 'all', zero_ratio FROM ({ZERO_SALES_RATIO})
UNION ALL SELECT 'price_correlation', 'all', correlation FROM ({PRICE_CORRELATION})
    WHERE column_a < column_b
"""
