"""DuckDB reference SQL for jobs in :mod:`shelfcast.queries.quality`."""

from shelfcast.queries import shared_sql as shared


def _union_over_tables(template: str, *tables: str) -> str:
    return " UNION ALL ".join(f"({template.format(table=table)})" for table in tables)


SOURCE_COMPATIBILITY = f"""
WITH state_sales AS (FROM sales_wide WHERE state_id = 'CA'),
    state_prices AS (FROM sell_prices WHERE starts_with(store_id, 'CA')),
    melted AS (FROM ({shared.LONG_SALES}) WHERE state_id = 'CA'),
    with_calendar AS (FROM melted LEFT JOIN retail_calendar USING (d)),
    with_prices AS (FROM with_calendar LEFT JOIN state_prices USING (store_id, item_id, wm_yr_wk)),
    sales AS (FROM sales_wide), calendar AS (FROM retail_calendar), prices AS (FROM sell_prices)
SELECT *, CASE stage
    WHEN 'with_calendar' THEN (SELECT count(*) FROM melted ANTI JOIN retail_calendar USING (d))
    WHEN 'with_prices' THEN (
        SELECT count(*) FROM with_calendar
        ANTI JOIN state_prices USING (store_id, item_id, wm_yr_wk))
    END AS unmatched_rows
FROM ({
    _union_over_tables(
        '''SELECT '{table}' AS stage, count(*) AS row_count,
            (SELECT count(*) FROM (DESCRIBE FROM {table}))::INT AS column_count FROM {table}''',
        *"sales calendar prices state_sales state_prices melted with_calendar with_prices".split(),
    )
})
"""

_NULLS_PER_COLUMN = """
SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count, null_count
FROM (
    SELECT count(CASE WHEN COLUMNS(*) IS NULL
        OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan') THEN 1 END)
    FROM {table}
) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
"""

SOURCE_NULL_COUNTS = _union_over_tables(
    _NULLS_PER_COLUMN,
    *(
        "sales_wide",
        "retail_calendar",
        "sell_prices",
        "sales_feed",
        "outside_forecasts",
    ),
)

NULL_COUNTS = f"""
WITH panel AS ({shared.PANEL})
SELECT * EXCLUDE (table_name) FROM ({_NULLS_PER_COLUMN.format(table="panel")})
"""

PANEL_VALIDATION = f"""
WITH stored AS ({shared.PANEL}),
    lengths AS (SELECT count(*) AS n FROM stored GROUP BY store_id, item_id),
    copies AS (
        SELECT (SELECT count(*) FROM stored) - count(*) AS n FROM (SELECT DISTINCT * FROM stored))
SELECT 'rows' AS metric, count(*) AS count_value, NULL::DATE AS date_value, true AS passed
FROM stored
UNION ALL SELECT 'columns', count(*), NULL, true FROM ({NULL_COUNTS})
UNION ALL SELECT 'series', count(*), NULL, true FROM lengths
UNION ALL SELECT 'min_series_rows', coalesce(min(n), 0), NULL, true FROM lengths
UNION ALL SELECT 'max_series_rows', coalesce(max(n), 0), NULL, count(DISTINCT n) <= 1 FROM lengths
UNION ALL SELECT 'duplicate_rows', n, NULL, n = 0 FROM copies
UNION ALL SELECT 'first_date', NULL, min(date), true FROM stored
UNION ALL SELECT 'last_date', NULL, max(date), true FROM stored
UNION ALL SELECT 'nulls:' || column_name, null_count, NULL,
    null_count = 0 OR column_name = 'sell_price' OR starts_with(column_name, 'event_')
FROM ({NULL_COUNTS})
"""

_DOWNCAST_TYPES = """
SELECT '{table}' AS table_name, column_name, min_value, max_value, CASE
    WHEN facts.type = 'DOUBLE' THEN 'float'
    WHEN min_value IS NULL OR (min_value >= -128 AND max_value <= 127) THEN 'tinyint'
    WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
    WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
    ELSE 'bigint' END AS narrow_type
FROM (
    SELECT *, CASE WHEN facts.type <> 'DOUBLE' THEN try(facts.low::BIGINT) END AS min_value,
        CASE WHEN facts.type <> 'DOUBLE' THEN try(facts.high::BIGINT) END AS max_value
    FROM (
        SELECT struct_pack(type := typeof(min(COLUMNS(*))),
            low := min(COLUMNS(*))::VARCHAR, high := max(COLUMNS(*))::VARCHAR)
        FROM {table}
    ) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
    WHERE facts.type IN ('INTEGER', 'BIGINT', 'DOUBLE'))
"""

NARROW_SCHEMA = f"""
WITH retail_panel AS ({shared.PANEL})
{_union_over_tables(_DOWNCAST_TYPES, "retail_calendar", "sell_prices", "retail_panel")}
"""

_TEXT_CARDINALITIES = """
SELECT '{table}' AS table_name, column_name, facts.n < 500 AS is_categorical,
    CASE WHEN facts.n < 500 THEN facts.n END AS distinct_values
FROM (
    SELECT struct_pack(type := typeof(min(COLUMNS(*))), n := count(DISTINCT COLUMNS(*)))
    FROM {table}
) UNPIVOT (facts FOR column_name IN (COLUMNS(*)))
WHERE facts.type = 'VARCHAR'
"""

CATEGORICAL_COLUMNS = f"""
WITH retail_panel AS ({shared.PANEL})
{_union_over_tables(_TEXT_CARDINALITIES, "retail_calendar", "sell_prices", "retail_panel")}
"""

DUPLICATE_ROWS = _union_over_tables(
    """
    SELECT '{table}' AS table_name, count(*) AS row_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows
    FROM {table}
    """,
    *("sales_wide", "sell_prices", "sales_feed", "price_changes", "stock_requests"),
)

TABLE_PROFILE = _union_over_tables(
    """
    SELECT '{table}' AS table_name, column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type,
        (SELECT count(*) FROM {table}) AS row_count, (count(*) OVER ())::INT AS column_count
    FROM (DESCRIBE {table})
    """,
    *("sales_wide", "retail_calendar", "sell_prices"),
)

DATE_COVERAGE = (
    f"SELECT min(date) AS first_date, max(date) AS last_date FROM ({shared.PANEL})"
)

SERIES_LENGTHS = f"SELECT store_id, item_id, count(*) AS row_count FROM ({shared.PANEL}) GROUP BY ALL"

SERIES_COVERAGE = f"""
WITH panel AS ({shared.PANEL}),
    marked AS (
        SELECT store_id, item_id, sales, count(*) FILTER (sales IS DISTINCT FROM 0)
            OVER (PARTITION BY store_id, item_id ORDER BY date) AS run
        FROM panel WHERE date IS NOT NULL),
    runs AS (
        SELECT store_id, item_id, run, count(*) AS n FROM marked WHERE sales = 0 GROUP BY ALL),
    longest AS (SELECT store_id, item_id, max(n) AS n FROM runs GROUP BY ALL)
SELECT store_id, item_id, count(*) AS row_count, count(*) FILTER (sales = 0) AS zero_rows,
    count(*) - count(sales) AS null_sales_rows, count(*) - count(sell_price) AS unpriced_rows,
    min(date) AS first_date, max(date) AS last_date,
    min(date) FILTER (sales > 0) AS first_sale_date, max(date) FILTER (sales > 0) AS last_sale_date,
    coalesce(max(n), 0) AS longest_zero_run
FROM panel LEFT JOIN longest USING (store_id, item_id) GROUP BY ALL
"""

PRICE_GAPS = f"""
SELECT store_id, item_id, min(date) AS first_date, max(date) AS last_date, count(*) AS day_count,
    coalesce(sum(sales), 0)::BIGINT AS units_sold
FROM (
    SELECT *, count(sell_price) OVER (PARTITION BY store_id, item_id ORDER BY date) AS run
    FROM ({shared.PANEL}) WHERE date IS NOT NULL)
WHERE sell_price IS NULL GROUP BY store_id, item_id, run
"""

PREVIEW_ROWS = f"""
SELECT (row_number() OVER (ORDER BY store_id, item_id, date NULLS LAST, d))::INT AS place,
    store_id, item_id, d, date, sales, sell_price
FROM ({shared.PANEL}) QUALIFY place <= 5
"""
