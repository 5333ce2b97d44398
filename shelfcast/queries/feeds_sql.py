"""DuckDB reference queries for the jobs in :mod:`shelfcast.queries.feeds`."""

from shelfcast.queries import shared_sql as shared

_VALIDATED_LINES = """
WITH ids AS (SELECT ['id', 'item_id', 'dept_id', 'cat_id', 'store_id', 'state_id'] AS ids),
    split AS (
        SELECT *, (FROM ids) AS ids, [
            CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS fields
        FROM export_lines),
    headers AS (SELECT file_name, fields AS labels FROM split WHERE line_no = 1)
SELECT *, CASE
    WHEN labels IS NULL OR NOT list_has_all(labels, ids) OR list_contains(labels, '')
        OR list_unique(labels) < len(labels) THEN 'bad_header'
    WHEN len(fields) <> len(labels) THEN 'field_count'
    WHEN list_contains([fields[list_position(labels, n)] FOR n IN ids], '') THEN 'missing_id'
    WHEN len([p FOR p IN list_zip(labels, fields) IF NOT list_contains(ids, p[1])
        AND NOT regexp_full_match(p[2], '(-?[0-9]{1,9})?')]) > 0 THEN 'bad_number'
    END AS reason
FROM split LEFT JOIN headers USING (file_name) WHERE line_no <> 1 AND line_text <> ''
"""

CSV_INGEST = f"""
SELECT * EXCLUDE (ids, field), nullif(field, '')::INT AS sales
FROM (
    SELECT file_name, line_no, ids,
        fields[list_position(labels, 'id')] AS id,
        fields[list_position(labels, 'item_id')] AS item_id,
        fields[list_position(labels, 'dept_id')] AS dept_id,
        fields[list_position(labels, 'cat_id')] AS cat_id,
        fields[list_position(labels, 'store_id')] AS store_id,
        fields[list_position(labels, 'state_id')] AS state_id,
        unnest(labels) AS d, unnest(fields) AS field
    FROM ({_VALIDATED_LINES}) WHERE reason IS NULL)
WHERE NOT list_contains(ids, d)
"""

CSV_REJECTS = f"""
SELECT file_name, line_no, reason, line_text FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

FEED_VALIDATION = f"""
SELECT report_id, store_id, item_id, date, sales, note, CASE
    WHEN store_id IS NULL OR item_id IS NULL OR date IS NULL THEN 'missing_key'
    WHEN d IS NULL THEN 'unknown_date' ELSE 'missing_sales' END AS reason,
    count(*) AS deliveries
FROM sales_feed LEFT JOIN retail_calendar USING (date)
WHERE report_id NOT IN (SELECT report_id FROM ({shared.VALID_REPORTS})) GROUP BY ALL
"""

FEED_ZERO_FILL = f"""
WITH winners AS ({shared.LATEST_REPORTS}),
    series AS (
        SELECT store_id, item_id FROM sales_wide UNION SELECT store_id, item_id FROM winners),
    new_days AS (
        SELECT list(date) FROM retail_calendar
        WHERE date > (SELECT max(date) FROM ({shared.DATED_SALES}))
            AND date <= (SELECT max(date) FROM winners))
SELECT store_id, item_id, date, coalesce(sales, 0) AS sales, report_id IS NOT NULL AS reported
FROM (SELECT *, unnest((FROM new_days)) AS date FROM series)
LEFT JOIN winners USING (store_id, item_id, date)
"""

SALES_UPSERT = f"""
SELECT store_id, item_id, date, coalesce(winner.sales, cell.sales) AS sales, report_id
FROM ({shared.DATED_SALES}) AS cell
FULL JOIN ({shared.LATEST_REPORTS}) AS winner USING (store_id, item_id, date)
"""

FEATURE_REFRESH = shared.WITH_TRAILING_FEATURES.format(rows=f"""
    SELECT store_id, item_id, date, sales FROM ({SALES_UPSERT})
    UNION ALL SELECT store_id, item_id, date, sales FROM ({FEED_ZERO_FILL}) WHERE NOT reported
    """)

PRICE_UPSERT = f"""
SELECT store_id, item_id, wm_yr_wk, CASE WHEN change_id IS NULL THEN listed.sell_price
    WHEN isfinite(edit.sell_price) THEN edit.sell_price END AS sell_price, change_id
FROM ({shared.DISTINCT_PRICES}) AS listed
FULL JOIN (
    FROM price_changes QUALIFY row_number() OVER (
        PARTITION BY store_id, item_id, wm_yr_wk ORDER BY changed_at DESC, change_id DESC) = 1
) AS edit USING (store_id, item_id, wm_yr_wk)
WHERE withdrawn IS NOT TRUE
"""

PANEL_REPRICE = f"""
SELECT store_id, item_id, d, date, sales,
    panel.sell_price AS old_price, merged.sell_price AS new_price
FROM ({shared.PANEL}) AS panel
LEFT JOIN ({PRICE_UPSERT}) AS merged USING (store_id, item_id, wm_yr_wk)
WHERE old_price IS DISTINCT FROM new_price
"""

PANEL_BACKFILL = f"""
SELECT state_id, date_trunc('month', date)::DATE AS month_start, count(*) AS row_count,
    count(sell_price) AS priced_rows, coalesce(sum(sales), 0)::BIGINT AS total_sales
FROM ({shared.PANEL}) WHERE date IS NOT NULL GROUP BY ALL
"""

COMPACT_PANEL_REFRESH = f"""
WITH panel AS ({shared.PANEL}),
    refreshed AS (
        FROM panel WHERE date IS NULL
        UNION ALL BY NAME
        FROM (SELECT store_id, item_id, date, sales FROM ({FEATURE_REFRESH}))
        JOIN retail_calendar USING (date)
        LEFT JOIN (SELECT id, item_id, dept_id, cat_id, store_id, state_id FROM sales_wide)
            USING (store_id, item_id)
        LEFT JOIN ({shared.DISTINCT_PRICES}) USING (store_id, item_id, wm_yr_wk))
SELECT * REPLACE (sell_price::FLOAT AS sell_price), (
    SELECT CASE WHEN min(sales) < -32768 OR max(sales) > 32767 THEN 'int'
        WHEN min(sales) < -128 OR max(sales) > 127 THEN 'smallint' ELSE 'tinyint' END
    FROM (SELECT sales FROM panel UNION ALL SELECT sales FROM refreshed)
) AS stored_sales_type
FROM refreshed
"""
