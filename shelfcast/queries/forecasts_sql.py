"""DuckDB reference SQL for jobs in :mod:`shelfcast.queries.forecasts` that need no fitted model."""

from shelfcast.queries import shared_sql as shared
from shelfcast.queries.feeds_sql import FEATURE_REFRESH

_HOLDOUT = f"FROM ({shared.SPLIT_ROWS}) WHERE split = 'holdout'"

_SCORED_RUNS = (
    f"FROM ({shared.LATEST_RUNS}) WHERE sales IS NOT NULL AND clipped IS NOT NULL"
)

NAIVE_FORECAST = f"""
SELECT store_id, item_id, date, sales, greatest(lag_7, 0) AS predicted_sales,
    abs(sales - predicted_sales) AS abs_error
FROM ({_HOLDOUT})
"""

NAIVE_MAE = (
    f"SELECT count(*) AS holdout_rows, avg(abs_error) AS mae FROM ({NAIVE_FORECAST})"
)

BASELINE_LEADERBOARD = f"""
SELECT model, holdout_rows, mae, (row_number() OVER (ORDER BY mae, model))::INT AS place
FROM (
    SELECT count(*) AS holdout_rows, avg(abs(sales)) AS zero,
        avg(abs(sales - greatest(COLUMNS(['lag_1', 'lag_7', 'lag_28', 'rolling_mean_7']), 0)))
    FROM ({_HOLDOUT})
) UNPIVOT INCLUDE NULLS (mae FOR model IN (COLUMNS(* EXCLUDE (holdout_rows))))
"""

STORE_FORECAST_ERROR = f"""
SELECT model_name, store_id, count(*) AS scored_rows, avg(abs(clipped - sales)) AS mae,
    avg(clipped - sales) AS bias
FROM ({_SCORED_RUNS}) GROUP BY ALL
"""

BEST_MODEL_PER_SERIES = f"""
WITH runs AS ({_SCORED_RUNS}),
    series AS (
        SELECT store_id, item_id, count(DISTINCT model_name)::INT AS candidates
        FROM runs GROUP BY ALL),
    days AS (SELECT store_id, item_id, date, count(*)::INT AS candidates FROM runs GROUP BY ALL),
    errors AS (
        SELECT store_id, item_id, model_name, avg(abs(clipped - sales)) AS mae, candidates,
            count(*)::INT AS shared_days
        FROM runs JOIN series USING (store_id, item_id)
        JOIN days USING (store_id, item_id, date, candidates) GROUP BY ALL)
FROM errors QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY mae, model_name) = 1
"""

SCORABLE_NEW_DAYS = f"""
FROM (
    SELECT store_id, item_id, date, sales, wm_yr_wk, lag_1, lag_7, lag_28, rolling_mean_7,
        rolling_std_7, sell_price, month(date)::INT AS month, (isodow(date) - 1)::INT AS weekday,
        (isodow(date) > 5)::INT AS is_weekend
    FROM ({FEATURE_REFRESH})
    JOIN retail_calendar USING (date)
    JOIN ({shared.DISTINCT_PRICES}) USING (store_id, item_id, wm_yr_wk)
    WHERE date > (SELECT max(date) FROM ({shared.DATED_SALES})))
WHERE COLUMNS(*) IS NOT NULL
"""

_DRIFT_VALUES = """
SELECT *, round(raw, 6) AS value FROM ({rows})
UNPIVOT (raw FOR feature IN (lag_1, lag_7, lag_28, rolling_mean_7, rolling_std_7, sell_price))
"""

FEATURE_DRIFT = f"""
WITH train AS (
        SELECT feature, value, count(*) OVER (PARTITION BY feature) AS total,
            count(*) OVER (PARTITION BY feature ORDER BY value) AS reached
        FROM ({_DRIFT_VALUES.format(rows=shared.SPLIT_ROWS)}) WHERE split = 'train'),
    edges AS (
        SELECT feature, list(edge) AS edges FROM (
            SELECT feature, k, min(value) AS edge
            FROM (SELECT *, unnest(range(1, 10)) AS k FROM train)
            WHERE 10 * reached >= k * total GROUP BY ALL)
        GROUP BY ALL),
    binned AS (
        SELECT wm_yr_wk, feature, len([e FOR e IN edges IF e < value]) AS bin
        FROM (FROM train UNION ALL BY NAME {_DRIFT_VALUES.format(rows=SCORABLE_NEW_DAYS)})
        JOIN edges USING (feature)),
    shares AS (
        SELECT *, (coalesce(bins[bin], 0) + 1) / (size + 10) AS share
        FROM (
            SELECT wm_yr_wk, feature, count(*) AS size, histogram(bin) AS bins,
                unnest(range(10)) AS bin
            FROM binned GROUP BY wm_yr_wk, feature))
SELECT new.wm_yr_wk, feature, old.size AS train_rows, new.size AS week_rows,
    sum((new.share - old.share) * ln(new.share / old.share)) AS stability_index
FROM shares AS new JOIN shares AS old USING (feature, bin)
WHERE new.wm_yr_wk IS NOT NULL AND old.wm_yr_wk IS NULL GROUP BY ALL
"""

HIERARCHY_FORECAST_ERROR = f"""
WITH panel AS (FROM ({shared.PANEL}) WHERE date IS NOT NULL),
    runs AS ({_SCORED_RUNS}),
    located AS (
        SELECT model_name, store_id, item_id, cat_id, dept_id,
            unnest(['all', 'state', 'store']) AS location_level,
            unnest(['', state_id, store_id]) AS location_id
        FROM (SELECT DISTINCT model_name, store_id, item_id FROM runs)
        JOIN sales_wide USING (store_id, item_id)),
    members AS (
        SELECT *, [model_name, location_level, location_id, product_level, product_id] AS team
        FROM (
            SELECT *, unnest(['all', 'category', 'department', 'item']) AS product_level,
                unnest(['', cat_id, dept_id, item_id]) AS product_id
            FROM located)),
    errors AS (
        SELECT team, date, sum(clipped - sales) AS error
        FROM members JOIN runs USING (model_name, store_id, item_id) GROUP BY ALL),
    totals AS (
        SELECT team, date, coalesce(sum(sales), 0) AS units, sum(sales * sell_price) AS revenue
        FROM members JOIN panel USING (store_id, item_id) GROUP BY ALL),
    steps AS (
        SELECT *, units - lag(units) OVER (PARTITION BY team ORDER BY date) AS step,
            date > min(date) FILTER (units <> 0) OVER (PARTITION BY team) AS selling,
            row_number() OVER (PARTITION BY team ORDER BY date DESC) <= 28 AS recent
        FROM totals)
SELECT team[1] AS model_name, team[2] AS location_level, team[4] AS product_level,
    count(*) AS group_count, sum(weight * sqrt(miss / scale)) / sum(weight) AS scaled_error
FROM (SELECT team, avg(error * error) AS miss FROM errors GROUP BY team)
JOIN (
    SELECT team, avg(step * step) FILTER (selling) AS scale, sum(revenue) FILTER (recent) AS weight
    FROM steps GROUP BY team
) USING (team)
WHERE scale > 0 AND weight > 0 GROUP BY ALL
"""
