"""Column names shared across the library."""

SERIES_KEY = ("store_id", "item_id")
SERIES_DAY_KEY = (*SERIES_KEY, "date")
SERIES_WEEK_KEY = (*SERIES_KEY, "wm_yr_wk")

# In a wide sales table, each remaining column holds one day's unit sales.
ID_COLUMNS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")
EVENT_COLUMNS = ("event_name_1", "event_type_1", "event_name_2", "event_type_2")

TARGET = "sales"
PREDICTION = "predicted_sales"

# Feature columns used by every forecaster, in model input order.
MODEL_FEATURES = (
    "lag_1",
    "lag_7",
    "lag_28",
    "rolling_mean_7",
    "rolling_std_7",
    "sell_price",
    "month",
    "weekday",
    "is_weekend",
)
