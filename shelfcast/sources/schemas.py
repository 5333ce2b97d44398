"""Table schemas, as mappings of column name to Spark type, and schema validation helpers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from shelfcast.columns import EVENT_COLUMNS, ID_COLUMNS, SERIES_KEY
from shelfcast.functions.arrays import quoted

Schema = Mapping[str, str]

_SERIES = dict.fromkeys(SERIES_KEY, "string")

SALES_IDS = dict.fromkeys(ID_COLUMNS, "string")

CALENDAR_KEYS = {"d": "string", "date": "date", "wm_yr_wk": "bigint"}

CALENDAR = {
    **CALENDAR_KEYS,
    "weekday": "string",
    "wday": "int",
    "month": "int",
    "year": "int",
    **dict.fromkeys(EVENT_COLUMNS, "string"),
}

# A calendar also has a 0/1 column for each state's benefit payout days, such as snap_ca.
PAYOUT_FLAG_PREFIX = "snap_"

PRICES = {**_SERIES, "wm_yr_wk": "bigint", "sell_price": "double"}

PANEL = {**SALES_IDS, "d": "string", "sales": "int", **CALENDAR, "sell_price": "double"}

SALES_FEED = {
    "report_id": "bigint",
    **_SERIES,
    "date": "date",
    "sales": "int",
    "reported_at": "timestamp",
    "note": "string",
}

PRICE_CHANGES = {
    "change_id": "bigint",
    **PRICES,
    "withdrawn": "boolean",
    "changed_at": "timestamp",
}

FORECAST = {
    "date": "date",
    **_SERIES,
    "sales": "int",
    "predicted_sales": "double",
    "rolling_std_7": "double",
    "sell_price": "double",
}

DELIVERED_FORECASTS = {
    "forecast_id": "bigint",
    "model_name": "string",
    **FORECAST,
    "scored_at": "timestamp",
}

STOCK_REQUESTS = {
    "request_id": "bigint",
    **_SERIES,
    "requested_at": "timestamp",
    "caller": "string",
}

EXPORT_LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

COST_SCENARIOS = {
    "scenario": "string",
    "holding_cost_rate": "double",
    "lost_margin_rate": "double",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def payout_flag_schema(columns: Iterable[str]) -> Schema:
    """Return the schema of the benefit payout flags in ``columns``."""
    return {name: "int" for name in columns if name.startswith(PAYOUT_FLAG_PREFIX)}


def require_columns(
    df: DataFrame, required: Iterable[str], description: str
) -> DataFrame:
    """Return ``df``, or raise :class:`SchemaError` listing all missing required columns."""
    actual_columns = set(df.columns)
    missing = [name for name in required if name not in actual_columns]
    if missing:
        raise SchemaError(
            f"Required columns are missing from {description}: {', '.join(missing)}."
        )
    return df


def require_schema(df: DataFrame, schema: Schema, description: str) -> DataFrame:
    """Like :func:`require_columns`, but also validate column types. Extra columns are allowed."""
    actual_types = dict(require_columns(df, schema, description).dtypes)
    mismatches = [
        f"{name} is {actual_types[name]} instead of {expected_type}"
        for name, expected_type in schema.items()
        if actual_types[name] != expected_type
    ]
    if mismatches:
        raise SchemaError(
            f"Unexpected column types in {description}: {'; '.join(mismatches)}."
        )
    return df
