"""Edge-case test data for a small retail chain.

All data is synthetic, including the deliberately malformed CSV lines.
"""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources import schemas
from tests.support import day, make_timestamp

HISTORY_DAYS = 100
CALENDAR_DAYS = 150

# (store, state, item, category). Includes near-identical state IDs, a store ID that is not
# prefixed with its state, and values that require CSV quoting.
SERIES = [
    ("CA_1", "CA", "A", "FOOD"),
    ("CA_1", "CA", "B", "FOOD"),
    ("CA_1", "CA", ' é,"x" ', "food"),
    ("CA_1", "CA", "never sold", "TOYS"),
    ("CA_2", "CA", "A", "FOOD"),
    ("CA_2", "CA", "line\nbreak", ""),
    ("CA_2", "CA", "never priced", "BOOKS"),
    ("XX_9", "CA", "A", "FOOD"),
    ("CAV_1", "CAV", "A", "ALL"),
    ("CAV_1", "CAV", "never counted", "BLANK"),
    ("ca_1", "ca", "A", "FOOD"),
    ("01_1", "01", "steady", "TOYS"),
    ("1/_1", "1/", "B", "FOOD"),
]

EVENTS = {
    3: ("Fair", "Folk", None, None),
    40: ('Salt, "Smoke"', "Folk", "Fair", "Folk"),
    41: (None, None, "Second only", "Civic"),
    55: ("Twice", "Folk", "Twice", ""),
    70: ("", "Folk", None, None),
    140: ("After the history", "Folk", None, None),
}

_IDS = "id,item_id,dept_id,cat_id,store_id,state_id"
EXPORTS = {
    "plain.csv": [
        f"{_IDS},d_1,d_2",
        "k,i,p,c,s,t,1,-2",
        "k,i,p,c,s,t,1,-2",
        "",
        'k,i,"p, ""q""",c, s ,t,,"007"',
        'k,i,p,c,s,t,999999999,""',
        "k,i,p,c,s,t,1",
        "k,i,p,c,s,t,1,2,",
        '"",i,p,c,s,t,n/a,2',
        "k,i,p,c,s,t,1234567890,2",
        "k,i,p,c,s,t, 1,2",
        "k,i,p,c,s,t,1,2\n",
        "k,i,p,c,s,t,-,2",
        "k,i,p,c,s,t,+1,2.5",
        "k,i,p,c,s,t,٣,2",
        'k,i,p,c,s,t,"1,2",3',
        " ",
    ],
    "shuffled.csv": [
        '"d,9",state_id,store_id,d_3,cat_id,dept_id,item_id,"id"',
        "4,t,s,5,c,p,i,k",
    ],
    "no_days.csv": [_IDS, "k,i,p,c,s,t", "k,i,p,c,s,"],
    "misnamed.csv": [f"{_IDS.upper()},d_1", "k,i,p,c,s,t,1"],
    "name_twice.csv": [f"{_IDS},d_1,d_1", "k,i,p,c,s,t,1,2"],
    "name_empty.csv": [f"{_IDS},d_1,", "k,i,p,c,s,t,1,2"],
    "header_empty.csv": ["", "k,i,p,c,s,t,1"],
    "header_lost.csv": [None, "k,i,p,c,s,t,1"],
}

SCENARIOS = [
    ("standard", 0.02, 0.30),
    ("even", 0.25, 0.25),
    ("clearance", 0.30, 0.02),
    ("free", 0.0, 0.30),
    ("negative", 0.02, -0.02),
    ("unset", None, 0.25),
    ("not a number", 0.02, math.nan),
]

_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _week_key(day_number: int) -> int:
    """Return a day's week key. Keys deliberately decrease over time, as they are opaque IDs."""
    return 9000 - 3 * ((day_number - 1) // 7)


_WEEKS = sorted({_week_key(day_number) for day_number in range(1, CALENDAR_DAYS + 1)})
_KEYS = [(store, item) for store, _, item, _ in SERIES]
_KNOWN_AND_UNKNOWN_KEYS = [*_KEYS, ("CA_1 ", "A"), ("CA_1", "new"), ("", "")]


def _make_sales(rng: random.Random) -> tuple:
    # Omit day 50, add two columns that match no calendar day, and shuffle the column order.
    day_cols = [f"d_{n}" for n in range(1, HISTORY_DAYS + 1) if n != 50] + [
        "d_999",
        "odd. name",
    ]
    rng.shuffle(day_cols)
    fixed_units = {"never sold": 0, "never counted": None, "steady": 3}

    def sample_units(item: str) -> int | None:
        (units,) = rng.choices(
            [0, 1, 2, 7, -3, 70_000, None], [40, 20, 20, 15, 3, 1, 1]
        )
        return fixed_units.get(item, units)

    rows = [
        (
            f"{item}_{store}",
            item,
            f"{cat}_1",
            cat,
            store,
            state,
            *(sample_units(item) for _ in day_cols),
        )
        for store, state, item, cat in SERIES
    ]
    return {**schemas.SALES_IDS, **dict.fromkeys(day_cols, "int")}, rows


def _make_calendar() -> tuple:
    # The weekday, month and year columns are wrong on purpose: only the date may be trusted.
    rows = [
        (
            f"d_{n}",
            day(n),
            _week_key(n),
            "Noday",
            9,
            13,
            40_000,
            *EVENTS.get(n, [None] * 4),
            n % 2,
        )
        for n in range(1, CALENDAR_DAYS + 1)
    ]
    return {**schemas.CALENDAR, "snap_ca": "int"}, rows


def _price(rng: random.Random, edge_case_rate: float) -> float | None:
    return rng.choice(
        _EDGE_CASE_NUMBERS if rng.random() < edge_case_rate else [1.1, 1.1, 1.25, 2.0]
    )


def _prices(rng: random.Random) -> list[tuple]:
    return [
        (store, item, week, 0.1 if item == "steady" else _price(rng, 0.1))
        for store, item in _KNOWN_AND_UNKNOWN_KEYS
        for week in [*_WEEKS, 1]
        if item != "never priced" and rng.random() < 0.93
    ]


def _make_reports(rng: random.Random) -> list[tuple]:
    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    dates = [*map(day, [20, 50, *range(93, 135)]), datetime.date(1970, 1, 1)]
    rows = [
        (
            report_id,
            *map(
                maybe_null,
                (*rng.choice(_KNOWN_AND_UNKNOWN_KEYS[1:]), rng.choice(dates)),
            ),
            maybe_null(rng.choice([0, 1, 2, 5, -1, 66_000])),
            make_timestamp(rng.choice([0, 0.5, 200, 400])),
            rng.choice([None, None, "", 'a,"b"\nc']),
        )
        for report_id in range(900)
    ]
    return [*rows, (900, "CA_1", "only long ago", day(2), 4, make_timestamp(0), None)]


def _make_price_changes(rng: random.Random) -> list[tuple]:
    return [
        (
            change_id,
            *rng.choice(_KNOWN_AND_UNKNOWN_KEYS),
            rng.choice([*_WEEKS[5:15], 2]),
            _price(rng, 0.3),
            rng.random() < 0.3,
            make_timestamp(rng.randrange(3)),
        )
        for change_id in range(200)
    ]


def _make_forecasts(rng: random.Random) -> list[tuple]:
    def sample_value(*typical_values: float) -> float | None:
        return rng.choice(_EDGE_CASE_NUMBERS if rng.random() < 0.15 else typical_values)

    return [
        (
            forecast_id,
            rng.choice(["a", "a", "B", "b"]),
            day(rng.choice([140, 141, 142, 149])),
            *rng.choice(_KNOWN_AND_UNKNOWN_KEYS[:-1]),
            rng.choice([0, 1, 2, 3, 9, -1, None]),
            sample_value(0.125, 0.375, 1.25, 3.75, 10.0, -0.625, -2.0),
            sample_value(0.5, 1.0, 10.0),
            sample_value(1.1, 2.0, -1.0),
            make_timestamp(0),
        )
        for forecast_id in range(400)
    ]


def _make_requests(rng: random.Random) -> list[tuple]:
    keys = [
        *_KNOWN_AND_UNKNOWN_KEYS,
        (None, "A"),
        ("CA_1", None),
        ("CA_1", "A," * 2000),
        *[_KEYS[0]] * 10,
    ]
    hours = [0, 0.25, 0.99999, 1, 23.5, 24, 500]
    return [
        (n, *rng.choice(keys), make_timestamp(rng.choice(hours)), None)
        for n in range(300)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all nine tables in random row order, adding duplicates where a table allows them."""
    rng = random.Random(seed)

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 5)

    export_lines = [
        (file_name, line_number, line)
        for file_name, lines in EXPORTS.items()
        for line_number, line in enumerate(lines, 1)
        if line is not None
    ]
    tables = {
        "sales_wide": _make_sales(rng),
        "retail_calendar": _make_calendar(),
        "sell_prices": (schemas.PRICES, with_duplicates(_prices(rng))),
        "sales_feed": (schemas.SALES_FEED, with_duplicates(_make_reports(rng))),
        "price_changes": (
            schemas.PRICE_CHANGES,
            with_duplicates(_make_price_changes(rng)),
        ),
        "outside_forecasts": (schemas.DELIVERED_FORECASTS, _make_forecasts(rng)),
        "stock_requests": (
            schemas.STOCK_REQUESTS,
            with_duplicates(_make_requests(rng)),
        ),
        "export_lines": (schemas.EXPORT_LINES, export_lines),
        "cost_scenarios": (schemas.COST_SCENARIOS, SCENARIOS),
    }
    for name, (schema, rows) in tables.items():
        records = [
            dict(zip(schema, row, strict=True)) for row in rng.sample(rows, len(rows))
        ]
        arrow_schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in schema.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), output_dir / f"{name}.parquet"
        )
