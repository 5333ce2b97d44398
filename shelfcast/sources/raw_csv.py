"""CSV I/O for raw wide sales, calendar and prices, each a file or a directory of part files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import schemas
from shelfcast.sources.files import require_path, require_safe_to_overwrite
from shelfcast.sources.tables import RawInputs

# Default names of the three raw files.
SALES_FILE = "sales_train_validation.csv"
CALENDAR_FILE = "calendar.csv"
PRICES_FILE = "sell_prices.csv"

# Standard CSV: embedded quotes are doubled and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}

# Fail on malformed values or part files with mismatched headers. The sentinel nullValue keeps a
# quoted empty string distinct from an empty field, which is still read as null.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "enableDateTimeParsingFallback": False,
    "nullValue": "\N{OBJECT REPLACEMENT CHARACTER}",
}

# Python's spellings of non-finite floats. Spark still accepts "NaN" and "Infinity" as well.
_NON_FINITE_OPTIONS = {"nanValue": "nan", "positiveInf": "inf", "negativeInf": "-inf"}

# Keep each exported part file small enough to be read by one task.
_ROWS_PER_PART = 1_000_000
_FIELDS_PER_PART = 40_000_000


def read_raw_csv(
    spark: SparkSession,
    input_dir: str,
    sales_file: str = SALES_FILE,
    line_breaks: bool = False,
) -> RawInputs:
    """Read the three raw files with explicit schemas to avoid a schema inference pass.

    Every non-ID column in the sales header is a day column. Set ``line_breaks`` if quoted values
    may span lines; Spark then reads each file in one task instead of splitting it, which suits
    directories of part files but not a single large file.
    """

    def read_csv(
        name: str, required: Iterable[str], declared: schemas.Schema, default_type: str
    ) -> DataFrame:
        path = require_path(spark, f"{input_dir}/{name}", "a raw input file")
        dialect = {**_CSV_OPTIONS, "multiLine": line_breaks}
        header_df = schemas.require_columns(
            spark.read.options(**dialect).csv(path), required, path
        )
        column_types = {**schemas.payout_flag_schema(header_df.columns), **declared}
        schema = {
            column: column_types.get(column, default_type)
            for column in header_df.columns
        }
        reader = spark.read.options(
            **dialect, **_STRICT_READ_OPTIONS, **_NON_FINITE_OPTIONS
        )
        return reader.schema(schemas.to_ddl(schema)).csv(path)

    return RawInputs(
        sales=read_csv(sales_file, schemas.SALES_IDS, schemas.SALES_IDS, "int"),
        calendar=read_csv(
            CALENDAR_FILE, schemas.CALENDAR_KEYS, schemas.CALENDAR, "string"
        ),
        prices=read_csv(PRICES_FILE, schemas.PRICES, schemas.PRICES, "string"),
    )


def write_raw_csv(inputs: RawInputs, output_dir: str) -> None:
    """Export the three tables as CSV that round-trips through :func:`read_raw_csv`."""
    for df, name in zip(inputs, (SALES_FILE, CALENDAR_FILE, PRICES_FILE), strict=True):
        path = require_safe_to_overwrite(
            df.sparkSession, f"{output_dir}/{name}", r"part-.*\.csv"
        )
        max_rows = min(_ROWS_PER_PART, _FIELDS_PER_PART // len(df.columns))
        df.write.options(maxRecordsPerFile=max_rows, **_CSV_OPTIONS).csv(
            path, mode="overwrite"
        )
