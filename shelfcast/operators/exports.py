"""Line-by-line parsing of wide sales CSV files with differing headers.

Spark's CSV reader applies one schema to all files, and reading thousands of files one by one
doesn't scale. Each line is joined to its own file's header instead, so any mix of day labels and
column orders loads in a single job, and a malformed line is rejected without affecting the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import ID_COLUMNS
from shelfcast.functions.arrays import prevent_inlining, array_index_of
from shelfcast.operators.joins import salted_left_join

# A comma, then a quoted field with its inner quotes doubled, or anything up to the next comma.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
_UNIT_COUNT = r"\A(?:-?[0-9]{1,9})?\z"
_HEADER_LINE = 1

# Each line explodes into hundreds of rows, so even moderately sized files are split across tasks.
LINES_PER_SALT = 2_000


def _unquote(field: Column) -> Column:
    is_quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _split_fields(lines: DataFrame, name: str) -> DataFrame:
    text = F.col("line_text")
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    fields = F.when(text.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(text, ",")
    )
    return lines.withColumn(name, prevent_inlining(fields))


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the column names and the ID and day positions for each file with a valid header."""
    names = F.col("names")
    id_positions = F.array(*[array_index_of(names, F.lit(name)) for name in ID_COLUMNS])
    day_positions = F.array_except(
        F.sequence(F.lit(0), F.size(names) - 1), id_positions
    )
    return (
        _split_fields(lines.filter(F.col("line_no") == _HEADER_LINE), "names")
        .filter(F.array_min(id_positions) >= 0)
        .filter(
            ~F.array_contains(names, "")
            & (F.size(F.array_distinct(names)) == F.size(names))
        )
        .select(
            "file_name",
            names,
            id_positions.alias("id_at"),
            day_positions.alias("day_at"),
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line and set a rejection ``reason`` if it is invalid.

    ``lines`` has ``file_name``, ``line_no`` and ``line_text``. Pass the result to
    :func:`extract_valid_sales` and :func:`extract_rejected_lines`.
    """
    with_headers = salted_left_join(
        lines, _parse_headers(lines), ["file_name"], ["line_no"], LINES_PER_SALT
    )
    data_lines = with_headers.filter(
        (F.col("line_no") != _HEADER_LINE) & (F.col("line_text") != "")
    )
    reason = (
        F.when(F.col("names").isNull(), "bad_header")
        .when(F.size("fields") != F.size("names"), "field_count")
        .when(F.exists("id_at", lambda pos: F.get("fields", pos) == ""), "missing_id")
        .when(
            F.exists("day_at", lambda pos: ~F.get("fields", pos).rlike(_UNIT_COUNT)),
            "bad_number",
        )
    )
    return _split_fields(data_lines, "fields").withColumn("reason", reason)


def extract_valid_sales(parsed_lines: DataFrame) -> DataFrame:
    """Return one row per valid line and day label, with the ID columns, ``d`` and ``sales``."""
    id_cols = [
        F.get("fields", F.get("id_at", index)).alias(name)
        for index, name in enumerate(ID_COLUMNS)
    ]
    valid_lines = parsed_lines.filter(F.col("reason").isNull())
    exploded = valid_lines.select(
        "file_name", "line_no", *id_cols, "names", "fields", "day_at"
    ).withColumn("at", F.explode("day_at"))
    return exploded.select(
        "file_name",
        "line_no",
        *ID_COLUMNS,
        F.get("names", "at").alias("d"),
        F.nullif(F.get("fields", "at"), F.lit("")).cast("int").alias("sales"),
    )


def extract_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, each with its first validation error."""
    return parsed_lines.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )
