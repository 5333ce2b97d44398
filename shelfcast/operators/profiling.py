"""Data profiling for any table: shape, null counts, duplicate rows and cardinality."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.functions.arrays import column_array, literal_array, quoted
from shelfcast.functions.numbers import total
from shelfcast.operators.stacking import aggregate_to_rows
from shelfcast.sources.literal import create_local_dataframe

FLOATING_TYPES = ("float", "double")


def _is_missing(name: str, data_type: str) -> str:
    column = quoted(name)
    return f"isnull({column})" + (
        f" OR isnan({column})" if data_type in FLOATING_TYPES else ""
    )


def _attach_column_names(counts: DataFrame, names: list[str]) -> DataFrame:
    """Replace ``position`` with the column name, zero-filling columns missing from ``counts``."""
    ddl = "position int, column_name string"
    columns = create_local_dataframe(counts.sparkSession, enumerate(names), ddl)
    return columns.join(counts, "position", "left").drop("position").fillna(0)


def table_profile(table: DataFrame) -> DataFrame:
    """Return one row per column with its data type and the table's row and column counts."""
    columns = [
        {"column_name": name, "data_type": data_type}
        for name, data_type in table.dtypes
    ]
    return table.agg(F.count("*").alias("row_count")).select(
        F.inline(
            literal_array(columns, "struct<column_name: string, data_type: string>")
        ),
        "row_count",
        F.lit(len(columns)).alias("column_count"),
    )


def null_counts(table: DataFrame) -> DataFrame:
    """Return each column's ``null_count`` (including NaN) and the table's ``row_count``.

    Aggregating exploded null flags keeps the query plan size independent of the column count.
    """
    null_flags = F.expr(
        f"array({', '.join(_is_missing(*column) for column in table.dtypes)})"
    )
    counts = (
        table.select(null_flags.alias("flags"))
        .select(F.posexplode_outer("flags").alias("position", "missing"))
        .groupBy("position")
        .agg(F.count("*").alias("row_count"), F.count_if("missing").alias("null_count"))
    )
    return _attach_column_names(counts, table.columns)


def duplicate_rows(table: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``duplicate_rows``, which excludes first occurrences.

    Nulls compare equal, as do NaNs. Map-side aggregation combines duplicates before the shuffle.
    """
    names_by_type = defaultdict(list)
    for name, data_type in table.dtypes:
        names_by_type[data_type].append(name)
    # Grouping by one array is much faster than grouping by hundreds of separate day columns.
    keys = []
    for data_type, names in names_by_type.items():
        keys += (
            [column_array(names, data_type)] if len(names) > 32 else map(quoted, names)
        )
    counts = table.groupBy(*keys).agg(F.count("*").alias("_copies"))
    return counts.agg(
        total("_copies").alias("row_count"),
        total(F.col("_copies") - 1).alias("duplicate_rows"),
    )


def count_unexpected_duplicates(table: DataFrame, key: Sequence[str]) -> int:
    """Return the exact duplicate row count of a table that should be unique on ``key``.

    Unique keys imply unique rows, so full rows are only read and compared if a duplicate key
    is found.
    """
    if table.groupBy(*key).count().filter(F.col("count") > 1).isEmpty():
        return 0
    return duplicate_rows(table).first()["duplicate_rows"]


def categorical_columns(
    table: DataFrame, limit: int = defaults.CATEGORY_LIMIT
) -> DataFrame:
    """Flag string columns with under ``limit`` distinct values and report their cardinality."""
    names = [name for name, data_type in table.dtypes if data_type == "string"]
    counts = (
        table.select(
            F.posexplode(column_array(names, "string")).alias("position", "value")
        )
        .groupBy("position")
        .agg(F.count_distinct("value").alias("values"))
    )
    is_categorical = F.col("values") < limit
    return _attach_column_names(counts, names).select(
        "column_name",
        is_categorical.alias("is_categorical"),
        F.when(is_categorical, F.col("values")).alias("distinct_values"),
    )


def approx_cardinality(table: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Return each column's exact ``filled_rows`` count and HyperLogLog ``distinct_estimate``.

    Scans the table once and shuffles only fixed-size sketches. At the default precision the
    estimate's standard error is about 0.6 percent.
    """

    def profile_column(name: str, data_type: str) -> Column:
        is_present = ~F.expr(_is_missing(name, data_type))
        sketch = F.hll_sketch_agg(
            F.when(is_present, F.xxhash64(quoted(name))), precision_bits
        )
        # The self-union forces a register-only estimate, which is independent of row order.
        estimate = F.hll_sketch_estimate(F.hll_union(sketch, sketch))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(is_present).alias("filled_rows"),
            estimate.alias("distinct_estimate"),
        )

    return aggregate_to_rows(
        table, [profile_column(*column) for column in table.dtypes]
    )
