"""Array expressions over hundreds of columns or constants.

Building such an array from Column objects costs several JVM calls per element. These helpers
pass Spark a single SQL or JSON string instead.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark reads dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def column_array(names: Iterable[str | None], element_type: str) -> Column:
    """Build an array of the named columns, with a null wherever the name is ``None``."""
    elements = ", ".join("NULL" if name is None else quoted(name) for name in names)
    return F.expr(f"array({elements})").cast(f"array<{element_type}>")


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array, which the optimizer folds into a single literal."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def array_index_of(array: Column, value: Column) -> Column:
    """Return the zero-based index of ``value`` in ``array``, or -1 if it is not found."""
    return (F.array_position(array, value) - 1).cast("int")


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so the optimizer cannot inline it into later expressions.

    When inlined into a filter or an array lambda, an expensive expression is re-evaluated for every
    use or element. Generator output is never inlined, and this generator yields exactly one row.
    """
    return F.explode_outer(F.array(value))
