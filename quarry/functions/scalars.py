"""Date, rounding and lookup expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(ts: Column) -> Column:
    """Zero-padded ``yyyy-MM`` label of a date or timestamp (NULL stays NULL)."""
    return F.date_format(ts, "yyyy-MM")


def days_between(end: Column, start: Column) -> Column:
    """Whole days from ``start`` to ``end`` (both taken as calendar dates)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def round_like_python(x: Column, places: int = 2) -> Column:
    """Round a double as Python's ``round(x, places)`` does.

    Python rounds the exact binary value half-to-even, so 2.675 (stored as
    2.67499...) gives 2.67, where Spark's ``round`` gives 2.68. Formatting
    with a fixed pattern applies the same rule to the same binary value.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern)).try_cast("double")


def decode(code: Column, mapping: Mapping[str, str]) -> Column:
    """Replace a code with its label; NULL for NULL or unknown codes."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.when(code.isNotNull(), F.try_element_at(F.create_map(*pairs), code))


def flag(condition: Column) -> Column:
    """1 where the condition is true, else 0 (NULL counts as false)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))
