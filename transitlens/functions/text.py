"""Text clean-up and log-message helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.btrim(_c(col), F.lit(" \t\n\x0b\f\r"))


def blank_to_null(col: Column | str) -> Column:
    """Trim white space; an empty result becomes NULL."""
    t = trim_space(col)
    return F.when(F.length(t) > 0, t)


def duration_to_seconds(col: Column | str) -> Column:
    """Sum every ``N hrs``, ``N mins`` and ``N secs`` in a message, ignoring case.

    ``1 mins, 5 secs`` is 65. Text with none of them gives 0; NULL stays NULL.
    """
    c = _c(col)

    def total(unit: str, factor: int) -> Column:
        parts = F.regexp_extract_all(c, F.lit(rf"(?i)(\d+)\s*{unit}\b"), 1)
        return F.aggregate(parts, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long") * factor)

    return F.when(c.isNotNull(), total("hrs", 3600) + total("mins", 60) + total("secs", 1))
