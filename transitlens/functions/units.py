"""Unit conversion for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_units(col: Column | str, divisor: float, places: int = 0) -> Column:
    """``col / divisor`` rounded to ``places``, halves away from zero, as a double.

    Used for seconds to minutes and metres to kilometres. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("double") / divisor, places) + F.lit(0.0)
