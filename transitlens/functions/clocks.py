"""Service clocks (GTFS ``H:MM:SS`` that may pass 24:00) and seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlens.functions.text import trim_space

CLOCK_PATTERN = r"^(\d{1,2}):(\d{1,2}):(\d{1,2})$"


def clock_to_seconds(col: Column | str, strict: bool = True) -> Column:
    """``H:M:S`` with one or two digits per part to seconds as a long.

    White space around the clock is ignored and there is no range check, so
    ``25:10:00`` is 90600. Any other text fails the query when ``strict``
    (the error names the value); with ``strict=False`` it gives NULL.
    """
    c = trim_space(F.col(col) if isinstance(col, str) else col)
    ok = c.rlike(CLOCK_PATTERN)
    secs = (F.regexp_extract(c, CLOCK_PATTERN, 1).try_cast("long") * 3600
            + F.regexp_extract(c, CLOCK_PATTERN, 2).try_cast("long") * 60
            + F.regexp_extract(c, CLOCK_PATTERN, 3).try_cast("long"))
    if not strict:
        return F.when(ok, secs)
    bad = F.raise_error(F.concat(F.lit("unparseable service clock: '"),
                                 F.coalesce(c, F.lit("NULL")), F.lit("'")))
    return F.when(ok, secs).otherwise(bad.cast("long"))


def seconds_to_clock(col: Column | str) -> Column:
    """Seconds to a zero-padded ``HH:MM:SS`` that does not wrap at 24 hours.

    The total is rounded half to even first and negatives become 0, so 59.6
    gives ``00:01:00`` and -30 gives ``00:00:00``. NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    # greatest() skips NULLs, so the NULL test must be on the input itself.
    total = F.greatest(F.bround(c.cast("double"), 0), F.lit(0.0)).cast("long")
    clock = F.format_string("%02d:%02d:%02d", F.floor(total / 3600), F.floor(total / 60) % 60, total % 60)
    return F.when(c.isNotNull(), clock)
