"""Where patterns match in texts, as Spark SQL expressions.

Work grows in step with the length of a text, however many matches it holds: every
array is built once, matches carry their own text, and places come from running totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, step: Callable[[Column, Column], Column], first: Column) -> Column:
    """Running results of an associative ``step`` over an array; ``first`` is its neutral element.

    Appending to an array copies it, so results are made in short blocks,
    each of which is then moved on by the result of all blocks before it.
    """
    def results(items: Column) -> Column:
        return F.aggregate(items, F.array(first),
                           lambda done, x: F.array_append(done, step(F.element_at(done, -1), x)))

    def joined(blocks: Column) -> Column:
        before = F.slice(results(F.transform(blocks, lambda b: F.element_at(b, -1))), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, lambda b, so_far: F.transform(
            F.slice(b, F.lit(2), F.size(b)), lambda x: step(so_far, x))))

    return bound(values, lambda v: bound(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(_BLOCK)),
        lambda i: results(F.slice(v, i, F.lit(_BLOCK)))), joined))


def matches(text: Column, pattern: str, judge: Callable[[Column, Column], Column], group: int = 0) -> Column:
    """(start, end, value, score) of the leftmost non-overlapping matches of ``pattern``; NULL if there are none.

    Places are code points, the end exclusive; ``value`` is the text of
    ``group``. ``judge`` gets the value and the text between the previous match
    and this one, and returns the match's score as a double, or NULL to drop the match. The
    pattern must not match the empty string.
    """
    def placed(steps: Column) -> Column:
        ends = running(F.transform(steps, lambda s: s["gap"] + s["size"]), lambda a, b: a + b, F.lit(0))
        return F.filter(F.zip_with(steps, ends, lambda s, end: F.struct(
            (end - s["size"]).alias("start"), end.alias("end"), s["value"].alias("value"), s["score"].alias("score"))),
            lambda s: s["score"].isNotNull())

    found = [F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"), F.split(text, pattern, -1).alias("gap")]
    if group:
        found.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    value = "part" if group else "whole"
    # The text after the last match is a gap without a match.
    steps = F.transform(F.arrays_zip(*found), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.coalesce(F.length(m["whole"]), F.lit(0)).alias("size"), m[value].alias("value"),
        F.when(m["whole"].isNotNull(), judge(m[value], m["gap"])).alias("score")))
    return F.when(text.rlike(pattern), bound(steps, placed))


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``; both are arrays of (start, end, ...) structs.

    All spans are sorted together; the furthest end before a span and the
    nearest start after it tell whether it stands alone.
    """
    far = F.lit(2**31 - 1)

    def alone(every: Column) -> Column:
        ends = running(F.transform(every, lambda s: F.when(s["other"], s["end"]).otherwise(0)), F.greatest, F.lit(0))
        starts = F.reverse(running(F.reverse(F.transform(every, lambda s: F.when(s["other"], s["start"]).otherwise(far))),
                                   F.least, far))
        marked = F.zip_with(F.arrays_zip(every.alias("span"), ends.alias("end")), starts, lambda s, start: F.struct(
            s["span"]["own"].alias("own"),
            (~s["span"]["other"] & (s["end"] <= s["span"]["start"]) & (start >= s["span"]["end"])).alias("alone")))
        return F.transform(F.filter(marked, lambda s: s["alone"]), lambda s: s["own"])

    def tagged(items: Column, other: bool) -> Column:
        return F.transform(items, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                     F.lit(other).alias("other"), s.alias("own")))

    return F.when((F.size(spans) > 0) & (F.size(others) > 0), bound(F.array_sort(F.concat(
        tagged(spans, False), tagged(others, True))), alone)).otherwise(spans)
