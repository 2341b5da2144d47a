"""Secrets in texts: known formats, and random strings found by character Markov models.

Known formats are matched by patterns. Other secrets are strings that look
drawn at random: two first-order character models, one of random strings and
one of ordinary identifiers, are compared by their log-likelihood ratio.
Everything on the way runs as Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.spans import apart, bound, matches

#: Kind, pattern, the group whose length counts and its least length, in the order in which kinds are listed.
FORMATS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Strings that the models judge: long runs of the characters that keys are written in.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
_FIRST, _LAST = ord("+"), ord("z")
_CODES = _LAST - _FIRST + 1
_SPAN = "array<struct<start:int,end:int,value:string,score:double>>"


def _ratio_table(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of neighbouring characters, random over ordinary.

    ``samples`` has ``value`` and ``random`` (boolean). Each distinct string is
    taken apart once and weighs as often as it occurs; the table's size is fixed by
    the alphabet.
    """
    samples = samples.groupBy("random", "value").agg(F.count("*").alias("n"))
    code = F.transform(F.split("value", ""), lambda c: F.ascii(c) - _FIRST)
    pairs = (samples.select("random", "n", code.alias("c"))
             .select("random", "n", F.explode(F.zip_with(F.slice("c", F.lit(1), F.greatest(F.size("c") - 1, F.lit(0))),
                                                    F.slice("c", F.lit(2), F.greatest(F.size("c") - 1, F.lit(0))),
                                                    lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("p"))
             .where(f"p.a between 0 and {_CODES - 1} and p.b between 0 and {_CODES - 1}")
             .groupBy("random", "p.a", "p.b").agg(F.sum("n")).collect())
    counts = {True: {}, False: {}}
    totals = {True: {}, False: {}}
    for random, a, b, n in pairs:
        counts[random][a, b] = n
        totals[random][a] = totals[random].get(a, 0) + n
    alphabet = 64

    def log_share(random: bool, a: int, b: int) -> float:
        return math.log((counts[random].get((a, b), 0) + 0.5) / (totals[random].get(a, 0) + 0.5 * alphabet))

    return [log_share(True, a, b) - log_share(False, a, b) for a in range(_CODES) for b in range(_CODES)]


def labelled_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """(value, random) samples: keys in known formats, and the words of the same texts.

    Words are runs of eight or more letters, digits and underscores outside the
    spans of known formats.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    keys = F.concat(*[F.regexp_extract_all(content, F.lit(pattern), F.lit(group)) for _, pattern, group, _ in FORMATS])
    rest = content
    for _, pattern, _, _ in FORMATS:
        rest = F.regexp_replace(rest, pattern, " ")
    words = F.regexp_extract_all(rest, F.lit(r"[A-Za-z_]{8,}"), F.lit(0))
    label = lambda values, random: F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(random).alias("random")))
    return docs.select(F.explode(F.concat(label(F.filter(keys, lambda k: F.length(k) >= 16), True),
                                          label(words, False))).alias("s")).select("s.*")


def _likely_random(table: list[float], least_ratio: float) -> Callable[[Column, Column], Column]:
    """Judges a string by its log-likelihood ratio, summed over neighbouring characters."""
    ratios = F.split(F.lit(",".join(f"{v:.4f}" for v in table)), ",").cast("array<double>")

    def judge(value: Column, _before: Column) -> Column:
        codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - _FIRST)
        steps = bound(codes, lambda c: F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1),
                                                  lambda a, b: F.get(ratios, a * _CODES + b)))
        ratio = F.aggregate(steps, F.lit(0.0), lambda total, step: total + F.coalesce(step, F.lit(0.0)))
        return bound(ratio, lambda r: F.when(r >= least_ratio, r))

    return judge


def _at_least(length: int) -> Callable[[Column, Column], Column]:
    return lambda value, _before: F.when(F.length(value) >= length, 1.0)


def _joined(kinds: list[str]) -> Column:
    """kind:start:end of all spans by start and then in the order of ``kinds``, comma-joined."""
    def tagged(order: int) -> Column:
        return F.transform(F.col(kinds[order]), lambda s: F.struct(s["start"], F.lit(order).alias("order"), F.concat_ws(
            ":", F.lit(kinds[order]), s["start"].cast("string"), s["end"].cast("string")).alias("written")))

    return F.array_join(F.transform(F.array_sort(F.concat(*map(tagged, range(len(kinds))))), lambda s: s["written"]), ",")


def find_secrets(docs: DataFrame, samples: DataFrame, key: str = "doc_id", text: str = "text",
                 least_ratio: float = 12.0) -> DataFrame:
    """(key, n_assign, n_access, n_hex, n_random, format_spans, spans) for every row of ``docs``.

    ``format_spans`` lists the matches of known formats as kind:start:end, by
    start and then by kind, comma-joined; positions are code points and the end is
    exclusive. ``spans`` adds strings that the character models, trained from
    ``samples``, find at least exp(``least_ratio``) times likelier to be random
    than ordinary, unless they overlap a known format. NULL counts as empty.
    """
    judge = _likely_random(_ratio_table(samples), least_ratio)
    kinds = [kind for kind, *_ in FORMATS]
    content = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast(_SPAN)
    rows = (docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
            .select("id", *[F.coalesce(matches(content, pattern, _at_least(least), group), none).alias(kind)
                            for kind, pattern, group, least in FORMATS],
                    F.coalesce(matches(content, CANDIDATE, judge), none).alias("random")))
    rows = rows.withColumn("random", apart(F.col("random"), F.concat(*kinds)))
    return rows.select(
        F.col("id").alias(key), *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in [*kinds, "random"]],
        _joined(kinds).alias("format_spans"), _joined([*kinds, "random"]).alias("spans"))
