"""Personal data in texts: patterns propose, checksums confirm, nearby words raise or lower the score.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.spans import apart, bound, matches

#: How many characters before a match may hold a word that tells what it is.
CONTEXT = 40
SPANS = "array<struct<start:int,end:int,value:string,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """From the right, every second digit counts double, less 9 above 9; the sum is a multiple of 10."""
    counted = F.transform(F.split(F.reverse(digits), ""), lambda c, i: bound(
        c.cast("int") * (i % 2 + 1), lambda d: F.when(d > 9, d - 9).otherwise(d)))
    return F.aggregate(counted, F.lit(0), lambda total, d: total + d) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """With the first four characters moved to the end and A to Z read as 10 to 35, the number is 1 modulo 97."""
    compact = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))
    left = F.aggregate(F.transform(F.split(moved, ""), F.ascii), F.lit(0), lambda rest, code: F.when(
        code >= ord("A"), rest * 100 + code - (ord("A") - 10)).otherwise(rest * 10 + code - ord("0")) % 97)
    return left == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: what proposes it, what confirms it, and which words nearby speak for it."""

    name: str
    pattern: str
    score: float
    words: str
    confirmed: Callable[[Column], Column] = lambda value: F.lit(True)

    def spans(self, text: Column, least_score: float) -> Column:
        def judge(value: Column, before: Column) -> Column:
            near = F.lower(F.right(before, F.lit(CONTEXT))).rlike(rf"(?<!\p{{L}})(?:{self.words})(?!\p{{L}})")
            score = F.lit(self.score) + F.when(near, 0.3).otherwise(0.0)
            return F.when((score >= least_score) & self.confirmed(value), F.least(score, F.lit(1.0)))

        return F.coalesce(matches(text, self.pattern, judge).cast(SPANS), F.array().cast(SPANS))


def _length_between(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_digits(value)).between(low, high)


_PHONE_WORDS = "phone|tel|telephone|mobile|cell|call|fax|handy|telefon|teléfono|móvil|téléphone|portable"
#: Formats that need no word nearby. Repeats that cannot give anything back are possessive, so that
#: no text makes the search go over the same characters again and again.
FORMATS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9,
         "e-?mail|mail|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|host|login|adresse|dirección",
         lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, "card|visa|mastercard|credit|debit|karte|tarjeta|carte",
         lambda v: bound(_digits(v), lambda d: F.when(F.length(d).between(13, 19), passes_luhn(d)).otherwise(False))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, _PHONE_WORDS, _length_between(9, 15)),
)
#: Weaker patterns: a checksum or a word nearby must speak for them.
OTHERS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", 0.7,
         "iban|account|bank|konto|cuenta|compte", passes_mod97),
    Kind("local_phone", r"(?<![0-9+.-])\(?0[0-9](?:[\x20()./-]{0,2}[0-9]){6,11}(?![0-9])", 0.3, _PHONE_WORDS),
    Kind("birth_date", r"(?<![0-9./-])[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}(?![0-9])", 0.3,
         "born|birth|dob|geboren|geburtsdatum|nacido|nacida|nacimiento|né|née|naissance"),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social security"),
)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", least_score: float = 0.5) -> DataFrame:
    """(key, one array of (start, end, value, score) per kind) for every row of ``docs``.

    Columns are named after the kinds in FORMATS and OTHERS. Places are code
    points, the end exclusive. A match counts if its checksum holds and its score is at least
    ``least_score``; a telling word shortly before it adds 0.3. Kinds in OTHERS leave
    out what overlaps a format. NULL texts count as empty and have no matches.
    """
    content = F.coalesce(F.col("text"), F.lit(""))
    found = (docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
             .select("id", *[kind.spans(content, least_score).alias(kind.name) for kind in FORMATS + OTHERS]))
    known = F.concat(*[F.col(kind.name) for kind in FORMATS])
    return found.select(F.col("id").alias(key), *[kind.name for kind in FORMATS],
                        *[apart(F.col(kind.name), known).alias(kind.name) for kind in OTHERS])


def span_list(kinds: tuple[Kind, ...]) -> Column:
    """kind:start:end of all matches of ``kinds``, by kind and then by start, comma-joined."""
    def written(kind: Kind) -> Column:
        return F.transform(F.col(kind.name), lambda s: F.concat_ws(
            ":", F.lit(kind.name), s["start"].cast("string"), s["end"].cast("string")))

    return F.concat_ws(",", *map(written, kinds))
