"""Personal data and the search for spans: plain patterns, checksums, context and long texts."""

from __future__ import annotations

import hashlib
import re
import time

from transitlens.llm import queries
from transitlens.llm.personal import FORMATS, OTHERS, find_personal_data, span_list

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def holds(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "") if holds(kind, m.group())]


def test_personal_data_of_a_table_matches_plain_patterns(spark, medium):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    found = queries.find_personal_data(spark, medium).collect()
    assert len(found) == len(texts) and any(r.spans for r in found)
    for r in found:
        plain = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(plain).encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(
            sum(s.startswith(kind + ":") for s in plain) for kind in PATTERNS)
        assert set(plain) <= set(r.spans.split(",")) | {""}


def test_odd_personal_data(spark):
    """All numbers and addresses here are made up for this test or are published examples."""
    texts = [None, "", "a@b.c_d@e.f x@y a.b@c-d.e..f @b.c a@b.c%d@e.f", "1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.4 1.2.3",
             "4111 1111 1111 1111, 4111-1111-1111-1112 +1 (555) 123-4567 + 123 +1", "é😀 x@y.zé 10.0.0.1",
             "4111 1111 1111 1111 4111 1111 1111 1111", "+12345678 +123456789 +1234567890123456", "1 2-3  4-", "0" * 16]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, email string")
    found = find_personal_data(docs).select("doc_id", span_list(FORMATS).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in found} == {i: ",".join(plain_spans(t)) for i, t in enumerate(texts)}
    assert find_personal_data(docs.limit(0)).count() == 0


def test_checksums_and_nearby_words_decide_on_weak_matches(spark):
    """All numbers here are made up for this test or are published examples."""
    texts = {"IBAN GB82 WEST 1234 5698 7654 32 is right": "iban:5:32", "IBAN GB83 WEST 1234 5698 7654 32 is wrong": "",
             "Phone 0161 496 0000": "local_phone:6:19", "Order 0161 496 0000": "",
             "born 01/02/1980": "birth_date:5:15", "printed 01/02/1980": "", "SSN: 123-45-6789": "social_security:5:16",
             "Phone +44 0161 496 0000": "phone:6:23"}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = find_personal_data(docs, key="text").select("text", span_list(FORMATS + OTHERS).alias("spans")).collect()
    assert {r.text: r.spans for r in found} == texts


def test_long_texts_take_time_in_step_with_their_length(spark):
    """Text made up for this test; without linear work it would take hours."""
    text = "a@b.com 4111111111111111 1.2.3.4 12. a@b " * 100_000 + "1" * 1_000_000 + "a" * 1_000_000 + "1." * 100_000
    start = time.monotonic()
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).selectExpr(
        "size(email) as email", "size(ip) as ip", "element_at(email, -1).start as last").first()
    assert tuple(row) == (100_000, 125_000, text.rindex("a@b.com"))
    assert time.monotonic() - start < 120
