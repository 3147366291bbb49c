"""Personal data found by patterns, confirmed by checksums, scored by context.

Patterns propose spans.  Validators (Luhn, mod-97, number ranges, digit counts)
confirm them.  Words near a span raise or lower its score, which decides about
the kinds that a pattern alone cannot tell from ordinary text.
"""

from __future__ import annotations

import re
from typing import Iterator, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "joined_card", "joined_phone", "iban", "national_id", "secret")

# A digit that no digit precedes comes first, so that long runs are read once.
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CARD_IN_CHAIN = re.compile(r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])")
PHONE_IN_CHAIN = re.compile(r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])")
IBAN = re.compile(r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}")
NATIONAL_ID = re.compile(r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])")
SECRET = re.compile(r"[A-Za-z0-9](?<![A-Za-z0-9_][A-Za-z0-9])[A-Za-z0-9+/_-]{15,}+")

# Words within CONTEXT characters before a span that speak for or against its kind.
CONTEXT = 40
FOR = {
    "iban": re.compile(r"(?i)\b(?:iban|account|konto|compte|cuenta|bank)"),
    "national_id": re.compile(r"(?i)\b(?:ssn|social security|tax(?:payer)? id|national id)"),
    "secret": re.compile(r"(?i)(?:password|passwd|secret|token|api[_ -]?key|access[_ -]?key)\W{1,6}$"),
}
AGAINST = re.compile(r"(?i)\b(?:example|sample|isbn|part no|order no|version)\W*$")
ACCESS_KEY = re.compile(r"A(?:KIA|SIA)[A-Z0-9]{16}")
START_SCORE = {"iban": 0.7, "national_id": 0.3, "secret": 0.2}
KEPT_FROM = 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod_97(iban: str) -> bool:
    """Check digits of an account number; letters count from A = 10."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def is_phone(text: str) -> bool:
    return 10 <= len(digits_of(text)) <= 15


def scored(kind: str, text: str, start: int) -> float:
    before = text[max(0, start - CONTEXT):start]
    return round(START_SCORE[kind] + 0.4 * bool(FOR[kind].search(before)) - 0.3 * bool(AGAINST.search(before)), 2)


def number_spans(text: str) -> Iterator[Span]:
    """Spans of the kinds made of digits."""
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield Span("ip", *m.span(), 1.0)
    for kind, pattern, inner, valid in (("card", CARD, CARD_IN_CHAIN, is_card),
                                        ("phone", PHONE, PHONE_IN_CHAIN, is_phone)):
        for m in pattern.finditer(text):
            if valid(m[0]):
                yield Span(kind, *m.span(), 1.0)
            else:  # a number joined to other digits by a space or a hyphen
                for part in inner.finditer(text, *m.span()):
                    if valid(part[0]):
                        yield Span(f"joined_{kind}", *part.span(), 0.8)
    for m in NATIONAL_ID.finditer(text):
        yield Span("national_id", *m.span(), scored("national_id", text, m.start()))
    for m in IBAN.finditer(text):
        # What follows the number may look like more of it: take the longest valid part.
        for end in range(m.end(), m.start() + 14, -1):
            if text[end - 1] != " " and not text[end:end + 1].isalnum() and mod_97(
                    text[m.start():end].replace(" ", "")):
                yield Span("iban", m.start(), end, scored("iban", text, m.start()))
                break


def find_spans(text: str | None) -> list[Span]:
    """All spans of a whole text by start, then kind; offsets in code points."""
    if not text:
        return []
    found = [Span("email", *e, 1.0) for e in emails(text)]
    if DIGIT.search(text):
        found += number_spans(text)
        for m in SECRET.finditer(text):
            if DIGIT.search(m[0]):
                score = 0.9 if ACCESS_KEY.fullmatch(m[0]) else scored("secret", text, m.start())
                found.append(Span("secret", *m.span(), score))
    return sorted((s for s in found if s.score >= KEPT_FROM),
                  key=lambda s: (s.start, KINDS.index(s.kind)))


def masked(text: str | None) -> str | None:
    """The text with each span, or run of overlapping spans, replaced by its kind."""
    parts, done = [], 0
    for s in find_spans(text):
        if s.start >= done:
            parts += text[done:s.start], f"<{s.kind.upper()}>"
        done = max(done, s.end)
    return "".join(parts) + text[done:] if parts else text


SPANS = "array<struct<kind string, start long, end long, score double>>"


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text column, an empty array for NULL."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("score", pa.float64())]))

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([[s._asdict() for s in find_spans(t.as_py())] for t in texts], kind)

    return spans(text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` by markers such as ``<EMAIL>``.

    NULL stays NULL, and rows and other columns stay as they are.
    """
    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t.as_py()) for t in texts], pa.string())

    return docs.withColumn(text, mask(F.col(text)))
