"""Finds personal identifiers in whole texts, disguised ones included.

Plain identifiers are found in the text as it stands.  Texts that hold a sign
of disguise are then rewritten by a chain of small transducers: lookalike
letters become Latin ones, invisible characters go, spelled digits become
digits, and ``(at)`` or ``dot`` become their marks.  Each step keeps, for every
character it writes, the span of source characters it stands for.  Identifiers
found in the rewritten text are mapped back through these, so every span is
one of the source text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.sources.readers import read_named_table

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

# Cyrillic and Greek letters and the Latin ones they look like.
_LOOKALIKES = dict(zip("аесіјорѕухАВЕКМНОРСТУХЅІЈαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aecijopsyxABEKMHOPCTYXSIJaiknopuABEZHIKMNOPTYX", strict=True))
# Full-width forms and mathematical letters and digits.
_WIDE = "\uff01-\uff5e\U0001d400-\U0001d7ff"
_INVISIBLE = "\u00ad\u200b-\u200d\u2060\ufeff"
# English, German, French and Spanish names of the digits 0 to 9.
_DIGIT_NAMES = [
    "zero oh null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres", "four vier quatre cuatro",
    "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve",
]
_DIGITS = {name: str(digit) for digit, names in enumerate(_DIGIT_NAMES) for name in names.split()}
_NAME = "(?:" + "|".join(sorted(_DIGITS, key=len, reverse=True)) + ")"
_ENDINGS = "(?:com|net|org|edu|gov|info|io|co|de|fr|es|uk|eu)"

_STRANGE = re.compile(f"[{''.join(_LOOKALIKES)}{_WIDE}{_INVISIBLE}]")
#: Four spelled digits or more in a row, perhaps after a plus; the first form, for lower-cased texts, is the faster one.
_SPELLED_SIGN = re.compile(rf"\b{_NAME}[ ,-]+{_NAME}[ ,-]+{_NAME}[ ,-]+{_NAME}\b")
_SPELLED = re.compile(rf"(?i)\b(?:plus[ -]+)?{_NAME}(?:[ ,-]+{_NAME}){{3,}}\b")
_SPELLED_PART = re.compile(r"(?i)[^\W\d_]+|[ ,-]+")
#: Digits and their names in one run, as in "+1 five five five 867"; a comma only joins names.
_MIXED_SIGN = re.compile(rf"[0-9][ ().-]+{_NAME}\b|\b{_NAME}[ ().-]+[0-9]")
_MIXED = re.compile(rf"(?i)\b(?:plus[ -]+)?(?:[0-9]+|{_NAME})(?:[ ().-]+(?:[0-9]+|{_NAME})\b|(?<=[^\W\d_]),[ ,-]*{_NAME}\b)+")
#: No phone or card number has fewer digits.
_LEAST_DIGITS = 10
_BRACKETED = re.compile(r"[\[({<]\s*(at|dot|punkt|point|punto|AT|DOT|PUNKT|POINT|PUNTO)\s*[\])}>]\s*")
_SPOKEN_ADDRESS = re.compile(rf"(?i)(?<=[a-z0-9])(?:\s+at\s+)[a-z0-9-]+(?:\s+dot\s+[a-z0-9-]+)*\s+dot\s+{_ENDINGS}\b")
# Any other ending counts unless the words read as prose, as in "look at a dot on the wall".
_ARTICLES = "(?:an?|the|this|that|each|every|any|some|my|your|his|her|its|our|their)"
_NO_ENDINGS = "(?:on|of|and|or|the|for|with|from|that|which|was|were)"
_SPOKEN_DOMAIN = re.compile(
    rf"(?i)(?<=[a-z0-9])(?:\s+at\s+)(?!{_ARTICLES}\s)[a-z0-9-]+(?:\s+dot\s+[a-z0-9-]+)*\s+dot\s+(?!{_NO_ENDINGS}\b)[a-z]{{2,}}\b"
)
_SPOKEN_DOT = re.compile(r"(?i)(?<=[a-z0-9])\s+dot\s+(?=[a-z0-9])")
_SPOKEN_IP = re.compile(r"(?i)\b[0-9]+(?:\s+dot\s+[0-9]+){3}\b")
_SPOKEN_MARK = re.compile(r"(?i)\s+(at|dot)\s+")


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return total % 10 == 0


def _parts(address: str) -> list[str]:
    """An address's numbers without leading zeros, of which there may be any number."""
    return [part.lstrip("0") for part in address.split(".")]


def _before_blanks(text: str, end: int) -> int:
    while end and text[end - 1].isspace():
        end -= 1
    return end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Only what stands before an ``@`` can begin an address, so the search goes from one to the next."""
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and not _LOCAL_END.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def plain_identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind's number, end)`` of each identifier in the text as it stands, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in _parts(m[0]))]
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= least:
                digits = _NOT_DIGIT.sub("", m[0])
                if least <= len(digits) <= most and (kind == 3 or _passes_luhn(digits)):
                    found.append((m.start(), kind, m.end()))
    return sorted(found)


class Rewritten:
    """A text with, for each of its characters, the source characters it stands for."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def apply(self, edits: Iterable[tuple[int, int, str]]) -> None:
        """Replaces spans, given in order; each new character stands for its whole span."""
        text, starts, ends, at = [], [], [], 0
        for a, b, new in edits:
            text += [self.text[at:a], new]
            starts += [*self.starts[at:a], *[self.starts[a]] * len(new)]
            ends += [*self.ends[at:a], *[self.ends[b - 1]] * len(new)]
            at = b
        if at:
            self.text = "".join([*text, self.text[at:]])
            self.starts, self.ends = [*starts, *self.starts[at:]], [*ends, *self.ends[at:]]


def _plain_character(m: re.Match) -> str:
    return _LOOKALIKES.get(m[0]) or ("" if re.match(f"[{_INVISIBLE}]", m[0]) else unicodedata.normalize("NFKC", m[0]))


def _spelled_digits(text: str) -> Iterator[tuple[int, int, str]]:
    for run in _SPELLED.finditer(text) if _SPELLED_SIGN.search(text.lower()) else ():
        for part in _SPELLED_PART.finditer(text, run.start(), run.end()):
            word = part[0].lower()
            yield part.start(), part.end(), "+" if word == "plus" else _DIGITS.get(word, "")


def _mixed_digits(text: str) -> Iterator[tuple[int, int, str]]:
    for run in _MIXED.finditer(text):
        parts = [(m.start(), m.end(), m[0].lower()) for m in _SPELLED_PART.finditer(text, run.start(), run.end())]
        if sum(word in _DIGITS for *_, word in parts) + sum(c in "0123456789" for c in run[0]) >= _LEAST_DIGITS:
            yield from ((a, b, "+" if word == "plus" else _DIGITS.get(word, "")) for a, b, word in parts)


def _marks(text: str) -> Iterator[tuple[int, int, str]]:
    edits = {(_before_blanks(text, m.start()), m.end(), "@" if m[1].lower() == "at" else ".") for m in _BRACKETED.finditer(text)}
    if " dot " in text.lower():
        dots = {m.end(): m.start() for m in _SPOKEN_DOT.finditer(text)}
        for pattern in (_SPOKEN_ADDRESS, _SPOKEN_DOMAIN, _SPOKEN_IP):
            for run in pattern.finditer(text):
                for m in _SPOKEN_MARK.finditer(text, run.start(), run.end()):
                    edits.add((m.start(), m.end(), "@" if m[1].lower() == "at" else "."))
                # The name before the "at" may have spoken dots too.
                at = run.start() if pattern is not _SPOKEN_IP else 0
                while at:
                    while at and not _LOCAL_END.match(text, at - 1):
                        at -= 1
                    if at not in dots:
                        break
                    edits.add((dots[at], at, "."))
                    at = dots[at]
    return iter(sorted(edits))


def find_identifiers(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All identifiers: kind, start, end (exclusive, in code points) and whether it was disguised.

    A disguised one counts if it reaches beyond every plain one of its kind.
    What is plain in it, such as an address's end, is then listed as well.
    """
    text = text or ""
    plain = plain_identifiers(text)
    found = [(a, kind, b, False) for a, kind, b in plain]
    hidden: set[tuple[int, int, int]] = set()
    # Digits next to a run of names may belong to it or not, so both are tried.
    for digits in (_spelled_digits, _mixed_digits):
        rewritten = Rewritten(text)
        if not text.isascii():
            rewritten.apply((m.start(), m.end(), _plain_character(m)) for m in _STRANGE.finditer(text))
        if digits is _mixed_digits and not _MIXED_SIGN.search(rewritten.text.lower()):
            break
        rewritten.apply(digits(rewritten.text))
        rewritten.apply(_marks(rewritten.text))
        if rewritten.text != text:
            hidden.update((rewritten.starts[a], kind, rewritten.ends[b - 1]) for a, kind, b in plain_identifiers(rewritten.text))
    reached = [0] * len(KINDS)
    spans = [(a, -b, disguised, kind) for disguised, some in ((False, plain), (True, hidden)) for a, kind, b in some]
    for start, end, disguised, kind in sorted(spans) if hidden else ():
        if disguised and -end > reached[kind]:
            found.append((start, kind, -end, True))
        reached[kind] = max(reached[kind], -end)
    return [(KINDS[kind], a, b, disguised) for a, kind, b, disguised in sorted(found)]


def identifier_spans(text: Column) -> Column:
    """The identifiers of each text as an array of spans, in order of their starts; none in a null text."""

    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "disguised")
        return pd.Series([[dict(zip(names, span, strict=True)) for span in find_identifiers(text)] for text in texts], dtype=object)

    return F.pandas_udf(spans, SPANS)(text)


def _masked(text: str | None) -> str | None:
    if not text:
        return text
    parts, at = [], 0
    for kind, start, end, _ in find_identifiers(text):
        if end > at:
            parts += [text[at : max(at, start)], f"<{kind}>" if start >= at else ""]
            at = end
    return "".join([*parts, text[at:]])


def masked_text(text: Column) -> Column:
    """Each text with its identifiers replaced by their kinds, as in ``<email>``; a null text stays null.

    Of identifiers that overlap, the first gives the name and all are covered.
    """

    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([_masked(text) for text in texts], dtype=object)

    return F.pandas_udf(mask, "string")(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Identifiers of the whole corpus: counts by kind, a checksum of the plain ones, and all spans."""
    docs = read_named_table(spark, tables, "documents")
    found = docs.select("doc_id", identifier_spans(F.col("text")).alias("found"))
    counts = [F.expr(f"bigint(size(filter(found, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in KINDS]
    plain = F.sha2(_joined(F.filter("found", lambda s: ~s["disguised"])), 256)
    return found.select("doc_id", *counts, plain.alias("base_sha256"), _joined(F.col("found")).alias("spans"))
