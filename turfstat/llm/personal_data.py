"""Personal data in texts, found by anchors that local parsers expand.

An Aho-Corasick automaton passes over the text once and reports anchors: at-signs,
schemes, plus signs, digits, and words that announce an identifier.  At each anchor a
small parser reads the characters around it and keeps a span only if it is valid:

- ``email``: an at-sign with a local part before it and a dotted domain after it;
- ``ip``: four dotted numbers of at most 255;
- ``card``: 12 to 19 digits, singly spaced or hyphenated, that pass the Luhn check;
- ``phone``: a plus sign and 9 to 15 digits with usual separators;
- ``account``: a labelled identifier: an IBAN with valid check digits, a social security
  number, or an account or passport number of 6 to 20 characters;
- ``login``: user name and password within a URL.

Spans of one kind never overlap; different kinds may.  Null and empty texts have none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.llm.spans import ARROW_SPANS, SPANS, count_of, in_order, written

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
DOTTED = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
SPACED = re.compile(r"[0-9](?:[ -]?[0-9])+")
DIALLED = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*$")
LABEL_END = r"(?: ?(?:no|nr|number|id)\b\.?)? ?[:#=]? ?"
IDENTIFIERS = {
    "iban": re.compile(LABEL_END + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})\b", re.I),
    "ssn": re.compile(LABEL_END + r"([0-9]{3}-[0-9]{2}-[0-9]{4})\b", re.I),
    "account": re.compile(LABEL_END + r"([0-9][0-9-]{4,18}[0-9])\b", re.I),
    "acct": re.compile(LABEL_END + r"([0-9][0-9-]{4,18}[0-9])\b", re.I),
    "passport": re.compile(LABEL_END + r"([A-Z]{0,2}[0-9]{6,9})\b", re.I),
}

# Characters of an IBAN by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def valid_iban(text: str) -> bool:
    code = text.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def iban_end(text: str) -> int:
    """Where the IBAN ends that ``text`` begins with, as words may follow it; 0 if there is none.

    Its country tells the length.  For other countries the longest text whose check digits fit counts.
    """
    length = IBAN_LENGTHS.get(text[:2].upper())
    for word in reversed(list(re.finditer("[^ ]+", text))):
        found = text[:word.end()]
        size = len(found.replace(" ", ""))
        if (size == length if length else size >= 15) and found.isascii() and valid_iban(found):
            return word.end()
    return 0


def anchors() -> ahocorasick.Automaton:
    """The automaton; each anchor's value is (what it announces, its length)."""
    found = ahocorasick.Automaton()
    for sign, what in (("@", "at"), ("+", "plus"), ("://", "scheme"), *((d, "digit") for d in "0123456789")):
        found.add_word(sign, (what, len(sign)))
    for cue in IDENTIFIERS:
        for word in (cue, cue.upper(), cue.capitalize()):
            found.add_word(word, (cue, len(word)))
    found.make_automaton()
    return found


def personal_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every span, by start.

    ``after`` holds, per kind, where its last examined match ended: text is never read
    twice for one kind, so the time stays proportional to the length of the text.
    """
    found = []
    after = dict.fromkeys(KINDS, 0)
    for last, (what, length) in automaton.iter(text):
        at = last - length + 1
        if what == "digit":
            if at >= after["ip"]:
                m = DOTTED.match(text, at)
                after["ip"] = (m or DIGITS.match(text, at)).end()
                if m and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                    found.append(("ip", at, m.end()))
            if at >= after["card"]:
                m = SPACED.match(text, at)
                after["card"] = m.end() if m else at + 1
                if m and 12 <= m.end() - at <= 37:
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and passes_luhn(digits):
                        found.append(("card", at, m.end()))
        elif what == "at":
            start = at
            while start > after["email"] and text[start - 1] in LOCAL:
                start -= 1
            m = DOMAIN.match(text, at) if start < at else None
            after["email"] = m.end() if m else at + 1
            if m:
                found.append(("email", start, m.end()))
        elif what == "plus":
            m = DIALLED.match(text, at)
            if m and 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", at, m.end()))
        elif what == "scheme":
            m = LOGIN.match(text, at) if at >= after["login"] else None
            scheme = SCHEME.search(text, max(after["login"], at - 20), at)
            if m and scheme:
                found.append(("login", scheme.start(), m.end()))
                after["login"] = m.end()
        elif at >= after["account"] and not (at and text[at - 1].isalnum()):
            m = IDENTIFIERS[what].match(text, last + 1)
            size = 0 if not m else iban_end(m[1]) if what == "iban" else len(m[1])
            if size:
                found.append(("account", m.start(1), m.start(1) + size))
                after["account"] = m.start(1) + size
    return in_order(found, KINDS)


@F.arrow_udf(SPANS)
def find_personal_data(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column of the spans of personal data in a text column; never null."""
    automaton = anchors()
    for batch in texts:
        yield pa.array([personal_spans(t.as_py() or "", automaton) for t in batch], ARROW_SPANS)


def personal_data_query(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many spans of each base kind, their digest, and all spans."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", find_personal_data("text").alias("found"))
    return found.select("doc_id", *(count_of(F.col("found"), k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(written(F.col("found"), BASE_KINDS), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))
