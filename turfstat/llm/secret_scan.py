"""Secrets in texts: labelled and well-known key forms, and strings too random to be words.

Known forms are ``assign`` (a password, token or key being assigned a value of at least 6
characters), ``access`` (access key ids) and ``hex`` (at least 24 hexadecimal digits).

Other candidates are runs of at least 20 key characters.  A window of 20 characters slides
over every run of each character class within them, with that class's limit; the counts
of the characters within it are updated as it moves, so the entropy of every window costs
the same whatever its length.  Windows at or above the class's limit make an ``entropy``
span unless the allow-list explains the candidate or the run (plain words, identifiers with
their own fixed form, rulers, paths) or a known form already covers it.  Overlapping ones are
one span.

Null and empty texts have no secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from turfstat.llm.spans import ARROW_SPANS, SPANS, count_of, in_order, written
from turfstat.llm.words import portions

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "entropy")

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
# Character class -> (its members, least bits per character of a random-looking window).
CLASSES = {
    "hexadecimal": (re.compile(r"[0-9A-Fa-f]+"), 3.0),
    "alphanumeric": (re.compile(r"[0-9A-Za-z]+"), 3.7),
    "base64": (re.compile(r"[0-9A-Za-z+/_=-]+"), 3.8),
}
ALLOWED = (
    re.compile(r"[^0-9]*"),  # no digit: words, rulers, identifiers in code
    re.compile(r"[^A-Za-z]*"),  # no letter: dates, phone and card numbers
    re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),  # UUID
    re.compile(r"/?([A-Za-z]+[0-9]{0,4}|[0-9]{1,4})([/_=-]+([A-Za-z]+[0-9]{0,4}|[0-9]{1,4}))*/?"),  # path, slug
)
# n * log2(n) for the counts that a window can hold.
WEIGHTS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_windows(text: str, limit: float) -> tuple[int, int] | None:
    """(start, end) over all windows of ``text`` whose entropy reaches ``limit`` bits."""
    counts: dict[str, int] = {}
    repeated = 0.0  # sum of n * log2(n) over the counts; the entropy is log2(WINDOW) less its share
    most = (log2(WINDOW) - limit) * WINDOW + 1e-9
    first = last = None
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        repeated += WEIGHTS[n + 1] - WEIGHTS[n]
        if i >= WINDOW:
            gone = text[i - WINDOW]
            n = counts[gone]
            counts[gone] = n - 1
            repeated += WEIGHTS[n - 1] - WEIGHTS[n]
        if i >= WINDOW - 1 and repeated <= most:
            first = i + 1 - WINDOW if first is None else first
            last = i + 1
    return None if first is None else (first, last)


def _explained(text: str) -> bool:
    return any(rule.fullmatch(text) for rule in ALLOWED)


def _random_runs(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Random-looking windows of every run of one character class within a candidate."""
    tested = set()
    for members, limit in CLASSES.values():
        for run in members.finditer(text, start, end):
            # A run that a narrower class has too was tested with that class's lower limit.
            if len(run[0]) >= WINDOW and run.span() not in tested and not _explained(run[0]):
                tested.add(run.span())
                window = random_windows(run[0], limit)
                if window:
                    yield run.start() + window[0], run.start() + window[1]


def _joined(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(windows):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every span, by start."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(found)
    for m in CANDIDATE.finditer(text):
        if not _explained(m[0]):
            windows = [w for w in _random_runs(text, *m.span()) if not any(s < w[1] and w[0] < e for _, s, e in known)]
            found += [("entropy", *w) for w in _joined(windows)]
    return in_order(found, KINDS)


def redacted(text: str) -> str:
    """The text with every secret replaced by ``[secret]``; overlapping ones by one."""
    out, at = [], 0
    for _, start, end in secret_spans(text):
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(out) + text[at:]


@F.arrow_udf(SPANS)
def find_secrets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column of the spans of secrets in a text column; never null."""
    for batch in portions(texts):
        yield pa.array([secret_spans(t.as_py() or "") for t in batch], ARROW_SPANS)


@F.arrow_udf(StringType())
def _redact(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in portions(texts):
        yield pa.array([None if t is None else redacted(t) for t in batch.to_pylist()], pa.string())


def redact_secrets(text: str | Column) -> Column:
    """The text column with its secrets replaced by ``[secret]``; null stays null."""
    return _redact(text)


def secrets_query(spark: SparkSession, base: str) -> DataFrame:
    """Per document: how many spans of each known form, their digest, and all spans."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", find_secrets("text").alias("found"))
    return found.select("doc_id", *(count_of(F.col("found"), k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(written(F.col("found"), BASE_KINDS), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))
