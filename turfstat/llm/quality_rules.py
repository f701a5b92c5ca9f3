"""Rule-based text quality: statistics of each text, and lines that a whole host repeats.

Lines are normalised (words only, A to Z in lower case) and hashed; each document counts
once for each of its distinct lines.  A line is boilerplate of its host if so many of the
host's documents have it that its true share is above ``MOST_SHARE`` even allowing for
chance (lower Wilson bound), so that hosts with few documents need more evidence.
Boilerplate lines are removed, and documents that keep less than ``LEAST_LEFT`` of their
words are rejected, as are those that fail the simple limits on length and repetition.

Every row counts as one document.  A null text counts as empty, a null host as a host.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from turfstat.llm.words import SPACE, Texts, lists, slices, within
from turfstat.session import ensure_checkpoint_dir

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
MOST_SHARE = 0.05
CONFIDENCE = 3.0  # standard deviations
LEAST_LEFT = 0.5

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTICS = StructType()
for _name in COUNTS:
    STATISTICS.add(_name, LongType())
STATISTICS.add("lines", ArrayType(StructType().add("line", LongType()).add("words", LongType())))


def repeated_words(texts: Texts, size: int = 3) -> np.ndarray:
    """Per text, its words within runs of ``size`` words that the text holds more than once."""
    first, text = texts.windows(size)
    _, which, times = np.unique(within(text, texts.words.spans(first, first + size)), return_inverse=True, return_counts=True)
    first = first[times[which] > 1]
    cover = np.zeros(len(texts.start) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + size, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    return np.diff(covered[texts.first])


def text_statistics(texts: Texts) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """(the counts in the order of COUNTS, lines per text, line hashes, words in these lines)."""
    n = len(texts)
    first, text, raw = texts.lines()
    distinct = np.unique(within(text, raw), return_index=True)[1]
    repeats = np.bincount(text, minlength=n) - np.bincount(text[distinct], minlength=n)
    ends = np.append(first[1:], len(texts.start))
    plain = texts.lowered().words.spans(first, ends)
    _, one, which = np.unique(within(text, plain), return_index=True, return_inverse=True)
    words = np.bincount(which, ends - first, len(one)).astype(np.int64)
    order = np.argsort(text[one], kind="stable")
    one, words = one[order], words[order]
    counts = [texts.counts, texts.total(~SPACE[texts.data] & (texts.data & 0xC0 != 0x80)),
              texts.total(SYMBOL[texts.data]), repeats, repeated_words(texts)]
    return counts, np.bincount(text[one], minlength=n), plain[one].view(np.int64), words


@F.arrow_udf(STATISTICS)
def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Counts of a text column, and its distinct normalised lines with their words."""
    line = pa.struct([("line", pa.int64()), ("words", pa.int64())])
    kind = pa.struct([*((c, pa.int64()) for c in COUNTS), ("lines", pa.list_(line))])
    for batch in batches:
        parts = [pa.array([], kind)]
        for _, texts in slices(batch):
            counts, per_text, hashes, words = text_statistics(texts)
            pairs = pa.StructArray.from_arrays([pa.array(hashes), pa.array(words)], fields=list(line))
            parts.append(pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in counts), lists(pairs, per_text, line)],
                                                    fields=list(kind)))
        yield pa.concat_arrays(parts)


def surely_above(count: Column, of: Column, share: float, deviations: float = CONFIDENCE) -> Column:
    """Whether the share behind ``count`` of ``of`` is above ``share`` (lower Wilson bound)."""
    z = deviations * deviations
    centre = count + z / 2
    spread = deviations * F.sqrt(count * (of - count) / of + z / 4)
    return (centre - spread) / (of + z) > share


def judge(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its columns but ``text``, the counts, base_failed, n_removed, kept."""
    ensure_checkpoint_dir(docs.sparkSession)
    row = F.struct(*(docs[c] for c in docs.columns if c != text)).alias("row")
    counted = (docs.select(row, docs[host].alias("host"), statistics(docs[text]).alias("s"))
               .select("row", "host", "s.*").withColumn("at", F.monotonically_increasing_id()).checkpoint())
    lines = counted.select("at", "host", F.inline("lines"))
    hosts = counted.groupBy("host").agg(F.count("*").alias("documents")).withColumnRenamed("host", "h")
    common = (lines.groupBy("host", "line").agg(F.count("*").alias("times"))
              .join(hosts, F.col("host").eqNullSafe(F.col("h")))
              .where(surely_above(F.col("times"), F.col("documents"), MOST_SHARE)).select("h", F.col("line").alias("l")))
    removed = (lines.join(common, F.col("host").eqNullSafe(F.col("h")) & (F.col("line") == F.col("l")))
               .groupBy("at").agg(F.sum("words").alias("n_removed")))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    left = F.col("n_words") - F.col("n_removed")
    return (counted.drop("lines").join(removed, "at", "left").fillna(0, "n_removed")
            .select("row.*", *COUNTS, failed.alias("base_failed"), "n_removed",
                    (~failed & (left >= F.col("n_words") * LEAST_LEFT)).alias("kept")))


def quality_rules_query(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its counts, whether it fails the simple limits, and whether it is kept."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "source", "text")
    return judge(docs).drop("source")
