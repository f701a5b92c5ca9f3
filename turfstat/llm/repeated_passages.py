"""Remove passages of 50 words or more that an earlier document already has.

Every run of ``WINDOW`` consecutive words whose sequence also occurs in a document with a
smaller doc_id goes, whole; runs are judged on the texts as given, so the earliest document
keeps the passage.

1. Each run of words is represented by the least hash of the 8-word sequences in it.  Equal
   runs have equal representatives, neighbouring runs mostly share theirs, so a text yields
   about one for every 22 words.  Runs whose representative no document of another doc_id
   has are neither repeated nor repeat anything.
2. The other runs are hashed and grouped; each group's least doc_id keeps its passage.
   Groups are reduced before they are shuffled, so a passage that a third of all documents
   share costs no more than any other.
3. Runs to remove are merged to spans, and every text is written without its spans.

A null text has no words.  A null doc_id is neither smaller nor greater than another: such
documents stay whole.  Rows that repeat a doc_id are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from turfstat.llm.words import Texts, lists, slices, within
from turfstat.session import ensure_checkpoint_dir

WINDOW = 50
SEQUENCE = 8
# Largest tables that are sent to every executor: representatives, or documents with spans to remove.
MOST_SENT = 2_000_000


def representatives(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, text, representative) of every run."""
    start, text = texts.windows(WINDOW)
    if not len(start):
        return start, text, np.zeros(0, np.uint64)
    at = np.arange(len(texts.start) - SEQUENCE + 1)
    least = texts.words.spans(at, at + SEQUENCE)
    # Least of 32 neighbours by doubling; two such stretches cover a run's 43 sequences.
    for step in (1, 2, 4, 8, 16):
        least = np.minimum(least[:-step], least[step:])
    return start, text, np.minimum(least[start], least[start + WINDOW - SEQUENCE + 1 - 32])


@F.arrow_udf(ArrayType(LongType()))
def distinct_representatives(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        parts = [pa.array([], pa.list_(pa.int64()))]
        for _, texts in slices(batch):
            _, text, key = representatives(texts)
            one = np.sort(np.unique(within(text, key), return_index=True)[1])
            parts.append(lists(key[one].view(np.int64), np.bincount(text[one], minlength=len(texts)), pa.int64()))
        yield pa.concat_arrays(parts)


@F.arrow_udf(ArrayType(StructType().add("at", IntegerType()).add("run", LongType())))
def run_hashes(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """First word and hash of the runs of a text that have one of the given representatives."""
    kind = pa.struct([("at", pa.int32()), ("run", pa.int64())])
    for batch, keys in batches:
        parts = [pa.array([], pa.list_(kind))]
        for at, texts in slices(batch):
            start, text, key = representatives(texts)
            given = keys[at:at + len(texts)]
            owner = np.repeat(np.arange(len(texts)), pc.list_value_length(given).to_numpy(zero_copy_only=False).astype(np.int64))
            some = np.isin(within(text, key), within(owner, given.flatten().to_numpy().view(np.uint64)))
            start, text = start[some], text[some]
            runs = pa.StructArray.from_arrays([pa.array((start - texts.first[text]).astype(np.int32)),
                                               pa.array(texts.words.spans(start, start + WINDOW).view(np.int64))], fields=list(kind))
            parts.append(lists(runs, np.bincount(text, minlength=len(texts)), kind))
        yield pa.concat_arrays(parts)


@F.arrow_udf(StructType().add("n_words", LongType()).add("n_removed", LongType()).add("kept", StringType()))
def without_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Word count, removed words and remaining words of a text, given the word spans to remove."""
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
    for text, spans in batches:
        rows = []
        for t, s in zip(text, spans):
            words = (t.as_py() or "").encode().split()
            left, at = [], 0
            for span in s.as_py() or []:
                left += words[at:span["start"]]
                at = span["end"]
            left += words[at:]
            rows.append((len(words), len(words) - len(left), b" ".join(left).decode()))
        yield pa.array([dict(zip(("n_words", "n_removed", "kept"), r)) for r in rows], kind)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, copy, spans) of the documents with something to remove.

    ``copy`` is a hash of the text, to tell rows with the same doc_id apart; ``spans`` are
    (start, end) in words, in order and apart from each other.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    kept = docs.select("doc_id", F.explode(distinct_representatives("text")).alias("key"))
    common = kept.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("key")
    asked = kept.join(common, "key").groupBy(F.col("doc_id").alias("asked")).agg(F.collect_set("key").alias("keys")).checkpoint()
    if (asked.agg(F.sum(F.size("keys"))).first()[0] or 0) <= MOST_SENT:
        asked = F.broadcast(asked)
    runs = (docs.join(asked, docs["doc_id"] == F.col("asked"))
            .select("doc_id", F.xxhash64("text").alias("copy"), F.inline(run_hashes("text", "keys"))))
    first = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    gone = (runs.join(first.select("run", "first"), "run").where("first < doc_id").groupBy("doc_id", "copy")
            .agg(F.array_sort(F.collect_set("at")).alias("at")))
    # A run opens a span if the one before it ends earlier, and closes it if the next begins later.
    opens = F.filter("at", lambda x, i: (i == 0) | (x > F.get("at", i - 1) + WINDOW))
    closes = F.filter("at", lambda x, i: (i == F.size("at") - 1) | (F.get("at", i + 1) > x + WINDOW))
    return gone.select("doc_id", "copy", F.zip_with(
        opens, closes, lambda x, y: F.struct(x.alias("start"), (y + WINDOW).alias("end"))).alias("spans"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed, and the text that is kept."""
    ensure_checkpoint_dir(docs.sparkSession)
    spans = repeated_spans(docs).select(F.col("doc_id").alias("of"), "copy", "spans").checkpoint()
    if spans.count() <= MOST_SENT:
        spans = F.broadcast(spans)
    found = docs.join(spans, (docs["doc_id"] == F.col("of")) & (F.xxhash64(docs["text"]) == F.col("copy")), "left")
    return found.select(docs["doc_id"], without_spans(docs["text"], F.col("spans")).alias("r")).select("doc_id", "r.*")


def repeated_passages_query(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, how many were removed as repeated, and a digest of the rest."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
