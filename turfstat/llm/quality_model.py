"""Text quality from a factorisation machine trained on labelled documents.

The features of a text are its distinct words, hashed into ``BUCKETS`` (A to Z in lower
case, jointly of length 1), one bin for each of several statistics of its structure, and
one for the recorded length.  Besides a weight, each feature has a short vector, and any two
features of a text interact by the product of theirs.  All pairs are summed in linear time:
half the difference of the squared sum and the sum of the squares.

The model is fitted on the driver to a bounded sample of labelled documents
(``MOST_LABELLED``); every document is scored.  Null and empty texts are scored by their
structure alone.  Without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructType

from turfstat.llm.folds import fold
from turfstat.llm.words import SPACE, Texts, lists, slices, within

BUCKETS = 1 << 14
FACTORS = 4
MOST_LABELLED = 8000
# Bytes of texts whose words are held at a time.
SLICE = 1 << 19
ACCEPTED = 0.3

BINS = 24
STATISTICS = 10
FEATURES = BUCKETS + BINS * (STATISTICS + 1)


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


DIGIT, UPPER = _table(b"0123456789"), _table(bytes(range(65, 91)))
SIGN = _table(bytes(c for c in range(33, 127) if not chr(c).isalnum()))
STOP = _table(b".!?")


def structure(texts: Texts) -> np.ndarray:
    """One column per statistic, each on a scale from 0 to BINS."""
    words, size = texts.counts, np.diff(texts.offsets)
    data = texts.raw
    first, text, raw = texts.lines()
    lines = np.bincount(text, minlength=len(texts))
    repeated = lines - np.bincount(text[np.unique(within(text, raw), return_index=True)[1]], minlength=len(texts))
    owner = texts.owner()
    distinct = np.bincount(owner[np.unique(within(owner, texts.hashes), return_index=True)[1]], minlength=len(texts))

    def share(part: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.sqrt(np.minimum(part / np.maximum(of, 1), 1)) * BINS

    return np.stack([
        np.log2(words + 1), share(texts.total(SIGN[data]), size), share(texts.total(DIGIT[data]), size),
        share(texts.total(UPPER[data]), size), share(texts.total(STOP[data]), words), share(repeated, lines),
        share(distinct, words), share(lines, words), share(texts.total(~SPACE[data]), 20 * words),
        share(texts.total(data >= 128), size)], axis=1)


def features(texts: Texts, recorded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature ids, their values, how many each text has), text by text."""
    n = len(texts)
    owner = texts.owner()
    buckets = (texts.hashes % np.uint64(BUCKETS)).astype(np.int64)
    keyed = np.unique(owner * BUCKETS + buckets)
    word_owner = keyed // BUCKETS
    per_text = np.bincount(word_owner, minlength=n)
    bins = np.column_stack([structure(texts), np.log2(np.maximum(recorded, 0) + 1)]).clip(0, BINS - 1).astype(np.int64)
    bins += BUCKETS + BINS * np.arange(STATISTICS + 1)
    owners = np.concatenate([word_owner, np.repeat(np.arange(n), STATISTICS + 1)])
    order = np.argsort(owners, kind="stable")
    ids = np.concatenate([keyed % BUCKETS, bins.reshape(-1)])[order]
    values = np.concatenate([1 / np.sqrt(per_text[word_owner]), np.full(bins.size, 1.0)])[order]
    return ids, values, per_text + STATISTICS + 1


class Model:
    """Weights and vectors of a factorisation machine; column 0 holds the weights."""

    def __init__(self, table: np.ndarray | None = None, bias: float = 0.0):
        self.table = np.zeros((FEATURES, 1 + FACTORS)) if table is None else table
        self.bias = bias

    def sums(self, ids: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(scores as log odds, each entry's part of its text's sums, the sums)."""
        parts = self.table[ids] * values[:, None]
        total = np.add.reduceat(parts, starts)
        squares = np.add.reduceat((parts[:, 1:] ** 2).sum(1), starts)
        return self.bias + total[:, 0] + ((total[:, 1:] ** 2).sum(1) - squares) / 2, parts, total

    def probability(self, ids: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        odds = self.sums(ids, values, np.cumsum(sizes) - sizes)[0]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def fit(self, ids: np.ndarray, values: np.ndarray, sizes: np.ndarray, labels: np.ndarray,
            epochs: int = 12, batch: int = 128, rate: float = 0.1, decay: float = 1e-4) -> Model:
        """Minimise the logistic loss, both classes weighing the same, by adaptive gradient steps."""
        starts, rng = np.cumsum(sizes) - sizes, np.random.default_rng(11)
        self.table[:, 1:] = rng.normal(0, 0.02, (FEATURES, FACTORS))
        seen = np.full(self.table.shape, 1e-6)
        weigh = len(labels) / 2 / np.maximum(np.bincount(labels, minlength=2), 1)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                ends = np.cumsum(sizes[rows])
                entry = np.arange(ends[-1]) + np.repeat(starts[rows] - ends + sizes[rows], sizes[rows])
                i, x = ids[entry], values[entry, None]
                odds, parts, total = self.sums(i, values[entry], ends - sizes[rows])
                wrong = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[rows]) * weigh[labels[rows]] / len(rows)
                total[:, 0], parts[:, 0] = 1, 0
                slope = np.repeat(wrong, sizes[rows])[:, None] * x * (np.repeat(total, sizes[rows], 0) - parts)
                met, where = np.unique(i, return_inverse=True)
                step = np.stack([np.bincount(where, slope[:, c], len(met)) for c in range(1 + FACTORS)], 1)
                step += decay * self.table[met]
                seen[met] += step ** 2
                self.table[met] -= rate * step / np.sqrt(seen[met])
                self.bias -= rate * wrong.sum()
        return self


def _each_slice(text: pa.Array, recorded: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    recorded = pc.fill_null(recorded.cast(pa.float64()), 0).to_numpy(zero_copy_only=False)
    for at, texts in slices(text, lower=True, most=SLICE):
        yield features(texts, recorded[at:at + len(texts)])


@F.arrow_udf(StructType().add("ids", ArrayType(IntegerType())).add("values", ArrayType(FloatType())))
def text_features(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Feature ids and values of a text column, given the recorded lengths."""
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))])
    for text, recorded in batches:
        yield pa.concat_arrays([pa.array([], kind)] + [
            pa.StructArray.from_arrays([lists(ids, sizes, pa.int32()), lists(values, sizes, pa.float32())], fields=list(kind))
            for ids, values, sizes in _each_slice(text, recorded)])


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Model:
    """Fit to ``labels`` (doc_id, quality 0 or 1), of which at most ``most`` are used.

    The sample is drawn by a hash of doc_id, so it is the same in every run.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .select(F.col("doc_id").alias("labelled"), "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    docs = docs.select("doc_id", "text", "n_chars")
    found = (docs.join(F.broadcast(sample), docs["doc_id"] == F.col("labelled"))
             .select("labelled", "quality", text_features(docs["text"], docs["n_chars"]).alias("f")).select("labelled", "quality", "f.*")
             .toArrow().sort_by([("labelled", "ascending"), ("quality", "ascending")]))
    if not len(found):
        return Model()
    ids, values = (found[c].combine_chunks() for c in ("ids", "values"))
    return Model().fit(ids.flatten().to_numpy(), values.flatten().to_numpy().astype(float),
                       pc.list_value_length(ids).to_numpy().astype(np.int64), found["quality"].to_numpy().astype(np.int64))


def scorer(spark: SparkSession, model: Model) -> Callable[[Column, Column], Column]:
    """A function of a text column and the recorded lengths that gives scores from 0 to 1."""
    shared = spark.sparkContext.broadcast((model.table.astype(np.float32), model.bias))

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        fitted = Model(*shared.value)
        for text, recorded in batches:
            parts = [fitted.probability(*found) for found in _each_slice(text, recorded)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return score


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model trained on ``labels`` scores at least ``ACCEPTED``; same columns."""
    return docs.where(scorer(docs.sparkSession, train(docs, labels))(docs["text"], docs["n_chars"]) >= ACCEPTED)


def quality_scores_query(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its score and verdict, from a model that never saw a fifth of the documents."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "n_chars")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality").where(fold(5) != 0)
    score = scorer(spark, train(docs, labels))
    return (docs.select("doc_id", (fold(5) == 0).alias("held_out"), score("text", "n_chars").alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))
