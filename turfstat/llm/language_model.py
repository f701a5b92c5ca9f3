"""Log-probabilities of texts under a word n-gram model that keeps every n-gram.

The tokens of a text are its words (A to Z in lower case) and one end.  The model is
counted over all training texts:

- every token has a smoothed relative frequency, (c + 0.1) / (N + 0.1 (V + 1));
- each context of up to ``ORDER - 1`` tokens refines it by its own counts.  A token seen c
  times after a context seen C times has (c + STRENGTH p) / (C + STRENGTH), where p is its
  probability after the next shorter context.

A token that never followed a context thus falls back to the next shorter one with the weight
STRENGTH / (C + STRENGTH).  A context is itself an n-gram and always followed by a token, so the
counts of n-grams are all that is needed, and all tokens of a block are scored at once, one
context length after the other.

No n-gram is left out, so the model grows with its texts and no task can hold it.  Texts are
packed into blocks.  A block asks for the count of each of its distinct n-grams once, however
often it has them, and tells how often its training texts add to them.  The n-grams are dealt
out by hash; each part sums the counts and answers the blocks, which then score their texts.

Null and empty texts consist of the end alone.  Without training texts every token is new.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from turfstat.llm.folds import fold
from turfstat.llm.words import slices, within
from turfstat.session import ensure_checkpoint_dir

ORDER = 3
STRENGTH = 10.0
SMOOTHING = 0.1

END = np.uint64(1)  # stands for the end; words have mixed hashes
BLOCK_BYTES = 1 << 23  # text that is scored at a time
PART_BYTES = 1 << 24  # text for whose n-grams there is one part
SLICE_BYTES = 1 << 20  # text that is hashed at a time
RANGE_BITS = 3  # leading bits of the keys that are sorted together

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _blocks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``BLOCK_BYTES`` of text, each as one compressed value."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // BLOCK_BYTES, prepend=-1))
        for a, b in zip(first.tolist(), [*first[1:].tolist(), len(sizes)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch.slice(a, b - a))
            yield pa.RecordBatch.from_arrays([pa.array([int(sizes[a:b].sum())]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                             ["size", "rows"])


def _table(rows: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(rows.as_buffer()).read_all()


def ngrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(keys of the n-grams that end at each token, one row per length; where each text starts).

    Every text opens with an end, as the context of its first word.  Keys of single tokens are
    odd, those of longer n-grams even, and 0 where an n-gram would begin before its text.
    """
    tokens, starts, at = [], [], 0
    for _, part in slices(texts, lower=True, most=SLICE_BYTES):
        tokens.append(np.insert(part.hashes | np.uint64(1), np.repeat(part.first, 2)[1:-1], END))
        starts.append(at + part.first[:-1] + 2 * np.arange(len(part)))
        at += len(tokens[-1])
    token, start = np.concatenate(tokens), np.concatenate(starts)
    keys = np.zeros((ORDER, len(token)), np.uint64)
    keys[0] = token
    for n in range(1, ORDER):
        keys[n, 1:] = within(keys[n - 1, :-1], token[1:]) & ~np.uint64(1)
        for i in range(n):
            at_start = start + i
            keys[n, at_start[at_start < np.append(start[1:], len(token))]] = 0
    return keys, start


def _distinct(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``np.unique`` in ascending ranges of keys: (positions, their distinct keys, which of these each has).

    Sorting takes several times the memory of what is sorted, so only a range is at a time.
    """
    place = (keys >> np.uint64(64 - RANGE_BITS)).astype(np.uint8)
    for i in range(1 << RANGE_BITS):
        at = np.flatnonzero(place == i)
        yield at, *np.unique(keys[at], return_inverse=True)


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed as all their first bytes, then all their second ones, and so on.

    Most values are far below 2**64, and so their high bytes are alike.
    """
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.Scalar, size: pa.Scalar) -> np.ndarray:
    """The ``size`` values, as unsigned numbers."""
    planes = np.frombuffer(pa.decompress(packed.as_buffer(), 8 * size.as_py(), "zstd"), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _questions(batches: Iterator[pa.RecordBatch], text: str, parts: int) -> Iterator[pa.RecordBatch]:
    """Per block and part: the block's distinct n-grams, and how often its training texts have each."""
    for batch in batches:
        for block, rows in zip(batch["block"], batch["rows"]):
            table = _table(rows)
            keys, start = ngrams(table[text])
            learn = table["_learn"].to_numpy().astype(bool)
            counted = np.repeat(learn, np.diff(np.append(start, keys.shape[1])))
            counted[start] = False
            found = [(some, np.bincount(where, counted[at % len(counted)], len(some)).astype(np.uint64))
                     for at, some, where in _distinct(keys.ravel())]
            distinct, n = map(np.concatenate, zip(*found))
            part = (distinct >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            first = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
            for a, b in zip(first.tolist(), [*first[1:].tolist(), len(part)]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(part[a])]), pa.array([block.as_py()]), pa.array([b - a]),
                     pa.array([_packed(np.diff(distinct[a:b], prepend=np.uint64(0)))], pa.binary()),
                     pa.array([_packed(n[a:b])], pa.binary())], ["part", "block", "size", "keys", "n"])


def _answers(asked: pa.Table) -> pa.Table:
    """The counts over all training texts, for each block; the first row has the part's totals."""
    keys = [np.cumsum(_unpacked(k, size), dtype=np.uint64) for k, size in zip(asked["keys"], asked["size"])]
    n = np.concatenate([_unpacked(n, size).astype(np.uint32) for n, size in zip(asked["n"], asked["size"])])
    counts, tokens, words = np.empty(len(n), np.int64), 0, 0
    for at, distinct, where in _distinct(np.concatenate(keys)):
        sums = np.bincount(where, n[at], len(distinct)).astype(np.int64)
        single = sums[(distinct & np.uint64(1)) == 1]
        tokens, words = tokens + int(single.sum()), words + int((single > 0).sum())
        counts[at] = sums[where]
    ends = np.cumsum([len(k) for k in keys])
    found = [_packed(counts[e - len(k):e]) for k, e in zip(keys, ends)]
    rest = [0] * (len(keys) - 1)
    return pa.table({"block": asked["block"], "part": asked["part"], "size": asked["size"],
                     "counts": pa.array(found, pa.binary()), "tokens": pa.array([tokens, *rest]),
                     "words": pa.array([words, *rest])})


def _scores(table: pa.Table, text: str, counts: np.ndarray, total: int, scale: float) -> pa.Table:
    """The rows of a block with their scores; ``counts`` are those of its distinct n-grams in order."""
    keys, start = ngrams(table[text])
    n, before = np.empty(keys.size, np.int64), 0
    for at, distinct, where in _distinct(keys.ravel()):
        n[at] = counts[before + where]
        before += len(distinct)
    n = n.reshape(keys.shape)
    plain = p = (n[0] + SMOOTHING) / scale
    for length in range(1, ORDER):
        context = np.append(0, n[length - 1, :-1])
        p = np.where(keys[length] > 0, (n[length] + STRENGTH * p) / (context + STRENGTH), p)
    is_token = np.ones(len(p), bool)
    is_token[start] = False

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(is_token, values, 0), start)

    scored = {"n_tokens": per_text(is_token.astype(np.int64)), "n_known": per_text((n[0] > 0).astype(np.int64)),
              "train_tokens": np.full(len(start), total, np.int64), "base_score": per_text(np.log10(plain)), "score": per_text(np.log10(p))}
    kept = table.drop_columns([text, "_learn"])
    return pa.table([*kept.columns, *map(pa.array, scored.values())], [*kept.column_names, *scored])


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """What is checkpointed meanwhile leaves no shuffle files: the n-grams take more disk than their texts."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def log_probabilities(docs: DataFrame, learn: Column, text: str = "text") -> DataFrame:
    """Score all texts under a model of those rows where ``learn`` is true.

    Per row of ``docs``: its columns but ``text``, n_tokens, n_known, train_tokens, base_score, score.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.withColumn("_learn", F.coalesce(learn, F.lit(False)).cast("int"))
    blocks = (marked.mapInArrow(lambda batches: _blocks(batches, text), "size long, rows binary")
              .withColumn("block", F.monotonically_increasing_id()).checkpoint())
    parts = (blocks.agg(F.sum("size")).first()[0] or 0) // PART_BYTES + 1
    with _shuffles_removed(docs.sparkSession):
        asked = blocks.select("block", "rows").mapInArrow(lambda batches: _questions(batches, text, parts),
                                                          "part long, block long, size long, keys binary, n binary")
        answers = asked.groupBy("part").applyInArrow(
            _answers, "block long, part long, size long, counts binary, tokens long, words long").checkpoint()
    total, distinct = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    scale = total + SMOOTHING * (distinct + 1)

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("part")
        counts = [_unpacked(c, size).view(np.int64) for c, size in zip(found["counts"], found["size"])]
        return _scores(_table(block["rows"][0]), text, np.concatenate(counts), total, scale)

    schema = StructType([f for f in docs.schema if f.name != text])
    for name, kind in (("n_tokens", LongType()), ("n_known", LongType()), ("train_tokens", LongType()),
                       ("base_score", DoubleType()), ("score", DoubleType())):
        schema = schema.add(name, kind)
    return (blocks.select("block", "rows").groupBy("block")
            .cogroup(answers.select("block", "part", "size", "counts").groupBy("block")).applyInArrow(score, schema))


def language_model_query(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its log-probability, from a model that never saw a tenth of the documents."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", (fold(10) == 0).alias("held_out"))
    return log_probabilities(docs, ~F.col("held_out"))
