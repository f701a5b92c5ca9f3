"""Exact search for the largest inner products among integer vectors, in length buckets.

1. Vectors are grouped by length into buckets whose lengths differ by at most a fifth, and
   large buckets are split evenly into blocks.
2. Each query first meets the ``SEEDS`` longest vectors; its k-th best product with them is
   a score that the final k must reach.
3. With that score, a bucket's greatest length gives the least cosine at which one of its
   vectors can still qualify.  If it is above 1 the query skips the bucket.  If it is high,
   the query's largest coordinate confines the same coordinate of every match, and only
   vectors in that range are multiplied; if it is low, only sufficiently long ones are.
4. The products of what is left are computed exactly, and the best k of all blocks are kept.

Queries and vectors meet block by block, so a task holds one block of each.

Vectors that are null or hold a null or non-finite component take no part, neither do rows
without an id.  Shorter vectors count as filled up with zeros.  Rows that repeat an id are
separate rows: each is a candidate of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from turfstat.session import ensure_checkpoint_dir

K = 20
SCALE = 64
SEEDS = 2048
QUERIES, VECTORS = 1024, 8192  # rows in a block of each
BUCKETS_PER_DOUBLING = 4
HIGH_COSINE = 0.5
EXACT = float(1 << 53)
LEAST = -(1 << 63)


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """Components as ``floor(scale * x)``; null if the vector or a component is missing or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond 64 bits stop at their limits."""
    bound = np.linalg.norm(vectors.astype(float), axis=1).max(initial=0) * np.linalg.norm(query.astype(float))
    if bound < EXACT:
        return (vectors.astype(float) @ query.astype(float)).astype(np.int64)
    return np.clip(vectors.astype(object) @ query.astype(object), LEAST, -LEAST - 1).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))[:k]


class Block:
    """Vectors of one length bucket, longest first."""

    def __init__(self, table: pa.Table):
        vectors = _matrix(table["v"])
        lengths = np.linalg.norm(vectors.astype(float), axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.vectors, self.lengths = vectors[order], lengths[order]
        self.rows, self.ids = (table[c].to_numpy()[order] for c in ("row", "vec_id"))
        self.floats = self.vectors.astype(float)
        self.unit = self.floats / np.maximum(self.lengths, 1e-300)[:, None]
        self.longest = self.lengths[:1].max(initial=0)

    def qualifying(self, query: np.ndarray, least: int) -> np.ndarray:
        """Positions of all vectors whose product with ``query`` can reach ``least``."""
        length = float(np.linalg.norm(query.astype(float)))
        if least <= 0 or not length:
            return np.arange(len(self.ids))
        cosine = least / (length * max(self.longest, 1e-300)) * (1 - 1e-9)
        if cosine > 1:
            return np.zeros(0, np.int64)
        long_enough = np.searchsorted(-self.lengths, -least / length * (1 - 1e-9), "right")
        if cosine < HIGH_COSINE:
            return np.arange(long_enough)
        focus = int(np.abs(query).argmax())
        # Matches lie in a cone around the query, which bounds their part along its main axis.
        part = abs(query[focus]) / length
        reach = np.sqrt((1 - cosine ** 2) * max(0.0, 1 - part ** 2)) + 1e-9
        there = self.unit[:long_enough, focus] * np.sign(query[focus])
        return np.flatnonzero((there >= part * cosine - reach) & (there <= (1.1 if part >= cosine else part * cosine + reach)))

    def search(self, query: np.ndarray, row: int, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(positions, scores) of the best k vectors that reach ``least``, the query's own row left out."""
        width = min(self.vectors.shape[1], len(query))
        at = self.qualifying(query, least)
        if self.longest * np.linalg.norm(query.astype(float)) < EXACT:
            scores = (self.floats[at, :width] @ query[:width].astype(float)).astype(np.int64)
        else:
            scores = products(self.vectors[at, :width], query[:width])
        fits = (scores >= least) & (self.rows[at] != row)
        at, scores = at[fits], scores[fits]
        top = best(scores, self.ids[at], k)
        return at[top], scores[top]


def search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    found = {c: [] for c in ("query_row", "query_id", "vec_id", "score")}
    if len(queries) and len(vectors):
        block = Block(vectors)
        for query, row, vec_id, least in zip(_matrix(queries["v"]), *(queries[c].to_numpy() for c in ("row", "vec_id", "least"))):
            at, scores = block.search(query, row, least, k)
            found["query_row"].append(np.full(len(at), row))
            found["query_id"].append(np.full(len(at), vec_id))
            found["vec_id"].append(block.ids[at])
            found["score"].append(scores)
    return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.int64()) for c, v in found.items()})


def top_products(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The k best partners of every query row: query_id, rank, vec_id, score.

    ``vectors`` holds vec_id and v (array of long); a row is a query where ``is_query`` is true.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = (vectors.where(F.col("v").isNotNull() & F.col("vec_id").isNotNull())
            .select("vec_id", "v", F.coalesce(is_query, F.lit(False)).alias("asks"), length.alias("length"))
            .withColumn("bucket", F.ceil(F.log2(F.col("length") + 1) * BUCKETS_PER_DOUBLING).cast("int"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())

    # There are a few buckets for each doubling of the length, so at most some hundred.
    buckets = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.max("length").alias("longest"),
                                         F.count(F.when(F.col("asks"), 1)).alias("queries")).collect()
    blocks = {b["bucket"]: -(-b["n"] // VECTORS) for b in buckets}
    query_blocks = max(1, -(-sum(b["queries"] for b in buckets) // QUERIES))

    seeds = rows.orderBy(F.col("length").desc(), "row").limit(SEEDS).select("row", "vec_id", "v").toArrow()
    shared = spark.sparkContext.broadcast(seeds)

    @F.arrow_udf(LongType())
    def seed_score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        block = Block(shared.value) if len(shared.value) > k else None
        for row, v in batches:
            if block is None:
                yield pa.array([LEAST] * len(row), pa.int64())
            else:
                found = (block.search(q, r, LEAST, k)[1] for q, r in zip(_matrix(pa.chunked_array([v])), row.to_numpy()))
                yield pa.array([int(s[-1]) for s in found], pa.int64())

    queries = rows.where("asks").select("row", "vec_id", "v", "length", seed_score("row", "v").alias("least"),
                                        F.pmod(F.xxhash64("row"), F.lit(query_blocks)).alias("query_block"))
    reach = [F.struct(F.lit(b["bucket"]).alias("bucket"), F.lit(blocks[b["bucket"]]).alias("blocks"),
                      F.lit(b["longest"]).alias("longest")) for b in buckets]
    if not reach:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    asked = (queries.select("*", F.inline(F.array(*reach))).where(F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("least"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", "block", "query_block", "row", "vec_id", "v", "least"))
    splits = F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair))
    offered = rows.select("bucket", F.pmod(F.xxhash64("row"), splits[F.col("bucket")]).cast("int").alias("block"),
                          F.explode(F.expr(f"sequence(0L, {query_blocks - 1}L)")).alias("query_block"),
                          # Names of their own: both sides come from ``rows``, and Spark drops columns by identity.
                          F.col("row").alias("offered_row"), F.col("vec_id").alias("offered_id"), F.col("v").alias("offered_v"))
    place = ("bucket", "block", "query_block")

    def search(key: tuple, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        offered = dict(zip(("row", "vec_id", "v"), map(vectors.column, ("offered_row", "offered_id", "offered_v"))))
        return search_block(queries, pa.table(offered), k)

    found = asked.groupBy(*place).cogroup(offered.groupBy(*place)).applyInArrow(
        search, "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def vector_search_query(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best partners of every twentieth vector."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", scaled(F.col("embedding")).alias("v"))
    return top_products(vectors, F.col("vec_id") % 20 == 0)
