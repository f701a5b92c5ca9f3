"""Near-duplicate documents by b-bit MinHash, confirmed on the full shingle sets.

A document's set holds its distinct runs of five words (A to Z in lower case); a shorter
text is one run.  Documents are near-duplicates if their sets share at least 75% of their
union, and linked documents form groups.

1. One pass over the texts gives each document the size and a hash of its set, 32 band keys
   of four minima each, and the two lowest bits of all 1024 minima, packed into 32 integers.
   From here on, documents with equal sets are one node.
2. Nodes that share a band key are candidates.  Each is compared with one node of its key
   only, the hub; keys choose it in ``HUBS`` different ways, so a large group of near copies
   has a few hubs, and each member a pair with each of them.
3. The bits of two nodes agree where the minima do, and in a quarter of the other places;
   with that corrected, their count estimates the similarity.  Pairs whose estimate is well
   below the threshold go.  Each node's ``FIRST`` best pairs are confirmed on their full sets.
4. Where a key still holds several unconnected groups, its nodes outside the largest group
   are compared with all of the key's nodes that they are not yet connected with.  A pair that
   shares several keys is compared at the least of them.

Two documents at the threshold share no band key, and so stay unlinked unless others link
them, with a probability of 5 in a million; at a similarity of 0.8, of 5 in 100 million.

A text without words has an empty set and is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from turfstat.llm.words import Texts, lists, mix, slices
from turfstat.operators.components import connected_components
from turfstat.session import ensure_checkpoint_dir

SHINGLE = 5
PERCENT = 75
BANDS, ROWS = 32, 4
HASHES, BITS = 1024, 2
# Estimates of pairs at the threshold miss it by more than this once in 100,000 pairs.
MARGIN = 0.07
HUBS = 4
FIRST = 4
# Largest table of document ids that is sent to every executor (8 bytes each).
MOST_SENT = 2_000_000
# Shingles of the sets that are compared in one task (8 bytes each).
BLOCK = 500_000
# Bytes of texts whose shingles are held at a time.
SLICE = 1 << 19

SKETCH = (StructType().add("n_shingles", LongType()).add("set", LongType())
          .add("bits", ArrayType(LongType())).add("bands", ArrayType(LongType())))
SHINGLES = StructType().add("set", LongType()).add("shingles", ArrayType(LongType()))


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingles of every text, one after the other; how many each has).

    A shingle is 48 bits of its hash, which leaves room for the text's position in the run,
    so that one sort serves all texts.
    """
    first, text = texts.windows(SHINGLE)
    short = np.flatnonzero((texts.counts > 0) & (texts.counts < SHINGLE))
    start = np.concatenate([first, texts.first[short]])
    end = np.concatenate([first + SHINGLE, texts.first[short + 1]])
    owner = np.concatenate([text, short]).astype(np.uint64)
    keyed = np.sort(texts.words.spans(start, end) >> np.uint64(16) | owner << np.uint64(48))
    keyed = keyed[np.flatnonzero(np.diff(keyed, prepend=~keyed[:1]))]
    sizes = np.bincount((keyed >> np.uint64(48)).astype(np.int64), minlength=len(texts))
    return keyed & np.uint64((1 << 48) - 1), sizes


def set_hashes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash per set, whatever the order of its members; 0 for empty sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return np.where(sizes > 0, mix((sums[ends] - sums[ends - sizes]) ^ mix(sizes.astype(np.uint64))), 0).view(np.int64)


def signature(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(packed low bits of the HASHES minima, BANDS keys) of each set, a row per set; no set may be empty.

    Each minimum is packed, or mixed into its band's key, at once: only the result is held.
    """
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)
    terms = rng.integers(0, 1 << 32, HASHES, np.uint32)
    short = mix(shingles).astype(np.uint32)
    starts = np.cumsum(sizes) - sizes
    each = 64 // BITS
    bits = np.zeros((HASHES // each, len(sizes)), np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[:, None] * np.ones(len(sizes), np.uint64)
    for i in range(HASHES if len(sizes) else 0):
        least = np.minimum.reduceat(short * factors[i] + terms[i], starts)
        band = i // ROWS
        if band < BANDS:
            keys[band] = mix(keys[band] * np.uint64(0x9E3779B97F4A7C15) + least)
        bits[i // each] |= (mix(least.astype(np.uint64)) & np.uint64((1 << BITS) - 1)) << np.uint64(i % each * BITS)
    return bits.T, keys.T


@F.arrow_udf(SKETCH)
def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size and hash of the shingle set, packed low bits and band keys of a text column."""
    longs = pa.list_(pa.int64())
    kind = pa.struct([("n_shingles", pa.int64()), ("set", pa.int64()), ("bits", longs), ("bands", longs)])
    for batch in batches:
        for _, texts in slices(batch, lower=True, most=SLICE):
            shingles, sizes = shingle_sets(texts)
            filled = sizes > 0
            columns = [lists(values.reshape(-1).view(np.int64), filled * values.shape[1], pa.int64())
                       for values in signature(shingles, sizes[filled])]
            keys = pa.array(set_hashes(shingles, sizes), mask=~filled)
            yield pa.StructArray.from_arrays([pa.array(sizes), keys, *columns], fields=list(kind))


@F.arrow_udf(SHINGLES)
def full_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Hash and members of the shingle set of a text column."""
    kind = pa.struct([("set", pa.int64()), ("shingles", pa.list_(pa.int64()))])
    for batch in batches:
        for _, texts in slices(batch, lower=True, most=SLICE):
            shingles, sizes = shingle_sets(texts)
            yield pa.StructArray.from_arrays(
                [pa.array(set_hashes(shingles, sizes), mask=sizes == 0), lists(shingles.view(np.int64), sizes, pa.int64())],
                fields=list(kind))


# Conditions on the result would else be tested on every text, in a second pass with workers of its own.
full_set = full_set.asNondeterministic()


def _similarity(a: Column, b: Column) -> Column:
    """Estimate for two nodes (n_shingles, bits); null if their sizes or bits rule a match out."""
    size = F.least(a["n_shingles"], b["n_shingles"]) * 100 >= F.greatest(a["n_shingles"], b["n_shingles"]) * PERCENT
    # A difference in either bit of a minimum ends up in the lower one.
    differ = F.aggregate(F.zip_with(a["bits"], b["bits"], lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda n, x: n + F.bit_count(
        x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))))
    chance = 1 / (1 << BITS)
    estimate = (1 - differ / HASHES - chance) / (1 - chance)
    return F.when(size, F.when(estimate >= PERCENT / 100 - MARGIN, estimate))


def _likeliest(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Of the pairs (a, b) of nodes, the ``FIRST`` of each b with the best estimates, if a match is possible."""
    sketches = nodes.select(F.col("set").alias("s"), F.struct("n_shingles", "bits").alias("k"))
    left = sketches.select(F.col("s").alias("a"), F.col("k").alias("ka"))
    right = sketches.select(F.col("s").alias("b"), F.col("k").alias("kb"))
    estimated = (pairs.join(right, "b").join(left, "a").select("a", "b", _similarity(F.col("ka"), F.col("kb")).alias("estimate"))
                 .where("estimate is not null"))
    order = Window.partitionBy("b").orderBy(F.col("estimate").desc(), "a")
    return estimated.withColumn("place", F.row_number().over(order)).where(F.col("place") <= FIRST).select("a", "b")


def confirmed_pairs(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """The pairs (a, b) whose sets, given as (set, shingles), reach the threshold."""
    if not len(pairs):
        return pairs.select(["a", "b"])
    lists_, names = sets["shingles"].combine_chunks(), sets["set"].to_numpy()
    shingles, ends = lists_.flatten().to_numpy(), np.cumsum(pc.list_value_length(lists_).to_numpy())
    of = dict(zip(names.tolist(), np.split(shingles, ends[:-1])))

    def similar(a: np.ndarray, b: np.ndarray) -> bool:
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return shared * 100 >= (len(a) + len(b) - shared) * PERCENT

    return pairs.select(["a", "b"]).filter(pa.array([similar(of[a], of[b]) for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())]))


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose full sets reach the threshold.  ``docs``: doc_id and text.

    Only one document of each node in question is read again.  Sets meet in blocks of about
    ``BLOCK`` shingles: one goes to each block in which it has a partner, not to each partner.
    """
    pairs = pairs.checkpoint()
    asked = pairs.select(F.col("a").alias("set")).distinct().union(pairs.select("b").distinct()).distinct().join(nodes, "set").select(
        F.col("doc_id").alias("asked"), "n_shingles").checkpoint()
    blocks = F.lit(-(-(asked.agg(F.sum("n_shingles")).first()[0] or 1) // BLOCK))
    asked = asked.select("asked").distinct()
    if asked.count() <= MOST_SENT:
        asked = F.broadcast(asked)
    sets = (docs.join(asked, docs["doc_id"].eqNullSafe(F.col("asked")), "left_semi").select(full_set(docs["text"]).alias("f"))
            .select("f.*").dropDuplicates(["set"]))
    placed = pairs.select("a", "b", F.pmod("a", blocks).alias("i"), F.pmod("b", blocks).alias("j"))
    needed = reduce(DataFrame.union, (placed.select(F.col("i").alias("of_i"), F.col("j").alias("of_j"), F.col(end).alias("set")).distinct()
                                      for end in "ab")).distinct().join(sets, "set")
    return placed.groupBy("i", "j").cogroup(needed.groupBy("of_i", "of_j")).applyInArrow(confirmed_pairs, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept, text_hash.

    ``component_id`` is the least doc_id of the group; ``kept`` marks that document.  Rows
    that repeat a doc_id with an equal text are all marked alike; groups of null ids only
    keep null ids.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch("text").alias("k")).select("doc_id", "text_hash", "k.*").checkpoint()
    nodes = rows.where("set is not null").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("bits").alias("bits"), F.first("bands").alias("bands")).checkpoint()

    banded = nodes.select(F.explode("bands").alias("key"), "set")
    hub = F.min(F.struct(F.xxhash64("set", F.pmod("key", F.lit(HUBS))).alias("h"), "set"))["set"]
    shared = banded.groupBy("key").agg(hub.alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = banded.join(shared.select("key", "hub"), "key").checkpoint()
    stars = members.where("set != hub").select(F.col("hub").alias("a"), F.col("set").alias("b")).distinct()
    links = _confirmed(_likeliest(stars, nodes), nodes, docs).checkpoint()
    groups = connected_components(links, "a", "b")

    grouped = (members.select("key", "set").join(groups, F.col("set") == F.col("node"), "left")
               .select("key", "set", F.coalesce("component", "set").alias("part")))
    parts = grouped.groupBy("key", "part").agg(F.count("*").alias("n"))
    split = parts.groupBy("key").agg(F.max_by("part", "n").alias("main"), F.count("*").alias("parts")).where("parts > 1")
    open_keys = grouped.join(split.select("key", "main"), "key").join(nodes.select("set", "n_shingles", "bits", "bands"), "set").checkpoint()
    left = open_keys.where("part != main").select("key", F.struct("set", "part", "n_shingles", "bits", "bands").alias("x"))
    right = open_keys.select("key", F.struct("set", "part", "main", "n_shingles", "bits", "bands").alias("y"))
    x, y = F.col("x"), F.col("y")
    new = (x["part"] != y["part"]) & ((y["part"] == y["main"]) | (x["set"] < y["set"])) & _similarity(x, y).isNotNull()
    once = left["key"] == F.array_min(F.array_intersect(x["bands"], y["bands"]))
    across = (left.join(right, (left["key"] == right["key"]) & new & once)
              .select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")))
    links = links.unionByName(_confirmed(across, nodes, docs))

    groups = connected_components(links, "a", "b")
    labels = nodes.select("set", "doc_id").join(groups, F.col("set") == F.col("node"), "left").select(
        "set", "doc_id", F.coalesce("component", "set").alias("part"))
    least = labels.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    named = labels.join(least, "part").select("set", "component_id")
    found = rows.select("doc_id", "text_hash", "n_shingles", "set").join(named, "set", "left")
    component = F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
                        "text_hash")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group; same columns.  Of rows with the same doc_id and text one stays."""
    kept = (near_duplicate_groups(docs).where("kept").groupBy(F.col("doc_id").alias("kept_id"), "text_hash")
            .agg(F.count("*").alias("times")).checkpoint())
    if kept.count() <= MOST_SENT:
        kept = F.broadcast(kept)
    found = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["text_hash"]))
    own = [docs[c] for c in docs.columns]
    return found.where(kept["times"] == 1).select(*own).unionByName(
        found.where(kept["times"] > 1).select(*own).dropDuplicates(["doc_id", "text"]))


def near_duplicates_query(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the size of its shingle set, its group, and whether it is the one to keep."""
    return near_duplicate_groups(spark.read.parquet(f"{base}/documents.parquet"))
