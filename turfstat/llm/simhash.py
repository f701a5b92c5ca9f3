"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each is set if it is set in over half of the hashes of
the document's runs of three words (A to Z in lower case, repeats counted; a shorter text is
one run).  Documents whose fingerprints differ in at most two bits are linked, and linked
documents form groups.

1. Equal fingerprints are one node from here on.
2. Fingerprints are cut into five pieces.  Two that differ in at most two bits agree in at
   least three pieces, so every choice of three pieces makes a block key, and fingerprints
   that share a key are compared bit by bit.
3. A block with more than ``FEW`` fingerprints, as a large group of near copies makes, is not
   compared pair by pair.  Each of its members names itself and the 64 fingerprints one bit
   away.  Two members name a common one exactly if at most two bits set them apart, so
   linking the members that name the same one links what all pairs would.

A text without words has the fingerprint zero and is linked like any other.  Rows that repeat
a doc_id are separate rows; a group is named by its least id, null only if it has no other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from turfstat.operators.components import connected_components
from turfstat.session import ensure_checkpoint_dir

SHINGLE = 3
SEED = 42
DISTANCE = 2
# First bit and width of each piece of a fingerprint.
PIECES = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
FEW = 16
# Bytes of a text whose words are held at a time.
STRETCH = 1 << 20
BLANK = re.compile(rb"[\t-\r ]")


def word_runs(text: bytes) -> Iterator[list[bytes]]:
    """The runs of three words of a text, a stretch of it at a time."""
    at, carried, whole = 0, [], True
    while at < len(text):
        cut = BLANK.search(text, at + STRETCH)
        end = cut.start() if cut else len(text)
        words = carried + text[at:end].split()
        at, carried = end, words[1 - SHINGLE:]
        if len(words) >= SHINGLE:
            whole = False
            yield [b" ".join(run) for run in zip(*(words[i:] for i in range(SHINGLE)))]
    if whole and carried:
        yield [b" ".join(carried)]


def fingerprint(text: bytes) -> int:
    """The fingerprint as a signed 64-bit integer."""
    ones, runs = np.zeros(64, np.int64), 0
    for stretch in word_runs(text.lower()):
        hashes = np.array([xxhash.xxh64_intdigest(run, SEED) for run in stretch], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        runs += len(hashes)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<i8")[0])


@F.arrow_udf(LongType())
def simhash(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fingerprints of a text column; a null counts as a text without words."""
    for batch in texts:
        yield pa.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch], pa.int64())


def block_keys(of: Column) -> Column:
    """One key for each choice of pieces in which close fingerprints can agree."""
    keys = []
    for number, pieces in enumerate(combinations(PIECES, len(PIECES) - DISTANCE)):
        mask = reduce(int.__or__, (((1 << width) - 1) << first for first, width in pieces))
        keys.append(F.struct(F.lit(number).cast("byte").alias("pieces"), of.bitwiseAND(F.lit(_signed(mask))).alias("bits")))
    return F.array(*keys)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def close_pairs(fingerprints: DataFrame) -> DataFrame:
    """Pairs (a, b) of different fingerprints that link all within ``DISTANCE`` bits of each other.

    ``fingerprints`` holds each value of its column ``fingerprint`` once.
    """
    blocks = fingerprints.select("fingerprint", F.explode(block_keys(F.col("fingerprint"))).alias("block"))
    shared = blocks.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
    members = blocks.join(shared, "block").checkpoint()

    small = members.where(F.col("n") <= FEW)
    left, right = (small.select("block", F.col("fingerprint").alias(side)) for side in "ab")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE)
    pairs = left.join(right, (left["block"] == right["block"]) & near).select("a", "b")

    one_bit = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << i)) for i in range(64)))
    named = (members.where(F.col("n") > FEW).select("fingerprint").distinct()
             .select("fingerprint", F.explode(one_bit).alias("bit"))
             .select(F.col("fingerprint").alias("b"), F.col("fingerprint").bitwiseXOR(F.col("bit")).alias("named")))
    # At most 65 fingerprints can name the same one.
    met = named.select(F.min("b").over(Window.partitionBy("named")).alias("a"), "b").where("a < b")
    return pairs.unionByName(met).distinct()


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint (long) and component_id, the group's least doc_id."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", simhash("text").alias("fingerprint")).checkpoint()
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    groups = connected_components(close_pairs(nodes.select("fingerprint")), "a", "b")
    parts = (nodes.join(groups, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("part")))
    named = parts.join(parts.groupBy("part").agg(F.min("least").alias("component_id")), "part")
    return rows.join(named.select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_groups_query(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its fingerprint as 16 hexadecimal digits, and its group."""
    found = fingerprint_groups(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
