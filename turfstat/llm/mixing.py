"""Mix text sources to target weights by taking each document a whole number of times.

Every source has a target number of words, hence every document of it the same fractional
number of copies.  Whole copies are taken outright.  What is left is a probability per
document, and pivotal rounding makes these 0 or 1 without changing a source's words: two
documents trade probability mass, in a direction drawn at random so that each keeps its
expected share, until one of them is decided; the other goes on to the next partner.

Documents meet in blocks of about ``BLOCK`` documents of one source.  A block leaves one
undecided document, and these meet again in blocks of the next level, as in a reduction
tree, so that no task ever holds a whole source.  The one document that is left of a source
goes to the nearer side.  Documents that make up over 1/32 of their source are decided before
the others, which then make up for the difference: a source misses its target by at most half
of its largest other document.

A null text counts as empty, a null source as a source of its own, ordered last.  Rows that
agree in identifier, source and size are decided together.  The draws are hashes of the
identifiers, so a rerun takes the same documents.  Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.session import ensure_checkpoint_dir

BLOCK = 64
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Documents over this part of their source are decided first.
LARGE = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    The sum of all sizes is shared by weight; weights repeat over the sources in code point
    order.  No target exceeds ``most`` times its source; the excess is shared again by
    weight among the others.  Sources fill up in the order of that limit per weight, so one
    running sum finds the share at which the rest of them is served in full.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn))
    limited = (weighed.withColumn("limit", F.col("source_size") * float(most))
               .withColumn("per_weight", F.col("limit") / F.col("weight")))
    filling = everything.orderBy("per_weight", F.col("source").asc_nulls_last())
    so_far = filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.sum("source_size").over(everything) - F.sum("limit").over(so_far) + F.col("limit")
    share = left / (F.sum("weight").over(everything) - F.sum("weight").over(so_far) + F.col("weight"))
    shared = limited.withColumn("share", share).withColumn("place", F.row_number().over(filling))
    served = F.when(F.col("share") <= F.col("per_weight"), F.struct("place", "share"))
    return (shared.withColumn("share", F.min(served).over(everything)["share"])
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("share") * F.col("weight"), F.col("limit"))).alias("target")))


def _draw(*of: Column) -> Column:
    """A number in [0, 1) that depends on the given columns alone."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 40)) / float(1 << 40)


def _trade(left: Column, right: Column) -> tuple[Column, Column]:
    """Two documents trade mass until one is decided: (the decided one, the other)."""
    total = left["mass"] + right["mass"]
    low, high = F.greatest(F.lit(0.0), total - right["size"]), F.least(left["size"], total)
    up = _draw(left["doc_id"], left["size"], right["doc_id"], right["size"]) * (high - low) < left["mass"] - low
    mass = F.when(up, high).otherwise(low)

    def holding(doc: Column, mass: Column) -> Column:
        return F.struct(doc["doc_id"].alias("doc_id"), doc["rows"].alias("rows"), doc["size"].alias("size"), mass.alias("mass"))

    # ``left`` ends at one of its own borders, or else at the one that empties or fills ``right``.
    decided = (mass <= 0) | (mass >= left["size"])
    a, b = holding(left, mass), holding(right, total - mass)
    return F.when(decided, a).otherwise(b), F.when(decided, b).otherwise(a)


def _rounded(docs: DataFrame, most_docs: int) -> DataFrame:
    """Add ``extra`` (0 or 1) to documents with ``mass`` = size times probability."""
    item = F.struct("doc_id", "rows", "size", "mass")
    level, width, decided = docs, BLOCK, []
    while True:
        blocks = F.greatest(F.lit(1), F.ceil(F.col("source_docs") / width))
        groups = (level.withColumn("block", F.pmod(F.xxhash64("doc_id", "size", F.lit(width)), blocks))
                  .groupBy("source", "source_docs", "block").agg(F.sort_array(F.collect_list(item)).alias("items")))

        def step(state: Column, doc: Column) -> Column:
            done, other = _trade(state["open"], doc)
            return F.struct(F.concat(state["done"], F.array(done)).alias("done"), other.alias("open"))

        first = F.struct(F.slice("items", 1, 0).alias("done"), F.element_at("items", 1).alias("open"))
        met = (groups.select("source", "source_docs", F.aggregate(F.slice("items", 2, F.size("items")), first, step).alias("r"))
               .select("source", "source_docs", "r.done", "r.open").checkpoint())
        decided.append(met.select("source", F.explode("done").alias("d")))
        level = met.select("source", "source_docs", "open.*")
        if width >= most_docs:
            break
        width *= BLOCK
    decided.append(level.select("source", item.alias("d")))
    return (reduce(DataFrame.unionByName, decided)
            .select("source", "d.doc_id", "d.rows", "d.size", (F.col("d.mass") * 2 >= F.col("d.size")).cast("int").alias("extra")))


def _taken(docs: DataFrame, most_docs: int) -> DataFrame:
    """Add ``copies`` to documents of which each source takes ``each`` on average."""
    words = (F.col("size") * F.col("rows")).cast("double")
    whole = F.floor("each")
    extra = _rounded(docs.where("size > 0").select("source", "source_docs", "doc_id", "rows", words.alias("size"),
                                                   (words * (F.col("each") - whole)).alias("mass")), most_docs)
    extra = extra.select(F.col("source").alias("s"), F.col("doc_id").alias("d"), F.col("rows").alias("r"),
                         F.col("size").alias("w"), "extra")
    same = (F.col("source").eqNullSafe(F.col("s")) & F.col("doc_id").eqNullSafe(F.col("d"))
            & (F.col("rows") == F.col("r")) & (words == F.col("w")))
    return docs.join(extra, same, "left").withColumn("copies", (whole + F.coalesce("extra", F.lit(0))).cast("int")).select(
        "source", "doc_id", "size", "rows", "source_size", "target", "copies")


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """How often each document is taken: source, doc_id, size, rows, source_size, target, copies.

    ``docs`` needs doc_id, source and text.  ``rows`` counts the rows that the line stands for.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    units = (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
             .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")).checkpoint())
    words = F.col("size") * F.col("rows")
    sizes = units.groupBy("source").agg(F.sum(words).alias("source_size"), F.count("*").alias("source_docs"))
    targets = source_targets(sizes.select("source", "source_size"), weights, most)
    shares = (_by_source(sizes, targets.drop("source_size"))
              .withColumn("each", _rate(F.col("target"), F.col("source_size"), most)).checkpoint())
    most_docs = shares.agg(F.max("source_docs")).first()[0] or 0
    sized = _by_source(units, shares)

    # What the few large documents take too much or too little, the rest of the source makes up for.
    is_large = words * LARGE > F.col("source_size")
    # A source has fewer than LARGE of them: they share one block and trade with each other.
    large = _taken(sized.where(is_large).withColumn("source_docs", F.lit(LARGE - 1)), LARGE).checkpoint()
    gone = large.groupBy("source").agg(F.sum(words * F.col("copies")).alias("taken"), F.sum(words).alias("gone"))
    rest = _by_source(sized.where(~is_large), gone, "left").fillna(0, ["taken", "gone"]).withColumn(
        "each", _rate(F.col("target") - F.col("taken"), F.col("source_size") - F.col("gone"), most))
    return large.unionByName(_taken(rest, most_docs))


def _rate(words: Column, of: Column, most: float) -> Column:
    return F.when(of > 0, F.greatest(F.lit(0.0), F.least(F.try_divide(words, of), F.lit(float(most))))).otherwise(0.0)


def _by_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, where null equals null."""
    named = right.withColumnRenamed("source", "of")
    return left.join(named, F.col("source").eqNullSafe(F.col("of")), how).drop("of")


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """The documents, each row repeated as often as the mix takes it; same columns."""
    plan = mix_plan(docs, weights, most).where("copies > 0").select(
        F.col("source").alias("of"), F.col("doc_id").alias("id"), F.col("size").alias("words"), "copies")
    # Rows travel as structs, so their columns may have any name.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = (F.col("row.source").eqNullSafe(F.col("of")) & F.col("row.doc_id").eqNullSafe(F.col("id"))
            & (word_count(F.col("row.text")) == F.col("words")))
    return rows.join(plan, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_query(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    plan = mix_plan(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "source", "text"))
    return (plan.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
