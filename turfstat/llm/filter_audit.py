"""Which order of quality filters removes what, for all orders of five filters at once.

Each document is tested against every filter once, which gives a mask of failed filters.
Documents count by part of the corpus (their language), mask and label, so what is left are
some hundred cells however large the corpus is.  Each cell then folds across the array of all
120 orders: step by step it is still there, removed here, or removed earlier.  The fold gives
600 structs (an order, a step), weighted with the cell's documents, and the structs of all
cells of a part are summed element by element.

The filters, by letter; a document fails

- A with fewer than 100 words,
- B if fewer than 80% of its words are distinct,
- C if more than 10% of its characters are A to Z,
- D if it holds any of ``#$%&*|``,
- E if a smaller doc_id has the same text, whatever becomes of that document.

A null text is empty, and equal to other empty texts.  A null language makes a part of its own
with an empty name.  A row without a doc_id comes after all others.  Rows that repeat a doc_id
are separate documents that do not duplicate each other.  A document counts as labelled if any
label row of its id says so.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.session import ensure_checkpoint_dir

FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10
BLANKS = r"[\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

# The structs of one cell: all steps of all orders.  ``gone``: an earlier step removed the cell.
STEPS = f"""
flatten(transform(orders, o -> aggregate(
    sequence(1, {len(FILTERS)}),
    named_struct('gone', false, 'steps', cast(array() as array<struct<
        filter_order: string, step: int, {", ".join(f"{c}: bigint" for c in COUNTS)}>>)),
    (state, step) -> named_struct(
        'gone', state.gone or {(fails := f"getbit(mask, instr('{FILTERS}', substr(o, step, 1)) - 1) = 1")},
        'steps', concat(state.steps, array(named_struct(
            'filter_order', o,
            'step', step,
            'kept', if(state.gone or {fails}, 0L, n),
            'removed', if(not state.gone and {fails}, n, 0L),
            'redundant', if(state.gone and {fails}, n, 0L),
            'unique_fails', if({fails} and bit_count(mask) = 1, n, 0L),
            'good_lost', if(not state.gone and {fails} and good, n, 0L),
            'toxic_lost', if(not state.gone and {fails} and toxic, n, 0L))))),
    state -> state.steps)))"""


def failed_filters(text: Column) -> Column:
    """Bit i is set if the text alone fails the i-th of the first four filters."""
    words = F.array_remove(F.split(text, BLANKS), "")
    failed = [F.size(words) < LEAST_WORDS,
              F.size(F.array_distinct(words)) * 100 < F.size(words) * LEAST_DISTINCT,
              F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * MOST_CAPITALS,
              F.regexp_like(text, F.lit("[#$%&*|]"))]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part, mask of failed filters and label: part, mask, good, toxic, n."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("same"),
                       failed_filters(text).alias("mask")).checkpoint()
    # Joined by text and id, so that many copies of one text do not meet in one task.
    first = rows.groupBy("same").agg(F.min("doc_id").alias("first")).withColumnRenamed("same", "of")
    repeats = F.when(F.col("of").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    labelled = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (rows.join(first, (F.col("same") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
            .join(labelled, F.col("doc_id") == F.col("labelled"), "left")
            .groupBy("part", (F.col("mask") + repeats).alias("mask"), F.coalesce("good", F.lit(False)).alias("good"),
                     F.coalesce("toxic", F.lit(False)).alias("toxic"))
            .agg(F.count("*").alias("n")))


def order_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, order and step: the documents kept, removed, and so on, and the filter's part in all orders.

    ``docs`` needs doc_id, text and lang, ``labels`` doc_id, quality and toxic.  ``shapley``
    sums what the step's filter removes over all orders, whatever its place.
    """
    orders = F.array(*(F.lit("".join(o)) for o in permutations(FILTERS)))
    steps = cells(docs, labels).withColumn("orders", orders).select("part", F.inline(F.expr(STEPS)))
    summed = steps.groupBy("part", "filter_order", "step").agg(*(F.sum(c).alias(c) for c in COUNTS))
    # A part has 600 of these rows.
    same_filter = Window.partitionBy("part", F.substr("filter_order", "step", F.lit(1)))
    return summed.withColumn("shapley", F.sum("removed").over(same_filter))


def order_audit_query(spark: SparkSession, base: str) -> DataFrame:
    """The audit of all documents."""
    return order_audit(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
