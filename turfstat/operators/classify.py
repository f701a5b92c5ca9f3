"""Service classification of work-order and material rows.

A row's service comes from the event lookup when its event name hits a lookup key
(text compared ignoring case and trailing spaces), even if the stored label is NULL.
Otherwise the first keyword the event name contains, in the order lawn, flowerbed,
pest, tree, gives the capitalised label, and everything else is ``other``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfstat.functions.text import comparison_key

# Keyword fallback, tested in this order: (substring of the lower-cased event, label).
SERVICE_KEYWORDS = [("lawn", "Lawn"), ("flowerbed", "Flowerbed"), ("pest", "Pest"), ("tree", "Tree")]
DEFAULT_SERVICE = "other"
# A material row takes a label only if none of these is NULL.
MATERIAL_KEYS = ["wonumber", "eventname", "itemdescription", "useunit"]


def reduce_lookup(mapping: DataFrame) -> DataFrame:
    """One label per event key: the least non-NULL service_type, NULL when all are NULL."""
    return (mapping.where(F.col("event").isNotNull())
            .groupBy(comparison_key("event").alias("_event_key"))
            .agg(F.min("service_type").alias("_lookup_label")))


def keyword_service(event: Column) -> Column:
    low = F.lower(event)
    expr = None
    for word, label in SERVICE_KEYWORDS:
        cond = F.contains(low, F.lit(word))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_SERVICE))


def classify(df: DataFrame, mapping: DataFrame, event_col: str = "eventname", lower_lookup: bool = False,
             required: list[str] | None = None, out_col: str = "service") -> DataFrame:
    """Add ``out_col`` with the service label of each row.

    ``lower_lookup`` lower-cases lookup labels (materials); ``required`` lists columns
    that must all be non-NULL for a row to get any label.
    """
    # The lookup is reduced to one row per key first.  Spark broadcasts it only while its
    # size (file statistics when planning, measured size under AQE) stays below
    # spark.sql.autoBroadcastJoinThreshold; a larger lookup is sort-merge joined instead.
    lookup = reduce_lookup(mapping).withColumn("_hit", F.lit(True))
    keyed = df.withColumn("_event_key", comparison_key(event_col))
    joined = keyed.join(lookup, "_event_key", "left")
    label = F.col("_lookup_label")
    if lower_lookup:
        label = F.lower(label)
    service = F.when(F.col("_hit"), label).otherwise(keyword_service(F.col(event_col)))
    if required:
        complete = F.lit(True)
        for c in required:
            complete = complete & F.col(c).isNotNull()
        service = F.when(complete, service)
    return joined.withColumn(out_col, service).drop("_event_key", "_lookup_label", "_hit")


def label_work_orders(work: DataFrame, mapping: DataFrame) -> DataFrame:
    return classify(work, mapping)


def label_materials(materials: DataFrame, mapping: DataFrame) -> DataFrame:
    return classify(materials, mapping, lower_lookup=True, required=MATERIAL_KEYS)


def lookup_labels(mapping: DataFrame) -> DataFrame:
    """Every label of each event key, with the number of lookup rows that carry it.

    Where ``reduce_lookup`` settles on one label, this keeps all: ``labels`` is an array of
    (label, rows), labels compared ignoring case and trailing spaces, NULL a label of its own.
    """
    each = (mapping.where(F.col("event").isNotNull())
            .groupBy(comparison_key("event").alias("_event_key"), comparison_key("service_type").alias("label"))
            .agg(F.count("*").alias("rows")))
    return each.groupBy("_event_key").agg(F.sort_array(F.collect_list(F.struct("label", "rows"))).alias("labels"))


def ambiguous_orders(rows: DataFrame, mapping: DataFrame, order: str, required: list[str] | None = None, tasks: int = 1) -> DataFrame:
    """Orders of one export file whose service label is not settled: source_file, order_number, order_rows, lookup_conflict.

    A row has one candidate per lookup row that fits its event, or a single one from the
    keywords.  An order fails if its rows have several candidates together, as each of them
    would set its label.  With ``required``, only rows in which none of these columns is NULL
    take a label, and an order fails if one of its rows has labels that differ.
    ``lookup_conflict`` tells that a single row was enough.

    Nearly every row has an order of its own, so grouping before the rows are dealt out would
    hold a whole input split in memory.  They are dealt out to ``tasks`` tasks first.
    """
    keyed = rows.withColumn("_event_key", comparison_key("eventname")).join(lookup_labels(mapping), "_event_key", "left")
    candidates = F.coalesce(F.aggregate("labels", F.lit(0).cast("long"), lambda n, x: n + x["rows"]), F.lit(1))
    conflict = candidates > 1
    if required:
        conflict = (F.size("labels") > 1) & reduce(Column.__and__, (F.col(c).isNotNull() for c in required))
    marked = keyed.select("source_file", F.col(order).alias("order_number"), candidates.alias("_candidates"), conflict.alias("_conflict"))
    dealt = marked.repartition(tasks, "source_file", "order_number")
    orders = dealt.groupBy("source_file", "order_number").agg(
        F.count("*").alias("order_rows"), F.sum("_candidates").alias("_candidates"),
        F.coalesce(F.max("_conflict"), F.lit(False)).alias("lookup_conflict"))
    return orders.where(F.col("lookup_conflict") if required else F.col("_candidates") > 1).drop("_candidates")


def lookup_conflicts(mapping: DataFrame) -> DataFrame:
    """Lookup keys carrying more than one distinct label (NULL counts, case matters)."""
    key = comparison_key("event")
    return (mapping.where(F.col("event").isNotNull())
            .groupBy(key.alias("_k"))
            .agg(F.min("event").alias("event"),
                 F.array_sort(F.collect_set("service_type")).alias("labels"),
                 F.max(F.col("service_type").isNull()).alias("has_null"),
                 F.count("*").alias("rows"),
                 F.count_distinct("service_type").alias("_n"))
            .where((F.col("_n") + F.col("has_null").cast("int")) > 1)
            .select("event", "labels", "has_null", "rows"))
