"""Learn service labels for event names the lookup and the keywords do not cover.

Work-order rows whose service is known (a lookup hit with a label, or a keyword in the
event name) train a multinomial naive Bayes model on the words of the event name and
the free-text description.  Rows of uncovered events (those that fall through to the
``other`` default) are scored, and each such event gets the service with the highest
mean predicted probability over its rows.  Everything runs as Spark ML stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.functions.text import comparison_key
from turfstat.operators.classify import SERVICE_KEYWORDS, reduce_lookup
from turfstat.sources.tables import Tables

NUM_FEATURES = 1 << 18


def coverage(work: DataFrame, mapping: DataFrame) -> DataFrame:
    """Work rows with ``text`` (event name and description), ``known`` label and ``covered`` flag."""
    lookup = reduce_lookup(mapping).withColumn("_hit", F.lit(True))
    low = F.lower("eventname")
    keyword = None
    for word, label in SERVICE_KEYWORDS:
        keyword = F.when(F.contains(low, F.lit(word)), F.lit(label)) if keyword is None else keyword.when(
            F.contains(low, F.lit(word)), F.lit(label))
    rows = (work.where(F.col("eventname").isNotNull())
            .withColumn("_event_key", comparison_key("eventname"))
            .join(lookup, "_event_key", "left"))
    known = F.when(F.col("_hit"), F.col("_lookup_label")).otherwise(keyword)
    covered = F.coalesce(F.col("_hit"), F.lit(False)) | keyword.isNotNull()
    text = F.concat_ws(" ", F.col("eventname"), F.coalesce(F.col("description"), F.lit("")))
    # Spellings of one label ("Lawn", "lawn") are one class.
    return rows.select("_event_key", "eventname", text.alias("text"), comparison_key(known).alias("known"), covered.alias("covered"))


def service_model(min_doc_freq: int = 2) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])


def train(rows: DataFrame) -> tuple[list[str], PipelineModel]:
    """Fit on rows with a known, non-NULL label; returns (labels by class index, model)."""
    known = rows.where(F.col("covered") & F.col("known").isNotNull())
    indexer = StringIndexer(inputCol="known", outputCol="label").fit(known)
    return indexer.labels, service_model().fit(indexer.transform(known))


def predict_rows(labels: list[str], model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Per row: class probabilities (``_p``) beside the class labels (``_labels``)."""
    scored = model.transform(rows)
    probs = vector_to_array("probability")
    return scored.select("*", F.array(*[F.lit(x) for x in labels]).alias("_labels"), probs.alias("_p"))


def learned_event_service(work: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row per uncovered event: event, rows, service (learned) and confidence."""
    rows = coverage(work, mapping)
    labels, model = train(rows)
    scored = predict_rows(labels, model, rows.where(~F.col("covered")))
    n = len(labels)
    per_event = scored.groupBy("_event_key").agg(
        F.min("eventname").alias("event"), F.count("*").alias("rows"),
        F.array(*[F.avg(F.col("_p")[i]) for i in range(n)]).alias("_mean"), F.first("_labels").alias("_labels"))
    best = F.array_max(F.col("_mean"))
    pos = F.array_position(F.col("_mean"), best)
    return per_event.select("event", "rows", F.get(F.col("_labels"), pos - 1).alias("service"), best.alias("confidence"))


def learned_event_service_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return learned_event_service(t.work_orders, t.event_service_mapping)
