"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage takes (spark, docs, base) and returns the documents that go on, with the columns
of the documents table; the last returns their token ids.  ``base`` is the folder of the
stored tables.  Stages run one after the other, each on all that its predecessor kept:

1. quality: drop documents that a model trained on the labels scores as poor;
2. near_duplicates: keep one document of each group of near-duplicates;
3. secrets: replace secrets in the texts and correct their lengths;
4. mixing: take each document as often as its source's target weight asks for;
5. tokens: encode the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.llm import byte_pairs, mixing, near_duplicates, quality_model, secret_scan
from turfstat.session import scratch_path


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return quality_model.accepted(docs, spark.read.parquet(f"{base}/labels.parquet"))


def unique(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(docs)


def redacted(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The same documents; ``n_chars`` follows the text where that changed."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), secret_scan.redact_secrets("text").alias("clean"))
    length = F.when(F.col("clean") == F.col("row.text"), F.col("row.n_chars")).otherwise(
        F.length("clean").cast(docs.schema["n_chars"].dataType))
    changed = {"text": F.col("clean"), "n_chars": length}
    return rows.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return mixing.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """doc_id, source and token ids."""
    return docs.select("doc_id", "source", byte_pairs.encode_texts(spark, "text", byte_pairs.default_vocabulary()).alias("ids"))


STAGES = [("quality", quality), ("near_duplicates", unique), ("secrets", redacted), ("mixing", mixed), ("tokens", encoded)]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored before the next reads it."""
    folder = scratch_path(spark, "corpus")

    def stored(docs: DataFrame, stage: tuple) -> DataFrame:
        name, step = stage
        step(spark, docs, base).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return reduce(stored, STAGES, spark.read.parquet(f"{base}/documents.parquet"))
