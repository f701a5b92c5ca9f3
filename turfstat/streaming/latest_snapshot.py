"""Keep the current agent table equal to the newest snapshot with an incoming group.

Responses stream in (possibly late, repeated or out of order).  Each micro-batch picks
its newest candidate *before* flattening anything, compares it with the last snapshot
written (kept in a small state table apart from the rows, so it survives an empty
snapshot), and only a newer candidate replaces the current table.  Unusable responses
are quarantined per micro-batch.  Replaying a micro-batch after a restart gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from turfstat.session import scratch_path
from turfstat.sources.snapshots import AGENT_TABLE_COLUMNS, decode_snapshots, flatten_agents, incoming_snapshots, quarantine
from turfstat.streaming.sources import path_exists, run_available, table_stream

STATE_SCHEMA = StructType([StructField("fetched_at", TimestampType()), StructField("snapshot_id", LongType())])


class LatestSnapshotSink:
    """foreachBatch writer holding the current table, its state and the quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.current = f"{root}/current"
        self.state = f"{root}/state"
        self.quarantine = f"{root}/quarantine"

    def last_written(self):
        if not path_exists(self.spark, self.state):
            return None
        rows = self.spark.read.schema(STATE_SCHEMA).parquet(self.state).collect()
        return (rows[0]["fetched_at"], rows[0]["snapshot_id"]) if rows else None

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        decoded = decode_snapshots(batch)
        (quarantine(decoded).withColumn("epoch", F.lit(epoch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch")
         .parquet(self.quarantine))
        best = (incoming_snapshots(decoded)
                .agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("b")).collect()[0]["b"])
        if best is None:
            return
        last = self.last_written()
        if last is not None and (best["fetched_at"], best["snapshot_id"]) <= last:
            return
        chosen = decoded.where(F.col("snapshot_id") == F.lit(best["snapshot_id"]))
        flatten_agents(chosen).select(*AGENT_TABLE_COLUMNS).write.mode("overwrite").parquet(self.current)
        self.spark.createDataFrame([(best["fetched_at"], best["snapshot_id"])], STATE_SCHEMA) \
            .coalesce(1).write.mode("overwrite").parquet(self.state)

    def read_current(self) -> DataFrame:
        schema = flatten_agents(decode_snapshots(self.spark.createDataFrame(
            [], "snapshot_id bigint, fetched_at timestamp, status_code int, body string"))).select(*AGENT_TABLE_COLUMNS).schema
        if not path_exists(self.spark, self.current):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.current)


def stream_latest_snapshot(spark: SparkSession, base: str, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything delivered so far and return the current agent table."""
    sink = LatestSnapshotSink(spark, root)
    source = table_stream(spark, base, "call_snapshots", max_files_per_trigger)
    run_available(source.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    return sink.read_current()


def stream_latest_snapshot_query(spark: SparkSession, base: str) -> DataFrame:
    return stream_latest_snapshot(spark, base, scratch_path(spark, "stream_latest_snapshot"))
