"""Incoming queue statistics in 15-minute windows of snapshot time, however late snapshots arrive.

Each micro-batch decodes its responses to narrow rows and adds them to a table of snapshots
partitioned by day, once per snapshot id.  The windows of the days it touched are then
computed anew from that table and replaced.  There is no watermark: a snapshot always lands
in its window, and arrival order, repeats and restarts do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.session import ensure_checkpoint_dir, scratch_path
from turfstat.sources.snapshots import decode_bodies, incoming_snapshots
from turfstat.streaming.sources import path_exists, run_available, table_stream

WINDOW = "15 minutes"
SNAPSHOTS = "snapshot_id bigint, fetched_at timestamp, queue_calls bigint, abandoned bigint, day date"
RESULT_SCHEMA = ("window_start timestamp, window_end timestamp, snapshots bigint, max_queue_calls bigint, "
                 "max_abandoned bigint, day date")


def queue_windows(snapshots: DataFrame) -> DataFrame:
    """Per 15-minute window: snapshots and peak queued and abandoned calls."""
    return (snapshots.groupBy(F.window("fetched_at", WINDOW).alias("w"))
            .agg(F.count("*").alias("snapshots"), F.max("queue_calls").alias("max_queue_calls"), F.max("abandoned").alias("max_abandoned"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "snapshots", "max_queue_calls", "max_abandoned", F.to_date("w.start").alias("day")))


class QueueWindows:
    """foreachBatch writer of the snapshot table and the windows computed from it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.snapshots, self.windows = spark, f"{root}/snapshots", f"{root}/windows"

    def _stored(self, path: str, schema: str) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read(self) -> DataFrame:
        return self._stored(self.windows, RESULT_SCHEMA)

    def __call__(self, responses: DataFrame, epoch_id: int) -> None:
        ensure_checkpoint_dir(self.spark)
        arrived = incoming_snapshots(decode_bodies(responses)).select(
            "snapshot_id", "fetched_at", F.col("incoming.grp_queue_calls").alias("queue_calls"),
            F.col("incoming.grp_calls_abandoned").alias("abandoned"), F.to_date("fetched_at").alias("day")).checkpoint()
        touched = self._stored(self.snapshots, SNAPSHOTS).join(arrived.select("day").distinct(), "day", "left_semi")
        days = touched.unionByName(arrived).dropDuplicates(["snapshot_id"]).checkpoint()
        for rows, path in ((days, self.snapshots), (queue_windows(days), self.windows)):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def stream_queue_windows(spark: SparkSession, base: str, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    sink = QueueWindows(spark, root)
    source = table_stream(spark, base, "call_snapshots", max_files_per_trigger)
    run_available(source.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    return sink.read().drop("day")


def stream_queue_windows_query(spark: SparkSession, base: str) -> DataFrame:
    return stream_queue_windows(spark, base, scratch_path(spark, "stream_queue_windows"))
