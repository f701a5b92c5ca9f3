"""Keep the classified work dump complete as weekly work-order exports land.

The landing listing and the decoded rows are both streams, and either may arrive first or
in parts.  What arrives is kept by branch and week; each micro-batch reads only the
branch-weeks that it touches, and replaces them in the dump with all rows that have arrived of
their landed workbooks.  A restart repeats at most the last micro-batch, which writes the same
partitions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.plans.weekly import load_work_orders
from turfstat.session import ensure_checkpoint_dir, scratch_path
from turfstat.sources.landing import branch_of
from turfstat.sources.tables import WORK_ORDER_COLUMNS, Tables
from turfstat.streaming.sources import Arrivals, arriving_tables, path_exists, run_available, weekly_workbooks

DUMP_COLUMNS = [f.name for f in WORK_ORDER_COLUMNS.fields] + ["lastupdateddate", "service", "source_file", "row_idx"]


class WorkDump:
    """foreachBatch writer of a work dump partitioned by branch and week."""

    def __init__(self, spark: SparkSession, base: str, root: str):
        self.spark, self.base, self.path = spark, base, f"{root}/dump"
        self.arrivals = Arrivals(spark, base, f"{root}/arrived", weekly_workbooks("complete_work_order"))

    def load(self, tables: Tables) -> DataFrame:
        landed = tables.landed_files.select("path").distinct()
        return (load_work_orders(tables.work_orders, landed, tables.event_service_mapping)
                .select(*DUMP_COLUMNS, branch_of("source_file").alias("branch")))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        ensure_checkpoint_dir(self.spark)
        (self.load(self.arrivals.add(batch, epoch_id)).hint("rebalance", "branch", "lastupdateddate")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("branch", "lastupdateddate")
         .parquet(self.path))

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.load(Tables(self.spark, self.base)).limit(0).select(*DUMP_COLUMNS)
        return self.spark.read.parquet(self.path).select(*DUMP_COLUMNS)


def stream_weekly_work_loads(spark: SparkSession, base: str, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    dump = WorkDump(spark, base, root)
    source = arriving_tables(spark, base, ["work_orders"], max_files_per_trigger=max_files_per_trigger)
    run_available(source.writeStream.foreachBatch(dump), f"{root}/checkpoint")
    return dump.read()


def stream_weekly_work_loads_query(spark: SparkSession, base: str) -> DataFrame:
    return stream_weekly_work_loads(spark, base, scratch_path(spark, "stream_weekly_work_loads"))
