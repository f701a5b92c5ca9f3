"""Load monthly paid-invoice workbooks as they land.

The landing listing and the decoded rows are both streams, and either may arrive first or
in parts.  What arrives is kept by branch and period, and each micro-batch reads only those
that it touches.  For each of them the delivery that landed last (greatest modification time,
then greatest path) wins: all its rows that have arrived are cleaned like in the monthly
load, stamped with the period, and replace exactly that branch and period.  Other periods
are never touched, and replaying a micro-batch changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.plans.monthly import INVOICES, load_rows
from turfstat.session import ensure_checkpoint_dir, scratch_path
from turfstat.sinks import PeriodTable
from turfstat.sources.landing import monthly_candidates
from turfstat.streaming.sources import Arrivals, arriving_tables, run_available


def invoice_deliveries(paths: DataFrame) -> DataFrame:
    return monthly_candidates(paths.withColumn("modified_at", F.lit(None).cast("timestamp")), [INVOICES])


class InvoiceDeliverySink:
    def __init__(self, spark: SparkSession, base: str, root: str, database: str):
        self.spark = spark
        self.table_name = f"{database}.paid_invoices_by_route"
        self.arrivals = Arrivals(spark, base, f"{root}/arrived", invoice_deliveries)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        ensure_checkpoint_dir(self.spark)
        tables = self.arrivals.add(batch, epoch_id)
        winners = (monthly_candidates(tables.landed_files, [INVOICES])
                   .groupBy("branch", "period").agg(F.max(F.struct("modified_at", "path")).alias("w"))
                   .select("branch", "period", "w.modified_at", "w.path").checkpoint())
        units = {(r["branch"], r["period"]) for r in winners.select("branch", "period").collect()}
        if not units:
            return
        rows = (load_rows(tables.monthly_export(INVOICES), winners.select("path", "modified_at"), INVOICES, None)
                .join(winners.select(F.col("path").alias("source_file"), "branch"), "source_file"))
        PeriodTable(self.spark, self.table_name, rows.schema).reload(rows, units=units, scope="period")


def stream_period_loads(spark: SparkSession, base: str, root: str, database: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    database = database or f"stream_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/warehouse'")
    sink = InvoiceDeliverySink(spark, base, root, database)
    source = arriving_tables(spark, base, ["paid_invoices_export"], max_files_per_trigger=max_files_per_trigger)
    run_available(source.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    cols = ["routename", "invoicecount", "invoicedue", "paid", "balance", "source_file", "row_idx", "lastupdateddate"]
    if not spark.catalog.tableExists(sink.table_name):
        return spark.createDataFrame([], "routename string, invoicecount double, invoicedue double, paid double, "
                                         "balance double, source_file string, row_idx bigint, lastupdateddate date")
    return spark.table(sink.table_name).select(*cols)


def stream_period_loads_query(spark: SparkSession, base: str) -> DataFrame:
    return stream_period_loads(spark, base, scratch_path(spark, "stream_period_loads"))
