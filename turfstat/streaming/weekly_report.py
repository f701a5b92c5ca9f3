"""Keep the weekly technician report current as weekly exports land.

The landing listing, the three tables of decoded rows and the event lookup are streams.
A workbook's listing and its rows may arrive in any order and in several parts.  What arrives
is kept by branch and week, and each micro-batch reloads the branch-weeks that it touches (all
of them when the lookup changes) into the stored dumps, together with the small per-week tables
kept beside them: work and material rates, roster tuples and payroll sums.

It then recomputes only the report weeks that can have changed: those whose work or material
rows were reloaded, and those that show a technician whose payroll match is no longer the one
the report was built with.  Payroll hours and the roster span all weeks, so a new timesheet
changes earlier weeks too, but only where its people appear; the work rates of each week name
the technicians that it shows.  The matches are stored last, so a micro-batch that is repeated
after a stop finds the same weeks again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.functions.text import comparison_key
from turfstat.plans.jobs import (REPORT_TABLE, WORK_RATES, Warehouse, load_routed_files, matches_from_derived,
                                 report_from_derived)
from turfstat.session import ensure_checkpoint_dir, scratch_path
from turfstat.sinks import PeriodTable
from turfstat.sources.landing import WEEKLY_KINDS, route_report_files
from turfstat.streaming.sources import Arrivals, arriving_tables, run_available, weekly_workbooks

MATCH_TABLE = "payroll_matches"


def hours_by_technician(matches: DataFrame) -> DataFrame:
    """What the report takes from payroll matches: technician, service, total_hrs, and how often."""
    return matches.groupBy(comparison_key("technician").alias("technician"), comparison_key("service").alias("service"),
                           "total_hrs").agg(F.count("*").alias("times"))


def weeks_showing(rates: DataFrame, new: DataFrame, old: DataFrame) -> set[dt.date]:
    """Weeks of ``rates`` with a technician whose hours differ between two results of ``hours_by_technician``."""
    changed = new.exceptAll(old).unionByName(old.exceptAll(new)).select("technician", "service").distinct()
    shown = rates.select("lastupdateddate", comparison_key("technician").alias("technician"), comparison_key("service").alias("service"))
    return {r[0] for r in shown.join(changed, ["technician", "service"], "left_semi").select("lastupdateddate").distinct().collect()}


class ReportRefresh:
    def __init__(self, spark: SparkSession, base: str, root: str, wh: Warehouse):
        self.spark = spark
        self.wh = wh
        self.arrivals = Arrivals(spark, base, f"{root}/arrived", weekly_workbooks(*WEEKLY_KINDS))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, wh = self.spark, self.wh
        ensure_checkpoint_dir(spark)
        tables = self.arrivals.add(batch, epoch_id)
        routed = route_report_files(tables.landed_files).distinct().checkpoint()
        load_routed_files(spark, tables, wh, routed, scope="period")
        if not spark.catalog.tableExists(wh.table(WORK_RATES)):
            return
        weeks = {r[0] for r in routed.where("kind <> 'work_hours'").select("week_start").distinct().collect()}
        matches = matches_from_derived(spark, wh).checkpoint()
        hours, stored = hours_by_technician(matches).checkpoint(), wh.table(MATCH_TABLE)
        before = spark.table(stored) if spark.catalog.tableExists(stored) else hours.limit(0)
        weeks |= weeks_showing(spark.table(wh.table(WORK_RATES)), hours, before)
        if weeks:
            report = report_from_derived(spark, wh, weeks, matches)
            PeriodTable(spark, wh.table(REPORT_TABLE), report.schema, unit_col=None, period_col="start_of_week").reload(
                report, units={(None, week) for week in weeks}, scope="period")
            hours.write.mode("overwrite").saveAsTable(stored)


def stream_weekly_report(spark: SparkSession, base: str, root: str, database: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    wh = Warehouse(database or f"stream_{uuid.uuid4().hex[:12]}", f"{root}/warehouse").create(spark)
    source = arriving_tables(spark, base, ["work_orders", "material_lines", "timesheet_cells"], ("event_service_mapping",),
                             max_files_per_trigger)
    run_available(source.writeStream.foreachBatch(ReportRefresh(spark, base, root, wh)), f"{root}/checkpoint")
    cols = ["employeenumber", "technician", "empfirstname", "emplastname", "start_of_week", "end_of_week",
            "lastupdateddate", "day_worked", "total_hours", "hours_per_day", "dollar_per_day", "dollar_per_hour",
            "sqft_per_day", "job_per_day", "adjust_job_per_day", "special_jobs", "rate_per_day", "gallon_per_day",
            "service"]
    if not spark.catalog.tableExists(wh.table(REPORT_TABLE)):  # no work export has landed yet
        return report_from_derived(spark, wh).select(*cols)
    return spark.table(wh.table(REPORT_TABLE)).select(*cols)


def stream_weekly_report_query(spark: SparkSession, base: str) -> DataFrame:
    return stream_weekly_report(spark, base, scratch_path(spark, "stream_weekly_report"))
