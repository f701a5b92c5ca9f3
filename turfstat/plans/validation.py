"""Validation reports: data problems the loads tolerate but operators should see."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.operators.classify import lookup_conflicts
from turfstat.plans.weekly import WeeklyInputs, load_timesheets
from turfstat.sources.landing import WEEKLY_KINDS, monthly_candidates, route_report_files, weekly_route
from turfstat.sources.tables import WORK_ORDER_COLUMNS, Tables

DAY_COLUMNS = ["sun", "mon", "tue", "wed", "thur", "fri", "sat"]
PAY_COLUMNS = ["reg", "ot1", "ot2", "ot3"]


def duplicate_work_orders(work: DataFrame) -> DataFrame:
    """Work orders on more than one row of one export, with how many of those rows differ."""
    content = [f.name for f in WORK_ORDER_COLUMNS.fields if f.name != "woheaderid"]
    # First collapse identical lines (NULLs compare equal in grouping), then count per order.
    lines = (work.groupBy("source_file", "woheaderid", *content)
             .agg(F.count("*").alias("_n"), F.min("row_idx").alias("_first")))
    return (lines.groupBy("source_file", "woheaderid")
            .agg(F.sum("_n").alias("rows"), F.count("*").alias("distinct_rows"), F.min("_first").alias("first_row_idx"))
            .where(F.col("rows") > 1))


def late_work_rows(work: DataFrame) -> DataFrame:
    """Rows whose completion date lies outside the week named by their export's file name."""
    r = weekly_route("source_file")
    w = (work.withColumn("week_start", F.when(r["kind"] == "complete_work_order", r["week_start"]))
         .where(F.col("week_start").isNotNull() & F.col("completeddate").isNotNull()))
    days = F.datediff("completeddate", "week_start")
    return (w.where((days < 0) | (days > 6))
            .select("source_file", "row_idx", "woheaderid", "employeenumber", "completeddate", "week_start",
                    days.cast("int").alias("days_from_start")))


def weekly_delivery_gaps(landed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(branch, week, kind) combinations with no routed weekly workbook."""
    routed = route_report_files(landed)
    branches = routed.select("branch").distinct()
    expected = (branches
                .withColumn("week_start", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))))
                .withColumn("kind", F.explode(F.array(*[F.lit(k) for k in WEEKLY_KINDS]))))
    return expected.join(routed.select("branch", "week_start", "kind"), ["branch", "week_start", "kind"], "left_anti")


def timesheet_hours_check(hours: DataFrame) -> DataFrame:
    """Timesheet lines whose day-by-day hours disagree with their paid hours by pay type."""
    day = F.round(sum((F.col(c) for c in DAY_COLUMNS[1:]), F.col(DAY_COLUMNS[0])), 2)
    paid = F.round(sum((F.col(c) for c in PAY_COLUMNS[1:]), F.col(PAY_COLUMNS[0])), 2)
    return (hours.select("source_file", "row_idx", "emp_code", "name", day.alias("day_hours"),
                         paid.alias("paid_hours"), "total")
            .where(F.col("day_hours") != F.col("paid_hours")))


def first_rows(df: DataFrame, table: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest row_idx of each source_file, in sheet order."""
    w = Window.partitionBy("source_file").orderBy("row_idx")
    return (df.select("source_file", "row_idx").withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n)
            .select(F.lit(table).alias("source_table"), "source_file", "row_idx"))


# ---- queries over the delivered tables ---------------------------------------------------------

def service_lookup_conflicts_query(spark: SparkSession, base: str) -> DataFrame:
    return lookup_conflicts(Tables(spark, base).event_service_mapping)


def duplicate_work_orders_query(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_work_orders(Tables(spark, base).work_orders)


def late_work_rows_query(spark: SparkSession, base: str) -> DataFrame:
    return late_work_rows(Tables(spark, base).work_orders)


def weekly_delivery_gaps_query(spark: SparkSession, base: str, first=dt.date(2024, 1, 7),
                               last=dt.date(2024, 6, 30)) -> DataFrame:
    return weekly_delivery_gaps(Tables(spark, base).landed_files, first, last)


def timesheet_hours_check_query(spark: SparkSession, base: str) -> DataFrame:
    return timesheet_hours_check(WeeklyInputs(spark, base).hours)


def timesheet_rejections_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return load_timesheets(t.timesheet_cells, t.landed_files)[1]


def preview_loads_query(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    t = Tables(spark, base)
    return (first_rows(t.work_orders, "work_orders", n)
            .unionByName(first_rows(t.material_lines, "material_lines", n))
            .unionByName(first_rows(WeeklyInputs(spark, base).hours, "timesheet_cells", n)))


# Scheduled runs that load a delivery: the weekly job on the Wednesday after the week
# (week start + 10 days) and the monthly jobs on the 2nd of the following month, at 06:00.
WEEKLY_RUN_OFFSET_DAYS = 10
MONTHLY_RUN_DAY = 2
RUN_HOUR = 6


def delivery_timeliness(landed: DataFrame) -> DataFrame:
    """Per delivered workbook: the scheduled run that should load it and whether it landed in time."""
    weekly_files = route_report_files(landed).join(landed.select("path", "modified_at"), "path").select(
        "path", "branch", "kind", F.col("week_start").alias("period"), "modified_at",
        F.date_add("week_start", WEEKLY_RUN_OFFSET_DAYS).alias("_run_day"))
    monthly_files = monthly_candidates(landed).select(
        "path", "branch", F.col("report").alias("kind"), "period", "modified_at",
        F.date_add(F.add_months("period", 1), MONTHLY_RUN_DAY - 1).alias("_run_day"))
    files = weekly_files.unionByName(monthly_files)
    due = F.make_timestamp(F.year("_run_day"), F.month("_run_day"), F.dayofmonth("_run_day"),
                           F.lit(RUN_HOUR), F.lit(0), F.lit(0))
    late_hours = (F.unix_timestamp("modified_at") - F.unix_timestamp(due)) / 3600.0
    return files.select("path", "branch", "kind", "period", F.col("modified_at").alias("landed_at"),
                        due.alias("due_at"), (F.col("modified_at") > due).alias("late"),
                        F.when(F.col("modified_at") > due, late_hours).alias("hours_late"))


def delivery_timeliness_query(spark: SparkSession, base: str) -> DataFrame:
    return delivery_timeliness(Tables(spark, base).landed_files)
