"""Weekly jobs: load the three weekly exports and build the technician productivity report.

The loads stamp every row with its workbook's week (``lastupdateddate``, from the
file name) and classify work and material rows by service before anything is stored.
The report groups one week of stored work rows per technician and service, attaches
material rates of the same week and payroll hours matched by name.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.functions.periods import as_date, report_week
from turfstat.functions.text import comparison_key
from turfstat.operators import metrics
from turfstat.operators.classify import MATERIAL_KEYS, ambiguous_orders, label_materials, label_work_orders
from turfstat.operators.grid import reshape_timesheets
from turfstat.sources.joins import rows_of_files
from turfstat.sources.landing import route_report_files
from turfstat.sources.tables import MATERIAL_COLUMNS, WORK_ORDER_COLUMNS, Tables

DEFAULT_AS_OF = dt.date(2024, 3, 13)
# Export rows whose orders one task gathers in a strict load.
ROWS_AT_ONCE = 500_000


def routed(landed: DataFrame, kind: str) -> DataFrame:
    return route_report_files(landed).where(F.col("kind") == kind)


def _stamp(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Keep rows of routed files and stamp each with its file's week."""
    return rows_of_files(rows, files, {"week_start": "lastupdateddate"})


def load_work_orders(work: DataFrame, landed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows of every routed work-order export, stamped with the week and classified."""
    stamped = _stamp(work, routed(landed, "complete_work_order"))
    labelled = label_work_orders(stamped, mapping)
    return labelled.select(*[f.name for f in WORK_ORDER_COLUMNS.fields], "lastupdateddate", "service",
                           "source_file", "row_idx")


def load_materials(materials: DataFrame, landed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows of every routed material export, stamped with the week and classified."""
    stamped = _stamp(materials, routed(landed, "material_report"))
    labelled = label_materials(stamped, mapping)
    return labelled.select(*[f.name for f in MATERIAL_COLUMNS.fields], "lastupdateddate", "service",
                           "source_file", "row_idx")


def load_timesheets(grid: DataFrame, landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected files) of every routed timesheet."""
    return reshape_timesheets(grid, routed(landed, "work_hours"))


def strict_label_failures(work: DataFrame, materials: DataFrame, landed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Orders of the landed weekly exports on whose service label a strict load stops."""
    found = []
    for name, rows, kind, order, required in (("work_orders", work, "complete_work_order", "woheaderid", None),
                                              ("material_lines", materials, "material_report", "wonumber", MATERIAL_KEYS)):
        delivered = rows_of_files(rows, routed(landed, kind).select("path").distinct(), how="left_semi")
        found.append(ambiguous_orders(delivered, mapping, order, required, rows.count() // ROWS_AT_ONCE + 1).select(
            F.lit(name).alias("source_table"), "source_file", "order_number", "order_rows", "lookup_conflict"))
    return found[0].unionByName(found[1])


class WeeklyInputs:
    """The stored weekly dumps derived from the delivered tables under one base folder.

    Each dump is built once per instance, so a query that uses it twice shares one plan.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.t = Tables(spark, base)

    @cached_property
    def landed(self) -> DataFrame:
        return self.t.landed_files

    @cached_property
    def mapping(self) -> DataFrame:
        return self.t.event_service_mapping

    @cached_property
    def work(self) -> DataFrame:
        return load_work_orders(self.t.work_orders, self.landed, self.mapping)

    @cached_property
    def materials(self) -> DataFrame:
        return load_materials(self.t.material_lines, self.landed, self.mapping)

    @cached_property
    def hours(self) -> DataFrame:
        return load_timesheets(self.t.timesheet_cells, self.landed)[0]


def weekly_report(work: DataFrame, materials: DataFrame, hours: DataFrame, week: dt.date | None = None,
                  hours_scope: str = "all", roster: DataFrame | None = None,
                  paid: DataFrame | None = None, first_names: str = "equal") -> DataFrame:
    """Technician report rows for ``week`` (every stored week when None).

    ``hours_scope='all'`` sums payroll hours over every stored week, as the report has
    always done; ``'week'`` uses the report week's timesheets only.  ``roster`` and
    ``paid`` may be given precomputed (for example from stored per-week parts), in which
    case ``work`` and ``hours`` are only read for the report week.  ``first_names`` is the
    rule of ``metrics.match_hours_by_name``.
    """
    work_week = work if week is None else work.where(F.col("lastupdateddate") == F.lit(week))
    mat_week = materials if week is None else materials.where(F.col("lastupdateddate") == F.lit(week))
    if hours_scope == "week":
        if week is None:
            raise ValueError("hours_scope='week' needs a week")
        hours = hours.where(F.col("lastupdateddate") == F.lit(week))
    rates = metrics.work_day_rates(work_week)
    mats = metrics.material_day_rates(mat_week)
    roster = roster if roster is not None else metrics.technician_roster(work)
    paid = paid if paid is not None else metrics.paid_hours(hours)
    return metrics.technician_report(rates, mats, metrics.match_hours_by_name(roster, paid, first_names))


# ---- queries over the delivered tables ---------------------------------------------------------

def route_report_files_query(spark: SparkSession, base: str) -> DataFrame:
    return route_report_files(Tables(spark, base).landed_files)


def label_work_orders_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return label_work_orders(t.work_orders, t.event_service_mapping).select(
        "source_file", "row_idx", "woheaderid", "eventname", "service")


def label_materials_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return label_materials(t.material_lines, t.event_service_mapping).select(
        "source_file", "row_idx", "wonumber", "eventname", "itemdescription", "service")


def strict_label_failures_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return strict_label_failures(t.work_orders, t.material_lines, t.landed_files, t.event_service_mapping)


def load_work_orders_query(spark: SparkSession, base: str) -> DataFrame:
    return WeeklyInputs(spark, base).work


def load_materials_query(spark: SparkSession, base: str) -> DataFrame:
    return WeeklyInputs(spark, base).materials


def load_timesheets_query(spark: SparkSession, base: str) -> DataFrame:
    return WeeklyInputs(spark, base).hours


def work_day_rates_query(spark: SparkSession, base: str) -> DataFrame:
    return metrics.work_day_rates(WeeklyInputs(spark, base).work)


def material_day_rates_query(spark: SparkSession, base: str) -> DataFrame:
    return metrics.material_day_rates(WeeklyInputs(spark, base).materials)


def timesheet_name_parts_query(spark: SparkSession, base: str) -> DataFrame:
    return metrics.timesheet_name_parts(WeeklyInputs(spark, base).hours)


def paid_hours_query(spark: SparkSession, base: str) -> DataFrame:
    return metrics.paid_hours(WeeklyInputs(spark, base).hours)


def technician_roster_query(spark: SparkSession, base: str) -> DataFrame:
    return metrics.technician_roster(WeeklyInputs(spark, base).work)


def match_hours_by_name_query(spark: SparkSession, base: str) -> DataFrame:
    w = WeeklyInputs(spark, base)
    return metrics.match_hours_by_name(metrics.technician_roster(w.work), metrics.paid_hours(w.hours))


def weekly_technician_report_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = WeeklyInputs(spark, base)
    start, _ = report_week(as_date(as_of))
    return weekly_report(w.work, w.materials, w.hours, start)


def weekly_report_week_hours_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = WeeklyInputs(spark, base)
    start, _ = report_week(as_date(as_of))
    return weekly_report(w.work, w.materials, w.hours, start, hours_scope="week")


def weekly_report_backfill_query(spark: SparkSession, base: str) -> DataFrame:
    w = WeeklyInputs(spark, base)
    return weekly_report(w.work, w.materials, w.hours, None)


def weekly_report_name_prefix_query(spark: SparkSession, base: str) -> DataFrame:
    """Every stored week, with payroll matched by the first two letters of first names."""
    w = WeeklyInputs(spark, base)
    return weekly_report(w.work, w.materials, w.hours, None, first_names="prefix")


def unmatched_technicians_query(spark: SparkSession, base: str) -> DataFrame:
    w = WeeklyInputs(spark, base)
    matches = metrics.match_hours_by_name(metrics.technician_roster(w.work), metrics.paid_hours(w.hours))
    return unmatched_technicians(matches)


def unmatched_technicians(matches: DataFrame) -> DataFrame:
    """Roster rows none of whose payroll matches carries a code."""
    keys = ["service", "employeenumber", "technician", "empfirstname", "emplastname"]
    return (matches.groupBy(*keys).agg(F.count("emp_code").alias("_codes"))
            .where(F.col("_codes") == 0).select(*keys))


def namesake_fanout(rates: DataFrame, matches: DataFrame) -> DataFrame:
    """Report groups repeated because several roster or payroll identities share the technician name."""
    # The distinct employee numbers per name are few (the namesakes), so collecting them is bounded.
    m = (matches.groupBy(comparison_key("technician").alias("_t"), comparison_key("service").alias("_s"))
         .agg(F.count("*").alias("matches"), F.array_sort(F.collect_set("employeenumber")).alias("employeenumbers")))
    r = rates.withColumn("_t", comparison_key("technician")).withColumn("_s", comparison_key("service"))
    return (r.join(m, ["_t", "_s"]).where(F.col("matches") > 1)
            .select("lastupdateddate", "employeenumber", "technician", "empfirstname", "emplastname", "service",
                    "matches", "employeenumbers"))


def namesake_fanout_query(spark: SparkSession, base: str) -> DataFrame:
    w = WeeklyInputs(spark, base)
    matches = metrics.match_hours_by_name(metrics.technician_roster(w.work), metrics.paid_hours(w.hours))
    return namesake_fanout(metrics.work_day_rates(w.work), matches)
