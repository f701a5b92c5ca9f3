"""Scheduled jobs that write the stored tables.

Each job reads the delivered exports, computes its batch with the same DataFrame plans
as the queries, and reloads the affected (branch, period) partitions of a catalog
table, so a rerun or a restart after a stop leaves the same table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from turfstat.functions.periods import as_date, preceding_sunday, previous_month_start, report_week
from turfstat.operators import metrics
from turfstat.operators.classify import label_materials, label_work_orders
from turfstat.plans import calls, monthly, weekly
from turfstat.session import ensure_checkpoint_dir, scratch_path
from turfstat.sinks import PeriodTable
from turfstat.sources.joins import rows_of_files
from turfstat.sources.landing import MONTHLY_REPORTS, branch_of, route_report_files, winning_files
from turfstat.sources.tables import MATERIAL_COLUMNS, WORK_ORDER_COLUMNS, Tables

WEEKLY_TABLES = {"complete_work_order": "complete_work_dump", "material_report": "material_report_dump",
                 "work_hours": "employee_work_hours"}
REPORT_TABLE = "weekly_technician_report"


@dataclass
class Warehouse:
    """Where the stored tables live: a database of the session catalog.

    ``location`` places the database's managed tables in a given shared folder; without
    it the catalog's warehouse folder is used.
    """

    database: str = "turfstat"
    location: str | None = None

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def create(self, spark: SparkSession) -> "Warehouse":
        where = f" LOCATION '{self.location}'" if self.location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}{where}")
        return self


def _with_branch(df: DataFrame) -> DataFrame:
    return df.withColumn("branch", branch_of("source_file"))


def load_weekly_exports(spark: SparkSession, base: str, wh: Warehouse, week: dt.date | None = None,
                        kinds: tuple[str, ...] = tuple(WEEKLY_TABLES), strict: bool = False) -> dict:
    """Load the routed weekly workbooks (of one week, or all) into their dumps.

    Returns, per kind, the branch -> week map that was reloaded; an absent kind simply
    leaves its dump as it is.  With ``strict`` an order of these workbooks whose service
    label is ambiguous fails the load before anything is stored.
    """
    t = Tables(spark, base)
    files = route_report_files(t.landed_files)
    if week is not None:
        files = files.where(F.col("week_start") == F.lit(week))
    files = files.where(F.col("kind").isin(list(kinds)))
    if strict:
        found = weekly.strict_label_failures(t.work_orders, t.material_lines, files.select("path"), t.event_service_mapping)
        first = found.orderBy("source_table", "source_file", "order_number").limit(20).collect()
        if first:
            raise monthly.LoadFailed("ambiguous service labels: " + "; ".join(f"{r.source_file} order {r.order_number}" for r in first))
    return load_routed_files(spark, t, wh, files)


def load_routed_files(spark: SparkSession, t: Tables, wh: Warehouse, routed: DataFrame, scope: str = "from") -> dict:
    """Reload the dumps, and the tables derived from them, for the given routed workbooks.

    ``routed`` has path, branch, kind and week_start.  ``scope='from'`` drops each branch's
    later weeks, as the weekly job does; ``'period'`` replaces only the delivered
    branch-weeks (used when deliveries stream in out of order).
    """
    done = {}
    for kind in WEEKLY_TABLES:
        units = load_dump(spark, t, wh, routed, kind, scope)
        if units:
            refresh_derived(spark, wh, kind, _first_weeks(units), units, scope)
            done[kind] = _first_weeks(units)
    return done


def _first_weeks(units: set) -> dict:
    starts: dict = {}
    for branch, week in units:
        starts[branch] = min(week, starts.get(branch, week))
    return starts


def load_dump(spark: SparkSession, t: Tables, wh: Warehouse, routed: DataFrame, kind: str, scope: str = "from") -> set:
    """Reload one dump for the routed workbooks of its kind; returns the (branch, week) pairs replaced.

    Which branches reload is settled before anything is dropped.  A work or material
    workbook without rows clears its week.  A timesheet that is rejected, or has no sheet
    rows at all, goes to quarantine and leaves what its branch has stored; only a stream,
    which sees a workbook in parts, takes back the parts it stored earlier.
    """
    files = routed.where(F.col("kind") == kind)
    units = _units(files)
    if not units:
        return units
    delivered = files.select("path").distinct()

    def export(df: DataFrame) -> DataFrame:
        return rows_of_files(df, delivered, how="left_semi")
    if kind == "complete_work_order":
        rows = weekly.load_work_orders(export(t.work_orders), delivered, t.event_service_mapping)
    elif kind == "material_report":
        rows = weekly.load_materials(export(t.material_lines), delivered, t.event_service_mapping)
    else:
        ensure_checkpoint_dir(spark)
        rows, rejected = weekly.load_timesheets(export(t.timesheet_cells), delivered)
        rejected = _with_branch(rejected.join(
            files.select(F.col("path").alias("source_file"), F.col("week_start").alias("lastupdateddate")),
            "source_file")).checkpoint()
        PeriodTable(spark, wh.table("employee_work_hours_rejected"), rejected.schema).reload(
            rejected, units=units, scope="period")
        if scope == "from":
            filled = files.join(t.timesheet_cells.select("source_file").distinct(), F.col("path") == F.col("source_file"), "left_semi")
            units = _units(filled.join(rejected, F.col("path") == F.col("source_file"), "left_anti"))
            if not units:
                return units
    rows = _with_branch(rows)
    # What streams in is read from files by branch and week.
    _reload(PeriodTable(spark, wh.table(WEEKLY_TABLES[kind]), rows.schema), rows, _first_weeks(units), units, scope, gathered=scope == "period")
    return units


def _units(files: DataFrame) -> set:
    return {(r["branch"], r["week_start"]) for r in files.select("branch", "week_start").distinct().collect()}


# Small per-week tables kept beside the dumps, so the report never re-reads all history:
# roster tuples and payroll sums per (branch, week), work and material rates per week.
ROSTER_PARTS = "technician_roster_parts"
HOURS_PARTS = "paid_hours_parts"
WORK_RATES = "work_day_rates"
MATERIAL_RATES = "material_day_rates"


def _reloaded_rows(spark: SparkSession, table: str, units: set) -> DataFrame:
    """Stored rows of the given (branch, week) partitions, read with partition pruning."""
    branches = sorted({b for b, _ in units})
    weeks = sorted({w for _, w in units})
    keys = spark.createDataFrame(sorted(units), "branch string, lastupdateddate date")
    return (spark.table(table).where(F.col("branch").isin(branches) & F.col("lastupdateddate").isin(weeks))
            .join(keys, ["branch", "lastupdateddate"], "left_semi"))


def refresh_derived(spark: SparkSession, wh: Warehouse, kind: str, starts: dict, units: set, scope: str) -> None:
    """Bring the per-week derived tables in line with the dump partitions just reloaded.

    Parts (roster tuples, payroll sums) follow the dump's (branch, week) reload exactly.
    Rates are per week over all branches, so every week whose rows may have changed is
    recomputed from the dump (only those partitions are read) and replaced.
    """
    dump = wh.table(WEEKLY_TABLES[kind])
    keys = ("branch", "lastupdateddate")
    if kind == "work_hours":
        parts = metrics.hours_parts(_reloaded_rows(spark, dump, units), keys)
        _reload(PeriodTable(spark, wh.table(HOURS_PARTS), parts.schema), parts, starts, units, scope)
        return
    stored = spark.table(dump)
    weeks = {w for _, w in units}
    rates_name = WORK_RATES if kind == "complete_work_order" else MATERIAL_RATES
    if scope == "from":
        # Later weeks of the reloaded branches were dropped, which changes those weeks' rates too.
        first = min(starts.values())
        weeks |= {r[0] for r in stored.where(F.col("lastupdateddate") >= F.lit(first))
                  .select("lastupdateddate").distinct().collect()}
        if spark.catalog.tableExists(wh.table(rates_name)):
            stored_rates = spark.table(wh.table(rates_name))
            weeks |= {w for _, w in PeriodTable(spark, wh.table(rates_name), stored_rates.schema,
                                                unit_col=None).partitions() if w is not None and w >= first}
    week_rows = stored.where(F.col("lastupdateddate").isin(sorted(weeks))).drop("branch")
    if kind == "complete_work_order":
        tuples = metrics.roster_tuples(_reloaded_rows(spark, dump, units), keys)
        _reload(PeriodTable(spark, wh.table(ROSTER_PARTS), tuples.schema), tuples, starts, units, scope)
        rates = metrics.work_day_rates(week_rows)
    else:
        rates = metrics.material_day_rates(week_rows)
    PeriodTable(spark, wh.table(rates_name), rates.schema, unit_col=None).reload(
        rates, units={(None, w) for w in weeks}, scope="period")


def _reload(table: PeriodTable, rows: DataFrame, starts: dict, units: set, scope: str, gathered: bool = False) -> None:
    if scope == "from":
        table.reload(rows, starts)
    else:
        table.reload(rows, units=units, scope="period", gathered=gathered)


def stored_dumps(spark: SparkSession, wh: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    def read(name):
        return spark.table(wh.table(name)).drop("branch")
    return read("complete_work_dump"), read("material_report_dump"), read("employee_work_hours")


def run_weekly_report(spark: SparkSession, base: str, wh: Warehouse, as_of=weekly.DEFAULT_AS_OF,
                      hours_scope: str = "all") -> DataFrame:
    """Weekly job: load the week's exports (each if delivered), then rebuild report week S.

    The report is computed from the stored dumps, so a missing export is covered by what
    earlier runs stored.  Week S is replaced and later report weeks are dropped.
    """
    start, _ = report_week(as_date(as_of))
    load_weekly_exports(spark, base, wh, start)
    matches = matches_from_derived(spark, wh, start if hours_scope == "week" else None)
    report = report_from_derived(spark, wh, [start], matches)
    table = PeriodTable(spark, wh.table(REPORT_TABLE), report.schema, unit_col=None, period_col="start_of_week")
    table.reload(report, {None: start}, stage=True)
    return table.read()


def _empty_dump(spark: SparkSession, kind: str) -> DataFrame:
    columns = WORK_ORDER_COLUMNS if kind == "complete_work_order" else MATERIAL_COLUMNS
    schema = StructType([*columns.fields, StructField("lastupdateddate", DateType()), StructField("service", StringType())])
    return spark.createDataFrame([], schema)


def _derived(spark: SparkSession, wh: Warehouse, name: str, empty: Callable[[], DataFrame]) -> DataFrame:
    """A per-week table kept by the loads; one that no load has written yet counts as empty."""
    return spark.table(wh.table(name)) if spark.catalog.tableExists(wh.table(name)) else empty()


def matches_from_derived(spark: SparkSession, wh: Warehouse, week: dt.date | None = None,
                         first_names: str = "equal") -> DataFrame:
    """Technicians matched to payroll hours, of ``week`` only or of every stored week."""
    tuples = _derived(spark, wh, ROSTER_PARTS, lambda: metrics.roster_tuples(_empty_dump(spark, "complete_work_order")))
    hours = _derived(spark, wh, HOURS_PARTS, lambda: spark.createDataFrame(
        [], "lastupdateddate date, emp_code string, emplastname string, empfirstname string, "
            "reg double, ot1 double, ot2 double, ot3 double"))
    if week is not None:
        hours = hours.where(F.col("lastupdateddate") == F.lit(week))
    return metrics.match_hours_by_name(metrics.roster_from_tuples(tuples), metrics.paid_hours_from_parts(hours), first_names)


def report_from_derived(spark: SparkSession, wh: Warehouse, weeks: Collection[dt.date] | None = None,
                        matches: DataFrame | None = None) -> DataFrame:
    """Report rows of ``weeks`` (every stored week when None) from the per-week derived tables.

    Reads these weeks' rates partitions and the small roster and payroll parts, never the
    full dumps, so the cost follows the report, not the history.
    """
    rates = _derived(spark, wh, WORK_RATES, lambda: metrics.work_day_rates(_empty_dump(spark, "complete_work_order")))
    mats = _derived(spark, wh, MATERIAL_RATES, lambda: metrics.material_day_rates(_empty_dump(spark, "material_report")))
    if weeks is not None:
        rates, mats = (df.where(F.col("lastupdateddate").isin(list(weeks))) for df in (rates, mats))
    return metrics.technician_report(rates, mats, matches if matches is not None else matches_from_derived(spark, wh))


def run_report_backfill(spark: SparkSession, wh: Warehouse, first_names: str = "equal") -> DataFrame:
    """Recompute every stored week of the report from the derived tables.

    ``first_names`` is the rule by which technicians match payroll names.
    """
    work = spark.table(wh.table("complete_work_dump"))
    report = report_from_derived(spark, wh, matches=matches_from_derived(spark, wh, first_names=first_names))
    weeks = [r[0] for r in work.select("lastupdateddate").distinct().collect()]
    table = PeriodTable(spark, wh.table(REPORT_TABLE), report.schema, unit_col=None, period_col="start_of_week")
    if weeks:
        table.reload(report, {None: min(weeks)}, stage=True)
    return table.read()


def run_monthly_load(spark: SparkSession, base: str, wh: Warehouse, report: str,
                     as_of=monthly.DEFAULT_AS_OF) -> DataFrame:
    """Monthly job for one report: reload last month's period of every branch with a file.

    Returns the branches without a file (with the job's action for them); branches that
    have a file load either way.  A rejected workbook goes to quarantine with its offending
    cells, and what its branch has stored stays, later periods included.
    """
    t = Tables(spark, base)
    period = previous_month_start(as_of)
    winners = winning_files(t.landed_files, report, period)
    chosen = {r["path"]: r["branch"] for r in winners.select("branch", "path").collect()}
    # Only the winning workbooks' rows are read: their paths filter the export scan.
    export = t.monthly_export(report).where(F.col("source_file").isin(sorted(chosen)))
    if report == monthly.GROWTH:
        ensure_checkpoint_dir(spark)
        rows, quarantine = monthly.growth_rows(export, t.landed_files, period)
        quarantine = _with_branch(quarantine.withColumn("lastupdateddate", F.lit(period))).checkpoint()
        PeriodTable(spark, wh.table(f"{report}_rejected"), quarantine.schema).reload(
            quarantine, units={(branch, period) for branch in chosen.values()}, scope="period")
        for r in quarantine.select("source_file").distinct().collect():
            del chosen[r["source_file"]]
    else:
        rows = monthly.load_rows(export, t.landed_files, report, period)
    rows = _with_branch(rows)
    if chosen:
        # Profile the loaded rows while they are written: rows and non-missing cells per column.
        profile = Observation(f"profile_{report}")
        rows = rows.observe(profile, F.count(F.lit(1)).alias("rows"),
                            *[F.count(F.col(c)).alias(c) for c in rows.columns if c not in ("branch",)])
        PeriodTable(spark, wh.table(report), rows.schema).reload(rows, {branch: period for branch in chosen.values()})
        last_profile[report] = dict(profile.get)
    return monthly.missing_branches(t.landed_files, report, period)


def load_every_month(spark: SparkSession, base: str, wh: Warehouse, report: str) -> None:
    """Fill one monthly table with every accepted period of every branch, as monthly loads in order would."""
    rows = _with_branch(monthly.all_periods(spark, base, report))
    table = PeriodTable(spark, wh.table(report), rows.schema).ensure()
    table.reload(rows, units=set(table.partitions()), scope="period")


# The most recent load profile of each monthly report in this process (rows and non-NULL cells).
last_profile: dict[str, dict] = {}


def backfill_service_labels(spark: SparkSession, base: str, wh: Warehouse) -> dict:
    """Fill NULL service labels of the stored dumps from the current lookup and keywords.

    Only rows whose stored label is NULL get a new one (``coalesce(stored, computed)``),
    so earlier labels never change; only partitions holding such rows are rewritten,
    and the batch is staged before it overwrites the partitions it was read from.
    Returns, per dump, the (branch, week) partitions rewritten.
    """
    mapping = Tables(spark, base).event_service_mapping
    done = {}
    for name, label in (("complete_work_dump", label_work_orders), ("material_report_dump", label_materials)):
        table_name = wh.table(name)
        if not spark.catalog.tableExists(table_name):
            continue
        stored = spark.table(table_name)
        units = {(r[0], r[1]) for r in stored.where(F.col("service").isNull())
                 .select("branch", "lastupdateddate").distinct().collect()}
        if not units:
            continue
        touched = stored.join(spark.createDataFrame(list(units), "branch string, lastupdateddate date"),
                              ["branch", "lastupdateddate"], "left_semi")
        relabelled = label(touched.withColumnRenamed("service", "_stored"), mapping)
        rows = relabelled.withColumn("service", F.coalesce("_stored", "service")).drop("_stored")
        PeriodTable(spark, table_name, stored.schema).reload(rows.select(*stored.columns), units=units,
                                                               scope="period", stage=True)
        kind = "complete_work_order" if name == "complete_work_dump" else "material_report"
        starts = {}
        for b, w in units:
            starts[b] = min(w, starts.get(b, w))
        refresh_derived(spark, wh, kind, starts, units, "period")
        done[name] = units
    return done


def run_snapshot_history(spark: SparkSession, base: str, wh: Warehouse) -> DataFrame:
    """Append the flattened incoming-group agents of every snapshot not yet in the history.

    The history is keyed by snapshot_id, so rerunning over the same responses adds nothing,
    and only responses without rows in the history are decoded.
    """
    responses = Tables(spark, base).call_snapshots
    name = wh.table("call_agent_snapshot_history")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {wh.database}")
    if spark.catalog.tableExists(name):
        ensure_checkpoint_dir(spark)
        new = responses.join(spark.table(name).select("snapshot_id").distinct(), "snapshot_id", "left_anti")
        calls.call_agent_snapshot(new.select(*responses.columns)).checkpoint().write.insertInto(name)
    else:
        calls.call_agent_snapshot(responses).write.saveAsTable(name)
    return spark.table(name)


def run_weekly_route_append(spark: SparkSession, base: str, wh: Warehouse, as_of=dt.date(2024, 3, 13)) -> DataFrame:
    """Append the preceding Sunday's route export (no period stamp; reruns duplicate rows).

    Returns the branches that deliver monthly or weekly reports but no route export for that Sunday.
    """
    t = Tables(spark, base)
    sunday = preceding_sunday(as_of)
    winners = winning_files(t.landed_files, monthly.ROUTE, sunday, month_starts_only=False)
    if winners.limit(1).count() == 0:
        raise monthly.LoadFailed(f"no branch delivered a route export for {sunday}")
    rows = monthly.load_rows(t.monthly_export(monthly.ROUTE), t.landed_files, monthly.ROUTE, sunday,
                             month_starts_only=False, stamp=False)
    name = wh.table("completed_wo_by_route_weekly")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {wh.database}")
    rows.write.mode("append").saveAsTable(name)
    return monthly.report_branches(t.landed_files).join(winners, "branch", "left_anti")


# ---- queries that run a job and show what it leaves ---------------------------------------------

def _run_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """A database of its own for one run, below the shared scratch folder."""
    return Warehouse(f"{name}_{uuid.uuid4().hex[:12]}", scratch_path(spark, name)).create(spark)


def weekly_load_run_query(spark: SparkSession, base: str, as_of=weekly.DEFAULT_AS_OF) -> DataFrame:
    """What the three dumps hold after the report week is loaded again into dumps that hold every week."""
    t, wh = Tables(spark, base), _run_warehouse(spark, "weekly_load_run")
    files = route_report_files(t.landed_files)
    week = files.where(F.col("week_start") == F.lit(report_week(as_date(as_of))[0]))
    stored = spark.createDataFrame([], "dump string, branch string, lastupdateddate date, service string, source_file string, row_idx long")
    for kind, dump in WEEKLY_TABLES.items():
        if load_dump(spark, t, wh, files, kind):
            load_dump(spark, t, wh, week, kind)
            rows = spark.table(wh.table(dump))
            service = F.col("service") if "service" in rows.columns else F.lit(None).cast("string").alias("service")
            stored = stored.unionByName(rows.select(F.lit(dump).alias("dump"), "branch", "lastupdateddate", service, "source_file", "row_idx"))
    return stored


def monthly_load_run_query(spark: SparkSession, base: str, as_of=dt.date(2024, 3, 2)) -> DataFrame:
    """What the four monthly tables hold after one month is loaded again into tables that hold every month."""
    wh, stored = _run_warehouse(spark, "monthly_load_run"), []
    for report in MONTHLY_REPORTS:
        load_every_month(spark, base, wh, report)
        run_monthly_load(spark, base, wh, report, as_of)
        stored.append(spark.table(wh.table(report)).select(
            F.lit(report).alias("table_name"), "branch", "lastupdateddate", "source_file", "row_idx"))
    return reduce(DataFrame.unionByName, stored)


__all__ = ["Warehouse", "load_weekly_exports", "run_weekly_report", "run_report_backfill", "run_monthly_load",
           "run_weekly_route_append", "backfill_service_labels", "run_snapshot_history", "report_from_derived"]
