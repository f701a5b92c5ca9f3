"""Monthly finance loads and the reports built on them.

Each monthly job finds last month's workbook per branch (the bytewise greatest landed
path for that report and period), cleans its numbers, stamps the period as
``lastupdateddate`` and replaces that branch's period (and any later ones) in the
stored table.  The helpers here compute the rows a load writes; ``turfstat.sinks``
stores them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from turfstat.functions.numeric import dec, exact_sum
from turfstat.functions.periods import as_date, preceding_sunday, previous_month_start
from turfstat.operators.cleaning import cast_measures, parse_text_measure, present, zero_fill
from turfstat.plans.weekly import WeeklyInputs
from turfstat.sources.joins import rows_of_files
from turfstat.sources.landing import (MONTHLY_REPORTS, branch_of, monthly_candidates, select_period_file,
                                      winning_files)
from turfstat.sources.tables import MONTHLY_MEASURES, Tables

DEFAULT_AS_OF = dt.date(2024, 4, 2)
ROUTE = "completed_wo_by_route"
EMPLOYEE = "completed_wo_totals_by_primary_employee_by_service"
GROWTH = "customer_growth_loss_by_program_category_by_account"
INVOICES = "paid_invoices_by_route"
# What each job does when a branch's workbook for the period is missing.
MISSING_ACTION = {ROUTE: "skip", EMPLOYEE: "fail", GROWTH: "fail", INVOICES: "fail"}


class LoadFailed(RuntimeError):
    """A monthly or weekly load cannot run (for example: no branch delivered a file)."""


def _attach(export: DataFrame, winners: DataFrame, stamp: bool = True) -> DataFrame:
    return rows_of_files(export, winners, {"period": "lastupdateddate"} if stamp else {})


def _export_order(export: DataFrame, stamp: bool) -> list[str]:
    return export.columns + (["lastupdateddate"] if stamp else [])


def load_rows(export: DataFrame, landed: DataFrame, report: str, period: dt.date | None = None,
              month_starts_only: bool = True, stamp: bool = True) -> DataFrame:
    """Cleaned rows of the winning workbooks of ``report`` (one period, or every period when None)."""
    if report == GROWTH:
        return growth_rows(export, landed, period)[0]
    winners = winning_files(landed, report, period, month_starts_only)
    rows = zero_fill(_attach(export, winners, stamp))
    rows = cast_measures(rows, MONTHLY_MEASURES[report])
    return rows.select(*_export_order(export, stamp))


def growth_rows(export: DataFrame, landed: DataFrame, period: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined cells) of customer growth and loss workbooks.

    Each text measure must be a plain decimal number (NULL counts as 0); one bad cell
    rejects its whole file, and no earlier delivery takes its place.
    """
    winners = winning_files(landed, GROWTH, period)
    rows = _attach(export, winners)
    measures = MONTHLY_MEASURES[GROWTH]
    values, bad_cells = {}, []
    for m in measures:
        v, bad = parse_text_measure(F.col(m).cast("string"))
        values[m] = v
        bad_cells.append(F.when(bad, F.struct(F.lit(m).alias("column_name"), F.col(m).cast("string").alias("value"))))
    checked = rows.withColumn("_bad", F.filter(F.array(*bad_cells), lambda x: x.isNotNull()))
    quarantine = (checked.where(F.size("_bad") > 0)
                  .select("source_file", "row_idx", F.explode("_bad").alias("_cell"))
                  .select("source_file", "row_idx", "_cell.column_name", "_cell.value",
                          F.lit("measure text is not a plain decimal number").alias("reason")))
    good = (checked.join(quarantine.select("source_file").distinct(), "source_file", "left_anti")
            .withColumns(values).drop("_bad"))
    good = zero_fill(good, skip=tuple(measures))
    return good.select(*_export_order(export, True)), quarantine


def report_branches(landed: DataFrame) -> DataFrame:
    """Every branch with anything below reports/."""
    return (landed.where(F.startswith("path", F.lit("reports/")))
            .select(branch_of("path").alias("branch")).where(F.col("branch").isNotNull()).distinct())


def missing_branches(landed: DataFrame, report: str, period: dt.date) -> DataFrame:
    """Branches (below reports/) without a delivered workbook of ``report`` for ``period``."""
    have = winning_files(landed, report, period).select("branch")
    return (report_branches(landed).join(have, "branch", "left_anti")
            .select(F.lit(report).alias("report"), "branch", F.lit(period).alias("period"),
                    F.lit(MISSING_ACTION[report]).alias("action")))


def check_monthly_deliveries(landed: DataFrame, periods: list[dt.date]) -> DataFrame:
    """Missing (report, branch, period) deliveries and what the job does about each."""
    expected = (report_branches(landed)
                .withColumn("report", F.explode(F.array(*[F.lit(r) for r in MONTHLY_REPORTS])))
                .withColumn("period", F.explode(F.array(*[F.lit(p) for p in periods]))))
    have = select_period_file(landed).select("report", "branch", "period")
    action = F.when(F.col("report") == ROUTE, F.lit("skip")).otherwise(F.lit("fail"))
    return (expected.join(have, ["report", "branch", "period"], "left_anti")
            .select("report", "branch", "period", action.alias("action")))


def load_profile(export: DataFrame, winners: DataFrame, report: str) -> DataFrame:
    """Per winning workbook and column: cells neither NULL nor NaN before cleaning, and row count."""
    columns = [f for f in export.schema.fields if f.name not in ("source_file", "row_idx")]
    aggs = [F.count("*").alias("_rows")]
    for f in columns:
        numeric = isinstance(f.dataType, (DoubleType, FloatType))
        aggs.append(F.count(F.when(present(F.col(f.name), numeric), 1)).alias(f"_n_{f.name}"))
    stats = rows_of_files(export, winners).groupBy("source_file").agg(*aggs)
    stacked = stats.select("source_file", "_rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n_{f.name}").alias("non_missing")) for f in columns
    ])).alias("_c")).select("source_file", "_rows", "_c.column_name", "_c.non_missing")
    files = winners.select(F.col("path").alias("source_file")).withColumn(
        "column_name", F.explode(F.array(*[F.lit(f.name) for f in columns])))
    return (files.join(stacked, ["source_file", "column_name"], "left")
            .select(F.lit(report).alias("report"), "source_file", "column_name",
                    F.coalesce("non_missing", F.lit(0)).cast("bigint").alias("non_missing"),
                    F.coalesce("_rows", F.lit(0)).cast("bigint").alias("row_count")))


def reload_result(stored: DataFrame, batch: DataFrame, period: dt.date, column: str = "lastupdateddate") -> DataFrame:
    """Logical result of a range reload: stored rows before ``period`` plus the new batch."""
    return stored.where(F.col(column) < F.lit(period)).unionByName(batch)


# ---- queries over the delivered tables ---------------------------------------------------------

def select_period_file_query(spark: SparkSession, base: str) -> DataFrame:
    return select_period_file(Tables(spark, base).landed_files)


def _monthly_load(spark, base, report, as_of):
    t = Tables(spark, base)
    return load_rows(t.monthly_export(report), t.landed_files, report, previous_month_start(as_of))


def completed_wo_by_route_load_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _monthly_load(spark, base, ROUTE, as_of)


def employee_service_totals_load_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _monthly_load(spark, base, EMPLOYEE, as_of)


def customer_growth_loss_load_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _monthly_load(spark, base, GROWTH, as_of)


def paid_invoices_by_route_load_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _monthly_load(spark, base, INVOICES, as_of)


def all_periods(spark: SparkSession, base: str, report: str) -> DataFrame:
    """Rows every monthly load of ``report`` would leave, for every branch and period."""
    t = Tables(spark, base)
    return load_rows(t.monthly_export(report), t.landed_files, report, None)


def growth_load_quarantine_query(spark: SparkSession, base: str) -> DataFrame:
    """Every cell that made a customer growth and loss workbook be rejected, for every period."""
    t = Tables(spark, base)
    return growth_rows(t.monthly_export(GROWTH), t.landed_files, None)[1]


def weekly_route_rows(export: DataFrame, landed: DataFrame) -> DataFrame:
    """Cleaned rows of every weekly route export (files dated by a Sunday), with ``week``."""
    cands = monthly_candidates(landed, [ROUTE], month_starts_only=False).where(F.dayofweek("period") == 1)
    winners = cands.groupBy("report", "branch", "period").agg(F.max("path").alias("path"))
    rows = zero_fill(rows_of_files(export, winners, {"period": "week"}))
    return cast_measures(rows, MONTHLY_MEASURES[ROUTE])


def route_weekly_vs_monthly_query(spark: SparkSession, base: str) -> DataFrame:
    """Per month, branch and route: billed amounts of the weekly route exports (by the month
    their Sunday falls in) against the monthly route export, with the difference."""
    t = Tables(spark, base)
    export = t.monthly_export(ROUTE)
    weekly_side = (weekly_route_rows(export, t.landed_files)
                   .groupBy(F.trunc("week", "MM").alias("period"), branch_of("source_file").alias("branch"),
                            "routename")
                   .agg(F.sum("amountbilled").alias("weekly_billed"), F.count_distinct("week").alias("weeks")))
    monthly_side = (load_rows(export, t.landed_files, ROUTE, None)
                    .groupBy(F.col("lastupdateddate").alias("period"), branch_of("source_file").alias("branch"),
                             "routename")
                    .agg(F.sum("amountbilled").alias("monthly_billed")))
    return (weekly_side.join(monthly_side, ["period", "branch", "routename"], "full")
            .select("period", "branch", "routename", F.coalesce("weeks", F.lit(0)).alias("weeks"),
                    "weekly_billed", "monthly_billed",
                    (F.col("weekly_billed") - F.col("monthly_billed")).alias("difference")))


def weekly_route_deliveries(export: DataFrame, landed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For each branch and Sunday: the file that the weekly route load looks for, the one it finds, and its rows.

    A run fails when no branch at all has a file for its Sunday.
    """
    found = (monthly_candidates(landed, [ROUTE], month_starts_only=False).groupBy("branch", F.col("period").alias("week_start"))
             .agg(F.count("*").alias("candidates"), F.max("path").alias("path")))
    rows = export.groupBy(F.col("source_file").alias("path")).agg(F.count("*").alias("appended_rows"))
    sundays = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 7 days")))
    # A week has one row per branch.
    found_anywhere = F.count("path").over(Window.partitionBy("week_start"))
    return (report_branches(landed).withColumn("week_start", sundays).join(found, ["branch", "week_start"], "left").join(rows, "path", "left")
            .select("branch", "week_start",
                    F.concat(F.lit("reports/"), "branch", F.lit(f"/{ROUTE}/{ROUTE}_"), F.date_format("week_start", "yyyy-MM-dd")).alias("looked_for"),
                    F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates"), "path",
                    F.coalesce("appended_rows", F.lit(0).cast("long")).alias("appended_rows"), (found_anywhere == 0).alias("run_fails")))


def weekly_route_deliveries_query(spark: SparkSession, base: str, first=dt.date(2024, 1, 7), last=dt.date(2024, 6, 30)) -> DataFrame:
    t = Tables(spark, base)
    return weekly_route_deliveries(t.monthly_export(ROUTE), t.landed_files, first, last)


def route_completions_backfill_query(spark: SparkSession, base: str) -> DataFrame:
    return all_periods(spark, base, ROUTE)


def weekly_route_append_query(spark: SparkSession, base: str, as_of=dt.date(2024, 3, 13)) -> DataFrame:
    t = Tables(spark, base)
    sunday = preceding_sunday(as_of)
    return load_rows(t.monthly_export(ROUTE), t.landed_files, ROUTE, sunday, month_starts_only=False, stamp=False)


def check_monthly_deliveries_query(spark: SparkSession, base: str,
                                   first=dt.date(2024, 1, 1), last=dt.date(2024, 6, 1)) -> DataFrame:
    periods, d = [], as_date(first)
    while d <= as_date(last):
        periods.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return check_monthly_deliveries(Tables(spark, base).landed_files, periods)


def monthly_load_profile_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    period = previous_month_start(as_of)
    parts = [load_profile(t.monthly_export(r), winning_files(t.landed_files, r, period), r) for r in MONTHLY_REPORTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reload_period_query(spark: SparkSession, base: str, period=dt.date(2024, 3, 1)) -> DataFrame:
    t = Tables(spark, base)
    stored = all_periods(spark, base, ROUTE)
    batch = load_rows(t.monthly_export(ROUTE), t.landed_files, ROUTE, as_date(period))
    return reload_result(stored, batch, as_date(period))


def route_billed_vs_paid_query(spark: SparkSession, base: str) -> DataFrame:
    billed = (all_periods(spark, base, ROUTE)
              .groupBy(F.col("lastupdateddate").alias("period"), branch_of("source_file").alias("branch"), "routename")
              .agg(F.sum("amountbilled").alias("billed")))
    paid = (all_periods(spark, base, INVOICES)
            .groupBy(F.col("lastupdateddate").alias("period"), branch_of("source_file").alias("branch"), "routename")
            .agg(F.sum("invoicedue").alias("invoicedue"), F.sum("paid").alias("paid")))
    rate = F.try_divide(F.col("paid"), F.when(F.col("invoicedue") != 0, F.col("invoicedue")))
    return (billed.join(paid, ["period", "branch", "routename"], "full")
            .select("period", "branch", "routename", "billed", "invoicedue", "paid", rate.alias("collection_rate")))


def customer_net_growth_query(spark: SparkSession, base: str) -> DataFrame:
    rows = all_periods(spark, base, GROWTH)
    s = {"accounts_start": "accountcountstart", "accounts_added": "accountbetween",
         "accounts_cancelled": "accountcountcancelbetween", "accounts_end": "accountcountend",
         "annual_start": "annualstart", "annual_added": "annualbetween", "annual_cancelled": "annualcancelbetween",
         "annual_end": "annualend"}
    agg = rows.groupBy(F.col("lastupdateddate").alias("period"), "programcategory").agg(
        *[F.sum(src).alias(name) for name, src in s.items()])
    return agg.select("period", "programcategory", *s.keys(),
                      (F.col("accounts_end") - F.col("accounts_start")).alias("net_accounts"),
                      (F.col("annual_end") - F.col("annual_start")).alias("net_annual"))


# Sums that the scorecard takes from each monthly load: its name there, and the measure.
SCORECARD = {
    ROUTE: {"billed": "amountbilled"},
    EMPLOYEE: {"commission": "commissionamount"},
    GROWTH: {"accounts_start": "accountcountstart", "accounts_end": "accountcountend", "annual_start": "annualstart", "annual_end": "annualend"},
    INVOICES: {"invoicedue": "invoicedue", "paid": "paid", "balance": "balance"},
}


def branch_monthly_scorecard(loads: dict[str, DataFrame]) -> DataFrame:
    """The four monthly loads side by side, per period and branch.

    ``loads`` maps report names to rows with ``lastupdateddate`` and ``source_file``.  Each load
    is summed on its own first, so none multiplies another's sums; one without rows for a
    branch and period leaves its sums NULL and its name in ``missing_reports``.
    """
    sums = [rows.groupBy(F.col("lastupdateddate").alias("period"), branch_of("source_file").alias("branch"))
            .agg(*(F.sum(measure).alias(name) for name, measure in SCORECARD[report].items()))
            .withColumn("report", F.lit(report)) for report, rows in loads.items()]
    names = [name for measures in SCORECARD.values() for name in measures]
    every = F.array(*map(F.lit, sorted(SCORECARD)))
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sums).groupBy("period", "branch")
            .agg(*(F.max(name).alias(name) for name in names), F.collect_set("report").alias("_found"))
            .select("period", "branch", *names, F.array_except(every, "_found").alias("missing_reports")))


def branch_monthly_scorecard_query(spark: SparkSession, base: str) -> DataFrame:
    return branch_monthly_scorecard({report: all_periods(spark, base, report) for report in MONTHLY_REPORTS})


def top_commission_employees_query(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    rows = all_periods(spark, base, EMPLOYEE)
    per = (rows.groupBy(F.col("lastupdateddate").alias("period"), branch_of("source_file").alias("branch"),
                        "employeenumber")
           .agg(F.sum("commissionamount").alias("commission"), F.min("employeename").alias("employeename")))
    w = Window.partitionBy("period", "branch").orderBy(F.col("commission").desc(), F.col("employeenumber").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("period", "branch", F.col("rank").cast("int"), "employeenumber", "employeename", "commission"))


def employee_totals_vs_work_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    export = (all_periods(spark, base, EMPLOYEE)
              .groupBy(F.col("lastupdateddate").alias("period"), "employeenumber")
              .agg(F.sum("completedamount").alias("export_amount")))
    months = (select_period_file(t.landed_files, [EMPLOYEE]).select("period").distinct())
    work = (WeeklyInputs(spark, base).work.where(F.col("completeddate").isNotNull())
            .groupBy(F.trunc("completeddate", "MM").alias("period"), "employeenumber")
            .agg(dec(exact_sum("completedamount")).alias("work_amount"))
            .join(months, "period", "left_semi"))
    return (export.join(work, ["period", "employeenumber"], "full")
            .select("period", "employeenumber", "export_amount", "work_amount",
                    (F.col("export_amount") - F.col("work_amount").cast("double")).alias("difference")))


def invoice_balance_check_query(spark: SparkSession, base: str, tolerance: float = 0.005) -> DataFrame:
    rows = all_periods(spark, base, INVOICES)
    expected = F.col("invoicedue") - F.col("paid")
    return (rows.where(F.abs(F.col("balance") - expected) > tolerance)
            .select("source_file", "row_idx", F.col("lastupdateddate").alias("period"), "routename",
                    "invoicedue", "paid", "balance", expected.alias("expected")))
