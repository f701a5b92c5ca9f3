"""The landing listing: route weekly workbooks and pick the monthly file each load reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfstat.functions.text import path_segment

WEEKLY_KINDS = ["complete_work_order", "material_report", "work_hours"]
MONTHLY_REPORTS = [
    "completed_wo_by_route",
    "completed_wo_totals_by_primary_employee_by_service",
    "customer_growth_loss_by_program_category_by_account",
    "paid_invoices_by_route",
]

# fieldops/<branch>/stwtfin/<kind>_<YYYY-MM-DD>.xlsx, the whole path.
WEEKLY_PATH = r"^fieldops/([^/]+)/stwtfin/(complete_work_order|material_report|work_hours)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx\z"
# reports/<branch>/<report>/<report>_<YYYY-MM-DD>... (anything may follow the date).
MONTHLY_PATH = r"^reports/([^/]+)/([^/]+)/\2_([0-9]{4}-[0-9]{2}-[0-9]{2})"


def _valid_date(text):
    """The date spelled ``YYYY-MM-DD`` or NULL when it is no calendar date."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(F.date_format(parsed, "yyyy-MM-dd") == text, parsed)


def weekly_route(path_col) -> dict:
    """Column expressions routing a weekly workbook path: branch, kind, week_start (NULL if not routed)."""
    text = F.col(path_col) if isinstance(path_col, str) else path_col
    matched = F.regexp_like(text, F.lit(WEEKLY_PATH))
    week = _valid_date(F.regexp_extract(text, WEEKLY_PATH, 3))
    ok = matched & week.isNotNull()
    return {
        "branch": F.when(ok, F.regexp_extract(text, WEEKLY_PATH, 1)),
        "kind": F.when(ok, F.regexp_extract(text, WEEKLY_PATH, 2)),
        "week_start": F.when(ok, week),
    }


def route_report_files(landed: DataFrame) -> DataFrame:
    """One row per landed weekly workbook: path, branch, kind, week_start, week_end.

    Lock files, other reports and anything not named like a weekly export are left out;
    a workbook is routed even when it holds no rows.
    """
    r = weekly_route("path")
    return (landed.select("path")
            .select("path", r["branch"].alias("branch"), r["kind"].alias("kind"), r["week_start"].alias("week_start"))
            .where(F.col("week_start").isNotNull())
            .withColumn("week_end", F.date_add("week_start", 6)))


def monthly_candidates(landed: DataFrame, reports: list[str] | None = None, month_starts_only: bool = True) -> DataFrame:
    """Landed paths that are monthly report deliveries: path, report, branch, period."""
    reports = reports or MONTHLY_REPORTS
    report = F.regexp_extract("path", MONTHLY_PATH, 2)
    period = _valid_date(F.regexp_extract("path", MONTHLY_PATH, 3))
    out = (landed.select("path", "modified_at")
           .where(F.regexp_like("path", F.lit(MONTHLY_PATH)))
           .select("path", "modified_at", report.alias("report"),
                   F.regexp_extract("path", MONTHLY_PATH, 1).alias("branch"), period.alias("period"))
           .where(F.col("report").isin(reports) & F.col("period").isNotNull()))
    if month_starts_only:
        out = out.where(F.dayofmonth("period") == 1)
    return out


def select_period_file(landed: DataFrame, reports: list[str] | None = None) -> DataFrame:
    """Per report, branch and month: the delivered workbook a load reads (bytewise greatest path)."""
    return (monthly_candidates(landed, reports)
            .groupBy("report", "branch", "period")
            .agg(F.max("path").alias("path"), F.count("*").alias("candidates")))


def winning_files(landed: DataFrame, report: str, period: dt.date | None = None,
                  month_starts_only: bool = True) -> DataFrame:
    """Winning workbook per branch (and period) of one report; optionally one period only."""
    cands = monthly_candidates(landed, [report], month_starts_only=month_starts_only)
    if period is not None:
        cands = cands.where(F.col("period") == F.lit(period))
    return cands.groupBy("report", "branch", "period").agg(F.max("path").alias("path"))


def branch_of(path_col) -> F.Column:
    return path_segment(path_col, 1)
