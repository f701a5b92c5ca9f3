"""Scheduled jobs write the same rows as the queries, and reruns leave the same tables."""

import datetime as dt
import re
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data
from tests.oracle import as_bag
from turfstat.operators.classify import ambiguous_orders
from turfstat.plans import jobs, monthly, weekly


@pytest.fixture()
def wh():
    return jobs.Warehouse(f"jobs_{uuid.uuid4().hex[:8]}")


def bag(df, cols):
    return as_bag(tuple(r) for r in df.select(*cols).collect())


def test_monthly_load_matches_query_and_reruns(spark, wh):
    base = data("sf0.01")
    for report, query in [(monthly.ROUTE, monthly.completed_wo_by_route_load_query),
                          (monthly.GROWTH, monthly.customer_growth_loss_load_query)]:
        jobs.run_monthly_load(spark, base, wh, report)
        expected = query(spark, base)
        stored = spark.table(wh.table(report))
        assert bag(stored, expected.columns) == bag(expected, expected.columns)
        jobs.run_monthly_load(spark, base, wh, report)
        assert bag(spark.table(wh.table(report)), expected.columns) == bag(expected, expected.columns)


def test_earlier_reload_drops_later_periods(spark, wh):
    base = data("sf0.01")
    jobs.run_monthly_load(spark, base, wh, monthly.INVOICES, as_of=dt.date(2024, 5, 2))
    jobs.run_monthly_load(spark, base, wh, monthly.INVOICES, as_of=dt.date(2024, 6, 2))
    jobs.run_monthly_load(spark, base, wh, monthly.INVOICES, as_of=dt.date(2024, 5, 2))
    periods = {r[0] for r in spark.table(wh.table(monthly.INVOICES)).select("lastupdateddate").distinct().collect()}
    assert periods == {dt.date(2024, 4, 1)}


def test_weekly_report_job_matches_query_and_reruns(spark, wh):
    base = data("sf0.01")
    jobs.load_weekly_exports(spark, base, wh)
    report = jobs.run_weekly_report(spark, base, wh)
    # Reloading week S drops the dumps' later weeks, so the report sees weeks up to S only.
    week = dt.date(2024, 3, 3)
    w = weekly.WeeklyInputs(spark, base)
    upto = F.col("lastupdateddate") <= F.lit(week)
    expected = weekly.weekly_report(w.work.where(upto), w.materials.where(upto), w.hours.where(upto), week)
    cols = expected.columns
    assert bag(report, cols) == bag(expected, cols)
    again = jobs.run_weekly_report(spark, base, wh)
    assert bag(again, cols) == bag(expected, cols)


def test_weekly_loads_match_queries(spark, wh):
    base = data("odd")
    jobs.load_weekly_exports(spark, base, wh)
    for table, query in [("complete_work_dump", weekly.load_work_orders_query),
                         ("material_report_dump", weekly.load_materials_query),
                         ("employee_work_hours", weekly.load_timesheets_query)]:
        expected = query(spark, base)
        assert bag(spark.table(wh.table(table)), expected.columns) == bag(expected, expected.columns)
    expected = weekly.weekly_report_backfill_query(spark, base)
    assert bag(jobs.run_report_backfill(spark, wh), expected.columns) == bag(expected, expected.columns)
    by_prefix = weekly.weekly_report_name_prefix_query(spark, base)
    for _ in range(2):
        assert bag(jobs.run_report_backfill(spark, wh, "prefix"), expected.columns) == bag(by_prefix, expected.columns)


def test_route_append_duplicates_on_rerun(spark, wh):
    base = data("sf0.01")
    jobs.run_weekly_route_append(spark, base, wh)
    jobs.run_weekly_route_append(spark, base, wh)
    expected = monthly.weekly_route_append_query(spark, base)
    assert spark.table(wh.table("completed_wo_by_route_weekly")).count() == 2 * expected.count()


def test_route_append_fails_without_files(spark, wh):
    with pytest.raises(monthly.LoadFailed):
        jobs.run_weekly_route_append(spark, data("sf0.01"), wh, as_of=dt.date(2023, 1, 4))


def test_snapshot_history_appends_each_snapshot_once(spark, wh):
    from turfstat.plans import calls
    base = data("odd")
    jobs.run_snapshot_history(spark, base, wh)
    history = jobs.run_snapshot_history(spark, base, wh)
    expected = calls.call_agent_snapshot_query(spark, base)
    assert bag(history, expected.columns) == bag(expected, expected.columns)


def test_backfill_fills_only_null_labels(spark, wh):
    import os
    import tempfile
    source = data("sf0.001")
    jobs.load_weekly_exports(spark, source, wh, kinds=("complete_work_order",))
    before = {(r["source_file"], r["row_idx"]): r["service"] for r in spark.table(wh.table("complete_work_dump")).collect()}
    # A later lookup that labels every event "Lawn" (made up for this test): only NULL labels may change.
    base = tempfile.mkdtemp(prefix="turfstat-lookup-")
    for f in os.listdir(source):
        if f != "event_service_mapping.parquet":
            os.symlink(os.path.join(source, f), os.path.join(base, f))
    events = [r[0] for r in spark.table(wh.table("complete_work_dump")).select("eventname").distinct().collect()
              if r[0] is not None]
    spark.createDataFrame([(e, "Lawn") for e in events], "event string, service_type string") \
        .toPandas().to_parquet(os.path.join(base, "event_service_mapping.parquet"))
    jobs.backfill_service_labels(spark, base, wh)
    after = {(r["source_file"], r["row_idx"]): r["service"] for r in spark.table(wh.table("complete_work_dump")).collect()}
    assert after.keys() == before.keys()
    for k, v in before.items():
        assert after[k] == (v if v is not None else "Lawn")
    assert any(v is None for v in before.values())


def test_response_files_decode_like_stored_responses(spark, tmp_path):
    import json
    from turfstat.sources.snapshots import decode_snapshots, flatten_agents, read_response_files
    # A response body made up for this test.
    body = {"status": "ok", "content": [{"grp_name": "Incoming", "grp_id": "g-1", "grp_agents_total": 1,
                                          "grp_stats": [], "agents": [{"agt_id": "a1"}]}]}
    (tmp_path / "snapshot_000042.json").write_text(json.dumps(body))
    decoded = decode_snapshots(read_response_files(spark, str(tmp_path)))
    rows = flatten_agents(decoded).collect()
    assert [(r["snapshot_id"], r["agt_id"], r["grp_calls_abandoned"]) for r in rows] == [(42, "a1", None)]


def test_monthly_load_profiles_rows_while_writing(spark, wh):
    base = data("sf0.01")
    jobs.run_monthly_load(spark, base, wh, monthly.INVOICES)
    profile = jobs.last_profile[monthly.INVOICES]
    expected = monthly.paid_invoices_by_route_load_query(spark, base)
    assert profile["rows"] == expected.count()
    assert profile["routename"] == expected.where(F.col("routename").isNotNull()).count()


STORED_AFTER = """
    WITH reloaded AS ({reloaded}), stored AS ({stored})
    SELECT * FROM stored s WHERE NOT EXISTS (
        SELECT 1 FROM reloaded r WHERE r.kind = s.{kind} AND r.branch = s.branch AND s.lastupdateddate > r.period)"""


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_monthly_load_leaves_earlier_months_and_those_of_branches_without_an_accepted_file(spark, dataset):
    base = data(dataset)
    loads = {monthly.ROUTE: "completed_wo_by_route_load", monthly.EMPLOYEE: "employee_service_totals_load",
             monthly.GROWTH: "customer_growth_loss_load", monthly.INVOICES: "paid_invoices_by_route_load"}
    for period in (dt.date(2024, 1, 1), dt.date(2024, 2, 1)):
        stored, after = Counter(), jobs.monthly_load_run_query(spark, base, period + dt.timedelta(days=32))
        for report in loads:
            rejected = {r.source_file for r in monthly.growth_load_quarantine_query(spark, base).collect()}
            files = {(r.branch, r.period): r.path for r in monthly.select_period_file_query(spark, base).where(F.col("report") == report).collect()}
            for r in monthly.all_periods(spark, base, report).select("lastupdateddate", "source_file", "row_idx").collect():
                branch = r.source_file.split("/")[1]
                accepted = files.get((branch, period)) not in (None, *rejected)
                if r.lastupdateddate <= period or not accepted:
                    stored[report, branch, *r] += 1
        assert Counter(tuple(r) for r in after.collect()) == stored


def test_rejected_workbooks_delete_nothing(spark, wh):
    """Loading the period of a rejected workbook leaves its branch's stored periods, and names the reason."""
    base = data("sf0.01")
    jobs.load_every_month(spark, base, wh, monthly.GROWTH)
    bad = monthly.growth_load_quarantine_query(spark, base).select("source_file").distinct().collect()
    path = min(r.source_file for r in bad)
    branch, period = path.split("/")[1], dt.date.fromisoformat(re.search(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", path)[0])
    table = spark.table(wh.table(monthly.GROWTH)).where(F.col("branch") == branch)
    before = bag(table, table.columns)
    jobs.run_monthly_load(spark, base, wh, monthly.GROWTH, as_of=period + dt.timedelta(days=32))
    assert before and bag(spark.table(wh.table(monthly.GROWTH)).where(F.col("branch") == branch), table.columns) == before
    assert path in {r.source_file for r in spark.table(wh.table(f"{monthly.GROWTH}_rejected")).collect()}


def test_strict_load_stops_before_storing(spark, wh):
    with pytest.raises(monthly.LoadFailed, match="ambiguous service labels"):
        jobs.load_weekly_exports(spark, data("sf0.001"), wh, strict=True)
    assert not spark.catalog.databaseExists(wh.database)


def test_ambiguous_orders(spark):
    """A lookup and orders made up for this test."""
    mapping = spark.createDataFrame(
        [("Lawn 1", "Lawn"), ("lawn 1 ", "lawn "), ("Spray", "Pest"), ("SPRAY", "Tree"), ("Mow", "Lawn"), ("Rake", "Lawn"), ("Rake", None)],
        "event string, service_type string")
    events = [(1, "LAWN 1"), (2, "spray "), (3, "Mow"), (4, "Mow"), (4, "other"), (5, "unknown"), (6, None), (7, "rake")]
    rows = spark.createDataFrame([("f", i, e, "u" if n % 2 else None) for n, (i, e) in enumerate(events)],
                                 "source_file string, id long, eventname string, useunit string")
    work = {r.order_number: (r.order_rows, r.lookup_conflict) for r in ambiguous_orders(rows, mapping, "id").collect()}
    assert work == {1: (1, True), 2: (1, True), 4: (2, False), 7: (1, True)}
    materials = {r.order_number: (r.order_rows, r.lookup_conflict) for r in ambiguous_orders(rows, mapping, "id", ["useunit"]).collect()}
    assert materials == {2: (1, True), 7: (1, True)}
