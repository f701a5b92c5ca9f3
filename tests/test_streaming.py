"""Streaming jobs: final tables equal their batch statements, whatever the arrival order,
and a restart from the checkpoint continues without losing or repeating rows."""

import datetime as dt
import json
import os
import random
import tempfile
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import data
from tests.oracle import as_bag
from turfstat.plans import weekly
from turfstat.streaming import latest_snapshot, period_loads, queue_windows, sources, weekly_report, work_loads

STREAMS = {
    "stream_latest_snapshot": latest_snapshot.stream_latest_snapshot,
    "stream_queue_windows": queue_windows.stream_queue_windows,
    "stream_period_loads": period_loads.stream_period_loads,
    "stream_weekly_work_loads": work_loads.stream_weekly_work_loads,
    "stream_weekly_report": weekly_report.stream_weekly_report,
}


def fresh_root():
    return tempfile.mkdtemp(prefix="turfstat-stream-")


def split_base(source_base, table, parts, order=None):
    """A data folder whose ``table`` is a folder of ``parts`` part files, landing in ``order``."""
    base = tempfile.mkdtemp(prefix="turfstat-landing-")
    for f in os.listdir(source_base):
        if f != f"{table}.parquet":
            os.symlink(os.path.join(source_base, f), os.path.join(base, f))
    rows = pq.read_table(os.path.join(source_base, f"{table}.parquet"))
    folder = os.path.join(base, f"{table}.parquet")
    os.mkdir(folder)
    n = rows.num_rows
    chunks = [rows.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    return base, folder, chunks


def land(folder, chunks, order, start=0):
    """Write chunks as part files with increasing modification times (the arrival order)."""
    t0 = 1_700_000_000
    for k, i in enumerate(order):
        path = os.path.join(folder, f"part-{start + k:04d}.parquet")
        pq.write_table(chunks[i], path)
        os.utime(path, (t0 + start + k, t0 + start + k))


def test_work_loads_survive_restart_without_loss_or_repeats(spark):
    source = data("sf0.001")
    base, folder, chunks = split_base(source, "work_orders", 3)
    root = fresh_root()
    land(folder, chunks, [2, 0])
    work_loads.stream_weekly_work_loads(spark, base, root, max_files_per_trigger=1)
    land(folder, chunks, [1], start=2)
    final = work_loads.stream_weekly_work_loads(spark, base, root, max_files_per_trigger=1)
    expected = weekly.load_work_orders_query(spark, source)
    assert as_bag(final.select(*expected.columns).collect()) == as_bag(expected.collect())


def test_report_stream_equals_backfill_in_any_delivery_order(spark):
    source = data("sf0.001")
    base, folder, chunks = split_base(source, "landed_files", 4)
    order = [3, 1, 0, 2]
    land(folder, chunks, order)
    final = weekly_report.stream_weekly_report(spark, base, fresh_root(), max_files_per_trigger=1)
    expected = weekly.weekly_report_backfill_query(spark, source)
    assert as_bag(final.collect()) == as_bag(expected.select(*final.columns).collect())


# ---- call-centre snapshots made up for these tests -------------------------------------------

def body(groups):
    return json.dumps({"status": "ok", "content": groups})


def group(name, agents, stats=({"grp_calls_abandoned": 1, "grp_queue_calls": 2, "grp_queue_calls_total": 3},)):
    return {"grp_name": name, "grp_id": "g-1", "grp_agents_total": len(agents), "grp_stats": list(stats),
            "agents": [{"agt_id": a, "agt_name": f"Agent {a}", "agt_presence_usr": "Available",
                        "agt_presence_agt": "Available", "agt_calls_answered": 1, "agt_calls_inbound": 1,
                        "agt_calls_outgoing": 0, "agt_calls_total": 1} for a in agents]}


def snapshot_rows():
    t = dt.datetime(2024, 3, 1, 8, 0)
    return [
        (1, t, 200, body([group("Sales", ["s1"]), group("Incoming", ["a1", "a2"])])),
        (2, t + dt.timedelta(minutes=5), 200, body([group("INCOMING", ["a3"]), group("incoming", ["x"])])),
        (3, t + dt.timedelta(minutes=10), 200, body([group("Sales", ["s2"])])),          # no incoming group
        (4, t + dt.timedelta(minutes=15), 503, "Service Unavailable"),
        (5, t + dt.timedelta(minutes=20), 200, '{"status": "ok", "content": [{"grp_na'),  # truncated
        (2, t + dt.timedelta(minutes=5), 200, body([group("INCOMING", ["a3"]), group("incoming", ["x"])])),
    ]


SNAPSHOT_SCHEMA = pa.schema([("snapshot_id", pa.int64()), ("fetched_at", pa.timestamp("us")),
                             ("status_code", pa.int32()), ("body", pa.string())])


def snapshot_base(rows_per_file):
    base = tempfile.mkdtemp(prefix="turfstat-snapshots-")
    folder = os.path.join(base, "call_snapshots.parquet")
    os.mkdir(folder)
    chunks = [pa.Table.from_pylist([dict(zip(SNAPSHOT_SCHEMA.names, r)) for r in rows], SNAPSHOT_SCHEMA)
              for rows in rows_per_file]
    return base, folder, chunks


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_latest_snapshot_ignores_older_and_unusable_arrivals(spark, seed):
    rows = snapshot_rows()
    random.Random(seed).shuffle(rows)
    base, folder, chunks = snapshot_base([[r] for r in rows])
    land(folder, chunks, list(range(len(chunks))))
    final = latest_snapshot.stream_latest_snapshot(spark, base, fresh_root(), max_files_per_trigger=1)
    got = sorted((r["agt_id"], r["group_name"], r["grp_queue_calls"]) for r in final.collect())
    assert got == [("a3", "INCOMING", 2)]


def test_latest_snapshot_empty_agent_list_empties_table(spark):
    t = dt.datetime(2024, 3, 2, 8, 0)
    rows = snapshot_rows() + [(9, t, 200, body([group("incoming", [])]))]
    base, folder, chunks = snapshot_base([rows[:3], rows[3:]])
    root = fresh_root()
    land(folder, chunks[:1], [0])
    first = latest_snapshot.stream_latest_snapshot(spark, base, root)
    assert [r["agt_id"] for r in first.collect()] == ["a3"]
    land(folder, chunks, [1], start=1)
    assert latest_snapshot.stream_latest_snapshot(spark, base, root).count() == 0


def test_queue_windows_count_late_and_repeated_snapshots_once(spark):
    rows = snapshot_rows()
    late = rows[:1]
    base, folder, chunks = snapshot_base([rows[1:], late])
    land(folder, chunks, [0, 1])
    final = queue_windows.stream_queue_windows(spark, base, fresh_root(), max_files_per_trigger=1)
    got = [(r["window_start"], r["snapshots"]) for r in final.collect()]
    assert got == [(dt.datetime(2024, 3, 1, 8, 0), 2)]


def test_late_snapshot_lands_in_its_window_and_repeats_count_once(spark):
    t = dt.datetime(2024, 3, 30, 8, 0)
    rows = [(i, t - dt.timedelta(days=20 * (i % 2)), 200, body([group("Incoming", ["a"])])) for i in range(4)]
    base, folder, chunks = snapshot_base([[r] for r in rows] + [[rows[0]]])
    root = fresh_root()
    land(folder, chunks, [0])
    queue_windows.stream_queue_windows(spark, base, root)
    land(folder, chunks, [1, 2, 3, 4], start=1)
    final = queue_windows.stream_queue_windows(spark, f"file://{base}", root, max_files_per_trigger=1)
    assert sorted((r["window_start"], r["snapshots"]) for r in final.collect()) == [(t - dt.timedelta(days=20), 2), (t, 2)]


LOADS = {
    "work_orders": (work_loads.stream_weekly_work_loads, weekly.load_work_orders_query),
    "timesheet_cells": (weekly_report.stream_weekly_report, weekly.weekly_report_backfill_query),
    "paid_invoices_export": (period_loads.stream_period_loads, period_loads.stream_period_loads_query),
}


@pytest.mark.parametrize("first", ["listing", "rows"])
@pytest.mark.parametrize("table", sorted(LOADS))
def test_loads_are_complete_whichever_side_arrives_first(spark, table, first):
    """Half of one side arrives only after a run over everything else."""
    stream, batch = LOADS[table]
    source, root = data("sf0.001"), fresh_root()
    late = table if first == "listing" else "landed_files"
    base, folder, chunks = split_base(source, late, 2)
    land(folder, chunks, [1])
    database = f"arrivals_{uuid.uuid4().hex[:8]}"
    options = {} if table == "work_orders" else {"database": database}
    stream(spark, base, root, **options)
    land(folder, chunks, [0], start=1)
    final = stream(spark, base, root, **options)
    expected = batch(spark, source).select(*final.columns)
    assert as_bag(final.collect()) == as_bag(expected.collect())


def test_new_timesheet_rewrites_only_weeks_that_show_its_people(spark):
    """One technician works in two weeks of three (rows made up for this test); hours arrive last."""
    weeks = [dt.date(2024, 3, 3), dt.date(2024, 3, 10), dt.date(2024, 3, 17)]
    rates = spark.createDataFrame([(weeks[0], "Hall-Ann", "Lawn"), (weeks[1], "Reed-Bo", "Lawn"), (weeks[2], "HALL-ann ", "lawn"),
                                   (weeks[1], "Hall-Ann", "Pest")], "lastupdateddate date, technician string, service string")
    schema = "technician string, service string, total_hrs double"
    before = [("Hall-Ann", "Lawn", None), ("Reed-Bo", "Lawn", 8.0), ("Hall-Ann", "Pest", 1.0), ("Hall-Ann", "Pest", 1.0)]
    old, new = (weekly_report.hours_by_technician(spark.createDataFrame(rows, schema))
                for rows in (before, [("Hall-Ann", "Lawn", 40.0), *before[1:]]))
    assert weekly_report.weeks_showing(rates, new, old) == {weeks[0], weeks[2]}
    assert weekly_report.weeks_showing(rates, old, old) == set()
    once = weekly_report.hours_by_technician(spark.createDataFrame(before[:3], schema))
    assert weekly_report.weeks_showing(rates, old, once) == {weeks[1]}


def test_arrivals_are_read_by_the_partitions_a_batch_touches(spark):
    """Two weeks arrive one after the other (paths made up for this test); a repeated batch changes nothing."""
    paths = [f"fieldops/b{i}/stwtfin/complete_work_order_2024-03-{d}.xlsx" for i, d in ((1, "03"), (2, "10"))]
    arrivals = sources.Arrivals(spark, data("sf0.001"), f"{fresh_root()}/arrived", sources.weekly_workbooks("complete_work_order"))
    batch = "path string, landed_files struct<path: string, size_bytes: long, modified_at: timestamp>"
    first, second = ([(p, (p, 1, dt.datetime(2024, 4, 1)))] for p in paths)
    for epoch, rows in ((0, first), (1, second), (1, second), (2, second), (3, [("notes.txt", None)])):
        tables = arrivals.add(spark.createDataFrame(rows, batch), epoch)
        found = [r.path for r in tables.landed_files.collect()]
        assert found == {0: [paths[0]], 1: [paths[1]], 2: [paths[1]] * 2, 3: []}[epoch]
    assert len(arrivals.add(spark.createDataFrame([(None, None)], batch), 4).landed_files.collect()) == 3
