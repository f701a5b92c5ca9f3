"""Physical plan shapes that matter at scale, checked on every batch query."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tests.conftest import data
from turfstat.plans import analytics, calls, identity, monthly, validation, weekly
from turfstat.sources.tables import Tables
from turfstat.streaming.sources import placed

BATCH = {**{n: getattr(weekly, n) for n in dir(weekly) if n.endswith("_query")},
         **{n: getattr(monthly, n) for n in dir(monthly) if n.endswith("_query")},
         **{n: getattr(calls, n) for n in dir(calls) if n.endswith("_query")},
         **{n: getattr(analytics, n) for n in dir(analytics) if n.endswith("_query")},
         **{n: getattr(validation, n) for n in dir(validation) if n.endswith("_query")}}


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH))
def test_no_pairs_joins_and_no_python(spark, name):
    plan = physical_plan(BATCH[name](spark, data("sf0.001")))
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
               "FlatMapGroupsInPandas", "MapInArrow", "MapInPandas"):
        assert op not in plan, f"{name} plans {op}"


def test_lookup_is_broadcast_and_top_k_is_limited_before_the_shuffle(spark):
    plan = physical_plan(weekly.load_work_orders_query(spark, data("sf0.01")))
    assert "BroadcastHashJoin" in plan
    plan = physical_plan(analytics.top_technicians_weekly_query(spark, data("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_name_match_keeps_an_equi_key(spark):
    plan = physical_plan(weekly.match_hours_by_name_query(spark, data("sf0.01")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = physical_plan(analytics.route_productivity_weekly_query(spark, data("sf0.01")))
    work_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<accountid")
                 or "description" in line and line.startswith("ReadSchema")]
    assert not work_scan, "the work-order scan should not read unused text columns"


def test_strict_load_gathers_the_orders_of_few_rows_at_a_time(spark, monkeypatch):
    tables = Tables(spark, data("sf0.001"))
    found = weekly.strict_label_failures_query(spark, data("sf0.001"))
    monkeypatch.setattr(weekly, "ROWS_AT_ONCE", 400)
    dealt = weekly.strict_label_failures_query(spark, data("sf0.001"))
    assert dealt.rdd.getNumPartitions() > max(tables.work_orders.count(), tables.material_lines.count()) // 400 > 1
    assert sorted(map(tuple, dealt.collect())) == sorted(map(tuple, found.collect()))


def test_arriving_rows_are_not_shuffled_to_find_their_period(spark):
    rows = spark.range(10).select(F.concat(F.lit("f"), "id").alias("path"))
    files = rows.select(F.col("path").alias("_path"), F.lit("b").alias("branch")).checkpoint()
    plan = physical_plan(placed(rows, files))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
