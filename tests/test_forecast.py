"""Weekly demand and its forecast, against counts in plain Python and against repeating the last week."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data
from turfstat.plans.forecast import service_demand_forecast, service_demand_forecast_query, smoothed
from turfstat.plans.weekly import load_work_orders_query


def plain_demand(work):
    """(branch, service) -> week -> distinct orders, 0 where the branch has other work that week."""
    orders, weeks = defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for r in work:
        branch = r.source_file.split("/")[1]
        orders[branch, r.service and r.service.rstrip(" ").lower()][r.lastupdateddate].add(r.woheaderid)
        weeks[branch].add(r.lastupdateddate)
    return {k: {w: len(per[w] - {None}) if w in per else 0 for w in weeks[k[0]]} for k, per in orders.items()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_forecast_beats_repeating_the_last_known_week(spark, dataset):
    demand = plain_demand(load_work_orders_query(spark, data(dataset)).select(
        "source_file", "service", "lastupdateddate", "woheaderid").collect())
    latest = max(w for per in demand.values() for w in per)
    found = service_demand_forecast_query(spark, data(dataset)).collect()
    assert len(found) == 8 * len(demand)
    missed = repeated = 0
    for r in found:
        per = demand[r.branch, r.service and r.service.rstrip(" ").lower()]
        assert r.forecast >= 0
        assert r.actual == (per.get(r.week_start) if r.week_start <= latest else None)
        if r.actual is not None:
            before = [w for w in per if w < latest - dt.timedelta(days=21)]
            missed += abs(r.forecast - r.actual)
            repeated += abs((per[max(before)] if before else 0) - r.actual)
    assert missed <= repeated
    assert {(r.week_start - latest).days for r in found} == set(range(-21, 29, 7))


def test_level_follows_steps_and_averages_noise(spark):
    rng = random.Random(4)
    series = {"step": [10.0] * 12 + [50.0] * 12, "noise": [20.0 + rng.randrange(-9, 10) for _ in range(40)], "empty": [], "one": [7.0]}
    found = dict(spark.createDataFrame(list(series.items()), "name string, v array<double>").select("name", smoothed(F.col("v"))).collect())
    assert found["step"] == pytest.approx(50, abs=1) and found["noise"] == pytest.approx(20, abs=4)
    assert found["empty"] == 0 and found["one"] == 7


def test_test_weeks_do_not_see_themselves(spark):
    """One branch with a jump in the test weeks (rows made up for this test)."""
    first = dt.date(2024, 3, 3)
    rows = [("fieldops/b/stwtfin/x", "Lawn" if i % 2 else "lawn ", first + dt.timedelta(weeks=w), 100 * w + i)
            for w in range(10) for i in range(2 if w < 6 else 40)]
    work = spark.createDataFrame(rows, "source_file string, service string, lastupdateddate date, woheaderid long")
    found = service_demand_forecast(work, first + dt.timedelta(weeks=9)).orderBy("week_start").collect()
    assert [(r.service, r.forecast, r.actual) for r in found[:4]] == [("Lawn", 2.0, 40)] * 4
    assert all(r.forecast > 2 and r.actual is None for r in found[4:])
