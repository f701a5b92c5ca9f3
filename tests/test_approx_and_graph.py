"""Queries without a fixed result: approximate aggregates within their error bounds, graph
components against a brute-force union-find, and the learned labels on held-out rows."""

import math

from pyspark.sql import functions as F

from tests.conftest import data
from turfstat.operators import metrics
from turfstat.plans import analytics, calls, identity, learning, weekly
from turfstat.sources.snapshots import decode_snapshots, flatten_agents
from turfstat.sources.tables import Tables


def test_approx_daily_agents_within_five_percent(spark):
    base = data("sf0.01")
    agents = flatten_agents(decode_snapshots(Tables(spark, base).call_snapshots)).where(F.col("agt_id").isNotNull())
    exact = {r[0]: r[1] for r in agents.groupBy(F.to_date("inserted_date_time")).agg(
        F.count_distinct("agt_id")).collect()}
    est = {r["day"]: r["agents_estimate"] for r in calls.approx_daily_agents_query(spark, base).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_approx_accounts_within_five_percent(spark):
    base = data("odd")
    work = weekly.WeeklyInputs(spark, base).work.where(F.col("completeddate").isNotNull())
    exact = {(r[0], r[1]): r[2] for r in work.groupBy(F.trunc("completeddate", "MM"), "routename").agg(
        F.count_distinct("accountid")).collect()}
    est = {(r[0], r[1]): r[2] for r in analytics.approx_accounts_by_route_month_query(spark, base).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    base = data("odd")
    rates = metrics.work_day_rates(weekly.WeeklyInputs(spark, base).work)
    values = {}
    for r in rates.where(F.col("dollar_per_day").isNotNull()).select("service", "dollar_per_day").collect():
        key = r[0].rstrip().lower() if r[0] is not None else None
        values.setdefault(key, []).append(float(r[1]))
    out = analytics.approx_dollar_per_day_quantiles_query(spark, base).collect()
    assert len(out) == len(values)
    for row in out:
        key = row["service"].rstrip().lower() if row["service"] is not None else None
        vals = sorted(values[key])
        n = len(vals)
        assert row["n"] == n
        for q, est in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return groups


def test_identity_components_match_union_find(spark):
    # Employee numbers and payroll codes made up for this test: a chain, a namesake pair and a lone edge.
    rows = [(1, "A"), (2, "A"), (2, "b "), (3, "B"), (7, "Z"), (9, None), (8, "q"), (8, "Q")]
    matches = spark.createDataFrame(rows, "employeenumber bigint, emp_code string")
    got = {(r["node_type"], r["node"]): (r["component"], r["size"])
           for r in identity.identity_components(matches).collect()}
    edges = [(("employee", e), ("payroll", c.rstrip().lower())) for e, c in rows if c is not None]
    expected = {}
    for members in union_find_components(edges).values():
        least = min(e for t, e in members if t == "employee")
        for t, v in members:
            expected[(t, str(v) if t == "employee" else v)] = (least, len(members))
    spelled = {("payroll", "a"): ("payroll", "A"), ("payroll", "b"): ("payroll", "B"),
               ("payroll", "z"): ("payroll", "Z"), ("payroll", "q"): ("payroll", "Q")}
    expected = {spelled.get(k, k): v for k, v in expected.items()}
    assert got == expected


def test_learned_labels_beat_majority_on_held_out_rows(spark):
    t = Tables(spark, data("sf0.01"))
    rows = learning.coverage(t.work_orders, t.event_service_mapping).where(
        F.col("covered") & F.col("known").isNotNull())
    train, test = rows.randomSplit([0.8, 0.2], seed=7)
    labels, model = learning.train(train)
    scored = learning.predict_rows(labels, model, test)
    pred = F.get(F.col("_labels"), F.array_position(F.col("_p"), F.array_max("_p")) - 1)
    acc = scored.select(F.avg((pred == F.col("known")).cast("double"))).first()[0]
    majority = test.groupBy("known").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > max(0.8, majority)
