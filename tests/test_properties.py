"""Property checks on generated rows: the Spark plans agree with a brute-force statement
of the same rules, whatever the spelling variants, NULLs and partitioning."""

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from turfstat.operators import metrics
from turfstat.operators.classify import label_work_orders

NAMES = st.sampled_from(["Ann", "ann", "Ann ", "Bo", "BO", None])
LASTS = st.sampled_from(["Lee", "LEE", "Lee  ", "Ng", None])
EVENTS = st.sampled_from(["Round 1", "round 1 ", "Recall lawn", "RECALL", "Tree Care", "Pest  ", "Soil Test", None])
SERVICES = st.sampled_from(["Lawn", "lawn", "Lawn ", "Tree", None])
MONEY = st.one_of(st.none(), st.integers(-500, 50000).map(lambda c: c / 100))
DAYS = st.one_of(st.none(), st.integers(0, 6).map(lambda d: dt.date(2024, 3, 3) + dt.timedelta(days=d)))
ROW = st.tuples(st.integers(1, 6), st.integers(1, 3), NAMES, LASTS, EVENTS, DAYS,
                st.one_of(st.none(), st.integers(0, 9000).map(float)), MONEY, SERVICES)
WORK_SCHEMA = ("woheaderid bigint, employeenumber bigint, empfirstname string, emplastname string, eventname string, "
               "completeddate date, measurement double, completedamount double, service string")
CENT = Decimal("0.01")


def key(s):
    return None if s is None else s.rstrip(" ").lower()


def dec(x):
    return None if x is None else Decimal(repr(x) if isinstance(x, float) else x).quantize(CENT, ROUND_HALF_UP)


def ratio(a, b):
    if a is None or b is None or dec(b) == 0:
        return None
    return (dec(a) / dec(b)).quantize(CENT, ROUND_HALF_UP)


def brute_work_day_rates(rows):
    groups = {}
    for wo, emp, first, last, event, day, sqft, amount, service in rows:
        tech = None if first is None or last is None else f"{last}-{first}"
        k = (emp, key(tech), key(first), key(last), key(service))
        groups.setdefault(k, []).append((wo, first, last, event, day, sqft, amount, service, tech))
    out = set()
    for (emp, *_), g in groups.items():
        def least(i):
            vals = [r[i] for r in g if r[i] is not None]
            return min(vals) if vals else None
        days = len({r[4] for r in g if r[4] is not None})
        amounts = [Decimal(repr(r[6])) for r in g if r[6] is not None]
        total = dec(sum(amounts)) if amounts else None
        sqfts = [r[5] for r in g if r[5] is not None]
        recall = {r[0] for r in g if r[3] is not None and r[3].lower().startswith("recall")}
        other = {r[0] for r in g if r[3] is not None and not r[3].lower().startswith("recall")}
        out.add((emp, least(8), least(1), least(2), least(7), days, total, ratio(total, days),
                 ratio(sum(sqfts) if sqfts else None, 1000 * days), ratio(len({r[0] for r in g}), days),
                 ratio(len(other), days), len(recall)))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25), st.integers(1, 5))
def test_work_day_rates_match_brute_force(spark, rows, parts):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, WORK_SCHEMA).withColumn("lastupdateddate", F.lit(dt.date(2024, 3, 3)))
    got = metrics.work_day_rates(df.repartition(parts)).drop("lastupdateddate").collect()
    assert {tuple(r) for r in got} == brute_work_day_rates(rows)
    assert len(got) == len(brute_work_day_rates(rows))


MAPPING = [("Round 1", "Lawn"), ("round 1", None), ("Tree Care ", "Tree"), ("Tree care", "Pest"), ("Soil", "other")]


def brute_label(event):
    hits = [label for e, label in MAPPING if key(e) == key(event)] if event is not None else []
    if hits:
        labels = [x for x in hits if x is not None]
        return min(labels) if labels else None
    low = (event or "").lower()
    for word, label in (("lawn", "Lawn"), ("flowerbed", "Flowerbed"), ("pest", "Pest"), ("tree", "Tree")):
        if event is not None and word in low:
            return label
    return "other"


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 9), EVENTS), min_size=1, max_size=30))
def test_classification_keeps_rows_and_matches_rules(spark, rows):
    df = spark.createDataFrame(rows, "woheaderid bigint, eventname string")
    mapping = spark.createDataFrame(MAPPING, "event string, service_type string")
    got = Counter((r[0], r[1], r[2]) for r in label_work_orders(df, mapping).select(
        "woheaderid", "eventname", "service").collect())
    want = Counter((wo, e, brute_label(e)) for wo, e in rows)
    assert got == want
