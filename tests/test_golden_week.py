"""A hand-computed week of the technician report (all rows are made up for this test)."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from turfstat.functions.periods import report_week
from turfstat.operators.classify import label_materials, label_work_orders
from turfstat.plans.weekly import weekly_report

WEEK = dt.date(2021, 5, 30)
MAPPING = [("Round 1", "Lawn"), ("Barrier Spray", "Pest")]
WORK = [  # woheaderid, employeenumber, first, last, event, date, measurement, amount
    (1, 11, "Jane", "Doe", "Round 1", dt.date(2021, 5, 31), 5000.0, 100.00),
    (2, 11, "Jane", "Doe", "Lawn Aeration", dt.date(2021, 5, 31), 3000.0, 50.00),
    (3, 11, "Jane", "Doe", "RECALL lawn", dt.date(2021, 6, 1), 2000.0, 0.00),
    (4, 11, "Jane", "Doe", "Barrier Spray", dt.date(2021, 6, 2), 1000.0, 80.00),
    (5, 12, "2-Rick", "Roe", "Tree Care", dt.date(2021, 6, 1), 500.0, 120.00),
    (6, 12, "2-Rick", "Roe", "Tree Care", dt.date(2021, 6, 2), 1500.0, 81.01),
    (7, 13, "Pat", "Poe", "Flowerbed Weeding", dt.date(2021, 6, 3), 250.0, 40.00),
    (8, 13, "Pat", "Poe", None, dt.date(2021, 6, 3), None, 10.00),
]
MATERIALS = [  # wonumber, employee, event, date, item, quantity, unit
    (1, "11 Jane Doe", "Round 1", dt.date(2021, 5, 31), "Fertilizer (46-0-0)", 10.0, "gal"),
    (1, "11 Jane Doe", "Round 1", dt.date(2021, 5, 31), "Flow Rate", 2.0, "gal"),
    (3, "11 Jane Doe", "RECALL lawn", dt.date(2021, 6, 1), "Fertilizer (46-0-0)", 5.0, "gal"),
    (3, "11 Jane Doe", "RECALL lawn", dt.date(2021, 6, 1), "Iron Concentrate", 3.0, "gal"),
    (4, "11 Jane Doe", "Barrier Spray", dt.date(2021, 6, 2), "Bifenthrin", 7.0, None),
    (5, "12 Rick Roe", "Tree Care", dt.date(2021, 6, 1), "Bayleton", 9.0, "gal"),
    (6, "12 Rick Roe", "Tree Care", dt.date(2021, 6, 2), "Carbaryl", 100.0, "gal"),
    (7, "13 Pat Poe", "Flowerbed Weeding", dt.date(2021, 6, 3), "Flow Rate", 4.0, "gal"),
]
HOURS = [  # emp_code, name, week, reg, ot1, ot2, ot3, unpaid
    ("A1", '"Doe, Jane"', dt.date(2021, 5, 23), 15.0, 0.0, 0.0, 0.0, 0.0),
    ("A1", '"Doe, Jane"', dt.date(2021, 5, 30), 24.0, 1.0, 0.0, 0.0, 2.0),
    ("B2", "Roe. Rick", dt.date(2021, 5, 30), 16.0, 0.0, 0.0, 0.0, 0.0),
]
EXPECTED = {  # (technician, service): day_worked, total_hours, hours/day, $/day, $/hour, sqft/day, jobs/day,
    #          adjusted jobs/day, special jobs, rate/day, gallon/day
    ("Doe-Jane", "Lawn"): (2, "40.00", "20.00", "75.00", "3.75", "5.00", "1.50", "1.00", 1, "2.50", "7.50"),
    ("Doe-Jane", "Pest"): (1, "40.00", "40.00", "80.00", "2.00", "1.00", "1.00", "1.00", 0, "0.00", "0.00"),
    ("Roe-2-Rick", "Tree"): (2, "16.00", "8.00", "100.51", "12.56", "1.00", "1.00", "1.00", 0, "0.00", "4.50"),
    ("Poe-Pat", "Flowerbed"): (1, None, None, "40.00", None, "0.25", "1.00", "1.00", 0, "0.00", "0.00"),
    ("Poe-Pat", "other"): (1, None, None, "10.00", None, None, "1.00", "0.00", 0, "0.00", "0.00"),
}
MEASURES = ["day_worked", "total_hours", "hours_per_day", "dollar_per_day", "dollar_per_hour", "sqft_per_day",
            "job_per_day", "adjust_job_per_day", "special_jobs", "rate_per_day", "gallon_per_day"]


def frames(spark):
    mapping = spark.createDataFrame(MAPPING, "event string, service_type string")
    work = spark.createDataFrame(
        WORK, "woheaderid bigint, employeenumber bigint, empfirstname string, emplastname string, eventname string, "
              "completeddate date, measurement double, completedamount double"
    ).withColumn("lastupdateddate", F.lit(WEEK))
    mats = spark.createDataFrame(
        MATERIALS, "wonumber bigint, employee string, eventname string, completeddate date, itemdescription string, "
                   "materialquantity double, useunit string"
    ).withColumn("lastupdateddate", F.lit(WEEK))
    hours = spark.createDataFrame(
        HOURS, "emp_code string, name string, lastupdateddate date, reg double, ot1 double, ot2 double, ot3 double, "
               "unpaid double")
    return label_work_orders(work, mapping), label_materials(mats, mapping), hours


def as_expected(row):
    out = []
    for m in MEASURES:
        v = row[m]
        out.append(v if v is None or isinstance(v, int) else str(v))
    return tuple(out)


def test_golden_week(spark):
    work, mats, hours = frames(spark)
    assert report_week(dt.date(2021, 6, 9))[0] == WEEK
    rows = weekly_report(work, mats, hours, WEEK).collect()
    got = {(r["technician"], r["service"]): as_expected(r) for r in rows}
    assert got == EXPECTED
    assert len(rows) == len(EXPECTED)
    assert {r["start_of_week"] for r in rows} == {WEEK}
    assert {r["end_of_week"] for r in rows} == {dt.date(2021, 6, 5)}


def test_golden_week_hours_of_the_week_only(spark):
    work, mats, hours = frames(spark)
    rows = weekly_report(work, mats, hours, WEEK, hours_scope="week").collect()
    doe = [r for r in rows if r["technician"] == "Doe-Jane"]
    assert {r["total_hours"] for r in doe} == {D("25.00")}
