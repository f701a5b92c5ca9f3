"""Customer reports on a few rows whose results can be seen."""

import datetime as dt

from turfstat.plans.customers import program_service_coverage, recall_attribution

WORK = ("accountid long, woheaderid long, completeddate date, eventname string, service string, employeenumber long, "
        "completedamount double")


def day(n: int) -> dt.date:
    return dt.date(2024, 3, n)


def test_a_recall_repeats_the_latest_earlier_treatment_of_its_service(spark):
    work = spark.createDataFrame([
        (1, 10, day(1), "Lawn", "Lawn", 7, 5.0), (1, 11, day(4), "Lawn", "lawn ", 9, 5.0), (1, 12, day(4), "Lawn", "Lawn", 8, 5.0),
        (1, 13, day(5), "Pest", "Pest", 6, 5.0), (1, 14, day(6), "Lawn", "Lawn", 5, 5.0),
        (1, 20, day(6), "RECALL lawn", "Lawn", 4, 0.0), (1, 20, day(6), "Recall lawn", "LAWN", 3, 0.0),
        (1, 21, day(6), "Recall", "other", 4, 0.0), (1, 22, day(6), "Recall", None, 4, 0.0),
        (1, 23, day(7), "Recall tree", "Tree", 4, 0.0), (2, 24, day(7), "Recall", "other", 4, 0.0),
        (2, 25, None, "Recall", "other", 4, 0.0), (2, 26, day(1), None, "other", 4, 0.0)], WORK)
    found = {r["woheaderid"]: tuple(r)[3:] for r in recall_attribution(work).collect()}
    assert found == {
        20: ("LAWN", day(4), 2, [8, 9], [11, 12]),
        21: ("other", day(5), 1, [6], [13]),
        22: (None, day(5), 1, [6], [13]),
        23: ("Tree", None, None, [], []),
        24: ("other", None, None, [], [])}


def test_repeated_rows_change_no_attribution(spark):
    work = spark.createDataFrame([(1, 10, day(1), "Lawn", "Lawn", 7, 5.0), (1, 20, day(6), "Recall", "Lawn", 4, 0.0)], WORK)
    assert recall_attribution(work.union(work)).collect() == recall_attribution(work).collect()


def test_paying_accounts_without_a_visit_show(spark):
    path, month, later = "reports/north/growth/growth_2024-03-01.xlsx", dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    growth = spark.createDataFrame(
        [(1, "B", 1.0, 100.0, path, month), (1, "A", 1.0, 100.0, path, month), (2, "C", 1.0, 50.0, path, month),
         (3, "D", 0.0, 0.0, path, month), (1, "A", 1.0, 90.0, path, later)],
        "accountnum long, accountname string, prgcountend double, annualend double, source_file string, lastupdateddate date")
    work = spark.createDataFrame([
        (1, 10, day(2), "Lawn", "Lawn", 7, 5.125), (1, 10, day(2), "Lawn", "Lawn", 7, float("nan")),
        (1, 11, day(9), "Recall", "Lawn", 7, None), (3, 12, day(9), "Lawn", "Lawn", 7, 5.0)], WORK)
    found = [(r["period"].month, r["accountnum"], r["accountname"], r["programs"], r["annual_value"], r["visits"], str(r["dollars"]),
              r["last_visit"]) for r in program_service_coverage(growth, work).collect()]
    assert sorted(found) == [(3, 1, "A", 2.0, 200.0, 2, "5.13", day(9)), (3, 2, "C", 1.0, 50.0, 0, "0.00", None),
                             (4, 1, "A", 1.0, 90.0, 0, "0.00", day(9))]
