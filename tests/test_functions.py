"""Scalar expressions on small inputs, including NULLs and edge spellings.

All names and values below are made up for these tests."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from turfstat.functions import (comparison_key, first_letter_onwards, leading_token, preceding_sunday,
                                previous_month_start, ratio, report_week, split_person_name, technician_label)


def one_column(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {typ}")


def test_leading_token(spark):
    df = one_column(spark, ["12 Ann", "Ann", None])
    assert [r[0] for r in df.select(leading_token("c")).collect()] == ["12", "", None]


def test_first_letter_onwards(spark):
    df = one_column(spark, ["12-ann", "123", "2-Rick", "Émile", "12 Ann", None, "9  "])
    assert [r[0] for r in df.select(first_letter_onwards("c")).collect()] == [
        "ann", "12", "Rick", "Émile", "Ann", None, ""]


@pytest.mark.parametrize("name,last,first", [
    ('"Doe, Jane"', "Doe", "Jane"), ("Solo", "", "Solo"), ("Poe, Pat J.", "Poe", "Pat J,"),
    ("St. Clair, Ann", "St", "Clair, Ann"), ("Roe. Rick", "Roe", "Rick"), ("  Lone  ", "", "Lone"),
])
def test_split_person_name(spark, name, last, first):
    last_c, first_c = split_person_name("c")
    assert tuple(one_column(spark, [name]).select(last_c, first_c).first()) == (last, first)


def test_ratio_rounds_half_away_and_nulls_on_zero(spark):
    df = spark.createDataFrame([(1.0, 8.0), (201.0, 200.0), (1.0, 0.0), (-1.0, 8.0), (None, 2.0), (1.0, None)],
                               "a double, b double")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [
        D("0.13"), D("1.01"), None, D("-0.13"), None, None]


def test_comparison_key_and_label(spark):
    df = spark.createDataFrame([("Recall ", "Doe", "Jane"), ("RECALL", None, "x")], "e string, l string, f string")
    rows = df.select(comparison_key("e"), technician_label("l", "f")).collect()
    assert [tuple(r) for r in rows] == [("recall", "Doe-Jane"), ("recall", None)]


def test_periods():
    assert previous_month_start(dt.date(2024, 3, 31)) == dt.date(2024, 2, 1)
    assert previous_month_start(dt.date(2022, 1, 2)) == dt.date(2021, 12, 1)
    assert [report_week(dt.date(2021, 6, d))[0] for d in (9, 13, 14)] == [
        dt.date(2021, 5, 30), dt.date(2021, 5, 30), dt.date(2021, 6, 6)]
    assert [preceding_sunday(dt.date(2021, 6, d)) for d in (9, 13, 14)] == [
        dt.date(2021, 6, 6), dt.date(2021, 6, 6), dt.date(2021, 6, 13)]


def test_names_start_at_their_first_letter_and_numbers_end_with_a_digit(spark):
    from turfstat.functions.text import first_letter_onwards
    from turfstat.operators.cleaning import parse_text_measure
    names = spark.createDataFrame([("\U0001F600Ann",), ("2-Rick",), ("123",)], "x string")
    assert [r[0] for r in names.select(first_letter_onwards("x")).collect()] == ["Ann", "Rick", "12"]
    cells = spark.createDataFrame([("12\n",), (" 12 ",), (None,)], "x string")
    assert [tuple(r) for r in cells.select(*parse_text_measure(F.col("x"))).collect()] == [(None, True), (12.0, False), (0.0, False)]


def test_text_behind_the_json_object_makes_a_response_unreadable(spark):
    from turfstat.sources.snapshots import decode_bodies
    bodies = ['{"content": []}', ' {"content": []}\n', '{"content": []} x', '{"content": []}, 1', '{"content": []}}']
    rows = [(i, None, 200, b) for i, b in enumerate(bodies)]
    responses = spark.createDataFrame(rows, "snapshot_id long, fetched_at timestamp, status_code int, body string")
    assert [r.usable for r in decode_bodies(responses).orderBy("snapshot_id").collect()] == [True, True, False, False, False]


def test_long_chain_is_one_component(spark):
    from turfstat.operators.components import connected_components
    edges = spark.createDataFrame([((i * 7) % 307, (i * 7 + 7) % 307) for i in range(306)] + [(900, 900)], "left long, right long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(307)} | {900: 900}
