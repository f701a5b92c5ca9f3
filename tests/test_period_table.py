"""Range reloads of period tables: replace a period, drop later ones, rerun safely."""

import datetime as dt
import uuid

import pytest
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from turfstat.sinks import PeriodTable

SCHEMA = StructType([StructField("v", LongType()), StructField("branch", StringType()),
                     StructField("lastupdateddate", DateType())])
APR, MAY, JUN = dt.date(2024, 4, 1), dt.date(2024, 5, 1), dt.date(2024, 6, 1)


@pytest.fixture()
def table(spark):
    t = PeriodTable(spark, f"reload_tests.t_{uuid.uuid4().hex[:8]}", SCHEMA).ensure()
    rows = [(1, "a", APR), (2, "a", MAY), (3, "a", JUN), (4, "b", MAY), (5, "b", JUN)]
    t.append(spark.createDataFrame(rows, SCHEMA))
    return t


def stored(t):
    return sorted(tuple(r) for r in t.read().select("v", "branch", "lastupdateddate").collect())


def test_reload_replaces_period_and_drops_later(spark, table):
    batch = spark.createDataFrame([(20, "a", MAY), (21, "a", MAY)], SCHEMA)
    table.reload(batch, {"a": MAY})
    assert stored(table) == [(1, "a", APR), (4, "b", MAY), (5, "b", JUN), (20, "a", MAY), (21, "a", MAY)]


def test_rerun_gives_same_table(spark, table):
    batch = spark.createDataFrame([(20, "a", MAY)], SCHEMA)
    table.reload(batch, {"a": MAY})
    first = stored(table)
    table.reload(batch, {"a": MAY})
    assert stored(table) == first


def test_empty_batch_still_drops_period_and_later(spark, table):
    table.reload(spark.createDataFrame([], SCHEMA), {"a": MAY})
    assert stored(table) == [(1, "a", APR), (4, "b", MAY), (5, "b", JUN)]


def test_period_scope_keeps_later_periods(spark, table):
    table.reload(spark.createDataFrame([(30, "b", MAY)], SCHEMA), {"b": MAY}, scope="period")
    assert stored(table) == [(1, "a", APR), (2, "a", MAY), (3, "a", JUN), (5, "b", JUN), (30, "b", MAY)]


def test_reload_from_own_table_is_staged(spark, table):
    from pyspark.sql import functions as F
    batch = table.read().where(F.col("lastupdateddate") == MAY).withColumn("v", F.col("v") * 10)
    table.reload(batch, {"a": MAY, "b": MAY}, stage=True)
    assert stored(table) == [(1, "a", APR), (20, "a", MAY), (40, "b", MAY)]
