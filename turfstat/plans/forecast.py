"""Forecast of weekly work orders per branch and service.

Each series is smoothed exponentially: its level follows every new week by a fixed share of the
miss.  The share is fitted to the series, as the one that would have missed its own past weeks
by the least when forecasting a month ahead.  Slow shares average over noise, fast ones follow
real changes.  The last level is the forecast for all coming weeks.

A series holds one number per week, so it is folded as an array within its row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.functions.text import comparison_key
from turfstat.operators.grouping import least_spellings
from turfstat.plans.weekly import WeeklyInputs
from turfstat.sources.landing import branch_of

SHARES = [0.05, 0.1, 0.2, 0.3, 0.45, 0.65, 1.0]
WEEKS = 4


def weekly_demand(work: DataFrame) -> DataFrame:
    """branch, service, and ``demand``: an array of (week, distinct work orders) in order.

    A week in which the branch delivered work but none of the service counts 0; a week without
    any work rows of the branch is unknown and left out.
    """
    rows = work.select(branch_of("source_file").alias("branch"), "service", comparison_key("service").alias("_service"),
                       F.col("lastupdateddate").alias("week"), "woheaderid")
    counts = rows.groupBy("branch", "_service", "week").agg(F.count_distinct("woheaderid").alias("n"))
    weeks = counts.select("branch", "week").distinct()
    services = least_spellings(rows, ["branch"], ["service"]).withColumn("_service", comparison_key("service"))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("branch", "_service", "week")]
    return (services.join(weeks, "branch").alias("s").join(counts.alias("c"), same, "left")
            .groupBy("s.branch", "s.service")
            .agg(F.sort_array(F.collect_list(F.struct("s.week", F.coalesce("n", F.lit(0).cast("long")).alias("n")))).alias("demand")))


def smoothed(values: Column) -> Column:
    """The last level of an array of doubles, with the share that suits it best; 0 for an empty one.

    Past forecasts are judged ``WEEKS`` weeks ahead: ``due`` holds the levels of these weeks.
    """
    def with_share(share: float) -> Column:
        first = F.coalesce(F.get(values, 0), F.lit(0.0))
        start = F.struct(F.lit(0.0).alias("miss"), first.alias("level"), F.array_repeat(first, WEEKS).alias("due"))

        def step(state: Column, value: Column) -> Column:
            level = state["level"] + share * (value - state["level"])
            return F.struct((state["miss"] + F.abs(value - F.get(state["due"], 0))).alias("miss"), level.alias("level"),
                            F.concat(F.slice(state["due"], 2, WEEKS - 1), F.array(level)).alias("due"))

        return F.aggregate(values, start, step, lambda state: F.struct(state["miss"].alias("miss"), state["level"].alias("level")))

    return F.array_min(F.array(*map(with_share, SHARES)))["level"]


def service_demand_forecast(work: DataFrame, latest: dt.date) -> DataFrame:
    """Forecasts for the four weeks up to ``latest``, as a test, and for the four after it.

    The test weeks are forecast from the weeks before them only, and have the ``actual`` demand
    beside the forecast; NULL where it is unknown.
    """
    series = weekly_demand(work)

    def forecast(first: dt.date) -> DataFrame:
        past = F.filter("demand", lambda x: x["week"] < F.lit(first))
        level = smoothed(F.transform(past, lambda x: x["n"].cast("double")))
        weeks = F.array(*(F.lit(first + dt.timedelta(weeks=i)) for i in range(WEEKS)))
        return (series.withColumn("forecast", F.greatest(level, F.lit(0.0))).withColumn("week_start", F.explode(weeks))
                .select("branch", "service", "week_start", "forecast",
                        F.get(F.filter("demand", lambda x: x["week"] == F.col("week_start")), F.lit(0))["n"].alias("actual")))

    return forecast(latest - dt.timedelta(weeks=WEEKS - 1)).unionByName(forecast(latest + dt.timedelta(weeks=1)))


def service_demand_forecast_query(spark: SparkSession, base: str) -> DataFrame:
    work = WeeklyInputs(spark, base).work
    latest = work.agg(F.max("lastupdateddate")).first()[0]
    return service_demand_forecast(work, latest or dt.date(1970, 1, 4))
