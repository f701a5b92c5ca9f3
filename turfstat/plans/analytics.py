"""Operational analytics over the stored weekly dumps (work orders and materials)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.functions.numeric import DEC, dec, exact_sum, ratio
from turfstat.functions.text import comparison_key, starts_with_ci
from turfstat.operators import metrics
from turfstat.operators.grouping import group_text_keys
from turfstat.plans.weekly import WeeklyInputs
from turfstat.sources.landing import branch_of


def service_mix_weekly(work: DataFrame) -> DataFrame:
    """Per branch, week and service: work orders, dollars and share of the branch-week's dollars."""
    per = group_text_keys(
        work.withColumn("branch", branch_of("source_file")), ["lastupdateddate", "branch"], ["service"],
        [F.count_distinct("woheaderid").alias("work_orders"),
         dec(F.coalesce(exact_sum("completedamount"), F.lit(0))).alias("dollars")])
    total = F.sum("dollars").over(Window.partitionBy("lastupdateddate", "branch"))
    share = F.try_divide(F.col("dollars").cast("double"), F.when(total != 0, total.cast("double")))
    return per.select("lastupdateddate", "branch", "service", "work_orders", "dollars", share.alias("share"))


def route_productivity_weekly(work: DataFrame) -> DataFrame:
    """Per route and week: work orders, technicians, dollars, square feet and recall orders."""
    return (work.groupBy("lastupdateddate", "routename")
            .agg(F.count_distinct("woheaderid").alias("work_orders"),
                 F.count_distinct("employeenumber").alias("technicians"),
                 dec(exact_sum("completedamount")).alias("dollars"), F.sum("measurement").alias("sqft"),
                 F.count_distinct(F.when(starts_with_ci("eventname", "recall"), F.col("woheaderid"))).alias("recall_orders")))


def technician_weekly_trend(work: DataFrame) -> DataFrame:
    """Week-over-week change in dollars per day worked, per employee and service."""
    per = (group_text_keys(work, ["employeenumber", "lastupdateddate"], ["service"],
                           [dec(exact_sum("completedamount")).alias("_dollars"),
                            F.count_distinct("completeddate").alias("_days")])
           .where(F.col("_days") > 0)
           .withColumn("dollar_per_day", ratio("_dollars", "_days"))
           .withColumn("_svc", comparison_key("service")))
    w = Window.partitionBy("employeenumber", "_svc").orderBy("lastupdateddate")
    out = (per.withColumn("prev_week", F.lag("lastupdateddate").over(w))
           .withColumn("prev_dollar_per_day", F.lag("dollar_per_day").over(w)))
    return out.select("employeenumber", "service", "lastupdateddate", "dollar_per_day", "prev_week",
                      "prev_dollar_per_day",
                      (F.col("dollar_per_day") - F.col("prev_dollar_per_day")).cast(DEC).alias("change"))


def top_technicians_weekly(work: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` employees by completed dollars in each week, over all branches and services."""
    per = (work.groupBy("lastupdateddate", "employeenumber")
           .agg(dec(exact_sum("completedamount")).alias("dollars"), F.count_distinct("woheaderid").alias("work_orders"))
           .where(F.col("dollars").isNotNull()))
    w = Window.partitionBy("lastupdateddate").orderBy(F.col("dollars").desc(), F.col("employeenumber").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("lastupdateddate", F.col("rank").cast("int"), "employeenumber", "dollars", "work_orders"))


def material_usage_by_item(materials: DataFrame) -> DataFrame:
    """Weekly material consumption per item and unit: quantity, lines and work orders."""
    return (group_text_keys(materials, ["lastupdateddate"], ["itemdescription", "useunit"],
                            [F.sum("materialquantity").alias("quantity"), F.count("*").alias("lines"),
                             F.count_distinct("wonumber").alias("work_orders")])
            .select("lastupdateddate", "itemdescription", "useunit", "quantity", "lines", "work_orders"))


def recall_rate_by_route_month(work: DataFrame) -> DataFrame:
    """Share of a route's work orders in a completion month that were recalls."""
    per = (work.where(F.col("completeddate").isNotNull())
           .groupBy(F.trunc("completeddate", "MM").alias("month"), "routename")
           .agg(F.count_distinct("woheaderid").alias("orders"),
                F.count_distinct(F.when(starts_with_ci("eventname", "recall"), F.col("woheaderid"))).alias("recalls")))
    return per.withColumn("recall_rate", F.col("recalls") / F.col("orders"))


def approx_dollar_per_day_quantiles(rates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weekly dollars per day worked, per service.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about 1/accuracy),
    so a huge service needs no more memory than a small one.
    """
    v = rates.where(F.col("dollar_per_day").isNotNull()).withColumn("_v", F.col("dollar_per_day").cast("double"))
    q = F.percentile_approx("_v", [0.5, 0.9, 0.99], accuracy)
    return (v.groupBy(comparison_key("service").alias("_svc"))
            .agg(F.min("service").alias("service"), F.count("*").alias("n"), q.alias("_q"))
            .select("service", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_accounts_by_route_month(work: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customer accounts per route and completion month (HyperLogLog++)."""
    return (work.where(F.col("completeddate").isNotNull())
            .groupBy(F.trunc("completeddate", "MM").alias("month"), "routename")
            .agg(F.approx_count_distinct("accountid", rsd).cast("double").alias("accounts_estimate")))


def account_visit_gaps(work: DataFrame) -> DataFrame:
    """Per account: visit days, first and last visit, largest and mean gap between visits."""
    days = work.where(F.col("completeddate").isNotNull()).select("accountid", "completeddate").distinct()
    w = Window.partitionBy("accountid").orderBy("completeddate")
    gaps = days.withColumn("_gap", F.datediff("completeddate", F.lag("completeddate").over(w)))
    agg = gaps.groupBy("accountid").agg(F.count("*").alias("visits"), F.min("completeddate").alias("first_visit"),
                                        F.max("completeddate").alias("last_visit"),
                                        F.max("_gap").cast("int").alias("max_gap_days"))
    mean = F.when(F.col("visits") > 1,
                  F.datediff("last_visit", "first_visit").cast("double") / (F.col("visits") - 1))
    return agg.select("accountid", "visits", "first_visit", "last_visit", "max_gap_days", mean.alias("mean_gap_days"))


def work_material_reconcile(work: DataFrame, materials: DataFrame) -> DataFrame:
    """Per branch and week: work orders without material lines, and material orders missing from work.

    Rows without an order number count for no order, but still show that their branch and
    week exist.
    """
    keys = ["lastupdateddate", "branch", "order"]

    def side(rows: DataFrame, order: str, lines: str) -> DataFrame:
        return (rows.groupBy("lastupdateddate", branch_of("source_file").alias("branch"), F.col(order).alias("order"))
                .agg(F.count("*").alias(lines)))

    both = side(work, "woheaderid", "_w").join(side(materials, "wonumber", "_m"), keys, "full")
    ordered = F.col("order").isNotNull()
    orphan = ordered & F.col("_w").isNull()
    return (both.groupBy("lastupdateddate", "branch")
            .agg(F.count(F.when(ordered, F.col("_w"))).alias("work_orders"),
                 F.count(F.when(ordered & F.col("_m").isNull(), F.col("_w"))).alias("without_materials"),
                 F.count(F.when(orphan, 1)).alias("orphan_orders"),
                 F.coalesce(F.sum(F.when(orphan, F.col("_m"))), F.lit(0)).alias("orphan_lines")))


def branch_weekly_kpis(work: DataFrame, hours: DataFrame) -> DataFrame:
    """Per branch and week: technicians, jobs, dollars and days, against the branch's payroll hours."""
    w = (work.groupBy(branch_of("source_file").alias("branch"), "lastupdateddate")
         .agg(F.count_distinct("employeenumber").alias("technicians"),
              F.count_distinct("woheaderid").alias("work_orders"),
              dec(exact_sum("completedamount")).alias("dollars"),
              F.count_distinct("completeddate").alias("days")))
    h = (hours.groupBy(branch_of("source_file").alias("branch"), "lastupdateddate")
         .agg(dec(F.sum(F.col("reg") + F.col("ot1") + F.col("ot2") + F.col("ot3"))).alias("payroll_hours")))
    return (w.join(h, ["branch", "lastupdateddate"], "left")
            .select("branch", "lastupdateddate", "technicians", "work_orders", "dollars", "days", "payroll_hours",
                    F.try_divide(F.col("dollars"), F.col("payroll_hours")).cast(DEC).alias("dollars_per_paid_hour")))


# ---- queries over the delivered tables ---------------------------------------------------------

def service_mix_weekly_query(spark: SparkSession, base: str) -> DataFrame:
    return service_mix_weekly(WeeklyInputs(spark, base).work)


def route_productivity_weekly_query(spark: SparkSession, base: str) -> DataFrame:
    return route_productivity_weekly(WeeklyInputs(spark, base).work)


def technician_weekly_trend_query(spark: SparkSession, base: str) -> DataFrame:
    return technician_weekly_trend(WeeklyInputs(spark, base).work)


def top_technicians_weekly_query(spark: SparkSession, base: str) -> DataFrame:
    return top_technicians_weekly(WeeklyInputs(spark, base).work)


def material_usage_by_item_query(spark: SparkSession, base: str) -> DataFrame:
    return material_usage_by_item(WeeklyInputs(spark, base).materials)


def recall_rate_by_route_month_query(spark: SparkSession, base: str) -> DataFrame:
    return recall_rate_by_route_month(WeeklyInputs(spark, base).work)


def approx_dollar_per_day_quantiles_query(spark: SparkSession, base: str) -> DataFrame:
    return approx_dollar_per_day_quantiles(metrics.work_day_rates(WeeklyInputs(spark, base).work))


def approx_accounts_by_route_month_query(spark: SparkSession, base: str) -> DataFrame:
    return approx_accounts_by_route_month(WeeklyInputs(spark, base).work)


def account_visit_gaps_query(spark: SparkSession, base: str) -> DataFrame:
    return account_visit_gaps(WeeklyInputs(spark, base).work)


def work_material_reconcile_query(spark: SparkSession, base: str) -> DataFrame:
    w = WeeklyInputs(spark, base)
    return work_material_reconcile(w.work, w.materials)


def branch_weekly_kpis_query(spark: SparkSession, base: str) -> DataFrame:
    w = WeeklyInputs(spark, base)
    return branch_weekly_kpis(w.work, w.hours)
