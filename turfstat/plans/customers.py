"""What happens to customer accounts and their properties over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.functions.numeric import exact_sum, null_non_finite, dec
from turfstat.functions.text import comparison_key, starts_with_ci
from turfstat.operators.classify import DEFAULT_SERVICE
from turfstat.operators.grouping import group_text_keys, least_spellings
from turfstat.plans import monthly
from turfstat.plans.weekly import WeeklyInputs
from turfstat.sources.landing import branch_of
from turfstat.sources.tables import Tables


def account_retention_cohorts(work: DataFrame) -> DataFrame:
    """Accounts by the month of their first visit: how many are served again, and for how much.

    Every cohort has a row for each month from its own to the latest one with any visit, also
    where nobody of it was served.
    """
    visits = (work.where(F.col("completeddate").isNotNull() & F.col("accountid").isNotNull())
              .groupBy("accountid", F.trunc("completeddate", "MM").alias("month")).agg(exact_sum("completedamount").alias("dollars")))
    # An account has one row per month by now, so windows and groups are small.
    cells = (visits.withColumn("cohort", F.min("month").over(Window.partitionBy("accountid")))
             .groupBy("cohort", "month").agg(F.count("*").alias("active"), F.sum("dollars").alias("dollars")))
    started = cells.where("month = cohort").select("cohort", F.col("active").alias("accounts"))
    latest = cells.agg(F.max("month").alias("latest"))
    grid = started.join(F.broadcast(latest)).select(
        "cohort", "accounts", F.explode(F.sequence("cohort", "latest", F.expr("interval 1 month"))).alias("month"))
    active = F.coalesce("active", F.lit(0).cast("long"))
    return grid.join(cells, ["cohort", "month"], "left").select(
        "cohort", "month", F.months_between("month", "cohort").cast("int").alias("months_since"), "accounts", active.alias("active"),
        (active / F.col("accounts")).alias("retention"), dec(F.coalesce("dollars", F.lit(0))).alias("dollars"))


def treatment_records(work: DataFrame, materials: DataFrame) -> DataFrame:
    """What was applied where: one row per order, account, item and unit of a branch and week.

    Every material line counts in exactly one row.  The treated area is the largest one that the
    work export names for the order and account in that week, so an order on several work rows
    multiplies nothing.
    """
    applied = group_text_keys(
        materials.withColumn("branch", branch_of("source_file")),
        ["branch", "lastupdateddate", "completeddate", "wonumber", "accountnum"], ["itemdescription", "useunit"],
        [F.sum(null_non_finite("materialquantity")).alias("quantity"), F.array_sort(F.collect_set("employee")).alias("employees")])
    area = work.groupBy(branch_of("source_file").alias("branch"), "lastupdateddate", F.col("woheaderid").alias("wonumber"),
                        F.col("accountid").alias("accountnum")).agg(F.max(null_non_finite("measurement")).alias("sqft"))
    rate = F.try_divide(1000 * F.col("quantity"), F.col("sqft"))
    return applied.join(area, ["branch", "lastupdateddate", "wonumber", "accountnum"], "left").select(
        *applied.columns, "sqft", rate.alias("per_1000_sqft"))


def recall_attribution(work: DataFrame) -> DataFrame:
    """Each recall visit with the treatment it repeats: when, on which orders and by whom.

    That is the account's latest treatment of the same service before the day of the recall; a
    recall without a known service repeats the latest treatment of any.  A recall that nothing
    precedes stays, with empty lists.
    """
    visits = work.where("completeddate is not null and eventname is not null").select(
        "accountid", "woheaderid", "completeddate", "service", "employeenumber",
        starts_with_ci("eventname", "recall").alias("recall"), comparison_key("service").alias("key"))
    # The services among which a recall looks for its treatment; NULL stands for any.
    named = F.when(F.col("key") != DEFAULT_SERVICE, F.col("key"))
    scopes = F.when(F.col("recall"), F.array(named)).otherwise(F.array_distinct(F.array(named, F.lit(None))))
    treated = ~F.col("recall")
    # One row per account, scope and day by now: a day's lists hold its orders, a window an account's days.
    days = (visits.withColumn("scope", F.explode(scopes)).groupBy("accountid", "scope", "completeddate").agg(
        F.bool_or("recall").alias("recalled"), F.bool_or(treated).alias("treated"),
        F.array_sort(F.collect_set(F.when(treated, F.col("employeenumber")))).alias("employees"),
        F.array_sort(F.collect_set(F.when(treated, F.col("woheaderid")))).alias("orders")))
    before = Window.partitionBy("accountid", "scope").orderBy("completeddate").rowsBetween(Window.unboundedPreceding, -1)
    treatment = F.when(F.col("treated"), F.struct(F.col("completeddate").alias("treated_on"), "employees", "orders"))
    repeated = (days.withColumn("last", F.last(treatment, ignorenulls=True).over(before)).where("recalled")
                .select(F.col("accountid").alias("of"), "scope", F.col("completeddate").alias("day"), "last.*"))
    recalls = least_spellings(visits.where("recall"), ["accountid", "woheaderid", "completeddate"], ["service"]).withColumn(
        "key", comparison_key("service"))
    none = F.array().cast("array<bigint>")
    return recalls.join(repeated, (F.col("accountid") == F.col("of")) & (F.col("completeddate") == F.col("day"))
                        & named.eqNullSafe(F.col("scope"))).select(
        "accountid", "woheaderid", "completeddate", "service", "treated_on",
        F.date_diff("completeddate", "treated_on").alias("days_since"),
        F.coalesce("employees", none).alias("employees"), F.coalesce("orders", none).alias("orders"))


def program_service_coverage(growth: DataFrame, work: DataFrame) -> DataFrame:
    """Per month, accounts with running programs: what these are worth and what service came.

    Accounts that nobody visited stay, with no visits.  ``growth`` holds loaded rows of the
    customer growth and loss report.
    """
    keys = ["period", "branch", "accountnum"]
    # An account has few names, so their set is small; it keeps the aggregation by hash.
    programs = (growth.groupBy(F.col("lastupdateddate").alias("period"), branch_of("source_file").alias("branch"), "accountnum")
                .agg(F.array_min(F.collect_set("accountname")).alias("accountname"), F.sum("prgcountend").alias("programs"),
                     F.sum("annualend").alias("annual_value")).where("programs > 0"))
    served = (work.where("completeddate is not null")
              .groupBy(F.col("accountid").alias("accountnum"), F.trunc("completeddate", "MM").alias("period"))
              .agg(F.count_distinct("completeddate").alias("visits"), dec(exact_sum(null_non_finite("completedamount"))).alias("dollars"),
                   F.max("completeddate").alias("latest")))
    # Months without a visit take the latest one before them.
    so_far = Window.partitionBy("accountnum").orderBy("period")
    months = (served.join(programs.select("accountnum", "period").distinct(), ["accountnum", "period"], "full")
              .withColumn("last_visit", F.max("latest").over(so_far)))
    return programs.join(months, ["accountnum", "period"], "left").select(
        *keys, "accountname", "programs", "annual_value", F.coalesce("visits", F.lit(0).cast("long")).alias("visits"),
        F.coalesce("dollars", dec(F.lit(0))).alias("dollars"), "last_visit")


# ---- queries over the delivered tables ---------------------------------------------------------

def account_retention_cohorts_query(spark: SparkSession, base: str) -> DataFrame:
    return account_retention_cohorts(WeeklyInputs(spark, base).work)


def treatment_records_query(spark: SparkSession, base: str) -> DataFrame:
    w = WeeklyInputs(spark, base)
    return treatment_records(w.work, w.materials)


def recall_attribution_query(spark: SparkSession, base: str) -> DataFrame:
    return recall_attribution(WeeklyInputs(spark, base).work)


def program_service_coverage_query(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    growth = monthly.load_rows(t.monthly_export(monthly.GROWTH), t.landed_files, monthly.GROWTH)
    return program_service_coverage(growth, WeeklyInputs(spark, base).work)
