"""Productivity metrics behind the weekly technician report.

All text keys are compared ignoring case and trailing spaces (``comparison_key``) and
shown as the least raw spelling in their group.  ``dec`` rounds half away from zero to
two places and ``ratio(a, b)`` is ``dec(dec(a) / dec(b))``, NULL when ``b`` is 0 or NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfstat.functions.numeric import dec, exact_sum, mean_dec, ratio
from turfstat.functions.text import (comparison_key, first_letter_onwards, leading_token, name_prefix,
                                     split_person_name, starts_with_ci, technician_label)
from turfstat.operators.grouping import group_text_keys, least_spellings

# Items whose quantity is summed per treatment day, per (lower-case) service.
CHEMICAL_ITEMS = {"lawn": ["Fertilizer (46-0-0)"], "pest": ["Bifenthrin"], "tree": ["Tengard/T&S", "Bayleton"]}
# Items that add treatment days without adding quantity.
EXTRA_DAY_ITEMS = {"tree": ["Carbaryl"]}


def work_day_rates(dump: DataFrame) -> DataFrame:
    """Per week, technician and service: days worked, dollars, square feet and jobs per day."""
    is_recall = starts_with_ci("eventname", "recall")
    df = dump.withColumn("technician", technician_label("emplastname", "empfirstname"))
    agg = group_text_keys(
        df, ["lastupdateddate", "employeenumber"], ["technician", "empfirstname", "emplastname", "service"],
        [F.count_distinct("completeddate").alias("day_worked"),
         dec(exact_sum("completedamount")).alias("total_dollar"),
         F.sum("measurement").alias("_sqft"),
         F.count_distinct("woheaderid").alias("_jobs"),
         F.count_distinct(F.when(F.col("eventname").isNotNull() & ~is_recall, F.col("woheaderid"))).alias("_adj"),
         F.count_distinct(F.when(is_recall, F.col("woheaderid"))).alias("special_jobs")])
    return agg.select(
        "lastupdateddate", "employeenumber", "technician", "empfirstname", "emplastname", "service", "day_worked",
        "total_dollar",
        ratio("total_dollar", "day_worked").alias("dollar_per_day"),
        ratio("_sqft", F.col("day_worked") * 1000).alias("sqft_per_day"),
        ratio("_jobs", "day_worked").alias("job_per_day"),
        ratio("_adj", "day_worked").alias("adjust_job_per_day"),
        "special_jobs")


def _item_in(items: list[str]):
    keys = [i.lower() for i in items]
    return comparison_key("itemdescription").isin(keys)


def material_day_rates(dump: DataFrame) -> DataFrame:
    """Per week, employee token and service: mean application rate and chemical per treatment day."""
    svc = comparison_key("service")
    df = (dump.where(F.col("service").isNotNull() & (svc != F.lit("flowerbed")))
          .withColumn("employee_token", leading_token("employee")))
    qty_cond = F.lit(False)
    day_cond = F.lit(False)
    for service, items in CHEMICAL_ITEMS.items():
        qty_cond = qty_cond | ((svc == service) & _item_in(items))
        day_cond = day_cond | ((svc == service) & _item_in(items + EXTRA_DAY_ITEMS.get(service, [])))
    is_rate = F.contains(F.lower("itemdescription"), F.lit("rate"))
    agg = group_text_keys(
        df, ["lastupdateddate"], ["employee_token", "service"],
        [mean_dec(F.col("materialquantity"), is_rate).alias("_rate"),
         F.sum(F.when(qty_cond, F.col("materialquantity"))).alias("_qty"),
         F.count_distinct(F.when(day_cond, F.col("completeddate"))).alias("_days")])
    rate = dec("_rate")
    return agg.select(
        "lastupdateddate", "employee_token", "service",
        F.when(rate != 0, rate).alias("rate_per_day"),
        ratio(F.coalesce("_qty", F.lit(0.0)), F.when(F.col("_days") > 0, F.col("_days"))).alias("gallon_per_day"))


def timesheet_name_parts(hours: DataFrame) -> DataFrame:
    """Distinct payroll names split into last and first name."""
    last, first = split_person_name("name")
    return hours.select("name").distinct().select("name", last.alias("emplastname"), first.alias("empfirstname"))


def hours_parts(hours: DataFrame, keys: tuple[str, ...] = ("lastupdateddate",)) -> DataFrame:
    """Per ``keys`` (a week, or a branch and week) and raw payroll spelling (code, last,
    first): summed reg, ot1, ot2, ot3.

    Sums are additive, so paid hours over any set of weeks are sums of these parts; a job
    can store them per week instead of re-reading every timesheet.
    """
    last, first = split_person_name("name")
    return (hours.select(*keys, "emp_code", last.alias("emplastname"), first.alias("empfirstname"),
                         "reg", "ot1", "ot2", "ot3")
            .groupBy(*keys, "emp_code", "emplastname", "empfirstname")
            .agg(*[F.sum(c).alias(c) for c in ("reg", "ot1", "ot2", "ot3")]))


def paid_hours_from_parts(parts: DataFrame) -> DataFrame:
    """Paid hours per payroll code and parsed name from per-week parts."""
    return group_text_keys(
        parts, [], ["emp_code", "emplastname", "empfirstname"],
        [dec(F.sum("reg") + F.sum("ot1") + F.sum("ot2") + F.sum("ot3")).alias("total_hrs")])


def paid_hours(hours: DataFrame) -> DataFrame:
    """Per payroll code and parsed name: dec(sum reg + sum ot1 + sum ot2 + sum ot3) over the given weeks."""
    return paid_hours_from_parts(hours_parts(hours))


def roster_tuples(dump: DataFrame, keys: tuple[str, ...] = ("lastupdateddate",)) -> DataFrame:
    """Distinct (keys, service, employee number, technician, cleaned first name, last name) of work rows."""
    return dump.select(*keys, "service", "employeenumber",
                       technician_label("emplastname", "empfirstname").alias("technician"),
                       first_letter_onwards("empfirstname").alias("empfirstname"), "emplastname").distinct()


def roster_from_tuples(tuples: DataFrame) -> DataFrame:
    """Distinct technicians per service (least spellings) from roster tuples of any weeks."""
    return (least_spellings(tuples, ["employeenumber"], ["service", "technician", "empfirstname", "emplastname"])
            .select("service", "employeenumber", "technician", "empfirstname", "emplastname"))


def technician_roster(dump: DataFrame) -> DataFrame:
    """Distinct technicians per service, with first names cleaned for the payroll match."""
    return roster_from_tuples(roster_tuples(dump))


def match_hours_by_name(roster: DataFrame, hours: DataFrame, first_names: str = "equal") -> DataFrame:
    """Left match of roster technicians to paid hours by name.

    Last names must be equal.  With ``first_names="equal"``, either the first names are equal
    or the last name equals the first two characters of the payroll first name.  The second
    rule concerns payroll rows alone, so each rule is a join on equal keys: a common last name
    does not pair up all who bear it.

    With ``first_names="prefix"``, the first two characters of both first names are equal
    instead ("Jon" matches "Jonathan"); a name of one character only matches its like.
    """
    if first_names == "prefix":
        return _match_by_prefix(roster, hours)
    r = roster.withColumn("_last", comparison_key("emplastname")).withColumn("_first", comparison_key("empfirstname"))
    h = hours.select(
        comparison_key("emplastname").alias("_h_last"), comparison_key("empfirstname").alias("_h_first"),
        "emp_code", F.col("empfirstname").alias("hours_firstname"), "total_hrs",
        F.coalesce(comparison_key(name_prefix("empfirstname", 2)) == comparison_key("emplastname"), F.lit(False)).alias("_any_first"))
    by_last = h.where("_any_first").drop("_h_first", "_any_first")
    by_both = h.where("not _any_first").drop("_any_first")
    names = r.select("_last", "_first").distinct()
    pairs = (names.join(by_both, (F.col("_last") == F.col("_h_last")) & (F.col("_first") == F.col("_h_first"))).drop("_h_first")
             .unionByName(names.join(by_last, F.col("_last") == F.col("_h_last")))
             .select(F.col("_last").alias("_p_last"), F.col("_first").alias("_p_first"), "emp_code", "hours_firstname", "total_hrs"))
    return (r.join(pairs, (F.col("_last") == F.col("_p_last")) & F.col("_first").eqNullSafe(F.col("_p_first")), "left")
            .select("service", "employeenumber", "technician", "empfirstname", "emplastname",
                    "emp_code", "hours_firstname", "total_hrs"))


def _match_by_prefix(roster: DataFrame, hours: DataFrame) -> DataFrame:
    h = hours.select(comparison_key("emplastname").alias("_h_last"), comparison_key(name_prefix("empfirstname")).alias("_h_first"),
                     "emp_code", F.col("empfirstname").alias("hours_firstname"), "total_hrs")
    same = ((comparison_key(roster["emplastname"]) == F.col("_h_last"))
            & (comparison_key(name_prefix(roster["empfirstname"])) == F.col("_h_first")))
    return roster.join(h, same, "left").select(
        "service", "employeenumber", "technician", "empfirstname", "emplastname", "emp_code", "hours_firstname", "total_hrs")


def technician_report(rates: DataFrame, materials: DataFrame, matches: DataFrame) -> DataFrame:
    """Join work rates to material rates (same week, token as integer, service) and to payroll matches."""
    m = materials.select(
        F.col("lastupdateddate").alias("_m_week"), F.col("employee_token").try_cast("bigint").alias("_m_emp"),
        comparison_key("service").alias("_m_svc"), "rate_per_day", "gallon_per_day")
    h = matches.select(comparison_key("technician").alias("_h_tech"), comparison_key("service").alias("_h_svc"),
                       F.col("total_hrs"))
    w = rates.withColumn("_w_svc", comparison_key("service")).withColumn("_w_tech", comparison_key("technician"))
    joined = (w.join(m, (w["lastupdateddate"] == m["_m_week"]) & (w["employeenumber"] == m["_m_emp"])
                     & (w["_w_svc"] == m["_m_svc"]), "left")
              .join(h, (F.col("_w_tech") == h["_h_tech"]) & (F.col("_w_svc") == h["_h_svc"]), "left"))
    return joined.select(
        "employeenumber", "technician", "empfirstname", "emplastname",
        F.col("lastupdateddate").alias("start_of_week"), F.date_add("lastupdateddate", 6).alias("end_of_week"),
        "lastupdateddate", "day_worked",
        dec("total_hrs").alias("total_hours"),
        ratio("total_hrs", "day_worked").alias("hours_per_day"),
        "dollar_per_day",
        ratio("total_dollar", "total_hrs").alias("dollar_per_hour"),
        "sqft_per_day", "job_per_day", "adjust_job_per_day", "special_jobs",
        dec(F.coalesce("rate_per_day", F.lit(0))).alias("rate_per_day"),
        dec(F.coalesce("gallon_per_day", F.lit(0))).alias("gallon_per_day"),
        "service")
