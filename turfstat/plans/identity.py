"""People resolved across the work system and payroll.

Employee numbers and payroll codes are linked whenever the name match of the weekly
report pairs them; the connected groups of that graph show which records are one person
(or several people sharing a name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.functions.text import comparison_key
from turfstat.operators import metrics
from turfstat.operators.components import bipartite_components
from turfstat.plans.weekly import WeeklyInputs


def identity_components(matches: DataFrame) -> DataFrame:
    """One row per linked node: node_type, node, component (least employee number), size."""
    edges = (matches.where(F.col("emp_code").isNotNull() & F.col("employeenumber").isNotNull())
             .select(F.col("employeenumber").alias("left"), comparison_key("emp_code").alias("right"), "emp_code"))
    spelling = edges.groupBy("right").agg(F.min("emp_code").alias("spelling"))
    emp, pay = bipartite_components(edges, "left", "right")
    nodes = (emp.select(F.lit("employee").alias("node_type"), F.col("node").cast("string").alias("node"), "component")
             .unionByName(pay.join(spelling, pay["node"] == spelling["right"])
                          .select(F.lit("payroll").alias("node_type"), F.col("spelling").alias("node"), "component")))
    sizes = nodes.groupBy("component").agg(F.count("*").alias("size"))
    return nodes.join(sizes, "component").select("node_type", "node", F.col("component").cast("bigint"), "size")


def technician_identity_components_query(spark: SparkSession, base: str) -> DataFrame:
    w = WeeklyInputs(spark, base)
    matches = metrics.match_hours_by_name(metrics.technician_roster(w.work), metrics.paid_hours(w.hours))
    return identity_components(matches)
