"""Call-centre jobs over stored statistics responses (polled every five minutes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfstat.sources.snapshots import decode_snapshots, flatten_agents, incoming_snapshots, quarantine
from turfstat.sources.tables import Tables


def decoded(spark: SparkSession, base: str) -> DataFrame:
    return decode_snapshots(Tables(spark, base).call_snapshots)


def parse_snapshot_bodies_query(spark: SparkSession, base: str) -> DataFrame:
    return (decoded(spark, base).where(F.col("usable"))
            .select("snapshot_id", "fetched_at", "groups", "incoming_groups", "first_incoming_pos"))


def snapshot_quarantine_query(spark: SparkSession, base: str) -> DataFrame:
    return quarantine(decoded(spark, base))


def call_agent_snapshot(responses: DataFrame) -> DataFrame:
    """One row per agent of every stored response's incoming group."""
    return flatten_agents(decode_snapshots(responses)).select(
        "snapshot_id", "agent_pos", "agt_id", "agt_name", "agt_presence_usr", "agt_presence_agt",
        "agt_calls_answered", "agt_calls_inbound", "agt_calls_outgoing", "agt_calls_total", "group_name",
        "group_id", "total_agents", "grp_calls_abandoned", "grp_queue_calls", "grp_queue_calls_total",
        "inserted_date_time")


def call_agent_snapshot_query(spark: SparkSession, base: str) -> DataFrame:
    return call_agent_snapshot(Tables(spark, base).call_snapshots)


def agent_daily_calls(agents: DataFrame) -> DataFrame:
    """Per agent and day, counters from that day's latest snapshot containing the agent."""
    a = agents.where(F.col("agt_id").isNotNull()).withColumn("day", F.to_date("inserted_date_time"))
    order = F.struct("inserted_date_time", "snapshot_id", (-F.col("agent_pos")).alias("_neg_pos"))
    latest = F.max_by(F.struct("agt_name", "agt_calls_answered", "agt_calls_inbound", "agt_calls_outgoing",
                               "agt_calls_total"), order)
    return (a.groupBy("agt_id", "day")
            .agg(latest.alias("_l"), F.count_distinct("snapshot_id").alias("snapshots"))
            .select("agt_id", "day", "_l.agt_name", F.col("_l.agt_calls_answered").alias("calls_answered"),
                    F.col("_l.agt_calls_inbound").alias("calls_inbound"),
                    F.col("_l.agt_calls_outgoing").alias("calls_outgoing"),
                    F.col("_l.agt_calls_total").alias("calls_total"), "snapshots"))


def agent_daily_calls_query(spark: SparkSession, base: str) -> DataFrame:
    return agent_daily_calls(flatten_agents(decoded(spark, base)))


def incoming_queue_by_hour(decoded_df: DataFrame) -> DataFrame:
    s = incoming_snapshots(decoded_df)
    return (s.groupBy(F.date_trunc("hour", "fetched_at").alias("hour"))
            .agg(F.count("*").alias("snapshots"), F.max("incoming.grp_queue_calls").alias("max_queue_calls"),
                 F.avg("incoming.grp_queue_calls").alias("avg_queue_calls"),
                 F.max("incoming.grp_calls_abandoned").alias("max_abandoned")))


def incoming_queue_by_hour_query(spark: SparkSession, base: str) -> DataFrame:
    return incoming_queue_by_hour(decoded(spark, base))


def snapshot_sequence(decoded_df: DataFrame) -> DataFrame:
    """Number the snapshots with an incoming group in (fetched_at, snapshot_id) order.

    Numbering is done per day and offset by the running count of earlier days, so no
    single task has to sort the whole history.
    """
    s = incoming_snapshots(decoded_df).select("snapshot_id", "fetched_at", F.to_date("fetched_at").alias("_day"))
    per_day = s.groupBy("_day").agg(F.count("*").alias("_n"))
    offsets = per_day.select("_day", (F.sum("_n").over(Window.orderBy("_day")) - F.col("_n")).alias("_offset"))
    within = Window.partitionBy("_day").orderBy("fetched_at", "snapshot_id")
    return (s.withColumn("_rn", F.row_number().over(within)).join(offsets, "_day")
            .select("snapshot_id", "fetched_at", (F.col("_offset") + F.col("_rn")).alias("seq")))


def agent_presence_intervals(decoded_df: DataFrame) -> DataFrame:
    """Runs of consecutive snapshots in which an agent keeps the same presence state."""
    seq = snapshot_sequence(decoded_df)
    agents = (flatten_agents(decoded_df).where(F.col("agt_id").isNotNull())
              .groupBy("snapshot_id", "agt_id")
              .agg(F.min_by("agt_presence_usr", "agent_pos").alias("presence")))
    a = agents.join(seq, "snapshot_id")
    # Gaps and islands: within one state, consecutive sequence numbers share seq - row_number.
    w = Window.partitionBy("agt_id", "presence").orderBy("seq")
    a = a.withColumn("_island", F.col("seq") - F.row_number().over(w))
    return (a.groupBy("agt_id", "presence", "_island")
            .agg(F.min("fetched_at").alias("start_at"), F.max("fetched_at").alias("end_at"),
                 F.count("*").alias("snapshots"))
            .select("agt_id", "presence", "start_at", "end_at", "snapshots"))


def agent_presence_intervals_query(spark: SparkSession, base: str) -> DataFrame:
    return agent_presence_intervals(decoded(spark, base))


def approx_daily_agents(agents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct agents per day (HyperLogLog++; ``rsd`` is the target relative error)."""
    return (agents.where(F.col("agt_id").isNotNull())
            .groupBy(F.to_date("inserted_date_time").alias("day"))
            .agg(F.approx_count_distinct("agt_id", rsd).cast("double").alias("agents_estimate")))


def approx_daily_agents_query(spark: SparkSession, base: str) -> DataFrame:
    return approx_daily_agents(flatten_agents(decoded(spark, base)))


def snapshot_quality(decoded_df: DataFrame) -> DataFrame:
    has_group = F.col("incoming").isNotNull()
    return decoded_df.select(
        "snapshot_id", "stored", "status_code", "usable",
        F.when(F.col("usable"), F.col("incoming_groups")).otherwise(F.lit(0)).cast("bigint").alias("incoming_groups"),
        F.when(has_group, F.coalesce(F.size("incoming.agents"), F.lit(0))).cast("bigint").alias("incoming_agents"),
        F.when(has_group, F.col("incoming.empty_stats")).alias("empty_stats"),
        F.when(has_group, F.coalesce(F.size(F.filter("incoming.agents", lambda a: a["lacks_keys"])), F.lit(0)))
        .cast("bigint").alias("missing_agent_keys"))


def snapshot_quality_query(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_quality(decoded(spark, base))
