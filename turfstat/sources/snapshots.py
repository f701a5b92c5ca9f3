"""Call-centre statistics responses: decode stored bodies into typed incoming-group rows.

A response is usable when its status is 200 and its body is a JSON object whose
``content`` is an array of groups.  The incoming group is the first group whose name,
lower-cased, is exactly ``incoming``.  Bodies are parsed once into a VARIANT and the
fields are read with ``try_variant_get``, so a missing key or a mistyped value gives
NULL for that field instead of losing the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INCOMING = "incoming"
AGENT_FIELDS = [("agt_id", "string"), ("agt_name", "string"), ("agt_presence_usr", "string"),
                ("agt_presence_agt", "string"), ("agt_calls_answered", "bigint"), ("agt_calls_inbound", "bigint"),
                ("agt_calls_outgoing", "bigint"), ("agt_calls_total", "bigint")]
STAT_FIELDS = ["grp_calls_abandoned", "grp_queue_calls", "grp_queue_calls_total"]


def _get(v: Column, path: str, typ: str) -> Column:
    return F.try_variant_get(v, path, typ)


def _agent(a: Column) -> Column:
    keys = F.map_keys(_get(a, "$", "map<string,variant>"))
    lacking = sum((~F.coalesce(F.array_contains(keys, F.lit(name)), F.lit(False))).cast("int")
                  for name, _ in AGENT_FIELDS)
    return F.struct(*[_get(a, f"$.{name}", typ).alias(name) for name, typ in AGENT_FIELDS],
                    (lacking > 0).alias("lacks_keys"))


def decode_snapshots(responses: DataFrame) -> DataFrame:
    """One row per distinct snapshot_id with usability, group counts and the first incoming group.

    Columns: snapshot_id, fetched_at, status_code, stored (copies of the id), usable,
    reason (why unusable), groups, incoming_groups, first_incoming_pos, incoming (struct
    with group fields, first statistics element, empty_stats and the agents array).
    """
    # Bodies are decoded where they are read; only the narrow result is grouped and shuffled.
    each = decode_bodies(responses)
    rest = [c for c in each.columns if c not in ("snapshot_id", "stored")]
    once = each.groupBy("snapshot_id").agg(F.sum("stored").alias("stored"), F.first(F.struct(*rest)).alias("r"))
    return once.select(*(F.col(c if c in ("snapshot_id", "stored") else f"r.{c}") for c in each.columns))


def decode_bodies(responses: DataFrame) -> DataFrame:
    """Row-by-row decode of stored responses (no de-duplication; usable on a stream)."""
    once = responses if "stored" in responses.columns else responses.withColumn("stored", F.lit(1).cast("bigint"))
    # The parser stops after the first value; inside brackets and braces text behind it is an error.
    whole = (F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"body":'), "body", F.lit("}"))).isNotNull())
    v = F.when(whole, F.try_parse_json("body"))
    content = _get(v, "$.content", "array<variant>")
    parsed = once.withColumn("_content", F.when(F.col("status_code") == 200, content))
    is_incoming = lambda g: F.coalesce(F.lower(_get(g, "$.grp_name", "string")) == F.lit(INCOMING), F.lit(False))
    marks = F.transform("_content", is_incoming)
    pos = F.array_position(marks, F.lit(True))
    g = F.get(F.col("_content"), pos - 1)
    stats = _get(g, "$.grp_stats", "array<variant>")
    first_stat = F.get(stats, 0)
    agents = F.transform(_get(g, "$.agents", "array<variant>"), _agent)
    incoming = F.struct(
        _get(g, "$.grp_name", "string").alias("group_name"), _get(g, "$.grp_id", "string").alias("group_id"),
        _get(g, "$.grp_agents_total", "bigint").alias("total_agents"),
        *[_get(first_stat, f"$.{s}", "bigint").alias(s) for s in STAT_FIELDS],
        (F.coalesce(F.size(stats), F.lit(0)) == 0).alias("empty_stats"),
        agents.alias("agents"))
    usable = F.col("_content").isNotNull()
    reason = (F.when(F.col("status_code") != 200, F.concat(F.lit("status "), F.col("status_code").cast("string")))
              .when(~usable, F.lit("unreadable body")))
    return parsed.select(
        "snapshot_id", "fetched_at", "status_code", "stored", usable.alias("usable"), reason.alias("reason"),
        F.size("_content").cast("bigint").alias("groups"),
        F.size(F.filter(marks, lambda m: m)).cast("bigint").alias("incoming_groups"),
        F.when(pos > 0, pos - 1).cast("bigint").alias("first_incoming_pos"),
        F.when(pos > 0, incoming).alias("incoming"))


def quarantine(decoded: DataFrame) -> DataFrame:
    """Unusable responses with the reason: an error status or an unreadable body."""
    return decoded.where(~F.col("usable")).select("snapshot_id", "fetched_at", "status_code", "reason")


def incoming_snapshots(decoded: DataFrame) -> DataFrame:
    """Usable snapshots that have an incoming group."""
    return decoded.where(F.col("usable") & F.col("first_incoming_pos").isNotNull())


def flatten_agents(decoded: DataFrame) -> DataFrame:
    """One row per agent of the first incoming group, with the group's statistics."""
    snaps = incoming_snapshots(decoded)
    exploded = snaps.select("snapshot_id", "fetched_at", "incoming",
                            F.posexplode("incoming.agents").alias("agent_pos", "agent"))
    return exploded.select(
        "snapshot_id", F.col("agent_pos").cast("bigint"),
        *[F.col(f"agent.{name}").alias(name) for name, _ in AGENT_FIELDS],
        "incoming.group_name", "incoming.group_id", "incoming.total_agents",
        *[F.col(f"incoming.{s}").alias(s) for s in STAT_FIELDS],
        F.col("fetched_at").alias("inserted_date_time"))


AGENT_TABLE_COLUMNS = [name for name, _ in AGENT_FIELDS] + [
    "group_name", "group_id", "total_agents"] + STAT_FIELDS + ["inserted_date_time"]


def read_response_files(spark, root: str, glob: str = "*.json"):
    """Responses landed as one file each: snapshot_id (from the file name's digits when present),
    fetched_at (the file's modification time), status_code 200 and the whole body text."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .load(root))
    digits = F.regexp_extract(F.regexp_extract("path", r"([^/]+)$", 1), r"([0-9]+)", 1)
    return files.select(
        F.when(digits != "", digits.cast("bigint")).alias("snapshot_id"),
        F.col("modificationTime").cast("timestamp").alias("fetched_at"),
        F.lit(200).alias("status_code"),
        F.decode(F.col("content"), "UTF-8").alias("body"))
