"""Reload properties on generated tables: the result equals a brute-force model, a second
reload changes nothing, and periods before the reloaded one never change."""

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from turfstat.sinks import PeriodTable

SCHEMA = StructType([StructField("v", LongType()), StructField("branch", StringType()),
                     StructField("lastupdateddate", DateType())])
PERIODS = [dt.date(2024, m, 1) for m in range(1, 7)]
ROWS = st.lists(st.tuples(st.integers(0, 99), st.sampled_from(["a", "b", "c"]), st.sampled_from(PERIODS)),
                max_size=12)


def model(stored, batch, starts):
    kept = [r for r in stored if r[1] not in starts or r[2] < starts[r[1]]]
    return sorted(kept + [r for r in batch if r[1] in starts])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS, ROWS, st.dictionaries(st.sampled_from(["a", "b", "c"]), st.sampled_from(PERIODS), min_size=1))
def test_reload_matches_model_and_is_idempotent(spark, stored, batch, starts):
    # A batch holds rows of the reloaded branches at their reloaded period only.
    batch = [(v, b, starts[b]) for v, b, _ in batch if b in starts]
    table = PeriodTable(spark, f"reload_props.t_{uuid.uuid4().hex[:8]}", SCHEMA).ensure()
    if stored:
        table.append(spark.createDataFrame(stored, SCHEMA))
    before = sorted(tuple(r) for r in table.read().select("v", "branch", "lastupdateddate").collect())
    frame = spark.createDataFrame(batch, SCHEMA)
    table.reload(frame, starts)
    once = sorted(tuple(r) for r in table.read().select("v", "branch", "lastupdateddate").collect())
    assert once == model(stored, batch, starts)
    table.reload(frame, starts)
    twice = sorted(tuple(r) for r in table.read().select("v", "branch", "lastupdateddate").collect())
    assert twice == once
    earlier = [r for r in before if r[1] in starts and r[2] < starts[r[1]]]
    assert all(r in once for r in earlier)
