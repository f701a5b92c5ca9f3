"""Found spans of a text: their Arrow type, and the columns that summarise them.

A span is (kind, start, end) in code points, the end exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def in_order(found: list[tuple[str, int, int]], kinds: Sequence[str]) -> list[tuple[str, int, int]]:
    """Sorted by start, then by the order of the kinds."""
    return sorted(found, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column, kinds: Sequence[str] | None = None) -> Column:
    """Spans as ``kind:start:end``, comma-joined; only those of ``kinds`` if given."""
    if kinds is not None:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
