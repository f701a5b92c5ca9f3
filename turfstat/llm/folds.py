"""Hold rows out of training by a checksum of their id, the same in every run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(parts: int, doc_id: str = "doc_id") -> Column:
    """Remainder of the CRC-32 of the id as text; 0 for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(parts)), F.lit(0))
