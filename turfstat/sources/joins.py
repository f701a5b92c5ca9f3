"""Attach file-level attributes (branch, week, period) to the export rows of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_of_files(rows: DataFrame, files: DataFrame, columns: dict[str, str] | None = None,
                  how: str = "inner") -> DataFrame:
    """Join export rows to the delivered files they come from (``rows.source_file = files.path``).

    ``columns`` maps file columns to the names they get on the rows.  The condition is a
    null-safe equality on purpose: with a plain equality Catalyst copies every predicate
    that selected the files (path patterns, date checks) onto each export row, so the
    routing would run once per row instead of once per file.  Neither side is ever NULL,
    so the result is the same.
    """
    cols = columns or {}
    f = files.select(F.col("path").alias("_file"), *[F.col(src).alias(dst) for src, dst in cols.items()])
    joined = rows.join(f, rows["source_file"].eqNullSafe(f["_file"]), how)
    return joined.drop("_file") if how not in ("left_semi", "left_anti") else joined
