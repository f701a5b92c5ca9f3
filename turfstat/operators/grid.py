"""Payroll timesheets: from a positional sheet grid to named hour columns.

A timesheet sheet has two title rows, a header in sheet row 3, data rows, and a footer
in its last row.  Positions 0 (code), 2 (name), 5 (Sunday) and 6 (Monday) are fixed;
every other hour column is found by its header label, skipping spacer positions 1, 3
and 4.  A file whose header lacks a label, or whose hour cells hold text that is not a
number, is rejected whole and reported with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfstat.sources.joins import rows_of_files

HEADER_ROW = 3
SPACER_POSITIONS = [1, 3, 4]
FIXED_POSITIONS = {"emp_code": 0, "name": 2, "sun": 5, "mon": 6}
# Output column <- header label, for the columns found by label.
LABELLED_COLUMNS = [("tue", "TUE"), ("wed", "WED"), ("thur", "THU"), ("fri", "FRI"), ("sat", "SAT"),
                    ("reg", "REG"), ("ot1", "OT1"), ("ot2", "OT2"), ("ot3", "OT3"), ("unpaid", "UNPAID"),
                    ("total", "TOTAL")]
HOUR_COLUMNS = ["sun", "mon"] + [c for c, _ in LABELLED_COLUMNS]
# An hours cell, spaces trimmed: optional sign, digits with an optional fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _unspaced(header):
    """The header with spacer positions blanked out (NULL never equals a label)."""
    return F.transform(header, lambda cell, i: F.when(~i.isin(SPACER_POSITIONS), cell))


def _label_position(unspaced, label: str):
    """0-based position of the first header cell equal to ``label`` outside the spacer positions."""
    pos = F.array_position(unspaced, F.lit(label))
    return F.when(pos > 0, pos - 1)


def reshape_timesheets(grid: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (rows, rejected) for the timesheet grids of the routed ``files``.

    ``grid`` has source_file, row_idx, cells; ``files`` has path and week_start.  Rows
    carry emp_code, name, the 13 hour columns, week bounds, source_file and row_idx.
    ``rejected`` lists source_file and reason for every refused file.
    """
    cells = rows_of_files(grid, files, how="left_semi")
    # One small row per file: its last sheet row (hash aggregate) and its header cells.
    last = cells.groupBy("source_file").agg(F.max("row_idx").alias("_last_row"))
    header = (cells.where(F.col("row_idx") == HEADER_ROW).select("source_file", F.col("cells").alias("_header"))
              .dropDuplicates(["source_file"]).withColumn("_has_header", F.lit(True)))
    per_file = (last.join(header, "source_file", "left")
                .withColumn("_has_header", F.coalesce("_has_header", F.lit(False)))
                .transform(lambda per: rows_of_files(per, files, {"week_start": "week_start"})))
    per_file = per_file.withColumn("_header", F.when(F.col("_has_header"), _unspaced(F.col("_header"))))
    positions = [_label_position(F.col("_header"), label).alias(f"_p_{name}") for name, label in LABELLED_COLUMNS]
    per_file = per_file.select("source_file", "week_start", "_last_row", *positions)
    missing_label = F.lit(False)
    for name, _ in LABELLED_COLUMNS:
        missing_label = missing_label | F.col(f"_p_{name}").isNull()
    per_file = per_file.withColumn("_missing_label", missing_label)

    data = (cells.join(per_file, "source_file")
            .where((F.col("row_idx") > HEADER_ROW) & (F.col("row_idx") < F.col("_last_row"))))

    def cell_at(pos):
        return F.get(F.col("cells"), pos)

    texts = {name: cell_at(F.lit(p)) for name, p in FIXED_POSITIONS.items()}
    for name, _ in LABELLED_COLUMNS:
        texts[name] = cell_at(F.col(f"_p_{name}"))
    out_cols = []
    bad = F.lit(False)
    for name in ["emp_code", "name"]:
        t = texts[name]
        out_cols.append(F.when(t.isNull() | (t == ""), F.lit("0")).otherwise(t).alias(name))
    for name in HOUR_COLUMNS:
        t = F.trim(texts[name])
        blank = texts[name].isNull() | (texts[name] == "")
        ok = F.regexp_like(t, F.lit(NUMBER_PATTERN))
        bad = bad | (~blank & ~ok)
        out_cols.append(F.when(blank, F.lit(0.0)).otherwise(t.try_cast("double")).alias(name))
    shaped = data.select(
        "source_file", "row_idx", "_missing_label", *out_cols,
        F.date_add("week_start", 6).alias("end_of_week"), F.col("week_start").alias("start_of_week"),
        F.col("week_start").alias("lastupdateddate"), bad.alias("_bad_cell"))

    bad_files = (shaped.where(F.col("_bad_cell"))
                 .groupBy("source_file").agg(F.min("row_idx").alias("_row"))
                 .select("source_file", F.concat(F.lit("hours text that is not a number in sheet row "),
                                                 F.col("_row").cast("string")).alias("reason")))
    label_files = (per_file.where(F.col("_missing_label"))
                   .select("source_file", F.lit("header lacks a required label").alias("reason")))
    rejected = label_files.unionByName(bad_files)
    rows = (shaped.where(~F.col("_missing_label"))
            .join(bad_files.select("source_file"), "source_file", "left_anti")
            .select("emp_code", "name", *HOUR_COLUMNS, "end_of_week", "start_of_week", "lastupdateddate",
                    "source_file", "row_idx"))
    return rows, rejected
