"""Text expressions: comparison keys, technician labels and payroll name parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What comes before the first letter; letters of any alphabet count (such as "É").
BEFORE_LETTER = r"^\P{IsAlphabetic}+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comparison_key(c) -> Column:
    """Key used wherever text is compared or grouped: case and trailing spaces ignored."""
    return F.lower(F.rtrim(_col(c)))


def starts_with_ci(c, prefix: str) -> Column:
    """True when the text starts with ``prefix``, ignoring case; NULL for NULL text."""
    return F.startswith(F.lower(_col(c)), F.lit(prefix.lower()))


def technician_label(last, first) -> Column:
    """``last-first``; NULL when either part is NULL."""
    return F.concat(_col(last), F.lit("-"), _col(first))


def leading_token(c) -> Column:
    """Text before the first space, or '' when there is no space."""
    c = _col(c)
    pos = F.instr(c, " ")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(pos > 0, F.substring_index(c, " ", 1)).otherwise(F.lit(""))


def first_letter_onwards(c) -> Column:
    """Drop the characters before the first letter of a first name ("2-Rick" -> "Rick").

    Without any letter the value loses its trailing spaces and then its last character
    ("123" -> "12"), which is how the payroll match has always treated such names.
    """
    c = _col(c)
    from_letter = F.regexp_replace(c, BEFORE_LETTER, "")
    trimmed = F.rtrim(c)
    no_letter = F.left(trimmed, F.greatest(F.length(trimmed) - 1, F.lit(0)))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(from_letter != "", from_letter).otherwise(no_letter)


def split_person_name(c) -> tuple[Column, Column]:
    """Split a payroll name into (last, first).

    Double quotes are removed and every '.' becomes ',' before splitting at the first
    comma; both parts are trimmed.  Without a comma the last name is '' and the first
    name is the whole trimmed text.
    """
    c = _col(c)
    norm = F.translate(c, '."', ",")
    pos = F.instr(norm, ",")
    last = F.when(c.isNull(), F.lit(None).cast("string")).when(pos > 0, F.trim(F.left(norm, pos - 1))).otherwise(F.lit(""))
    first = F.when(c.isNull(), F.lit(None).cast("string")).when(pos > 0, F.trim(F.substr(norm, pos + 1))).otherwise(F.trim(norm))
    return last, first


def name_prefix(c, n: int = 2) -> Column:
    """The first ``n`` characters."""
    return F.left(_col(c), F.lit(n))


def path_segment(c, index: int) -> Column:
    """0-based '/'-separated segment of a storage path (NULL when absent)."""
    return F.get(F.split(_col(c), "/"), index)
