"""Grouping on text compared ignoring case and trailing spaces, shown as the least raw spelling.

``min`` over strings cannot use Spark's hash aggregation (its buffer is not fixed-width)
and would force a sort of every input row.  So the measures are aggregated by hash on
the comparison keys, the spellings are reduced separately from the distinct
(key, spelling) pairs, and the two small results are joined on the keys.  Keys may be
NULL (NULL is a group of its own), hence the null-safe join.

The variants are first counted by hash per (key, spelling), and the least spelling is
taken over those counted rows only.  With a plain ``distinct`` under ``min``, Catalyst
drops the ``distinct`` as redundant (``min`` ignores duplicates) and sorts every input
row again; referring to the count keeps the hash step in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turfstat.functions.text import comparison_key


def group_text_keys(df: DataFrame, keys: list[str], text_keys: list[str], aggs: list[Column]) -> DataFrame:
    """``groupBy(keys + comparison keys of text_keys).agg(aggs)`` with text keys shown as least raw value.

    Output columns: keys, text_keys, then the aggregates in order.
    """
    kcols = [f"_k_{c}" for c in text_keys]
    keyed = df.withColumns({k: comparison_key(c) for k, c in zip(kcols, text_keys)})
    main = keyed.groupBy(*keys, *kcols).agg(*aggs)
    measures = [c for c in main.columns if c not in keys and c not in kcols]
    if not text_keys:
        return main
    spell = _least_of_variants(keyed, keys + kcols, text_keys)
    cond = [main[k].eqNullSafe(spell[k]) for k in keys + kcols]
    return main.join(spell, cond).select(*[main[k] for k in keys], *[spell[c] for c in text_keys],
                                         *[main[m] for m in measures])


def least_spellings(df: DataFrame, keys: list[str], text_keys: list[str]) -> DataFrame:
    """Distinct groups of ``keys`` and text keys (compared by comparison key), least raw spelling each."""
    kcols = [f"_k_{c}" for c in text_keys]
    keyed = df.select(*keys, *text_keys).withColumns({k: comparison_key(c) for k, c in zip(kcols, text_keys)})
    return _least_of_variants(keyed, keys + kcols, text_keys).select(*keys, *text_keys)


def _least_of_variants(keyed: DataFrame, group: list[str], text_keys: list[str]) -> DataFrame:
    """Least spelling of each text key per group, via a hash count of the distinct variants."""
    variants = keyed.groupBy(*group, *text_keys).agg(F.count("*").alias("_n"))
    return variants.groupBy(*group).agg(*[F.min(F.when(F.col("_n") > 0, F.col(c))).alias(c) for c in text_keys])
