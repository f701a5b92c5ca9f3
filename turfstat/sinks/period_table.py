"""Period tables: catalog tables partitioned by a reload unit (branch) and a period date.

A reload replaces a unit's period with a new batch and drops that unit's later periods,
so rerunning a job for the same period gives the same table.  The new rows are written
first (dynamic partition overwrite replaces exactly the partitions the batch holds);
later partitions are then dropped with ``ALTER TABLE ... DROP PARTITION``, which only
touches partition metadata and the dropped partitions.  A unit whose batch is empty
still loses the period and everything after it.  If a run stops between the two steps,
rerunning it converges to the same table.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turfstat.session import ensure_checkpoint_dir

DROP_BATCH = 100  # partitions per DROP PARTITION statement


def _sql_literal(value) -> str:
    if value is None:
        raise ValueError("partition values must not be NULL")
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class PeriodTable:
    """A managed table ``name`` whose last two columns are ``unit_col`` and ``period_col`` partitions."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType, unit_col: str | None = "branch",
                 period_col: str = "lastupdateddate"):
        self.spark = spark
        self.name = name
        self.unit_col = unit_col
        self.period_col = period_col
        self.part_cols = ([unit_col] if unit_col else []) + [period_col]
        data_fields = [f for f in schema.fields if f.name not in self.part_cols]
        self.columns = [f.name for f in data_fields] + self.part_cols
        self._ddl_fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_fields)
        self._unit_type = schema[unit_col].dataType.simpleString() if unit_col and unit_col in schema.names else "string"

    def ensure(self) -> "PeriodTable":
        if "." in self.name:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name.split('.')[0]}")
        unit_ddl = f", `{self.unit_col}` {self._unit_type}" if self.unit_col else ""
        parts = ", ".join(f"`{c}`" for c in self.part_cols)
        # Overwrites of this table replace only the partitions they write (dynamic mode),
        # declared on the table so no session setting has to change for a reload.
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({self._ddl_fields}{unit_ddl}, "
                       f"`{self.period_col}` date) USING parquet "
                       f"OPTIONS ('partitionOverwriteMode' 'dynamic') PARTITIONED BY ({parts})")
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def partitions(self) -> list[tuple[str, dt.date]]:
        """(unit, period) of every stored partition, from catalog metadata."""
        out = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            spec = dict(part.split("=", 1) for part in row[0].split("/"))
            unit = unquote(spec[self.unit_col]) if self.unit_col else None
            period = unquote(spec[self.period_col])
            out.append((unit, dt.date.fromisoformat(period) if period != "__HIVE_DEFAULT_PARTITION__" else None))
        return out

    def _conform(self, df: DataFrame) -> DataFrame:
        missing = [c for c in self.columns if c not in df.columns]
        if missing:
            raise ValueError(f"rows for {self.name} lack columns {missing}")
        return df.select(*self.columns)

    def append(self, df: DataFrame) -> None:
        self.ensure()
        self._conform(df).write.insertInto(self.name, overwrite=False)

    def reload(self, batch: DataFrame, starts: dict | None = None, scope: str = "from", stage: bool = False,
               units: set | None = None, gathered: bool = False) -> None:
        """Replace each unit's period ``starts[unit]`` with its batch rows.

        A table without a unit column uses the key ``None`` in ``starts``.  With
        ``scope='period'`` the replaced (unit, period) pairs may instead be given as
        ``units``, several periods per unit allowed.
        ``scope='from'`` also drops the unit's later periods; ``'period'`` replaces only the
        periods the batch names.  ``stage=True`` checkpoints the batch first, which is
        needed when it is computed from this same table.  ``gathered=True`` tells that each
        task of the batch has rows of few partitions already, as when they are read from files
        partitioned alike; they are then written without another shuffle.
        """
        if scope not in ("from", "period"):
            raise ValueError("scope must be 'from' or 'period'")
        self.ensure()
        rows = self._conform(batch)
        if stage:
            ensure_checkpoint_dir(self.spark)
            rows = rows.checkpoint()
        # Rows of one partition meet in one task, or in a few if there are many of them, so a
        # reload writes few files; adaptive execution splits and merges the tasks by size.
        if not gathered:
            rows = rows.hint("rebalance", *self.part_cols)
        # Dynamic partition overwrite replaces exactly the partitions present in the batch.
        # The partitions the batch fills are observed during the write itself (no second pass).
        seen = Observation(f"reload_{self.name.replace('.', '_')}")
        unit = F.col(self.unit_col) if self.unit_col else F.lit(None).cast("string")
        observed = rows.observe(seen, F.collect_set(F.struct(unit, F.col(self.period_col))).alias("parts"))
        observed.write.insertInto(self.name, overwrite=True)
        written = {(p[0], p[1]) for p in (seen.get.get("parts") or [])}
        starts = starts or {}
        replaced = set(units or ()) | ({(u, p) for u, p in starts.items()} if scope == "period" else set())
        doomed = []
        for unit, period in self.partitions():
            if period is None or (unit, period) in written:
                continue
            start = starts.get(unit)
            if scope == "from" and start is not None and period >= start:
                doomed.append((unit, period))
            elif scope == "period" and (unit, period) in replaced:
                doomed.append((unit, period))
        self._drop(doomed)

    def _drop(self, partitions: list[tuple[str, dt.date]]) -> None:
        def spec(u, p):
            unit = f"`{self.unit_col}` = {_sql_literal(u)}, " if self.unit_col else ""
            return f"PARTITION ({unit}`{self.period_col}` = {_sql_literal(p)})"
        for i in range(0, len(partitions), DROP_BATCH):
            specs = ", ".join(spec(u, p) for u, p in partitions[i:i + DROP_BATCH])
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")
