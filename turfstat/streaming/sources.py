"""Stream sources over delivered tables and shared helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from turfstat.sources.landing import route_report_files
from turfstat.sources.tables import Tables, table_path


def table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` below ``base`` as they appear.

    The schema is taken from the table as delivered (a stream never infers it), and
    naive timestamps become TIMESTAMP so they can carry event-time watermarks.
    """
    path = table_path(base, name)
    table = spark.read.parquet(path)
    schema = table.schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark lists the table's own path only if it is one file, and part files below it otherwise.
    if not any(f.endswith(f"/{name}.parquet") for f in table.inputFiles()):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    for f in schema.fields:
        if isinstance(f.dataType, TimestampNTZType):
            df = df.withColumn(f.name, F.col(f.name).cast(TimestampType()))
    return df


def arriving_tables(spark: SparkSession, base: str, names: list[str], lookups: tuple[str, ...] = (),
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landing listing and tables of decoded rows together: path, and one struct per table.

    Each row fills the struct of the table it comes from and names its workbook in ``path``.
    A change of a lookup table gives a row without any path.
    """
    def stream(name: str, path: str) -> DataFrame:
        rows = table_stream(spark, base, name, max_files_per_trigger)
        return rows.select(F.col(path).alias("path"), F.struct(*rows.columns).alias(name))

    parts = [stream("landed_files", "path"), *(stream(name, "source_file") for name in names)]
    parts += [table_stream(spark, base, name, max_files_per_trigger).select(F.lit(None).cast("string").alias("path")) for name in lookups]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


class ArrivedTables(Tables):
    """The delivered tables as far as they have arrived, for the branches and periods that a batch touches.

    Tables that are not streamed, such as lookups, are read whole.
    """

    def __init__(self, spark: SparkSession, base: str, entries: DataFrame):
        super().__init__(spark, base)
        self.entries = entries

    def raw(self, name: str) -> DataFrame:
        if name not in self.entries.columns:
            return super().raw(name)
        return self.entries.where(F.col(name).isNotNull()).select(f"{name}.*")


def placed(batch: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of a micro-batch that belong to ``files``, with the branch and period of their workbook.

    Only the listing is sent round: the rows are shuffled once, when they are stored.
    """
    return batch.join(F.broadcast(files), F.col("path") == F.col("_path")).drop("_path")


class Arrivals:
    """Keeps everything that has arrived of workbooks, partitioned by branch and period.

    A workbook's listing and rows arrive in any order and in several parts.  Each micro-batch
    is stored in partitions of its own (branch, period, batch), so repeating one after a restart
    overwrites what it wrote before, and what has arrived of a branch and period is found
    without reading any other.  ``route`` takes distinct paths and keeps those to load, with
    their ``branch`` and ``period``.
    """

    def __init__(self, spark: SparkSession, base: str, path: str, route: Callable[[DataFrame], DataFrame]):
        self.spark, self.base, self.path, self.route = spark, base, path, route

    def add(self, batch: DataFrame, epoch_id: int) -> ArrivedTables:
        """Store a micro-batch; returns all that has arrived of the branches and periods it touches."""
        files = self.route(batch.select("path").where("path is not null").distinct()).select(
            F.col("path").alias("_path"), "branch", "period").checkpoint()
        entries = placed(batch, files).withColumn("batch", F.lit(epoch_id).cast("long"))
        (entries.hint("rebalance", "branch", "period").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("branch", "period", "batch").parquet(self.path))
        stored = self.spark.read.schema(entries.schema).parquet(self.path)
        if batch.where("path is null").limit(1).count() == 0:
            units = [tuple(r) for r in files.select("branch", "period").distinct().collect()]
            # The two lists prune partitions; the pairs are then exact.
            stored = stored.where(F.col("branch").isin([b for b, _ in units]) & F.col("period").isin([p for _, p in units])).join(
                F.broadcast(self.spark.createDataFrame(units, "branch string, period date")), ["branch", "period"], "left_semi")
        return ArrivedTables(self.spark, self.base, stored)


def weekly_workbooks(*kinds: str) -> Callable[[DataFrame], DataFrame]:
    """Routes the weekly workbooks of the given kinds."""
    return lambda paths: route_report_files(paths).where(F.col("kind").isin(*kinds)).withColumnRenamed("week_start", "period")


def run_available(query_builder, checkpoint: str):
    """Start a stream with an available-now trigger and wait until it has processed everything."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("parquet").load(path).limit(0).collect()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
