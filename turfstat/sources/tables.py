"""Export tables as delivered: schemas and readers.

Workbook exports arrive decoded, one row per sheet data row, with ``source_file`` (the
workbook path) and ``row_idx`` (1-based sheet row).  Weekly exports have closed schemas
(a missing column is an error); monthly exports are open (required measures plus
whatever else the workbook carries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType, IntegerType)

WORK_ORDER_COLUMNS = StructType([
    StructField("accountid", LongType()), StructField("woheaderid", LongType()),
    StructField("routename", StringType()), StructField("description", StringType()),
    StructField("eventname", StringType()), StructField("completeddate", DateType()),
    StructField("measurement", DoubleType()), StructField("employeenumber", LongType()),
    StructField("empfirstname", StringType()), StructField("emplastname", StringType()),
    StructField("completedamount", DoubleType()), StructField("prodamount", DoubleType()),
    StructField("emailaddress", StringType()),
])

MATERIAL_COLUMNS = StructType([
    StructField("completeddate", DateType()), StructField("routename", StringType()),
    StructField("employee", StringType()), StructField("accountnum", LongType()),
    StructField("wonumber", LongType()), StructField("name", StringType()),
    StructField("eventname", StringType()), StructField("itemdescription", StringType()),
    StructField("materialquantity", DoubleType()), StructField("useunit", StringType()),
])

SHEET_POSITION = StructType([StructField("source_file", StringType()), StructField("row_idx", LongType())])

GRID = StructType([
    StructField("source_file", StringType()), StructField("row_idx", LongType()),
    StructField("cells", ArrayType(StringType())),
])

LANDED_FILES = StructType([
    StructField("path", StringType()), StructField("size_bytes", LongType()),
    StructField("modified_at", TimestampType()),
])

CALL_SNAPSHOTS = StructType([
    StructField("snapshot_id", LongType()), StructField("fetched_at", TimestampType()),
    StructField("status_code", IntegerType()), StructField("body", StringType()),
])

EVENT_SERVICE_MAPPING = StructType([StructField("event", StringType()), StructField("service_type", StringType())])

# Measures each monthly load must find in its workbook (cast to double after cleaning).
MONTHLY_MEASURES = {
    "completed_wo_by_route": ["amountbilled", "prodvalue"],
    "completed_wo_totals_by_primary_employee_by_service": ["completedamount", "prodamount", "commissionamount"],
    "customer_growth_loss_by_program_category_by_account": [
        "prgcountstart", "accountcountstart", "annualstart", "prgcountbetween", "accountbetween",
        "annualbetween", "prgcountcancelbetween", "accountcountcancelbetween", "annualcancelbetween",
        "prgcountend", "accountcountend", "annualend"],
    "paid_invoices_by_route": ["invoicedue", "paid", "balance"],
}

# Table that holds each monthly report's decoded rows.
MONTHLY_EXPORT_TABLE = {
    "completed_wo_by_route": "route_completions_export",
    "completed_wo_totals_by_primary_employee_by_service": "employee_service_export",
    "customer_growth_loss_by_program_category_by_account": "customer_growth_export",
    "paid_invoices_by_route": "paid_invoices_export",
}


class MissingColumnsError(ValueError):
    """A delivered export lacks columns its load requires."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def conform(df: DataFrame, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """Select the columns of ``schema`` (cast to their declared types) plus ``keep``.

    A missing column fails the load instead of turning silently into NULLs.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    missing += [k for k in (keep or []) if k not in present]
    if missing:
        raise MissingColumnsError(f"export lacks required columns: {missing}")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols, *[F.col(k) for k in (keep or [])])


def require_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"export lacks required columns: {missing}")
    return df


def to_event_time(df: DataFrame, column: str) -> DataFrame:
    """Naive local timestamps read as TIMESTAMP_NTZ become TIMESTAMP (session time zone)."""
    return df.withColumn(column, F.col(column).cast(TimestampType()))


class Tables:
    """Lazy accessors for the delivered tables below one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def work_orders(self) -> DataFrame:
        return conform(self.raw("work_orders"), WORK_ORDER_COLUMNS, ["source_file", "row_idx"])

    @property
    def material_lines(self) -> DataFrame:
        return conform(self.raw("material_lines"), MATERIAL_COLUMNS, ["source_file", "row_idx"])

    @property
    def timesheet_cells(self) -> DataFrame:
        return conform(self.raw("timesheet_cells"), GRID)

    @property
    def landed_files(self) -> DataFrame:
        return to_event_time(conform(self.raw("landed_files"), LANDED_FILES), "modified_at")

    @property
    def call_snapshots(self) -> DataFrame:
        return to_event_time(conform(self.raw("call_snapshots"), CALL_SNAPSHOTS), "fetched_at")

    @property
    def event_service_mapping(self) -> DataFrame:
        return conform(self.raw("event_service_mapping"), EVENT_SERVICE_MAPPING)

    def monthly_export(self, report: str) -> DataFrame:
        df = self.raw(MONTHLY_EXPORT_TABLE[report])
        return require_columns(df, MONTHLY_MEASURES[report] + ["source_file", "row_idx"])
