"""turfstat: Spark jobs for the operations data of a lawn, tree and pest service business.

The package turns workbook exports (completed work orders, material usage, payroll
timesheets, monthly finance reports) and call-centre statistics responses into
cleaned, classified, period-partitioned tables and the weekly technician productivity
report.  Every job is a DataFrame plan; Python runs on executors only where a
workbook must be decoded.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming", "sinks"]
