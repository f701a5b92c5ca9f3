"""Sinks: period-partitioned catalog tables with idempotent range reloads."""

from turfstat.sinks.period_table import PeriodTable

__all__ = ["PeriodTable"]
