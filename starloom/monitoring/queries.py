"""Queries that run the load reports on a data directory's audit log."""

from pyspark.sql import DataFrame, SparkSession

from starloom.monitoring import loads
from starloom.schemas import AUDIT_LOG
from starloom.sources.inputs import read_input


def audit_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run and its outcome: completed, failed or unfinished."""
    return loads.runs(read_input(spark, data_dir, AUDIT_LOG))


def audit_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly duration statistics for each step."""
    return loads.step_durations(read_input(spark, data_dir, AUDIT_LOG))


def audit_row_count_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed loads with anomalous row counts."""
    return loads.row_count_alerts(read_input(spark, data_dir, AUDIT_LOG))


def audit_table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness and load reliability of each silver table."""
    return loads.table_freshness(read_input(spark, data_dir, AUDIT_LOG))
