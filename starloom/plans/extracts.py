"""Expose a directory of Parquet input tables as warehouse layers that are computed on read."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.cleansing import cleanse
from starloom.sources.inputs import read_input

# Run date for the predefined queries: the day after the data was extracted.
RUN_DATE = date(2025, 6, 1)


@dataclass(frozen=True)
class Extracts:
    """Reader for the Parquet extracts. ``raw`` and ``silver`` can be passed wherever a layer is expected."""

    spark: SparkSession
    data_dir: str
    run_date: date = RUN_DATE

    def raw(self, table: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_input(self.spark, self.data_dir, table)

    def silver(self, table: str) -> DataFrame:
        """Read and cleanse one of the six extracts."""
        return cleanse(table, self.raw(table), self.run_date)
