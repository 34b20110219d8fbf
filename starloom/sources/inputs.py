"""Readers for Parquet input tables, each stored at ``<data_dir>/<table>.parquet`` as a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream that picks up new files as they arrive."""
    # The file source requires a folder or a glob; the braces make the path a glob that also matches a single file.
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )
