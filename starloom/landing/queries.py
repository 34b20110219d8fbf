"""Load and validation queries for the landed files in a data directory. All writes go to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.landing.inspection import (
    file_verdicts,
    detect_header_drift,
    infer_schemas,
    store_verdicts,
)
from starloom.landing.loading import load_landed_feed
from starloom.schemas import FEED_LINES, LOCATIONS, SALES
from starloom.sources.inputs import read_input
from starloom.sources.warehouse import Warehouse


def load_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return valid sales records with their source file and line. Invalid records are quarantined."""
    return load_landed_feed(
        Warehouse.scratch(spark), read_input(spark, data_dir, FEED_LINES), SALES
    ).read()


def load_location_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return valid location records, which may be multiline. Invalid records are quarantined."""
    return load_landed_feed(
        Warehouse.scratch(spark), read_input(spark, data_dir, FEED_LINES), LOCATIONS
    ).read()


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return validation results: which files a strict load would accept, and the errors in the rest."""
    return store_verdicts(
        Warehouse.scratch(spark), file_verdicts(read_input(spark, data_dir, FEED_LINES))
    ).read()


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return header columns that differ from the declared schema and would be misread by a positional load."""
    return detect_header_drift(read_input(spark, data_dir, FEED_LINES))


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each file, for every feed except locations."""
    return infer_schemas(
        read_input(spark, data_dir, FEED_LINES).filter(F.col("feed") != LOCATIONS)
    )
