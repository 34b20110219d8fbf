"""Entry point for the end-to-end batch load."""

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from starloom.plans.bronze import load_bronze
from starloom.plans.gold import load_gold
from starloom.plans.silver import load_silver
from starloom.sources.warehouse import Warehouse


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    location: str,
    run_date: date | None = None,
    *,
    prefix: str = "dwh",
    infer: bool = False,
    single_line: bool = False,
    strict: bool = False,
    materialize: bool = False,
) -> Warehouse:
    """Load the six CSV feeds under ``source_dir`` into the bronze, silver and gold layers at ``location``.

    Each layer reads the previous layer's stored output, and a failure stops the downstream layers. Reruns, including
    after a failure, produce the same rows and append to the audit log. ``run_date`` defaults to today in UTC. With
    ``materialize``, gold is written as tables rather than published as views. For the other options see
    :func:`load_bronze` and :func:`load_silver`.
    """
    warehouse = Warehouse(spark, location, prefix)
    load_bronze(warehouse, source_dir, infer=infer, single_line=single_line)
    load_silver(warehouse, run_date or utc_today(), strict=strict)
    load_gold(warehouse, materialize=materialize)
    return warehouse
