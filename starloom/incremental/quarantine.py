"""Quarantine delivered rows that cannot be applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.warehouse import Warehouse


def quarantine_keyless(
    warehouse: Warehouse, name: str, deliveries: DataFrame, key: str
) -> None:
    """Append rows with a null ``key`` to the bronze table ``<name>_quarantine``.

    Only occurrences of a row beyond those already quarantined are appended, so a delivery can be applied in parts
    or replayed.
    """
    rejected = deliveries.filter(F.col(key).isNull()).withColumn(
        "reason", F.lit(f"{key} is missing")
    )
    quarantine = warehouse.table("bronze", f"{name}_quarantine", rejected.schema)
    quarantine.append(rejected.exceptAll(quarantine.read()))
