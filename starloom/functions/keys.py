"""Normalize join keys across the CRM and the ERP."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix on customer numbers in the ERP demographics feed.
ERP_PREFIX = "NAS"


def category_id(product_key: Column) -> Column:
    """Extract the category ID from a raw product key, in ERP format: ``SH-HA-DU-001`` gives ``SH_HA``."""
    return F.replace(F.substring(product_key, 1, 5), F.lit("-"), F.lit("_"))


def product_number(product_key: Column) -> Column:
    """Extract the product number that sales reference from a raw product key: ``SH-HA-DU-001`` gives ``DU-001``."""
    return F.substr(product_key, F.lit(7))


def strip_id_prefix(number: Column) -> Column:
    """Remove one leading ERP prefix. Matching is case-sensitive and does not trim whitespace."""
    return F.substr(
        number, F.when(number.startswith(ERP_PREFIX), len(ERP_PREFIX) + 1).otherwise(1)
    )


def strip_id_separators(number: Column) -> Column:
    """Remove the dashes that the location feed uses in customer numbers."""
    return F.replace(number, F.lit("-"))


def loose_number(number: Column) -> Column:
    """Normalize a customer number to upper-case ASCII letters and digits, removing all leading ERP prefixes."""
    normalized = F.upper(F.regexp_replace(number, "[^A-Za-z0-9]+", ""))
    return F.regexp_replace(normalized, f"^(?:{ERP_PREFIX})++", "")
