"""Mappings from source system codes to warehouse labels."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import strip

UNKNOWN = "n/a"


@dataclass(frozen=True)
class CodeMapping:
    """A mapping from upper-case codes to labels. Lookups ignore case and surrounding whitespace.

    Missing codes map to ``n/a``. Unmapped codes do too, unless ``keep_unlisted`` is set to pass them through trimmed.
    """

    labels: Mapping[str, str]
    keep_unlisted: bool = False

    def listed_label(self, code: Column) -> Column:
        """Return the label for a code, or null if it is unmapped."""
        label_map = F.create_map(*map(F.lit, chain.from_iterable(self.labels.items())))
        return F.try_element_at(label_map, F.upper(strip(code)))

    def decode(self, code: Column) -> Column:
        """Return the label for a code, with a non-null fallback for missing or unmapped codes."""
        passthrough = [F.nullif(strip(code), F.lit(""))] if self.keep_unlisted else []
        return F.coalesce(self.listed_label(code), *passthrough, F.lit(UNKNOWN))


# Code mappings for the CRM and the ERP.
MARITAL_STATUS = CodeMapping({"M": "Married", "S": "Single"})
CRM_GENDER = CodeMapping({"M": "Male", "F": "Female"})
PRODUCT_LINE = CodeMapping(
    {"M": "Mountain", "T": "Touring", "R": "Roads", "S": "Other Sales"}
)
ERP_GENDER = CodeMapping(
    {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
)
COUNTRY = CodeMapping(
    {
        "US": "United States",
        "USA": "United States",
        "UNITED STATES": "United States",
        "UNITED STATES OF AMERICA": "United States",
        "DE": "Germany",
    },
    keep_unlisted=True,
)


def null_to_unknown(label: Column | str) -> Column:
    """Replace a null label with ``n/a``."""
    return F.coalesce(label, F.lit(UNKNOWN))


def unknown_to_null(label: Column | str) -> Column:
    """Replace ``n/a`` with null."""
    return F.nullif(label, F.lit(UNKNOWN))


def prefer_source_sql(primary: str, fallback: str) -> str:
    """Build SQL for the first known label of two columns, defaulting to ``n/a``. Returns a string for use in views."""
    return f"coalesce(nullif({primary}, '{UNKNOWN}'), {fallback}, '{UNKNOWN}')"
