"""String trimming and strict parsers that return null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted boolean strings, in lower case.
TRUE_WORDS = ("yes", "y", "true", "t", "1")
FALSE_WORDS = ("no", "n", "false", "f", "0")


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer. Surrounding whitespace is not accepted."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def coerce_flag(text: Column) -> Column:
    """Parse a boolean string, ignoring case and surrounding whitespace."""
    normalized = F.lower(strip(text))
    return F.when(normalized.isin(*TRUE_WORDS), True).when(
        normalized.isin(*FALSE_WORDS), False
    )
