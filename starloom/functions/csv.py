"""Strict CSV record parsing.

Spark's CSV reader silently repairs stray quotes. These expressions detect malformed records instead,
so that they can be quarantined with a reason.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
)

from starloom.functions.dates import parse_iso_date
from starloom.functions.text import parse_integer

# A field is fully quoted with inner quotes doubled, or has no quotes. Possessive quantifiers keep matching linear.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
# Matches a field and its trailing comma in a well-formed record, capturing the content without enclosing quotes.
_CONTENT = r'"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^",]*+)"?+,'

# Bit flags for the inferable types, in order of preference.
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4, "boolean": 8}
_DECIMAL = r"\A[+-]?[0-9]++(\.[0-9]++)?\z"
_TRUTH = r"(?i)\A(yes|no|true|false)\z"

_PARSERS = {
    LongType(): parse_integer,
    DoubleType(): lambda field: F.when(field.rlike(_DECIMAL), field.try_cast("double")),
    DateType(): parse_iso_date,
    BooleanType(): lambda field: F.when(field.rlike(_TRUTH), field.try_cast("boolean")),
}


def has_odd_quotes(line: Column) -> Column:
    """Check whether a line has unbalanced quotes, meaning it contains only part of a quoted field."""
    return line.contains('"') & (
        (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1
    )


def split_record(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Returns null if its quoting is malformed."""
    return F.transform(split_escaped_fields(record), _unescape_quotes)


def split_escaped_fields(record: Column) -> Column:
    """Split a record like :func:`split_record`, but leave inner quotes escaped (doubled).

    This supports Spark codegen, whereas a single higher-order array function makes the whole step run interpreted.
    """
    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CONTENT))
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_RECORD), fields
    )


def _unescape_quotes(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


def parse_field(field: Column, dtype: DataType) -> Column:
    """Parse a field from :func:`split_escaped_fields` as ``dtype``. Returns null if it is empty or invalid."""
    return (
        F.when(field != "", _unescape_quotes(field))
        if dtype == StringType()
        else _PARSERS[dtype](field)
    )


def compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of the types a non-empty field can be parsed as. Use ``bit_and`` to get a column's mask."""
    return (
        F.when(
            parse_integer(field).isNotNull(),
            _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
        )
        .when(field.rlike(_DECIMAL), _TYPE_BITS["double"])
        .when(parse_iso_date(field).isNotNull(), _TYPE_BITS["date"])
        .when(field.rlike(_TRUTH), _TYPE_BITS["boolean"])
        .otherwise(0)
    )


def narrowest_type(fitting: Column) -> Column:
    """Return the preferred type name for a :func:`compatible_type_mask`: ``string`` if it is 0, null if it is null."""
    candidates = [
        F.when(fitting.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return F.coalesce(*candidates, F.when(fitting == 0, "string"))
