"""Parse CSV records from numbered lines, so that a file of any size can be processed in parallel.

Each line has ``file_path``, ``line_no`` (1-based, starting at the header), ``line``, and a ``line_id`` that breaks
ties between lines with the same number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starloom.functions.csv import split_escaped_fields, has_odd_quotes, parse_field
from starloom.functions.dates import integer_divide
from starloom.operators.joins import lookup
from starloom.operators.ordering import with_running_aggregates
from starloom.operators.projection import with_computed

# Error codes for malformed records. Only the first error in a record is reported.
BAD_QUOTING, BAD_WIDTH, BAD_VALUE = FAULTS = ("bad_quoting", "bad_width", "bad_value")

# Maximum number of lines from one file in a window partition.
LINES_PER_BLOCK = 8192

# Columns that identify the record a line is assigned to.
RECORD_KEY_COLUMNS = ["file_path", "record_line_no", "record_line_id"]


def is_record_start() -> Column:
    """Return whether a line starts a record, assuming it is outside any quoted field."""
    return (F.col("line_no") != 1) & (F.col("line") != "")


def detect_record_error(
    fields: Column, schema: StructType, typed_values: Sequence[Column] = ()
) -> Column:
    """Validate a record's ``fields`` against ``schema`` by position and return its error code, or null if valid.

    Pass ``typed_values`` if the fields have already been cast.
    """
    error_code = F.when(fields.isNull(), BAD_QUOTING).when(
        F.size(fields) != len(schema), BAD_WIDTH
    )
    for i, (column, value) in enumerate(
        zip(schema, typed_values or _cast_fields(fields, schema))
    ):
        if column.dataType != StringType():
            error_code = error_code.when(
                value.isNull() & (F.get(fields, i) != ""), BAD_VALUE
            )
    return error_code


def parse_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``line`` as a complete record, adding ``fault`` and the schema columns. Supports streaming input."""
    fields = F.col("_fields")
    typed_values = list(map(F.col, schema.names))
    split_df = with_computed(records, _fields=split_escaped_fields(F.col("line")))
    typed_df = with_computed(
        split_df, **dict(zip(schema.names, _cast_fields(fields, schema)))
    )
    return typed_df.select(
        *records.columns,
        detect_record_error(fields, schema, typed_values).alias("fault"),
        *typed_values
    )


def _cast_fields(fields: Column, schema: StructType) -> list[Column]:
    return [
        parse_field(F.get(fields, i), column.dataType)
        for i, column in enumerate(schema)
    ]


def assign_lines_to_records(lines: DataFrame) -> DataFrame:
    """Assign each line to its record, for files whose quoted fields may span lines.

    A record ends at the first line break where its quote count is even. Adds ``record_line_no`` and
    ``record_line_id``, which identify the record's first line, and flags for whether the line ``starts_inside`` and
    ``ends_inside`` a quoted field. Headers and empty lines between records are dropped.
    """
    toggles_quote = has_odd_quotes(F.col("line"))
    order_by = ["line_no", "line_id"]
    flagged_df = lines.filter(F.col("line_no") != 1).withColumns(
        {
            "flips": toggles_quote.cast("long"),
            "flip_line": F.when(toggles_quote, F.struct(*order_by)),
        }
    )
    block_id = integer_divide(F.col("line_no"), LINES_PER_BLOCK)
    counted_df = with_running_aggregates(
        flagged_df,
        ["file_path"],
        order_by,
        sums=["flips"],
        maxima=["flip_line"],
        slice_by=block_id,
    )
    return assign_counted_lines_to_records(counted_df)


def assign_counted_lines_to_records(lines: DataFrame) -> DataFrame:
    """Assign lines to records like :func:`assign_lines_to_records`, using precomputed quote state.

    ``flips_before`` counts the preceding lines with an odd quote count, and ``flip_line_before`` identifies the last.
    """
    starts_in_quotes = F.col("flips_before") % 2 == 1
    record_start = F.when(starts_in_quotes, F.col("flip_line_before")).otherwise(
        F.struct("line_no", "line_id")
    )
    return lines.filter(starts_in_quotes | is_record_start()).select(
        "file_path",
        "line_no",
        "line_id",
        "line",
        starts_in_quotes.alias("starts_inside"),
        (starts_in_quotes != has_odd_quotes(F.col("line"))).alias("ends_inside"),
        record_start["line_no"].alias("record_line_no"),
        record_start["line_id"].alias("record_line_id"),
    )


def parse_assigned_lines(assigned_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the output of :func:`assign_lines_to_records` into one row per record.

    Each row has the position of the record's first line, ``fault`` and the schema columns.

    An unmatched quote can extend a record to the end of a huge file, so multiline records are validated before they
    are reassembled: each line has its quotes balanced and is checked on its own. ``assigned_df`` is read three times.
    """
    is_multiline = F.col("starts_inside") | F.col("ends_inside")
    balanced_line = F.concat_ws(
        "",
        F.when(F.col("starts_inside"), '"'),
        "line",
        F.when(F.col("ends_inside"), '"'),
    )
    fields = F.col("_fields")
    validation_df = (
        with_computed(
            assigned_df.filter(is_multiline),
            _fields=split_escaped_fields(balanced_line),
        )
        .groupBy(*RECORD_KEY_COLUMNS)
        .agg(
            F.when(F.bool_and("ends_inside") | F.bool_or(fields.isNull()), BAD_QUOTING)
            .when(F.sum(F.size(fields) - 1) + 1 != len(schema), BAD_WIDTH)
            .alias("fault")
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_id", "line")))
    reassembled_df = (
        lookup(
            assigned_df.filter(is_multiline),
            validation_df.filter(F.col("fault").isNull()),
            RECORD_KEY_COLUMNS,
            "semi",
        )
        .groupBy(*RECORD_KEY_COLUMNS)
        .agg(F.array_join(sorted_lines["line"], "\n").alias("line"))
    )
    records_df = (
        assigned_df.filter(~is_multiline)
        .select(*RECORD_KEY_COLUMNS, "line")
        .unionByName(reassembled_df)
    )
    return (
        parse_records(records_df, schema)
        .drop("line")
        .unionByName(
            validation_df.filter(F.col("fault").isNotNull()), allowMissingColumns=True
        )
        .withColumnsRenamed({"record_line_no": "line_no", "record_line_id": "line_id"})
    )
