"""Pre-load checks for landed files: record validation, header drift detection and schema inference."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.csv import (
    split_escaped_fields,
    compatible_type_mask,
    narrowest_type,
    split_record,
)
from starloom.functions.text import strip
from starloom.operators.projection import union_all, with_computed
from starloom.schemas import BRONZE_SCHEMAS, LOCATIONS
from starloom.session import run_in_parallel
from starloom.sources.feeds import feed_files
from starloom.sources.lines import (
    FAULTS,
    parse_assigned_lines,
    assign_lines_to_records,
    detect_record_error,
    is_record_start,
)
from starloom.sources.scratch import written
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse


def _value_by_feed(values: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("feed") == feed, value) for feed, value in values.items())
    )


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Count records and errors per file across the six feeds. A file is ``accepted`` if it has no errors."""
    errors = {
        feed: detect_record_error(F.col("fields"), schema)
        for feed, schema in BRONZE_SCHEMAS.items()
        if feed != LOCATIONS
    }
    single_line_records = lines.filter(F.col("feed").isin(*errors) & is_record_start())
    single_line_records = with_computed(
        single_line_records, fields=split_escaped_fields(F.col("line"))
    )
    assigned = written(
        assign_lines_to_records(lines.filter(F.col("feed") == LOCATIONS).drop("feed"))
    )
    parts = [
        with_computed(
            single_line_records, fault=_value_by_feed(errors), records=F.lit(1)
        ),
        parse_assigned_lines(assigned, BRONZE_SCHEMAS[LOCATIONS]).withColumns(
            {"feed": F.lit(LOCATIONS), "records": F.lit(1)}
        ),
        # Include headers and empty lines with a zero count so that files without records still appear in the result.
        lines.filter(
            F.col("feed").isin(*BRONZE_SCHEMAS) & ~is_record_start()
        ).selectExpr("*", "NULL AS fault", "0 AS records"),
    ]
    return _aggregate_file_counts(parts)


def validate_feeds(
    spark: SparkSession, source_dir: str, *, single_line: bool = False
) -> DataFrame:
    """Validate a directory's CSV feeds as in :func:`file_verdicts`, using the same records that a load would read."""

    def read_feed_parts(feed: str) -> list[DataFrame]:
        files = feed_files(spark, source_dir, feed, single_line=single_line)
        records = files.records(BRONZE_SCHEMAS[feed])
        paths = files.paths().withColumn("fault", F.lit(None))
        return [
            df.selectExpr("*", f"'{feed}' AS feed", f"{n} AS records")
            for n, df in enumerate([paths, records])
        ]

    return _aggregate_file_counts(
        chain.from_iterable(run_in_parallel(spark, read_feed_parts, BRONZE_SCHEMAS))
    )


def _aggregate_file_counts(parts: Iterable[DataFrame]) -> DataFrame:
    return (
        union_all(
            part.select("feed", "file_path", "fault", "records") for part in parts
        )
        .groupBy("feed", "file_path")
        .agg(
            F.sum("records").alias("record_count"),
            *(
                F.count_if(F.col("fault") == error_type).alias(error_type)
                for error_type in FAULTS
            ),
            (F.count("fault") == 0).alias("accepted"),
        )
    )


def store_verdicts(warehouse: Warehouse, validation_results: DataFrame) -> Table:
    """Overwrite the bronze table ``file_verdicts`` with the validation results."""
    return warehouse.store("bronze", "file_verdicts", validation_results)


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Find added, missing or moved header columns, ignoring case, quotes and surrounding whitespace."""
    actual = F.transform(
        F.split("line", ","), lambda name: F.lower(strip(F.replace(name, F.lit('"'))))
    )
    expected = _value_by_feed(
        {feed: F.lit(schema.names) for feed, schema in BRONZE_SCHEMAS.items()}
    )
    headers = lines.filter(
        (F.col("line_no") == 1) & F.col("feed").isin(*BRONZE_SCHEMAS)
    )
    drift = (
        F.when(F.isnull("declared_ordinal"), "added")
        .when(F.isnull("found_ordinal"), "missing")
        .otherwise("moved")
    )
    return (
        with_computed(headers, found=actual, declared=expected)
        .withColumn("column_name", F.explode(F.array_union("found", "declared")))
        .selectExpr(
            "*",
            "int(nullifzero(array_position(declared, column_name))) AS declared_ordinal",
            "int(nullifzero(array_position(found, column_name))) AS found_ordinal",
        )
        .filter("column_name != '' AND declared_ordinal IS DISTINCT FROM found_ordinal")
        .select(
            "feed",
            "file_path",
            "column_name",
            drift.alias("drift"),
            "declared_ordinal",
            "found_ordinal",
        )
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file. Multiline records are unsupported.

    Only correctly quoted lines with the same field count as the header are considered. Lines are pre-aggregated by
    field count, so that headers are joined to a few rows per file rather than to every line.
    """
    cells = with_computed(
        lines.filter(F.col("line") != ""), fields=split_record(F.col("line"))
    ).select(
        "file_path",
        "line_no",
        F.size("fields").alias("width"),
        F.posexplode("fields").alias("place", "value"),
    )
    column_stats = (
        cells.filter("line_no != 1 AND value != ''")
        .groupBy("file_path", "width", "place")
        .agg(
            F.bit_and(compatible_type_mask(F.col("value"))).alias("fitting"),
            F.count("*").alias("value_count"),
        )
    )
    return (
        cells.filter("line_no = 1")
        .join(column_stats, ["file_path", "width", "place"], "left")
        .select(
            "file_path",
            (F.col("place") + 1).alias("ordinal"),
            F.col("value").alias("column_name"),
            F.coalesce(narrowest_type(F.col("fitting")), F.lit("string")).alias(
                "inferred_type"
            ),
            F.zeroifnull("value_count").alias("value_count"),
        )
    )
