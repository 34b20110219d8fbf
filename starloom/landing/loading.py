"""Load valid records into bronze and quarantine malformed ones, so that one bad record never fails a whole load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.schemas import BRONZE_SCHEMAS, LOCATIONS
from starloom.sources.lines import (
    RECORD_KEY_COLUMNS,
    parse_assigned_lines,
    parse_records,
    assign_lines_to_records,
    is_record_start,
)
from starloom.sources.scratch import written
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse


def split_valid_and_rejected(
    lines: DataFrame, feed: str
) -> tuple[DataFrame, DataFrame]:
    """Return a feed's valid records, and every line of its rejected records with the rejection reason.

    Only location records may span multiple lines. For the other feeds, ``lines`` may be a streaming DataFrame.
    """
    schema = BRONZE_SCHEMAS[feed]
    error = F.col("fault")
    feed_lines = lines.filter(F.col("feed") == feed).drop("feed")
    if feed == LOCATIONS:
        assigned = written(assign_lines_to_records(feed_lines))
        records = parse_assigned_lines(assigned, schema)
        errors = records.filter(error.isNotNull()).select(
            "file_path", "line_no", "line_id", error
        )
        rejected = lookup(
            assigned,
            errors.toDF(*RECORD_KEY_COLUMNS, "fault"),
            RECORD_KEY_COLUMNS,
            "inner",
        )
    else:
        records = parse_records(feed_lines.filter(is_record_start()), schema)
        rejected = records.filter(error.isNotNull()).selectExpr(
            "*", "line_no AS record_line_no", "line_id AS record_line_id"
        )
    return (
        records.filter(error.isNull()).select("file_path", "line_no", *schema.names),
        rejected.selectExpr(
            *RECORD_KEY_COLUMNS,
            "line_no",
            "line_id",
            "line AS raw_text",
            "fault AS reason",
        ),
    )


def load_landed_feed(warehouse: Warehouse, lines: DataFrame, feed: str) -> Table:
    """Overwrite the bronze tables ``<feed>_landed`` and ``<feed>_landed_quarantine``, and return the former."""
    valid, rejected = split_valid_and_rejected(lines, feed)
    landed_table, _ = warehouse.store_all(
        "bronze", {f"{feed}_landed": valid, f"{feed}_landed_quarantine": rejected}
    )
    return landed_table
