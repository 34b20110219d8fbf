"""Single-pass column profiling."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_summary(
    rows: DataFrame, **measures: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per column with its name, ordinal, row count, null count and ``measures``, even on empty input."""
    row_count = F.count("*")
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            row_count.alias("row_count"),
            (row_count - F.count(name)).alias("null_count"),
            *(agg_fn(F.col(name)).alias(alias) for alias, agg_fn in measures.items()),
        )
        for ordinal, name in enumerate(rows.columns, start=1)
    ]
    return rows.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))
