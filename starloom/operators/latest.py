"""Deduplicate by keeping the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH_CONVERTERS = {"date": F.unix_date, "timestamp": F.unix_micros}
_NULL_RECENCY_SENTINEL = 2**63 - 1


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the full latest row for each key, followed by the aggregates in ``extra_aggs``.

    ``order_by`` lists date or timestamp columns in priority order; nulls count as oldest. Ties resolve to the smallest
    row, compared column by column with nulls first, so the result does not depend on input order.

    This uses an aggregation rather than a window, so each task emits one row per key regardless of skew, and the same
    code works on streaming DataFrames.
    """
    dtypes = dict(df.dtypes)
    sort_keys = [
        F.coalesce(
            -_EPOCH_CONVERTERS[dtypes[name]](name).cast("long"),
            F.lit(_NULL_RECENCY_SENTINEL),
        )
        for name in order_by
    ]
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.min(F.struct(*sort_keys, F.struct(*value_cols).alias("row")))["row"]
    grouped = df.groupBy(*keys).agg(latest_row.alias("_newest"), *extra_aggs)
    return grouped.select(
        *(name if name in keys else f"_newest.{name}" for name in df.columns),
        *grouped.columns[len(keys) + 1 :],
    )
