"""Validity periods for versioned (SCD Type 2) rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of salt buckets for rows that share a key and all date values.
NUM_SALT_BUCKETS = 256


def with_end_date(
    df: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str,
    *,
    dates: Sequence[str] = (),
    ties: Sequence[Column | str] = ()
) -> DataFrame:
    """Set ``end_col`` to the day before the next version starts, or null for the last version or a null next start.

    The versions of a key (null counts as one key) are ordered by the date columns in ``dates``, then ``start_col``,
    then the tiebreakers in ``ties``, ascending with nulls first. Duplicates are kept, and only one can be the last.

    A single window per key would put all its rows in one task. To avoid that skew, adjacent rows are first resolved
    within salted groups of equal dates. Only a group's first and last rows can have a neighbour outside it, so only
    they move on to the next, coarser grouping, which drops one date column. No group is larger than one salt bucket
    of a key or two rows per day.
    """
    order_by = [*dates, start_col]
    salt = F.pmod(
        F.xxhash64(*df.columns, F.spark_partition_id()), F.lit(NUM_SALT_BUCKETS)
    )
    current_start = F.struct(start_col)
    linked_df = df.withColumns(
        {
            "_salt": salt,
            "_edge": F.lit(True),
            "_next": F.when(F.lit(False), current_start),
        }
    )
    is_boundary = F.col("_edge")
    interior_salt = F.when(~F.col("_edge"), F.col("_salt"))
    groupings = [
        [*order_by, "_salt"],
        *(
            [*order_by[:depth], interior_salt]
            for depth in reversed(range(len(order_by)))
        ),
    ]
    for partition_cols in groupings:
        window = Window.partitionBy(key_col, *partition_cols).orderBy(
            *order_by, *ties, F.col("_next").isNull()
        )
        next_start = F.lead(current_start).over(window)
        linked_df = linked_df.withColumns(
            {
                "_next": F.coalesce("_next", next_start),
                "_edge": is_boundary
                & (next_start.isNull() | (F.row_number().over(window) == 1)),
            }
        )
    return linked_df.withColumn(end_col, F.date_sub(F.col("_next")[start_col], 1)).drop(
        "_salt", "_edge", "_next"
    )


def day_before_next(key_col: str, start_col: str) -> Column:
    """Return the day before the next version starts.

    Rows must be unique by key and start date, which limits each window partition to one row per day.
    """
    return F.date_sub(
        F.lead(start_col).over(Window.partitionBy(key_col).orderBy(start_col)), 1
    )


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, which have a null end date."""
    return df.filter(F.col(end_col).isNull())
