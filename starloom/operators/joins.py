"""Joins between a large, possibly skewed table and a lookup table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.money import total
from starloom.sources.scratch import written

# Session config key and default for the library's broadcast threshold, in bytes.
BROADCAST_SETTING = "spark.starloom.broadcastBytes"
BROADCAST_BYTES = 128 * 2**20
# Per-row memory overhead, excluding column values.
ROW_BYTES = 24
# A lookup table key with more rows than this is treated as a hot key.
HOT_KEY_ROWS = 100_000
# Number of consecutive versions of a key packed into one bucket in an as-of join.
VERSIONS_PER_ERA = 64


def broadcast_within_limit(table: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the threshold; otherwise joins shuffle the table as usual."""
    return (
        F.broadcast(table)
        if size_bytes <= get_broadcast_limit(table.sparkSession)
        else table
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialise a table of scalar columns, estimating its size in the same pass for :func:`broadcast_within_limit`.

    Adaptive query execution (AQE) would also detect a small table, but only after shuffling the large side of the join.
    """
    return broadcast_within_limit(*_materialize_with_size(table))


def broadcast_or_hashed(table: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small`, but fall back to a shuffle hash join if the table is too large.

    The table must have unique keys so that it partitions evenly. A hash join avoids sorting or spilling the other side.
    """
    stored, size_bytes = _materialize_with_size(table)
    return stored.hint(
        "broadcast"
        if size_bytes <= get_broadcast_limit(table.sparkSession)
        else "shuffle_hash"
    )


def force_shuffle_join(table: DataFrame) -> DataFrame:
    """Force the next join to use a shuffle sort-merge join, regardless of size estimates.

    Spark estimates a table's size from its source files, so it underestimates exploded or highly compressed data.
    """
    return table.hint("merge")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the library's broadcast threshold in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))


def _materialize_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    stats = Observation()
    stored = written(
        table.observe(
            stats,
            total(sum(lengths, F.lit(ROW_BYTES + 8 * len(table.columns)))).alias(
                "bytes"
            ),
        )
    )
    return stored, stats.get["bytes"]


def skew_join_condition_sql(left: str, right: str) -> str:
    """Return a SQL equi-join condition that always allows AQE to split a hot key.

    Spark splits a skewed join only if both sides are shuffled for that join alone: not if one side was just grouped or
    joined by the key, nor if the result is about to be. ``greatest(key, key)`` equals the key, but its partitioning
    cannot be reused by any other operator.
    """
    return f"greatest({left}, {left}) = greatest({right}, {right})"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Mapping[str, str] | Sequence[str],
    how: str = "left",
    also: Column | None = None,
) -> DataFrame:
    """Join ``table`` to ``rows`` so that a hot key can be split; see :func:`skew_join_condition_sql`.

    ``on`` maps columns of ``rows`` to columns of ``table``, or lists shared join keys, which appear once in the output.
    ``also`` is an additional join condition. Null keys never match, and duplicate keys in ``table`` multiply rows.
    """
    key_map = dict(on) if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {
        right: f"_by_{right}" for left, right in key_map.items() if left == right
    }
    conditions = [
        F.expr(skew_join_condition_sql(left, aliases.get(right, right)))
        for left, right in key_map.items()
    ]
    right_df = table.dropna(subset=list(key_map.values())).withColumnsRenamed(aliases)
    return rows.join(
        right_df, conditions if also is None else [*conditions, also], how
    ).drop(*aliases.values())


def lookup_all(rows: DataFrame, table: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Run a left :func:`lookup` where ``table`` may also be skewed, which Spark handles only in an inner join."""
    unmatched = lookup(rows, table.select(*on.values()).distinct(), on, "anti")
    return lookup(rows, table, on, "inner").unionByName(
        unmatched, allowMissingColumns=True
    )


def prepare_lookup_join(
    table: DataFrame, key: str
) -> Callable[[DataFrame, str], DataFrame]:
    """Materialise ``table`` and return a function that left-joins it to a DataFrame on a given foreign key.

    A small table is broadcast. A large one is checked for hot keys, and joined with :func:`lookup_all` if it has any.
    """
    stored, size_bytes = _materialize_with_size(table)
    hot_keys = (
        stored.dropna(subset=key)
        .groupBy(key)
        .count()
        .filter(F.col("count") > HOT_KEY_ROWS)
    )
    join_fn = (
        lookup
        if size_bytes <= get_broadcast_limit(table.sparkSession) or hot_keys.isEmpty()
        else lookup_all
    )
    return lambda rows, foreign_key: join_fn(
        rows, broadcast_within_limit(stored, size_bytes), {foreign_key: key}
    )


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, date_col: str, start_col: str
) -> DataFrame:
    """Join each row to the version of its ``key`` with the latest ``start_col`` on or before its ``date_col``.

    Rows are never dropped or duplicated: ties on the start date resolve to the greatest version, compared column by
    column, and unmatched rows get nulls. Versions are packed into buckets of bounded size, so each row matches and
    searches only one bucket, and ``rows`` passes through a single equi-join.
    """
    value_cols = [name for name in versions.columns if name not in (key, start_col)]
    key_window = Window.partitionBy(key)
    buckets = (
        versions.dropna(subset=[key, start_col])
        .groupBy(key, start_col)
        .agg(F.max(F.struct(start_col, *value_cols)).alias("_version"))
        .withColumn(
            "_era",
            F.floor(
                F.row_number().over(key_window.orderBy(start_col)) / VERSIONS_PER_ERA
            ),
        )
        .groupBy(key, "_era")
        .agg(
            F.min(start_col).alias("_from"),
            F.collect_list("_version").alias("_versions"),
        )
        .select(
            key,
            "_from",
            "_versions",
            F.lead("_from").over(key_window.orderBy("_from")).alias("_until"),
        )
    )
    in_range = (F.col("_from") <= F.col(date_col)) & (
        F.col("_until").isNull() | (F.col(date_col) < F.col("_until"))
    )
    active = F.array_max(
        F.filter("_versions", lambda version: version[start_col] <= F.col(date_col))
    )
    return (
        lookup(rows, buckets, [key], also=in_range)
        .withColumn("_version", active)
        .select(*rows.columns, "_version.*")
    )
