"""Distributed versions of ordered computations that a plain window would run in a single task.

The sort order is range-partitioned into *slices* of similar size. A window runs within each slice, and a small
per-slice summary carries state from one slice to the next. Range boundaries are sampled by row hash inside the
query, so evaluation stays lazy, a retried task gets the same boundaries, and a view defined on such a query stays
balanced when its tables change.

Sort order is ascending with nulls first. The input is read more than once, so it must be deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import written

# Sampled boundaries produce uneven slices; several slices per task balance the load.
SLICES_PER_PARTITION = 8
# Limits the size of the boundary array and the broadcast offsets table.
MAX_SLICES = 2**16
# Maximum number of copies of a row that a task explodes in one chunk.
COPIES_PER_PIECE = 2**16


def get_boundary_count(spark: SparkSession) -> int:
    """Return the number of range boundaries to use for the session's shuffle partition count."""
    return min(MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_partitions(spark)) - 1


def _range_slice_sql(source: str, order_by: Sequence[str], num_boundaries: int) -> str:
    """Build SQL that adds ``_slice`` by sampling one boundary per hash bucket and binary searching the boundaries.

    Each search step is a projection, because Spark compiles projections but interprets loops over arrays. The final
    single-row ``explode`` stops the optimizer from inlining every step when it traces a join key.
    """
    order_sql = ", ".join(order_by)
    query = f"""
        SELECT *, struct({order_sql}) AS _point, 0 AS _slice, (
            SELECT sort_array(collect_list(drawn.cut))
            FROM (
                SELECT min(struct(xxhash64({order_sql}), struct({order_sql}) AS cut)) AS drawn
                FROM {source}
                GROUP BY pmod(xxhash64({order_sql}), {num_boundaries}))
        ) AS _cuts
        FROM {source}"""
    for step in (2**power for power in reversed(range(num_boundaries.bit_length()))):
        slice_expr = (
            f"_slice + if(get(_cuts, _slice + {step - 1}) <= _point, {step}, 0)"
        )
        query = f"SELECT * EXCEPT (_slice), {slice_expr} AS _slice FROM ({query})"
    return f"SELECT * EXCEPT (_point, _cuts, _slice), explode(array(_slice)) AS _slice FROM ({query})"


def row_number_sql(
    source: str,
    key_col: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    num_boundaries: int,
) -> str:
    """Build SQL that selects a gapless, 1-based ``key_col`` followed by ``columns``, as text usable in a view.

    ``source`` is a query with ``columns`` and ``copies``, the multiplicity of each row. Rows are numbered by
    ``order_by``, then by the remaining columns, and duplicates get consecutive keys. The first shuffle lets multiple
    tasks explode the copies of one row, and all later steps reuse its output instead of rescanning ``source``.
    """
    full_order = [*order_by, *(name for name in columns if name not in order_by)]
    return f"""
        WITH _pieces AS (
            SELECT struct({", ".join(full_order)}) AS _row, copies,
                   explode(sequence(1, copies, {COPIES_PER_PIECE})) AS _first
            FROM ({source})
            DISTRIBUTE BY _row, _first),
        _rows AS (
            SELECT _row, explode(sequence(_first, least(_first + {COPIES_PER_PIECE - 1}, copies))) AS _copy
            FROM _pieces),
        _sliced AS ({_range_slice_sql("_rows", ["_row", "_copy"], num_boundaries)}),
        _placed AS (SELECT *, row_number() OVER (PARTITION BY _slice ORDER BY _row) AS _place FROM _sliced),
        _offsets AS (
            SELECT _slice, sum(count(*)) OVER (ORDER BY _slice) - count(*) AS _offset
            FROM _sliced
            GROUP BY _slice)
        SELECT /*+ BROADCAST(_offsets) */ _offset + _place AS {key_col}, {", ".join(f"_row.{name}" for name in columns)}
        FROM _placed JOIN _offsets USING (_slice)"""


def key_ranges_sql(source: str, order_by: Sequence[str], num_boundaries: int) -> str:
    """Build SQL for the ``first_key`` and ``last_key`` that :func:`row_number_sql` assigns per ``order_by`` value.

    ``source`` names a relation with one row per value and its ``copies``. No other columns are required.
    """
    slice_window = (
        f"PARTITION BY _slice ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    return f"""
        WITH _sliced AS ({_range_slice_sql(source, order_by, num_boundaries)}),
        _placed AS (SELECT *, sum(copies) OVER ({slice_window}) AS _place FROM _sliced),
        _offsets AS (
            SELECT _slice, sum(sum(copies)) OVER (ORDER BY _slice) - sum(copies) AS _offset
            FROM _sliced
            GROUP BY _slice)
        SELECT /*+ BROADCAST(_offsets) */ {", ".join(order_by)},
               _offset + _place - copies + 1 AS first_key, _offset + _place AS last_key
        FROM _placed JOIN _offsets USING (_slice)"""


def with_dense_key(df: DataFrame, key_col: str, order_by: Sequence[str]) -> DataFrame:
    """Prepend a gapless, 1-based key to distinct rows, ordered by ``order_by`` and then the remaining columns."""
    spark = df.sparkSession
    query = row_number_sql(
        "SELECT *, 1L AS copies FROM {rows}",
        key_col,
        df.columns,
        order_by,
        get_boundary_count(spark),
    )
    return spark.sql(query, rows=df)


def _with_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return df.sparkSession.sql(
        _range_slice_sql("{rows}", order_by, get_boundary_count(df.sparkSession)),
        rows=df,
    )


def _join_slice_summaries(
    sliced_df: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to the summary for its key and slice, using null-safe equality."""
    aliases = {name: f"_of_{name}" for name in [*keys, "_slice"]}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return sliced_df.join(summary_df.withColumnsRenamed(aliases), conditions).drop(
        *aliases.values()
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key. ``order_by`` must be unique within a key.

    Each column in ``sums`` adds ``<column>_before``, which starts at 0, and the per-key ``<column>_total``. Each
    column in ``maxima`` adds its maximum preceding value as ``<column>_before``.

    ``slice_by`` replaces the sampled boundaries when the sort order has natural buckets of bounded size. It must be
    non-decreasing in that order.
    """
    sliced_df = (
        _with_slices(df, [*keys, *order_by])
        if slice_by is None
        else df.withColumn("_slice", slice_by)
    )
    agg_fns = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    key_window = Window.partitionBy(*keys)
    preceding_slices = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(fn(name).alias(name) for name, fn in agg_fns.items()))
        .select(
            *keys,
            "_slice",
            *(
                fn(name).over(preceding_slices).alias(f"_carried_{name}")
                for name, fn in agg_fns.items()
            ),
            *(F.sum(name).over(key_window).alias(f"{name}_total") for name in sums),
        )
    )
    local_df = sliced_df.withColumns(
        {
            f"_local_{name}": fn(name).over(preceding_rows)
            for name, fn in agg_fns.items()
        }
    )
    return _join_slice_summaries(local_df, summary_df, keys).selectExpr(
        *df.columns,
        *(
            f"coalesce(_carried_{name}, 0) + coalesce(_local_{name}, 0) AS {name}_before"
            for name in sums
        ),
        *(
            f"greatest(_carried_{name}, _local_{name}) AS {name}_before"
            for name in maxima
        ),
        *(f"{name}_total" for name in sums),
    )


def with_previous_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    num_lags: int,
) -> DataFrame:
    """Add ``previous``, an array of up to ``num_lags`` preceding non-null values per key, most recent first.

    ``order_by`` must be unique within a key.
    """
    sliced_df = _with_slices(df, [*keys, *order_by])
    slice_window = Window.partitionBy(*keys, "_slice")

    def collect_lags(column: str, window: Window) -> Column:
        lags = [
            F.expr(f"lag({column}, {offset}) IGNORE NULLS").over(window)
            for offset in range(1, num_lags + 1)
        ]
        return F.array_compact(F.array(*lags))

    # Rank null values last instead of filtering them out, so that every slice has a summary row.
    desc_window = slice_window.orderBy(
        F.col(value_col).isNull(), *map(F.desc, order_by)
    )
    ranked_value = F.when(F.col(value_col).isNotNull(), F.struct("_back", value_col))
    summary_df = (
        sliced_df.withColumn("_back", F.row_number().over(desc_window))
        .filter(F.col("_back") <= num_lags)
        .groupBy(*keys, "_slice")
        .agg(
            F.when(
                F.count(value_col) > 0,
                F.sort_array(F.collect_list(ranked_value))[value_col],
            ).alias("_tail")
        )
        .select(
            *keys,
            "_slice",
            collect_lags("_tail", Window.partitionBy(*keys).orderBy("_slice")).alias(
                "_tails"
            ),
        )
    )
    previous = F.slice(
        F.concat(
            collect_lags(value_col, slice_window.orderBy(*order_by)),
            F.flatten("_tails"),
        ),
        1,
        num_lags,
    )
    return _join_slice_summaries(sliced_df, summary_df, keys).select(
        *df.columns, previous.alias("previous")
    )


def with_cumulative_counts(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``<count_col>_before`` and ``<count_col>_total`` to a per-key histogram of distinct integer values."""
    return with_running_aggregates(
        written(histogram_df),
        keys,
        [value_col],
        sums=[count_col],
        slice_by=F.shiftright(value_col, 16),
    )


def histogram_percentile(value_col: str, count_col: str, percent: int) -> Column:
    """Aggregate a :func:`with_cumulative_counts` histogram to the exact value at rank ``ceil(n * percent / 100)``."""
    return F.max(
        F.when(
            F.col(f"{count_col}_before") * 100 < F.col(f"{count_col}_total") * percent,
            F.col(value_col),
        )
    )
