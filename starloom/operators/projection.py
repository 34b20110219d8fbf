"""Projection and union helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(rows: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``column_mapping`` and rename them to their mapped names."""
    return rows.select(*column_mapping).toDF(*column_mapping.values())


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive derived columns, evaluating each only once per row.

    With ``withColumn``, predicate pushdown inlines the whole expression for every reference to the new column in a
    filter. Such filters are not pushed below a generator, and this one yields exactly one row.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def labelled_union(
    label_col: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames with the same columns, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
