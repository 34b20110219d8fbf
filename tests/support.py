"""Shared test helpers for building DataFrames, writing input data and comparing results with DuckDB."""

import csv
import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.schemas import BRONZE_SCHEMAS, INPUT_SCHEMAS
from starloom.sources.feeds import feed_path


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame whose schema is given by an input table name or a DDL string.

    Columns omitted from a mapping row are null.
    """
    spark_schema = (
        INPUT_SCHEMAS[schema] if schema in INPUT_SCHEMAS else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(_to_arrow_table(spark_schema, rows), spark_schema)


def append_input_file(
    data_dir: Path, table: str, rows: Iterable[Sequence | Mapping]
) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(INPUT_SCHEMAS[table], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_data_dir(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for table in INPUT_SCHEMAS:
        append_input_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUT_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (column.name, str(column.type).removeprefix("large_").partition("[")[0])
        for column in table.schema
    ]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as DuckDB's result for ``sql``."""
    actual = result_df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output: the final plan if the DataFrame has been executed, else the initial plan."""
    with redirect_stdout(StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


def write_feeds(source_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the six CSV feeds with the given rows, one file each."""
    for feed, schema in BRONZE_SCHEMAS.items():
        path = Path(feed_path(str(source_dir), feed))
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("w", encoding="utf-8", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows(
                [schema.names, *tables.get(feed, [])]
            )
    return str(source_dir)
