"""Readers for the CSV feeds: comma-separated, one header line, fields quoted where needed and inner quotes doubled.

Records end in LF or CRLF, and empty lines between them are skipped. Strings are read verbatim, except that empty
strings become null. Every file is parsed with the grammar in :mod:`starloom.functions.csv` and split across tasks
according to its size, regardless of the other files in the folder.
"""

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StringType, StructField, StructType

from starloom.functions.csv import (
    compatible_type_mask,
    has_odd_quotes,
    narrowest_type,
    split_record,
)
from starloom.operators.joins import broadcast_within_limit, lookup
from starloom.schemas import BRONZE_SCHEMAS, LOCATIONS
from starloom.sources.lines import (
    parse_assigned_lines,
    parse_records,
    assign_counted_lines_to_records,
)

_SPLIT_SCHEMA = """
    file_path string, task int, first_id long, last_id long, shift long,
    spans_lines boolean, earlier_flips long, earlier_flip_no long"""


def source_system(feed: str) -> str:
    """Return the feed's source system: ``crm`` or ``erp``."""
    return feed.partition("_")[0]


def feed_path(source_dir: str, feed: str) -> str:
    """Return the path to a feed's file or folder of files, e.g. ``<source_dir>/crm/crm_cust_info.csv``."""
    return f"{source_dir}/{source_system(feed)}/{feed}.csv"


def read_feed(
    spark: SparkSession,
    source_dir: str,
    feed: str,
    *,
    infer: bool = False,
    single_line: bool = False,
) -> DataFrame:
    """Read a feed with its declared schema, matching columns by position. A malformed record fails the read.

    With ``infer``, types are inferred first for every feed except locations, and the feed is rejected immediately if a
    numeric or date column has a different inferred type. Declared string columns are never cast, so ``007`` stays
    ``007``. With ``single_line``, only the locations feed may contain multiline fields.
    """
    files = feed_files(spark, source_dir, feed, single_line=single_line)
    schema = BRONZE_SCHEMAS[feed]
    if infer and feed != LOCATIONS:
        for field, inferred_type in zip(schema, files.inferred_types(len(schema))):
            if field.dataType not in (inferred_type or field.dataType, StringType()):
                raise ValueError(
                    f"Malformed feed: {feed}.{field.name} holds {inferred_type.simpleString()} values"
                )
    return files.read(schema)


def feed_files(
    spark: SparkSession, source_dir: str, feed: str, *, single_line: bool = False
) -> "CsvFiles":
    """Return the :class:`CsvFiles` reader that :func:`read_feed` uses for a feed."""
    return CsvFiles(
        spark,
        feed_path(source_dir, feed),
        single_line=single_line and feed != LOCATIONS,
    )


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType, *, single_line: bool = False
) -> DataFrame:
    """Read CSV files with a declared schema. Quoted fields may span lines unless ``single_line`` is set."""
    return CsvFiles(spark, path, single_line=single_line).read(schema)


def read_inferred_csv(
    spark: SparkSession, path: str, *, single_line: bool = False
) -> DataFrame:
    """Read CSV files, taking column names from the first file's header and inferring types from a full scan."""
    files = CsvFiles(spark, path, single_line=single_line)
    names = files.header()
    dtypes = files.inferred_types(len(names))
    return files.read(
        StructType(
            [
                StructField(name, dtype or StringType())
                for name, dtype in zip(names, dtypes)
            ]
        )
    )


class CsvFiles:
    """Reader for the CSV files at a path. A quick first pass locates headers and detects files with multiline fields.

    Only those files are shuffled to reassemble their records; all others are parsed without a shuffle.
    The first pass collects one row per file split to the driver, like Spark's own file listing.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, single_line: bool = False
    ) -> None:
        self._lines = spark.read.text(path, lineSep="\n").select(
            F.spark_partition_id().alias("task"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("value").alias("line"),
            "_metadata",
        )
        toggles_quote = F.lit(False) if single_line else has_odd_quotes(F.col("line"))
        split_stats_df = self._lines.groupBy(
            "_metadata.file_path", "_metadata.file_block_start", "task"
        ).agg(
            F.min("line_id").alias("first_id"),
            F.max("line_id").alias("last_id"),
            F.count_if(toggles_quote).alias("flips"),
            F.max(F.when(toggles_quote, F.col("line_id")).otherwise(-1)).alias(
                "last_flip_id"
            ),
            F.min_by(toggles_quote, "line_id").alias("first_flips"),
        )
        splits_pdf = _propagate_split_state(split_stats_df.toArrow().to_pandas())
        self._any_spans_lines = splits_pdf["spans_lines"].any()
        arrow_table = pa.Table.from_pandas(
            splits_pdf, to_arrow_schema(StructType.fromDDL(_SPLIT_SCHEMA))
        )
        self._splits = broadcast_within_limit(
            spark.createDataFrame(arrow_table), arrow_table.nbytes
        )

    def paths(self) -> DataFrame:
        """Return the ``file_path`` of every non-empty file."""
        return self._splits.select("file_path").distinct()

    def header(self) -> list[str]:
        """Return the column names from the first file's header line."""
        headers_df = self._numbered().where("line_no = 1").orderBy("file_path")
        header_row = headers_df.select(split_record(_strip_carriage_return())).first()
        if not header_row or not header_row[0]:
            raise ValueError(
                "Malformed header: the first file must start with the names of its columns"
            )
        return header_row[0]

    def records(self, schema: StructType) -> DataFrame:
        """Return every record with its ``file_path``, ``line_no``, schema columns and ``fault`` (null if valid)."""
        lines_df = self._numbered().where("line_no != 1")
        single_line_df = lines_df.where("spans_lines IS NOT TRUE").select(
            "file_path", "line_no", _strip_carriage_return().alias("line")
        )
        records_df = parse_records(single_line_df.where("line != ''"), schema).drop(
            "line"
        )
        if not self._any_spans_lines:
            return records_df
        assigned_df = assign_counted_lines_to_records(
            _with_prior_quote_toggles(lines_df.where("spans_lines"))
        )
        assigned_df = assigned_df.withColumn(
            "line",
            F.when(F.col("ends_inside"), F.col("line")).otherwise(
                _strip_carriage_return()
            ),
        )
        multiline_df = parse_assigned_lines(
            assigned_df.where("starts_inside OR line != ''"), schema
        )
        return records_df.union(multiline_df.select(*records_df.columns))

    def read(self, schema: StructType) -> DataFrame:
        """Read all records with the given schema. Evaluating the result fails on the first malformed record."""
        positional_schema = StructType(
            [StructField(f"_{i}", field.dataType) for i, field in enumerate(schema)]
        )
        message = F.format_string(
            "Malformed record (%s) at line %d of %s", "fault", "line_no", "file_path"
        )
        validated_df = self.records(positional_schema).where(
            F.assert_true(F.col("fault").isNull(), message).isNull()
        )
        return validated_df.select(*positional_schema.names).toDF(*schema.names)

    def inferred_types(self, num_columns: int) -> list[DataType | None]:
        """Infer the narrowest type that fits all values of each column, or None for an all-null column."""
        raw_df = self.read(
            StructType([StructField(f"_{i}", StringType()) for i in range(num_columns)])
        )
        type_masks = [
            F.bit_and(F.when(F.isnotnull(name), compatible_type_mask(F.col(name))))
            for name in raw_df.columns
        ]
        return [
            ddl and DataType.fromDDL(ddl)
            for ddl in raw_df.agg(*map(narrowest_type, type_masks)).first()
        ]

    def _numbered(self) -> DataFrame:
        in_split = F.expr("line_id BETWEEN first_id AND last_id")
        joined_df = lookup(
            self._lines.drop("_metadata"), self._splits, ["task"], also=in_split
        )
        offset = F.coalesce(
            "shift",
            F.raise_error(
                "The files or their splits have changed since the first pass"
            ),
        )
        return joined_df.withColumn("line_no", F.col("line_id") + offset)


def _propagate_split_state(splits_pdf: pd.DataFrame) -> pd.DataFrame:
    """Derive each split's line number offset and quote state from the preceding splits of the same file."""
    splits_pdf = splits_pdf.sort_values("file_block_start", ignore_index=True)
    file_paths = splits_pdf["file_path"]
    line_counts = splits_pdf["last_id"] - splits_pdf["first_id"] + 1
    offset = line_counts.groupby(file_paths).cumsum() - splits_pdf["last_id"]
    toggle_counts = splits_pdf["flips"] - (
        splits_pdf["first_flips"] & (splits_pdf["first_id"] + offset == 1)
    )
    last_toggle_line_no = (
        (splits_pdf["last_flip_id"] + offset)
        .where(toggle_counts > 0, 0)
        .groupby(file_paths)
        .cummax()
    )
    return splits_pdf.assign(
        shift=offset,
        spans_lines=toggle_counts.groupby(file_paths).transform("sum") > 0,
        earlier_flips=toggle_counts.groupby(file_paths).cumsum() - toggle_counts,
        earlier_flip_no=last_toggle_line_no.groupby(file_paths).shift(fill_value=0),
    )


def _with_prior_quote_toggles(lines_df: DataFrame) -> DataFrame:
    """Extend the quote state from :func:`_propagate_split_state` to each line within a split.

    Line numbers are unique per file here, so ``line_id`` is not needed as a tiebreaker.
    """
    toggles_quote = has_odd_quotes(F.col("line"))
    window = (
        Window.partitionBy("first_id")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_toggle_line_no = F.coalesce(
        F.max(F.when(toggles_quote, F.col("line_no"))).over(window), "earlier_flip_no"
    )
    return lines_df.withColumns(
        {
            "line_id": F.lit(0),
            "flips_before": F.col("earlier_flips")
            + F.count_if(toggles_quote).over(window),
            "flip_line_before": F.struct(
                last_toggle_line_no.alias("line_no"), F.lit(0).alias("line_id")
            ),
        }
    )


def _strip_carriage_return() -> Column:
    line = F.col("line")
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
