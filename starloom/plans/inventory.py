"""Post-load profiles, control totals and audit log reports, read from warehouse storage."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import utc_date
from starloom.functions.money import total
from starloom.operators.ordering import with_running_aggregates
from starloom.operators.projection import labelled_union
from starloom.operators.summary import column_summary
from starloom.plans.gold import STAR
from starloom.schemas import BRONZE_SCHEMAS, SILVER_SCHEMAS
from starloom.session import run_in_parallel
from starloom.sources.audit_log import COMPLETED, LOAD_STEP_PREFIX, START_STEP, AuditLog
from starloom.sources.scratch import written
from starloom.sources.warehouse import Warehouse


def profile_bronze(
    warehouse: Warehouse, tables: Iterable[str] = BRONZE_SCHEMAS
) -> DataFrame:
    """Return row, null and character counts per bronze column, as control totals to reconcile with the sources."""

    def count_characters(column: Column) -> Column:
        return total(F.length(column.cast("string")))

    summaries = {
        table: column_summary(
            warehouse.bronze(table).read(), char_count=count_characters
        )
        for table in tables
    }
    return labelled_union("table_name", summaries).drop("ordinal")


def count_silver_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each silver table."""
    counts = {
        table: warehouse.silver(table).read().agg(F.count("*").alias("stored_rows"))
        for table in SILVER_SCHEMAS
    }
    return labelled_union("table_name", counts)


def profile_gold(warehouse: Warehouse) -> DataFrame:
    """Return the ordinal, row count and null count of each column in the star schema."""
    return labelled_union(
        "view_name", _summarize_in_parallel(warehouse, "gold", STAR, column_summary)
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the current row count, revenue and null count over each silver and gold relation's declared columns."""

    def compute_totals(df: DataFrame) -> DataFrame:
        df = df.drop("delivered_ts", "order_month")
        amounts = [
            total(name) for name in ("sls_sales", "sales_amount") if name in df.columns
        ]
        return df.agg(
            F.count("*").alias("row_count"),
            F.coalesce(*amounts, F.lit(None).cast("long")).alias("amount"),
            sum(F.count("*") - F.count(name) for name in df.columns).alias(
                "null_count"
            ),
        )

    totals_by_table = _summarize_in_parallel(
        warehouse, "silver", SILVER_SCHEMAS, compute_totals
    ) | _summarize_in_parallel(warehouse, "gold", STAR, compute_totals)
    return labelled_union("table_name", totals_by_table)


def _summarize_in_parallel(
    warehouse: Warehouse,
    layer: str,
    table_names: Iterable[str],
    summary_fn: Callable[[DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Eagerly summarize each relation in its own job, so that query planning also runs in parallel."""

    def summarize_table(name: str) -> tuple[str, DataFrame]:
        return name, written(
            summary_fn(warehouse.spark.table(warehouse.name_of(layer, name)))
        )

    return dict(run_in_parallel(warehouse.spark, summarize_table, table_names))


def read_numbered_log(warehouse: Warehouse) -> DataFrame:
    """Read the audit log, adding ``step_no`` (entry sequence number) and ``attempt`` (running count of starts)."""
    log_df = AuditLog(warehouse).read()
    flagged_df = log_df.withColumns(
        {"entries": F.lit(1), "starts": (F.col("step_name") == START_STEP).cast("int")}
    )
    running_counts_df = with_running_aggregates(
        flagged_df,
        [],
        ["execution_ts", "log_id"],
        sums=["entries", "starts"],
        slice_by=utc_date(F.col("execution_ts")),
    )
    return running_counts_df.selectExpr(
        "int(entries_before + 1) AS step_no",
        "int(starts_before + starts) AS attempt",
        *log_df.columns
    )


def read_log_with_row_counts(warehouse: Warehouse) -> DataFrame:
    """Read the numbered audit log, joining each table's current ``stored_rows`` to its completed load entries."""
    step_name = F.concat(F.lit(LOAD_STEP_PREFIX), "table_name").alias("step_name")
    row_counts_df = count_silver_rows(warehouse).select(
        step_name, F.lit(COMPLETED).alias("status"), "stored_rows"
    )
    return read_numbered_log(warehouse).join(
        row_counts_df, ["step_name", "status"], "left"
    )
