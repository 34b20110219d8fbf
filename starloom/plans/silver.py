"""Silver layer: write the cleansed tables and record each step in the audit log."""

import time
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.cleansing import cleanse, require_convertible
from starloom.schemas import LOAD_TIMESTAMP_COLUMN, SILVER_SCHEMAS
from starloom.session import run_in_parallel, started_together
from starloom.sources.audit_log import LOAD_STEP_PREFIX, UNKNOWN_STEP, AuditLog
from starloom.sources.tables import StagedWrite
from starloom.sources.warehouse import Warehouse

# Reader for one layer: takes a table name and returns its DataFrame.
type Layer = Callable[[str], DataFrame]


def with_load_timestamp(df: DataFrame) -> DataFrame:
    """Add the load timestamp column."""
    return df.withColumn(LOAD_TIMESTAMP_COLUMN, F.current_timestamp())


def load_silver_table(
    warehouse: Warehouse, table: str, raw: DataFrame, run_date: date
) -> int:
    """Overwrite one silver table with the cleansed ``raw`` rows and return the number of rows written."""
    return warehouse.silver(table).replace(
        with_load_timestamp(cleanse(table, raw, run_date))
    )


def load_silver(
    warehouse: Warehouse,
    run_date: date,
    *,
    raw: Layer | None = None,
    strict: bool = False,
    resume: bool = False,
) -> None:
    """Rebuild the six silver tables from bronze, or from ``raw`` if provided.

    Writes are staged in parallel and committed in table order. Errors are logged and re-raised; the failed table and
    subsequent tables are unchanged, and :meth:`Warehouse.roll_back` restores those already committed. With
    ``strict``, an unconvertible value fails the load. With ``resume``, tables completed by an interrupted load for
    the same run date are skipped, unless that load was rolled back.
    """
    raw = raw or bronze_reader(warehouse)
    log = AuditLog(warehouse)
    completed_steps = (
        log.steps_to_keep(run_date)
        if resume and warehouse.savepoint("silver")
        else set()
    )
    pending_tables = [
        name
        for name in SILVER_SCHEMAS
        if LOAD_STEP_PREFIX + name not in completed_steps
    ]
    start_time = time.monotonic()

    def stage_table(name: str) -> tuple[StagedWrite, float]:
        source_df = require_convertible(name, raw(name)) if strict else raw(name)
        return (
            warehouse.silver(name).prepare(
                with_load_timestamp(cleanse(name, source_df, run_date))
            ),
            time.monotonic() - start_time,
        )

    log.started(run_date, resumed=bool(completed_steps))
    step = UNKNOWN_STEP
    try:
        run_in_parallel(
            warehouse.spark,
            lambda name: warehouse.silver(name).read_for_update(),
            SILVER_SCHEMAS,
        )
        warehouse.set_savepoint("silver", SILVER_SCHEMAS)
        with started_together(warehouse.spark, stage_table, pending_tables) as futures:
            for name, future in zip(pending_tables, futures):
                step = LOAD_STEP_PREFIX + name
                staged_write, elapsed_seconds = future.result()
                warehouse.silver(name).switch_to(staged_write.slot)
                log.loaded(step, staged_write.row_count, elapsed_seconds)
        warehouse.release_savepoint("silver")
    except Exception as error:
        log.failed(step, error)
        raise
    log.ended(time.monotonic() - start_time)


def bootstrap_silver(warehouse: Warehouse, raw: Layer, run_date: date) -> None:
    """Load the six silver tables in parallel without audit logging, for a warehouse that has no consumers yet."""
    run_in_parallel(
        warehouse.spark,
        lambda table: load_silver_table(warehouse, table, raw(table), run_date),
        SILVER_SCHEMAS,
    )


def bronze_reader(warehouse: Warehouse) -> Layer:
    """Return a reader for the stored bronze tables."""
    return lambda table: warehouse.bronze(table).read()


def silver_reader(warehouse: Warehouse) -> Layer:
    """Return a reader for the stored silver tables that selects only their business columns."""
    return (
        lambda table: warehouse.silver(table)
        .read()
        .select(*SILVER_SCHEMAS[table].names)
        .drop(LOAD_TIMESTAMP_COLUMN)
    )
