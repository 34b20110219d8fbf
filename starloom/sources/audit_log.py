"""Append-only audit log for silver layer loads."""

import time
import traceback
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.schemas import AUDIT_LOG, INPUT_SCHEMAS
from starloom.sources.warehouse import Warehouse

# Values written to the log: procedure name, step names, statuses and message templates.
PROCEDURE = "load_data_into_silver_dataset"
START_STEP = "PROCEDURE_START"
END_STEP = "PROCEDURE_END"
UNKNOWN_STEP = "UNKNOWN_STEP"
LOAD_STEP_PREFIX = "load_silver_"
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
START_MESSAGE = "Starting procedure execution for date: {run_date}"
RESUME_MESSAGE = "Resuming procedure execution for date: {run_date}"
LOAD_MESSAGE = "Successfully loaded {rows} records in {seconds} seconds"
END_MESSAGE = "Procedure completed successfully in {seconds} seconds"
FAILURE_MESSAGE = "Error during step: {step}"


class AuditLog:
    """Audit log that writes each entry immediately, so it stays accurate even if the application is killed."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._table = warehouse.table(
            "silver",
            AUDIT_LOG,
            INPUT_SCHEMAS[AUDIT_LOG],
            comment="One row per step of a load",
        )
        self._last_micros = 0

    def read(self) -> DataFrame:
        """Return all log entries."""
        return self._table.read()

    def started(self, run_date: date, *, resumed: bool = False) -> None:
        """Log that a load has started, or resumed after an interruption."""
        self._append(
            START_STEP,
            RUNNING,
            (RESUME_MESSAGE if resumed else START_MESSAGE).format(run_date=run_date),
        )

    def loaded(self, step: str, rows: int, seconds: float) -> None:
        """Log that a table has finished loading."""
        self._append(
            step,
            COMPLETED,
            LOAD_MESSAGE.format(rows=rows, seconds=int(seconds)),
            rows=rows,
        )

    def ended(self, seconds: float) -> None:
        """Log that all tables have finished loading."""
        self._append(END_STEP, COMPLETED, END_MESSAGE.format(seconds=int(seconds)))

    def failed(self, step: str, error: Exception) -> None:
        """Log the error that caused a load to fail."""
        self._append(step, FAILED, FAILURE_MESSAGE.format(step=step), error=error)

    def steps_to_keep(self, run_date: date) -> set[str]:
        """Return the completed steps of the latest load if it is an unfinished run for ``run_date``."""
        entries_df = self.read().filter(F.col("procedure_name") == PROCEDURE)
        starts_df = entries_df.filter(
            F.col("message").startswith(START_MESSAGE.format(run_date=""))
        )
        latest = starts_df.agg(
            F.max(F.struct(F.unix_micros("execution_ts").alias("micros"), "message"))
        ).first()[0]
        if latest is None or latest.message != START_MESSAGE.format(run_date=run_date):
            return set()
        completed_df = entries_df.filter(
            (F.unix_micros("execution_ts") > latest.micros)
            & (F.col("status") == COMPLETED)
        )
        completed_steps = set(completed_df.agg(F.collect_set("step_name")).first()[0])
        return set() if END_STEP in completed_steps else completed_steps

    def _append(
        self,
        step: str,
        status: str,
        message: str,
        *,
        rows: int | None = None,
        error: Exception | None = None
    ) -> None:
        # Entries are ordered only by timestamp, so it must strictly increase even if the clock is set back.
        self._last_micros = max(time.time_ns() // 1000, self._last_micros + 1)
        entry = {
            "log_id": str(uuid4()),
            "execution_ts": F.timestamp_micros(F.lit(self._last_micros)),
            "procedure_name": PROCEDURE,
            "step_name": step,
            "status": status,
            "rows_affected": rows,
            "message": message,
            "error": None if error is None else str(error),
            "stack_trace": (
                None if error is None else "".join(traceback.format_exception(error))
            ),
        }
        single_row_df = self._table.spark.range(1, numPartitions=1)
        self._table.append(
            single_row_df.withColumns(
                {name: F.lit(value) for name, value in entry.items()}
            )
        )
