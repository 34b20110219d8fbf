"""Audit log reports. A single procedure may account for the whole log, so ordered calculations run in chunks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import seconds_between, utc_date
from starloom.functions.money import total
from starloom.operators.ordering import (
    with_cumulative_counts,
    histogram_percentile,
    with_running_aggregates,
    with_previous_values,
)
from starloom.sources.audit_log import (
    COMPLETED,
    END_STEP,
    FAILED,
    LOAD_MESSAGE,
    LOAD_STEP_PREFIX,
    START_STEP,
)

_LOG_ORDER = ["execution_ts", "log_id"]
_LOAD_PATTERN = (
    r"\A" + LOAD_MESSAGE.format(rows="([0-9]{1,12})", seconds="([0-9]{1,12})") + r"\z"
)


def _has_status(status: str) -> Column:
    return F.col("status") == status


def runs(log: DataFrame) -> DataFrame:
    """Summarise each run's outcome, duration and row count. The log has no run ID, so start steps delimit runs."""
    step = F.col("step_name")
    marked = log.withColumn("start", F.when(step == START_STEP, F.struct(*_LOG_ORDER)))
    is_completed_load = _has_status(COMPLETED) & step.startswith(LOAD_STEP_PREFIX)
    outcome = F.when(F.bool_or(_has_status(FAILED)), "failed").when(
        F.bool_or(step == END_STEP), "completed"
    )
    return (
        with_running_aggregates(
            marked, ["procedure_name"], _LOG_ORDER, maxima=["start"]
        )
        .withColumn("run", F.coalesce("start", "start_before"))
        .filter("run IS NOT NULL")
        .groupBy(
            F.col("run.log_id").alias("run_id"),
            "procedure_name",
            F.col("run.execution_ts").alias("started_ts"),
        )
        .agg(
            seconds_between(F.min("execution_ts"), F.max("execution_ts")).alias(
                "seconds"
            ),
            outcome.otherwise("unfinished").alias("outcome"),
            F.min(F.when(_has_status(FAILED), F.struct(*_LOG_ORDER, step)))[
                "step_name"
            ].alias("failed_step"),
            F.count_if(is_completed_load).alias("tables_loaded"),
            total(F.when(is_completed_load, F.col("rows_affected"))).alias(
                "rows_loaded"
            ),
        )
    )


def step_durations(log: DataFrame) -> DataFrame:
    """Compute throughput and the exact median, p95 and maximum duration in seconds, per step and UTC month."""
    row_count, seconds = (
        F.regexp_extract("message", _LOAD_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    histogram = (
        log.filter(_has_status(COMPLETED) & F.col("message").rlike(_LOAD_PATTERN))
        .withColumn("log_month", F.trunc(utc_date(F.col("execution_ts")), "month"))
        .groupBy("step_name", "log_month", seconds.alias("seconds"))
        .agg(
            F.count("*").alias("loads"),
            F.sum(row_count.cast("decimal(12, 0)")).alias("rows"),
        )
    )
    total_seconds = F.sum(F.col("seconds").cast("double") * F.col("loads"))
    return (
        with_cumulative_counts(
            histogram, ["step_name", "log_month"], "seconds", "loads"
        )
        .groupBy("step_name", "log_month")
        .agg(
            F.sum("loads").alias("loads"),
            histogram_percentile("seconds", "loads", 50).alias("median_seconds"),
            histogram_percentile("seconds", "loads", 95).alias("p95_seconds"),
            F.max("seconds").alias("max_seconds"),
            F.try_divide(F.sum("rows"), total_seconds).alias("rows_per_second"),
        )
    )


def row_count_alerts(log: DataFrame, window_size: int = 5) -> DataFrame:
    """Flag completed loads whose row count is zero, or under half or over twice the recent non-empty loads' median."""
    rows = F.col("rows_affected")
    baseline = F.col("baseline")
    loads = log.filter(_has_status(COMPLETED) & rows.isNotNull()).withColumn(
        "filled", F.when(rows > 0, rows)
    )
    lower_median = F.get(
        F.sort_array("previous"), F.shiftright(F.size("previous") - 1, 1)
    )
    alert = (
        F.when(rows <= 0, "empty")
        .when(rows < baseline - rows, "drop")
        .when(rows - baseline > baseline, "jump")
    )
    return (
        with_previous_values(
            loads, ["procedure_name", "step_name"], _LOG_ORDER, "filled", window_size
        )
        .select(
            "log_id", "step_name", "execution_ts", rows, lower_median.alias("baseline")
        )
        .withColumn("alert", alert)
        .dropna(subset="alert")
    )


def table_freshness(log: DataFrame) -> DataFrame:
    """Report each table's non-empty loads, failures, staleness at the end of the log and longest gap between loads."""
    is_good_load = _has_status(COMPLETED) & (F.col("rows_affected") > 0)
    load_steps = log.filter(F.col("step_name").startswith(LOAD_STEP_PREFIX))
    marked = load_steps.withColumn(
        "good_ts", F.when(is_good_load, F.col("execution_ts"))
    )
    log_end = log.agg(F.max("execution_ts")).scalar()
    return (
        with_running_aggregates(marked, ["step_name"], _LOG_ORDER, maxima=["good_ts"])
        .groupBy("step_name")
        .agg(
            F.count("good_ts").alias("good_loads"),
            F.count_if(_has_status(FAILED)).alias("failures"),
            F.max("good_ts").alias("last_good_ts"),
            F.max(seconds_between(F.col("good_ts_before"), F.col("good_ts"))).alias(
                "longest_gap_seconds"
            ),
        )
        .select(
            F.substr("step_name", F.lit(len(LOAD_STEP_PREFIX) + 1)).alias("table_name"),
            "good_loads",
            "failures",
            "last_good_ts",
            seconds_between(F.col("last_good_ts"), log_end).alias("stale_seconds"),
            "longest_gap_seconds",
        )
    )
