"""SparkSession setup, temporary config overrides and concurrent job submission."""

import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starloom.operators.projection import union_all

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Defaults that apply only if the cluster or the caller has not set a value.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every build-side partition is small, to avoid sorting the sales table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Target input per task for small_tasks, in rows and compressed megabytes. Keys decompress to 20 times their size.
ROWS_PER_TASK = 400_000
_TASK_MEGABYTES = {
    "spark.sql.files.maxPartitionBytes": 16,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32,
}
_TASK_SIZE_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the warehouse. Its settings affect only performance, not results."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def configure_worker_pythonpath(spark: SparkSession) -> None:
    """Add the library to the ``PYTHONPATH`` of local Python workers. On a cluster, use ``--py-files`` instead."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Passing this count explicitly stops AQE from coalescing small partitions whose rows will later fan out.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the previous value on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def small_tasks(*tables: DataFrame) -> Iterator[None]:
    """Temporarily limit partition sizes so the task count scales with ``tables``, which must be cheap to count.

    Only affects actions run inside the block. Session settings are shared across threads, so a lock serializes blocks.
    """
    spark = tables[0].sparkSession
    row_count = union_all(table.select() for table in tables).count()
    with _TASK_SIZE_LOCK, ExitStack() as stack:
        if (num_partitions := -(-row_count // ROWS_PER_TASK)) > get_shuffle_partitions(
            spark
        ):
            stack.enter_context(
                setting(spark, "spark.sql.shuffle.partitions", str(num_partitions))
            )
        for key, megabytes in _TASK_MEGABYTES.items():
            if _parse_byte_size(spark.conf.get(key)) > megabytes * 2**20:
                stack.enter_context(setting(spark, key, f"{megabytes}m"))
        yield


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@contextmanager
def started_together[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[list[Future[Result]]]:
    """Submit one independent Spark job per item concurrently, so small jobs are not blocked by large ones.

    Yields the futures in input order and waits for all of them to complete on exit.
    """
    with ThreadPoolExecutor() as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]


def run_in_parallel[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run jobs with :func:`started_together` and return their results. All finish before the first error is raised."""
    with started_together(spark, job, items) as futures:
        return [future.result() for future in futures]
