"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive any executor."""

import tempfile
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starloom.session import setting
from starloom.sources.folders import ManagedFolder


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a scratch folder under the checkpoint root. It is deleted when the application exits."""
    folder = ManagedFolder(spark, get_checkpoint_root(spark))
    folder.remove_at_exit()
    return folder


def eager_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, computing them once and truncating their lineage."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like :func:`eager_checkpoint`, but as Parquet for size statistics and column pruning."""
    path = f"{create_scratch_folder(rows.sparkSession).uri}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Workspace:
    """Scratch storage for a job's large intermediate tables. As a context manager, it deletes them on exit.

    A table's shuffle files are cleaned up as soon as it is written, so a multi-step job needs only enough disk space
    for its largest step rather than for all steps combined.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = create_scratch_folder(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()

    def written(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame backed by the written files."""
        path = f"{self._folder.uri}/{uuid4().hex}"
        with setting(
            self._spark,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true",
        ):
            rows.write.parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(path)

    def measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` like :meth:`written`, and compute the named aggregate ``metrics`` in the same pass."""
        observation = Observation()
        stored_df = self.written(
            rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return stored_df, observation.get
