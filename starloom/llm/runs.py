"""Run pipeline stages over a corpus, checkpointing to a persistent directory so an interrupted run can resume."""

from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.documents import read_table
from starloom.sources.folders import Folder

# Takes a session, the previous stage's output documents, and the data directory containing the other tables.
type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_PROGRESS = "progress"


class StoredStage(NamedTuple):
    """A completed stage, with the path and row count of its Parquet output."""

    name: str
    path: str
    row_count: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> list[StoredStage]:
    """Apply named stages to the documents in ``data_dir``, writing each stage's output under ``output_dir``.

    Leading stages that an earlier call completed under the same names are skipped, so use a new output directory when
    the data or a stage's code changes. Each attempt writes to a unique path: partial output from an interrupted
    attempt is never read, and nothing is deleted.
    """
    output = Folder(spark, output_dir)
    source = Folder(spark, data_dir).uri
    progress = output.read_note(_PROGRESS) or {"source": source, "stages": []}
    if progress["source"] != source:
        raise ValueError(
            f"{output.uri} holds a run over {progress['source']}; choose another folder"
        )
    completed = []
    for (name, _), checkpoint in zip(
        stages, map(StoredStage._make, progress["stages"])
    ):
        if name != checkpoint.name:
            break
        completed.append(checkpoint)
    for name, stage in stages[len(completed) :]:
        docs = (
            spark.read.parquet(completed[-1].path)
            if completed
            else read_table(spark, data_dir, "documents")
        )
        path = f"{output.uri}/{name}-{uuid4().hex[:12]}"
        stage(spark, docs, data_dir).write.parquet(path, compression="zstd")
        completed.append(StoredStage(name, path, spark.read.parquet(path).count()))
        output.write_note(_PROGRESS, {"source": source, "stages": completed})
    return completed
