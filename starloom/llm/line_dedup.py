"""Remove boilerplate lines that appear in many documents."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import (
    ASCII_WHITESPACE,
    KEY,
    to_corpus,
    lower_ascii,
    join_document_results,
)
from starloom.operators.joins import lookup
from starloom.sources.scratch import Workspace, written


def drop_frequent_lines(
    docs: DataFrame,
    *,
    min_length: int = 40,
    min_docs: int = 5,
    keep: Literal["smallest", "largest"] | None = "largest"
) -> DataFrame:
    """Drop lines whose key has at least ``min_length`` code points and appears in at least ``min_docs`` documents.

    A line's key is its text with surrounding whitespace trimmed and ASCII letters lowercased. Of the documents that
    contain a key, the one with the largest or smallest id keeps all its lines with that key. With ``keep=None``, the
    lines are dropped from every document.

    Returns one row per input row: ``doc_id``, ``document``, ``n_lines``, ``dropped_lines`` (zero-based positions) and
    ``kept_text``. A null or empty text is one empty line. Rows that share an id count as one document. Rows with a
    null id are not counted and are never chosen to keep a line, but their frequent lines are still dropped.

    Lines are counted by a 128-bit hash. Texts are shuffled at most once, for the join with the dropped positions.
    """
    keep_id = {
        "smallest": F.min("doc_id"),
        "largest": F.max("doc_id"),
        None: F.lit(None).cast("long"),
    }[keep]
    with Workspace(docs.sparkSession) as workspace:
        line_hashes = workspace.written(_explode_and_hash_lines(docs, min_length))
        line_doc_pairs = line_hashes.select("line_hash", "doc_id").distinct()
        doc_counts = line_doc_pairs.groupBy("line_hash").agg(
            F.count("doc_id").alias("n_docs"), keep_id.alias("keeper")
        )
        dropped_positions = written(
            lookup(
                line_hashes,
                doc_counts.filter(F.col("n_docs") >= min_docs),
                ["line_hash"],
                "inner",
            )
            .filter("(doc_id = keeper) IS NOT TRUE")
            .groupBy(*KEY)
            .agg(F.sort_array(F.collect_set("position")).alias("positions"))
        )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped_lines"
    )
    kept_lines = F.transform(kept_positions, lambda position: F.get("lines", position))
    return (
        join_document_results(docs, dropped_positions)
        .withColumns(
            {
                "lines": _lines(),
                "dropped_lines": F.coalesce("positions", F.array().cast("array<int>")),
            }
        )
        .withColumns(
            {
                "n_lines": F.size("lines").cast("long"),
                "kept_text": F.array_join(kept_lines, "\n"),
            }
        )
        .select("doc_id", "document", "n_lines", "dropped_lines", "kept_text")
    )


def _lines() -> Column:
    return F.split("text", "\n", -1)


def _explode_and_hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    return (
        to_corpus(docs)
        .select(*KEY, F.posexplode(_lines()).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(ASCII_WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .select(
            *KEY,
            "position",
            F.unhex(F.md5(lower_ascii(F.col("line")))).alias("line_hash")
        )
    )
