"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Two hashed bag-of-n-grams models are fitted, one on all target texts and one on all raw texts. A document's importance
weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log-weights and taking the
top k samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import ALNUM_PUNCT_BYTE_CLASSES, mix64, tokenise
from starloom.llm.documents import KEY, to_corpus, join_document_results
from starloom.llm.tasks import Columns, make_chunked_udf, map_chunks
from starloom.operators.ordering import with_dense_key
from starloom.sources.scratch import Workspace, written

# Weight of the raw model when mixed into the target model, so that no single n-gram can rule a document out.
RAW_SMOOTHING_WEIGHT = 0.01


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, buckets: int = 2**14
) -> np.ndarray:
    """Compute the log probability ratio of ``target`` to ``raw`` for each hash bucket.

    All texts in both inputs are counted, but only the per-bucket totals are collected to the driver. If either input
    has no tokens, all ratios are 1 (a log ratio of 0).
    """
    raw_counts, target_counts = (
        _collect_bucket_counts(docs, buckets) for docs in (raw, target)
    )
    if not raw_counts.any():
        return np.zeros(buckets)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + buckets)
    # Smooth with ``buckets`` pseudo-counts that follow the raw distribution, so a small target has little influence.
    target_model = (target_counts + buckets * raw_model) / (
        target_counts.sum() + buckets
    )
    return np.log(
        (1 - RAW_SMOOTHING_WEIGHT) * target_model / raw_model + RAW_SMOOTHING_WEIGHT
    )


def resample(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample ``fraction`` of the documents, rounded to the nearest count, weighted by :func:`fit_log_ratios`.

    Returns one row per input row: ``doc_id``, ``document``, ``n_features``, ``log_weight``, ``draw`` (log-weight plus
    noise), ``rank`` (1 for the highest draw) and ``selected``. The noise is derived from a hash of the seed, id and
    text, so it is deterministic across reruns and task retries. Rows with the same id and text count as one document
    and share a result; a null id is treated like any other id. Null or empty texts have weight 1. Ties go to the
    smaller id.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(texts: pa.Array) -> list[tuple[int, float]]:
        row_indices, features = _extract_hashed_features(
            texts, len(broadcast_ratios.value)
        )
        log_weights = np.bincount(
            row_indices, broadcast_ratios.value[features], len(texts)
        )
        return list(
            zip(
                np.bincount(row_indices, minlength=len(texts)).tolist(),
                log_weights.tolist(),
            )
        )

    weights = make_chunked_udf(compute_weights, "n_features long, log_weight double")(
        "text"
    )
    scored = (
        to_corpus(docs)
        .select(*KEY, weights.alias("weights"))
        .select(*KEY, "weights.*")
        .distinct()
    )
    with Workspace(docs.sparkSession) as workspace:
        scored, metrics = workspace.measured(
            scored.withColumn("draw", F.col("log_weight") + _gumbel_noise(seed)),
            docs=F.count("*"),
        )
        ranked = written(
            with_dense_key(
                scored.withColumn("place", -F.col("draw")), "rank", ["place"]
            )
        )
    selected = (F.col("rank") <= round(fraction * metrics["docs"])).alias("selected")
    results = join_document_results(docs, ranked)
    return results.select(
        "doc_id", "document", "n_features", "log_weight", "draw", "rank", selected
    )


def _extract_hashed_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of each unigram and bigram.

    Case and punctuation runs are preserved because they help identify low-quality text.
    """
    tokens = tokenise(texts, ALNUM_PUNCT_BYTE_CLASSES)
    row_indices = tokens.owners()
    unigrams = tokens.hashes()
    is_same_text = row_indices[1:] == row_indices[:-1]
    # Hashing the difference maps every bigram of two identical tokens to the same bucket.
    bigrams = mix64(np.diff(unigrams))[is_same_text]
    bucket_ids = ((np.concatenate([unigrams, bigrams]) >> 32) * buckets) >> 32
    return np.concatenate(
        [row_indices, row_indices[1:][is_same_text]]
    ), bucket_ids.view(np.int64)


def _count_features(
    chunks: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[Columns]:
    counts = np.zeros(buckets, np.int64)
    for chunk in chunks:
        counts += np.bincount(
            _extract_hashed_features(chunk["text"], buckets)[1], minlength=buckets
        )
    yield [np.flatnonzero(counts), counts[counts > 0]]


def _collect_bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    texts = to_corpus(docs).select("text")
    counts = np.zeros(buckets)
    partial_counts = map_chunks(
        texts,
        "text",
        partial(_count_features, buckets=buckets),
        "bucket long, count long",
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _gumbel_noise(seed: int) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *KEY), 12) + 0.5) / 2**52
    return -F.ln(-F.ln(uniform))
