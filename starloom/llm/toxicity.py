"""Score toxicity using the per-word log-likelihood ratio between a toxic and a non-toxic language model."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import ALNUM_BYTE_CLASSES, flatten_texts, hash_ngrams, tokenise
from starloom.llm.documents import to_corpus
from starloom.llm.kneser_ney import ClassModels, fit_class_models, extract_byte_ngrams
from starloom.llm.tasks import make_chunked_udf
from starloom.sources.scratch import Workspace

FOLDS = 3
# Pseudo-count of neutral words added to each text, so one unusual word cannot flag a short text as toxic.
SMOOTHING_WORDS = 20

_PUNCTUATION_TO_SPACES = bytes(
    byte if ALNUM_BYTE_CLASSES[byte] else ord(" ") for byte in range(256)
)
_LIKELIHOODS_SCHEMA = (
    "n_words long, ordinary_log_likelihood double, toxic_log_likelihood double"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the linear calibration from their per-word log-likelihood ratio to log-odds."""

    models: Broadcast[ClassModels]
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, docs_per_class: int = 10_000
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose ``doc_id`` has ``toxic`` set to 0 or 1 in ``labels``.

    Samples up to ``docs_per_class`` whole documents per class by id hash, which also bounds the size of the broadcast
    models. There is no minimum word frequency. Near duplicates count once, and each word counts once per document.
    The log-odds are calibrated on cross-validated ratios.

    Labels with a null id or value are ignored, and an id with conflicting labels is treated as toxic. If either class
    has no examples, every text gets the same score, which is below 0.5 unless all examples are toxic.
    """
    spark = docs.sparkSession
    sampled_labels, class_weights = _sample_labels(labels, docs_per_class)
    with Workspace(spark) as workspace:
        examples = workspace.written(_build_training_examples(docs, sampled_labels))
        words, counts = _count_document_frequencies(examples)

        def fit_and_broadcast(word_counts: np.ndarray) -> Broadcast[ClassModels]:
            return spark.sparkContext.broadcast(
                fit_class_models(*flatten_texts(words), word_counts)
            )

        fold_results = []
        for fold in range(FOLDS):
            models = fit_and_broadcast(counts.sum(axis=0) - counts[fold])
            held_out = examples.filter(F.col("fold") == fold).withColumn(
                "found", _compute_log_likelihoods(models)
            )
            fold_results.append(
                held_out.select(
                    "toxic", _log_likelihood_ratio().alias("ratio")
                ).toArrow()
            )
            models.destroy()
    toxic, ratios = (
        column.to_numpy()
        for column in pa.concat_tables(fold_results).sort_by("ratio").columns
    )
    return ToxicityModel(
        fit_and_broadcast(counts.sum(axis=0)),
        *_fit_platt_scaling(ratios, toxic, class_weights[toxic]),
    )


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of every row without a shuffle. Scores depend only on the text.

    Returns ``doc_id``, ``document``, ``n_words``, both log-likelihoods, ``score`` from 0 to 1, and ``is_toxic``
    (``score >= 0.5``). Text that is null or has no words scores 0. Rows with null or duplicate ids are scored normally.
    """
    log_odds = model.slope * _log_likelihood_ratio() + model.intercept
    score = F.when(
        F.col("found.n_words") > 0, (1 + F.tanh(log_odds / 2)) / 2
    ).otherwise(0.0)
    scored = to_corpus(docs).withColumn("found", _compute_log_likelihoods(model.models))
    return scored.select(
        "doc_id",
        "document",
        "found.*",
        score.alias("score"),
        (score >= 0.5).alias("is_toxic"),
    )


def _sample_labels(
    labels: DataFrame, docs_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample of the labels and each class's weight (the inverse of its sampling rate)."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    class_sizes = dict(doc_labels.groupBy("toxic").count().collect())
    non_toxic, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(docs_per_class)
        for label in (0, 1)
    )
    return non_toxic.union(toxic), np.array(
        [max(class_sizes.get(label, 0) / docs_per_class, 1) for label in (0, 1)]
    )


def _build_training_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Keep one text per near-duplicate group and label, and assign it a cross-validation fold."""

    def compute_minhashes(texts: pa.Array) -> np.ndarray:
        tokens = tokenise(pc.utf8_lower(texts), ALNUM_BYTE_CLASSES)
        hashes_by_text = np.split(tokens.hashes(), tokens.bounds[1:-1])
        minhashes = [
            hash_ngrams(hashes, min(len(hashes), 5)).min(initial=2**64 - 1)
            for hashes in hashes_by_text
        ]
        return np.array(minhashes, np.uint64).view(np.int64)

    return (
        to_corpus(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "toxic",
            "text",
            make_chunked_udf(compute_minhashes, "long")("text").alias("shingle"),
        )
        .groupBy("shingle", "toxic")
        .agg(F.min("text").alias("text"))
        .select(
            "toxic", "text", F.pmod(F.xxhash64("shingle"), F.lit(FOLDS)).alias("fold")
        )
    )


def _count_document_frequencies(examples: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary of the examples and its document frequencies, indexed by fold, word and class."""

    def extract_distinct_words(texts: pa.Array) -> list[list[bytes]]:
        lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
        return [
            list(set(text.translate(_PUNCTUATION_TO_SPACES).split()))
            for text in lowercased
        ]

    count_exprs = [
        F.count_if(F.col("fold") * 2 + F.col("toxic") == index)
        for index in range(2 * FOLDS)
    ]
    frequencies = (
        examples.withColumn(
            "words", make_chunked_udf(extract_distinct_words, "array<binary>")("text")
        )
        .select("fold", "toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.array(*count_exprs).cast("array<int>").alias("counts"))
        .toArrow()
        .sort_by("word")
    )
    counts = frequencies["counts"].combine_chunks().flatten().to_numpy()
    return frequencies["word"].combine_chunks(), counts.reshape(-1, FOLDS, 2).swapaxes(
        0, 1
    )


def _compute_log_likelihoods(models: Broadcast[ClassModels]) -> Column:
    def score_texts(texts: pa.Array) -> list[tuple]:
        tokens = tokenise(pc.utf8_lower(texts), ALNUM_BYTE_CLASSES)
        _, first_indices, word_ids = np.unique(
            tokens.hashes(), return_index=True, return_inverse=True
        )
        starts = tokens.starts[first_indices]
        ends = tokens.ends[first_indices]
        ngrams, ngram_ids = np.unique(
            extract_byte_ngrams(tokens.data, starts, ends), return_inverse=True
        )
        ngram_word_ids = np.repeat(np.arange(len(first_indices)), ends - starts + 1)
        text_ids = tokens.owners()
        word_scores_by_class = (
            np.bincount(ngram_word_ids, ngram_scores[ngram_ids])
            for ngram_scores in models.value.log_likelihoods(ngrams).T
        )
        totals = (
            np.bincount(text_ids, scores[word_ids], len(texts)).tolist()
            for scores in word_scores_by_class
        )
        return list(zip(np.diff(tokens.bounds).tolist(), *totals))

    return make_chunked_udf(score_texts, _LIKELIHOODS_SCHEMA)("text")


def _log_likelihood_ratio() -> Column:
    stats = F.col("found")
    return (stats["toxic_log_likelihood"] - stats["ordinary_log_likelihood"]) / (
        stats["n_words"] + SMOOTHING_WORDS
    )


def _fit_platt_scaling(
    ratios: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Label smoothing keeps them finite when the classes are separable."""
    n_toxic = weights @ labels
    n_non_toxic = weights @ (1 - labels)
    if not n_toxic or not n_non_toxic or np.ptp(ratios) < 1e-6:
        return 0.0, float(np.log((n_toxic + 0.5) / (n_non_toxic + 1)))
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    features, params = np.column_stack([ratios, np.ones_like(ratios)]), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ candidate) - targets * (features @ candidate)
        )

    for _ in range(50):
        probabilities = (1 + np.tanh(features @ params / 2)) / 2
        hessian = features.T @ (
            features * (weights * probabilities * (1 - probabilities))[:, None]
        )
        step = (
            np.linalg.pinv(hessian) @ features.T @ (weights * (targets - probabilities))
        )
        params = min(
            (params + step / 2**halvings for halvings in range(10)), key=log_loss
        )
    return float(params[0]), float(params[1])
