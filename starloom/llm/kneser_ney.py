"""Two interpolated Kneser-Ney byte n-gram models of words, one per class, with shared backoff counts.

Each word is padded with a space on both sides, and each byte is predicted from the previous ``ORDER - 1`` bytes of the
word, so a stem seen with one suffix generalises to others. An n-gram is packed into a single integer, with its last
byte least significant. Words contain no zero bytes, so shorter n-grams have smaller values.

Each word's per-class counts are smoothed towards its pooled count. The weaker the class association of the word's most
discriminative n-gram, the stronger the smoothing. Otherwise sampling noise from hundreds of uninformative words would
outweigh the few informative ones. Both models use pooled counts for the lower-order n-grams they back off to.
"""

from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import concat_ranges, windows

ORDER = 6
DISCOUNT = 0.75
# An n-gram's counts get full confidence when both its frequency ratio between classes and its likelihood-ratio (G)
# statistic reach these thresholds. The latter corresponds to a p-value of about 1e-6.
TELLING_RATIO, TELLING_SURPRISE = 20.0, 24.0
# Below the thresholds, confidence scales with this power of the evidence, so that accumulated noise stays small.
TRUST_POWER = 4
# Maximum packed value for each n-gram length.
_MAX_NGRAM_BY_LENGTH = np.array(
    [256**length - 1 for length in range(ORDER + 1)], np.int64
)


class ClassModels(NamedTuple):
    """Sorted n-grams and contexts with their log-probabilities and log-backoff weights, one column per class."""

    grams: np.ndarray
    log_probabilities: np.ndarray
    contexts: np.ndarray
    log_backoffs: np.ndarray

    def log_likelihoods(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log-probability of each n-gram's last byte given its context, per class."""
        log_probs = np.zeros((len(ngrams), 2))
        pending = np.arange(len(ngrams))
        while len(pending):
            indices, is_known = _search_sorted(self.grams, ngrams)
            log_probs[pending[is_known]] += self.log_probabilities[indices[is_known]]
            pending = pending[~is_known]
            ngrams = ngrams[~is_known]
            indices, is_known = _search_sorted(self.contexts, ngrams >> 8)
            log_probs[pending[is_known]] += self.log_backoffs[indices[is_known]]
            ngrams = _drop_first_byte(ngrams)
        return log_probs


def extract_byte_ngrams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """For each word in order, return the longest n-gram ending at each of its bytes and at its trailing space."""
    lengths = ends - starts
    # Zero-pad before each word's leading space so that no n-gram overlaps the previous word.
    padded_starts = np.cumsum(lengths + 9) - lengths - 1
    padded = np.zeros((lengths + 9).sum(), np.uint8)
    padded[concat_ranges(padded_starts, lengths)] = data[concat_ranges(starts, lengths)]
    padded[padded_starts - 1] = padded[padded_starts + lengths] = ord(" ")
    return (
        windows(padded, ">i8")[concat_ranges(padded_starts - 7, lengths + 1)]
        & _MAX_NGRAM_BY_LENGTH[ORDER]
    )


def fit_class_models(
    data: np.ndarray, offsets: np.ndarray, word_counts: np.ndarray
) -> ClassModels:
    """Fit both models to the words ``data[offsets[i]:offsets[i + 1]]`` and their per-class counts."""
    ngrams, counts = _count_ngrams_by_class(data, offsets, word_counts)
    levels, higher_order_ngrams = [], ngrams[:0]
    for length in range(ORDER, 0, -1):
        level_slice = slice(
            *np.searchsorted(
                ngrams, _MAX_NGRAM_BY_LENGTH[length - 1 : length + 1], "right"
            )
        )
        # Backoff n-grams use continuation counts: the number of distinct bytes that precede them.
        suffixes, continuation_counts = np.unique(
            _drop_first_byte(higher_order_ngrams), return_counts=True
        )
        level_ngrams = np.concatenate([ngrams[level_slice], suffixes])
        sort_order = np.argsort(level_ngrams, kind="stable")
        higher_order_ngrams = level_ngrams[sort_order]
        shared_counts = np.repeat(
            continuation_counts.astype(np.float32)[:, None], 2, axis=1
        )
        levels.append(
            (
                higher_order_ngrams,
                np.concatenate([counts[level_slice], shared_counts])[sort_order],
            )
        )

    # The empty n-gram represents the uniform distribution over bytes.
    uniform = np.full((1, 2), -np.log(256), np.float32)
    models = ClassModels(
        np.zeros(1, np.int64), uniform, np.full(1, -1), np.zeros_like(uniform)
    )
    while levels:
        level_ngrams, level_counts = levels.pop()
        contexts, context_starts, context_ids = np.unique(
            level_ngrams >> 8, return_index=True, return_inverse=True
        )
        discounts = np.minimum(level_counts, DISCOUNT)
        totals = np.add.reduceat(level_counts, context_starts)
        # A model backs off entirely for contexts observed only in the other class.
        is_unseen = totals == 0
        totals += is_unseen
        backoffs = (np.add.reduceat(discounts, context_starts) + is_unseen) / totals
        lower_order_probs = np.exp(
            models.log_likelihoods(_drop_first_byte(level_ngrams)), dtype=np.float32
        )
        probs = (level_counts - discounts) / totals[context_ids] + backoffs[
            context_ids
        ] * lower_order_probs
        level_params = level_ngrams, np.log(probs), contexts, np.log(backoffs)
        models = ClassModels(*map(np.concatenate, zip(models, level_params)))
    return models


def _count_ngrams_by_class(
    data: np.ndarray, offsets: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and their smoothed per-class counts, scaled to the combined size of both classes."""
    is_observed = word_counts.any(axis=1)
    starts = offsets[:-1][is_observed]
    ends = offsets[1:][is_observed]
    word_counts = word_counts[is_observed]
    ngrams, ngram_ids = np.unique(
        extract_byte_ngrams(data, starts, ends), return_inverse=True
    )
    word_ids = np.repeat(np.arange(len(starts)), ends - starts + 1)

    def sum_by_ngram(counts_by_word: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(ngram_ids, counts[word_ids], len(ngrams))
                for counts in counts_by_word.T
            ],
            axis=1,
        )

    class_priors = (word_counts.sum(axis=0) + 1) / (word_counts.sum() + 2)
    confidence = np.zeros(len(starts))
    np.maximum.at(
        confidence,
        word_ids,
        _g_test_confidence(sum_by_ngram(word_counts), class_priors)[ngram_ids],
    )
    pooled_counts = word_counts.sum(axis=1, keepdims=True)
    smoothed_counts = pooled_counts + confidence[:, None] * (
        word_counts / class_priors - pooled_counts
    )
    return ngrams, sum_by_ngram(smoothed_counts).astype(np.float32)


def _g_test_confidence(counts: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    """Score from 0 to 1 how strongly ``counts`` deviate from ``class_priors``, using the G-test (Dunning, 1993)."""
    lift = counts / (counts.sum(axis=1, keepdims=True) * class_priors)
    g_statistic = 2 * (counts * np.log(np.where(counts > 0, lift, 1))).sum(axis=1)
    log_ratio = -np.log(
        np.maximum(lift.min(axis=1) / lift.max(axis=1), 1 / TELLING_RATIO)
    )
    return (
        np.minimum(g_statistic / TELLING_SURPRISE, 1)
        * log_ratio
        / np.log(TELLING_RATIO)
    ) ** TRUST_POWER


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    """Drop the first byte of each n-gram."""
    return (
        ngrams & _MAX_NGRAM_BY_LENGTH[np.searchsorted(_MAX_NGRAM_BY_LENGTH, ngrams) - 1]
    )


def _search_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == queries
