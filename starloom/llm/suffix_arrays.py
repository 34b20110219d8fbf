"""Remove all occurrences of long duplicate byte strings using tiered suffix arrays.

The corpus is sharded by :mod:`starloom.llm.passages`, and each shard is indexed in batches with the logarithmic method
(Bentley and Saxe, 1980). Each new batch gets a suffix array, which is merge-scanned against every existing level for
long matches. Levels of equal size are then merged, so the level count stays logarithmic and only one batch is sorted at
a time. Suffixes are compared bytewise up to the length threshold, so matches are exact rather than hash-based.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import flatten_texts, concat_ranges, windows
from starloom.llm.passages import (
    HOT_ROUTE_THRESHOLD,
    RoutingConfig,
    find_repeats,
    documents_to_passages,
    count_removed_units,
    extract_shared_passages,
    with_spans,
)
from starloom.sources.scratch import Workspace


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 400,
    shard_bytes: int = 2**18,
    batch_suffixes: int = 2**13,
    crowd: int = HOT_ROUTE_THRESHOLD,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a duplicated window of ``min_bytes`` bytes, including its first occurrence.

    Matches may overlap or fall within a single document, but never cross document boundaries. Returns one row per
    input row: ``doc_id``, ``document``, ``n_bytes``, ``spans`` (the maximal removed ranges, ``[start, end)``),
    ``n_removed`` and ``kept_bytes``, which may contain partial multi-byte characters.

    Null text is treated as empty. Rows with null or duplicate ids are treated as separate documents, so duplicate rows
    match each other. ``shard_bytes``, ``batch_suffixes`` and ``crowd`` only affect speed and memory use.
    """
    ngram_sizes = sorted(
        {max(min_bytes // 4, 1), min_bytes - min_bytes // 12, min_bytes}
    )
    routing = RoutingConfig(False, ngram_sizes, shard_bytes, crowd)
    matcher = partial(_match_shard, min_bytes=min_bytes, batch_suffixes=batch_suffixes)
    with Workspace(docs.sparkSession) as workspace:
        passages = extract_shared_passages(
            documents_to_passages(docs), routing, workspace
        )
        docs_with_spans = with_spans(
            docs, find_repeats(passages, routing, matcher, workspace), min_bytes
        )
    return docs_with_spans.withColumn("content", F.col("text").cast("binary")).select(
        "doc_id",
        "document",
        F.length("content").cast("long").alias("n_bytes"),
        "spans",
        count_removed_units().alias("n_removed"),
        _remove_spans().alias("kept_bytes"),
    )


class SuffixArray(NamedTuple):
    """Start offsets of sorted suffixes, with each suffix's leading bytes packed into an integer for fast search."""

    starts: np.ndarray
    heads: np.ndarray
    batches: int


class TieredSuffixIndex:
    """Tiered suffix arrays over one buffer. ``repeated`` flags offsets whose next ``length`` bytes occur elsewhere.

    Only the first of a set of matching suffixes is kept in the levels, since it is enough to detect all later ones.
    """

    def __init__(self, data: np.ndarray, length: int) -> None:
        self.levels: list[SuffixArray] = []
        self.repeated = np.zeros(len(data), bool)
        self._suffixes = sliding_window_view(data, length)
        self._heads = windows(data, ">u8" if length >= 16 else "u1")
        self._after_heads = self._heads[8:] if length >= 16 else self._heads

    def add(self, starts: np.ndarray) -> None:
        """Index a batch of suffixes, flagging matches within the batch and against all earlier batches."""
        incoming = self._sorted(starts)
        for level in self.levels:
            incoming, insert_at = self._scanned(incoming, level)
        while self.levels and self.levels[-1].batches == incoming.batches:
            existing = self.levels.pop()
            if incoming.batches > 1:
                incoming, insert_at = self._scanned(incoming, existing)
            starts = np.insert(existing.starts, insert_at, incoming.starts)
            heads = np.insert(existing.heads, insert_at, incoming.heads)
            incoming = SuffixArray(starts, heads, 2 * incoming.batches)
        self.levels.append(incoming)

    def _sorted(self, starts: np.ndarray) -> SuffixArray:
        heads = self._heads[starts].astype(np.uint64)
        order = np.argsort(heads)
        starts, heads = starts[order], heads[order]
        equals_previous = np.concatenate([[False], heads[1:] == heads[:-1]])
        tied = equals_previous | np.roll(equals_previous, -1)
        tied_starts = np.sort(starts[tied])
        sort_keys = (
            self._suffixes[tied_starts].view(f"S{self._suffixes.shape[1]}").ravel()
        )
        starts[tied] = tied_starts[np.argsort(sort_keys, kind="stable")]
        candidates = np.flatnonzero(equals_previous)
        duplicates = candidates[
            self._compared(starts[candidates], starts[candidates - 1]) == 0
        ]
        return SuffixArray(
            np.delete(starts, duplicates), np.delete(heads, duplicates), 1
        )

    def _scanned(
        self, incoming: SuffixArray, level: SuffixArray
    ) -> tuple[SuffixArray, np.ndarray]:
        """Return the incoming suffixes that have no match in ``level``, along with their insertion points."""
        low, high = (
            np.searchsorted(level.heads, incoming.heads, side)
            for side in ("left", "right")
        )
        tied = np.flatnonzero(low < high)
        unmatched = np.ones(len(low), bool)
        while len(tied):
            middle = (low[tied] + high[tied]) // 2
            signs = self._compared(incoming.starts[tied], level.starts[middle])
            unmatched[tied] = signs != 0
            low[tied], high[tied] = np.where(
                signs < 0, low[tied], middle + 1
            ), np.where(signs > 0, high[tied], middle)
            tied = tied[low[tied] < high[tied]]
        return (
            SuffixArray(
                incoming.starts[unmatched], incoming.heads[unmatched], incoming.batches
            ),
            low[unmatched],
        )

    def _compared(self, starts: np.ndarray, other_starts: np.ndarray) -> np.ndarray:
        """Three-way compare suffix pairs with equal heads (negative, zero or positive) and flag matches as repeated."""
        left = self._after_heads[starts]
        right = self._after_heads[other_starts]
        signs = np.where(left < right, -1, 1)
        tied = np.flatnonzero(left == right)
        left = self._suffixes[starts[tied]]
        right = self._suffixes[other_starts[tied]]
        first_mismatch = np.arange(len(tied)), (left != right).argmax(axis=1)
        signs[tied] = left[first_mismatch].astype(int) - right[first_mismatch]
        self.repeated[starts[signs == 0]] = self.repeated[other_starts[signs == 0]] = (
            True
        )
        return signs


def _match_shard(
    shard: pa.Table, min_bytes: int, batch_suffixes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of a shard's repeated windows and of one representative per distinct window.

    Each distinct passage is indexed once. Every window of a duplicated passage counts as repeated.
    """
    encoded = shard["content"].combine_chunks().dictionary_encode()
    content_ids = encoded.indices.to_numpy()
    data, offsets = flatten_texts(encoded.dictionary)
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    index = TieredSuffixIndex(data, min_bytes)
    for batch_start in range(0, len(starts), batch_suffixes):
        index.add(starts[batch_start : batch_start + batch_suffixes])
    indexed = np.zeros(len(data), bool)
    indexed[np.concatenate([level.starts for level in index.levels])] = True

    _, first_rows, occurrences = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    counts = shard["windows"].to_numpy()
    has_duplicates = occurrences[content_ids] > 1
    is_first = first_rows[content_ids] == np.arange(len(shard))
    starts = concat_ranges(offsets[content_ids], counts)
    return (
        np.repeat(has_duplicates, counts) | index.repeated[starts],
        np.repeat(is_first, counts) & indexed[starts],
    )


def _remove_spans() -> Column:
    """Return the bytes of ``content`` that fall outside ``spans``."""
    starts = F.concat(F.array(F.lit(0)), "spans.end")
    ends = F.concat("spans.start", F.array(F.length("content")))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("content", start + 1, end - start).cast(
            "string"
        ),
    )
    return F.array_join(gaps, "").cast("binary")
