"""Partition the search for duplicate windows into independent shards.

A *window* is a fixed number of consecutive units (bytes or words). Its *route* is its partition key: the minimum hash
of the shorter n-grams inside it (a minimizer; Roberts et al., 2004). Identical windows always share a route, and
adjacent windows usually do. A *passage* is the text covered by a run of windows with the same route. Partitioning
passages by route therefore co-locates all occurrences of a window. A passage whose route occurs only once contains no
duplicates and does not need to be shuffled.

Boilerplate causes skew in the form of hot routes. These are salted across several shards, each of which forwards one
occurrence of every distinct window. Forwarded windows are repartitioned using longer n-grams, and finally the whole
window, so shards stay small however repetitive the corpus is.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    WORD_BYTE_CLASSES,
    flatten_texts,
    hash_ngrams,
    sliding_reduce,
    tokenise,
)
from starloom.llm.documents import KEY, to_corpus, join_document_results
from starloom.llm.tasks import Columns, map_chunks, map_shards
from starloom.operators.joins import lookup
from starloom.operators.projection import union_all
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import Workspace, written

# A passage's position: its document key and start offset in units. These columns also define the corpus order.
POSITION_COLUMNS = [*KEY, "start"]
SPANS_SCHEMA = "array<struct<start: long, end: long>>"
# Sentinel that replaces null ids during the search, so those rows sort last.
NO_ID = 2**63 - 1
# A route with more passages than this is treated as a hot key.
HOT_ROUTE_THRESHOLD = 256
# Caps the passage length in periodic text, where the route never changes.
MAX_RUN_WINDOWS = 2**15

_RUNS_SCHEMA = (
    "doc_id long, source long, offset long, windows long, route long, weight long"
)
_WINDOWS_SCHEMA = "doc_id long, version long, start long, windows long"

# Searches a shard of passages and returns two masks over their windows, in order: whether the window counts as a
# duplicate, and whether it is the representative occurrence of all identical windows in the shard.
type Matcher = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class RoutingConfig:
    """The unit type, increasing n-gram lengths (the last is the window size), and target shard size in units."""

    in_words: bool
    stretches: Sequence[int]
    shard_size: int
    crowd: int = HOT_ROUTE_THRESHOLD

    @property
    def window(self) -> int:
        """The window size in units."""
        return self.stretches[-1]


class Passages(NamedTuple):
    """Materialised passages (``windows``, ``content``, ``route``, ``parts``) and their total size in units."""

    rows: DataFrame
    size: int


def documents_to_passages(docs: DataFrame) -> DataFrame:
    """Return the output of :func:`to_corpus` with each full text as a single passage."""
    passage_columns = {
        "start": F.lit(0).cast("long"),
        "content": F.col("text").cast("binary"),
    }
    return to_corpus(docs).withColumns(
        {"doc_id": F.coalesce("doc_id", F.lit(NO_ID)), **passage_columns}
    )


def extract_shared_passages(
    texts: DataFrame, routing: RoutingConfig, workspace: Workspace, step: int = 0
) -> Passages:
    """Count routes without shuffling the text content, then extract the passages whose route occurs more than once."""
    # Raise the threshold once all n-gram lengths are exhausted, so that even hash collisions cannot keep a route hot.
    extra_steps = max(step - len(routing.stretches) + 1, 0)
    stretch = routing.stretches[step - extra_steps]
    hot_threshold = routing.crowd << extra_steps
    texts = texts.select(
        *POSITION_COLUMNS,
        F.xxhash64("version", "start", F.length("content")).alias("source"),
        "content",
    )
    with Workspace(texts.sparkSession) as count_workspace:
        runs = count_workspace.written(
            map_chunks(
                texts,
                "content",
                partial(_compute_route_runs, routing=routing, stretch=stretch),
                _RUNS_SCHEMA,
            )
        )
        shared_routes = (
            runs.groupBy("route")
            .agg(F.sum("weight").alias("takers"))
            .filter("takers > 1")
        )
        run = F.struct(
            "offset",
            "windows",
            "route",
            F.ceil(F.col("takers") / hot_threshold).alias("parts"),
        )
        runs_by_text = lookup(runs, shared_routes, ["route"], "inner").groupBy(
            "doc_id", "source"
        )
        shared_runs = workspace.written(
            runs_by_text.agg(F.collect_set(run).alias("runs"))
        )
    schema = f"{_WINDOWS_SCHEMA}, content binary, route long, parts long"
    passages = map_chunks(
        texts.join(shared_runs, ["doc_id", "source"]),
        "content",
        partial(_slice_passages, routing=routing),
        schema,
    )
    rows, metrics = workspace.measured(
        passages, units=F.sum(F.col("windows") + routing.window - 1)
    )
    return Passages(rows, metrics["units"] or 0)


def find_repeats(
    passages: Passages, routing: RoutingConfig, matcher: Matcher, workspace: Workspace
) -> DataFrame:
    """Return the position and length of each run of duplicate windows in :func:`extract_shared_passages` output."""
    repeats = []
    search = partial(_search_shard, routing=routing, matcher=matcher)
    for step in count(1):
        salted = passages.rows.withColumn(
            "lot", F.xxhash64("route", F.pmod(F.xxhash64(*POSITION_COLUMNS), "parts"))
        )
        n_shards = max(
            math.ceil(passages.size / routing.shard_size),
            8 * get_shuffle_partitions(salted.sparkSession),
        )
        results = map_shards(
            salted.drop("route"),
            "lot",
            n_shards,
            search,
            f"{_WINDOWS_SCHEMA}, content binary",
        )
        results, metrics = workspace.measured(results, passed_on=F.count("content"))
        repeats.append(results.filter("content IS NULL").drop("content"))
        if not metrics["passed_on"]:
            return union_all(repeats)
        passages = extract_shared_passages(
            results.filter("content IS NOT NULL"), routing, workspace, step
        )


def with_spans(docs: DataFrame, repeats: DataFrame, window_size: int) -> DataFrame:
    """Add ``spans`` to the output of :func:`to_corpus`: duplicate windows merged into sorted, end-exclusive ranges."""
    by_position = Window.partitionBy(*KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        repeats.withColumn("end", F.col("start") + F.col("windows") + window_size - 1)
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(by_position))
        .groupBy(*KEY, "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
        .withColumn(
            "doc_id",
            F.explode(
                F.expr(f"if(doc_id = {NO_ID}, array(doc_id, NULL), array(doc_id))")
            ),
        )
    )
    return join_document_results(docs, written(spans)).withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_SCHEMA))
    )


def count_removed_units() -> Column:
    """Count the units covered by ``spans``."""
    return F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _compute_route_runs(
    chunks: Iterator[pa.RecordBatch], routing: RoutingConfig, stretch: int
) -> Iterator[Columns]:
    """Yield runs of windows that share a route. A run that may contain internal duplicates gets weight 2."""
    for chunk in chunks:
        if routing.in_words:
            words = tokenise(chunk["content"], WORD_BYTE_CLASSES)
            units, bounds = words.hashes(), words.bounds
        else:
            units, bounds = flatten_texts(chunk["content"])
        # Valid windows start before their text's limit; later ones would extend into the next text.
        limits = np.maximum(bounds[1:] - routing.window + 1, bounds[:-1])
        boundaries = np.union1d(bounds, limits)
        blocks = [
            _split_block_into_runs(units, boundaries, start, routing.window, stretch)
            for start in _block_starts(units, routing.window)
        ]
        if blocks:
            run_starts, counts, routes, may_repeat = map(np.concatenate, zip(*blocks))
            row_indices = np.searchsorted(bounds, run_starts, "right") - 1
            source_keys = (
                chunk[name].to_numpy()[row_indices] for name in ("doc_id", "source")
            )
            columns = [
                *source_keys,
                run_starts - bounds[row_indices],
                counts,
                routes,
                1 + may_repeat,
            ]
            yield [column[run_starts < limits[row_indices]] for column in columns]


def _block_starts(units: np.ndarray, window_size: int) -> range:
    return range(0, len(units) - window_size + 1, MAX_RUN_WINDOWS)


def _split_block_into_runs(
    units: np.ndarray,
    boundaries: np.ndarray,
    start: int,
    window_size: int,
    stretch: int,
) -> tuple[np.ndarray, ...]:
    """Split a block of windows into runs at route changes and at ``boundaries``."""
    hashes = hash_ngrams(
        units[start : start + MAX_RUN_WINDOWS + window_size - 1], stretch
    )
    # Rank by the high 32 bits of each hash and store its position in the low 32 bits, so ties go to the leftmost.
    sort_keys = (hashes & np.uint64(2**64 - 2**32)) | np.arange(
        len(hashes), dtype=np.uint64
    )
    min_positions = sliding_reduce(
        sort_keys, window_size - stretch + 1, np.minimum
    ).astype(np.uint32)
    routes = hashes[min_positions]
    is_split = np.ones(len(routes) + 1, bool)
    is_split[1:-1] = routes[1:] != routes[:-1]
    is_split[
        boundaries[slice(*np.searchsorted(boundaries, [start, start + len(routes)]))]
        - start
    ] = True
    splits = np.flatnonzero(is_split)
    run_starts, run_ends = splits[:-1], splits[1:] - 1
    return (
        start + run_starts,
        np.diff(splits),
        routes[run_starts].view(np.int64),
        min_positions[run_starts] != min_positions[run_ends],
    )


def _slice_passages(
    chunks: Iterator[pa.RecordBatch], routing: RoutingConfig
) -> Iterator[Columns]:
    for chunk in chunks:
        row_indices = np.repeat(np.arange(len(chunk)), chunk["runs"].value_lengths())
        offsets, window_counts, routes, parts = (
            field.to_numpy() for field in chunk["runs"].flatten().flatten()
        )
        contents = _extract_window_bytes(
            chunk["content"], row_indices, offsets, window_counts, routing
        )
        yield [
            *_build_position_columns(chunk, row_indices, offsets, window_counts),
            contents,
            routes,
            parts,
        ]


def _search_shard(shard: pa.Table, routing: RoutingConfig, matcher: Matcher) -> Columns:
    """Return runs of duplicate windows (with null content), followed by hot-route passages for the next step."""
    counts, (is_duplicate, is_representative) = shard["windows"].to_numpy(), matcher(
        shard
    )
    repeats = _find_flagged_runs(is_duplicate, counts)
    forwarded = _find_flagged_runs(
        is_representative & np.repeat(shard["parts"].to_numpy() > 1, counts), counts
    )
    contents = [None] * len(repeats[0]) + _extract_window_bytes(
        shard["content"].combine_chunks(), *forwarded, routing
    )
    return [
        *_build_position_columns(shard, *map(np.concatenate, zip(repeats, forwarded))),
        contents,
    ]


def _find_flagged_runs(
    flags: np.ndarray, window_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, offset and length of each run of flagged windows, given per-passage window counts."""
    bounds = np.cumsum(window_counts) - window_counts
    splits = np.union1d(bounds, np.flatnonzero(flags[1:] != flags[:-1]) + 1)
    run_starts = splits[flags[splits]]
    lengths = np.diff(splits, append=len(flags))[flags[splits]]
    row_indices = np.searchsorted(bounds, run_starts, "right") - 1
    return row_indices, run_starts - bounds[row_indices], lengths


def _build_position_columns(
    texts: pa.Table | pa.RecordBatch,
    row_indices: np.ndarray,
    offsets: np.ndarray,
    window_counts: np.ndarray,
) -> Columns:
    doc_ids, versions, starts = (
        texts[name].to_numpy()[row_indices] for name in POSITION_COLUMNS
    )
    return [doc_ids, versions, starts + offsets, window_counts]


def _extract_window_bytes(
    texts: pa.Array,
    row_indices: np.ndarray,
    offsets: np.ndarray,
    window_counts: np.ndarray,
    routing: RoutingConfig,
) -> list[bytes]:
    if not len(row_indices):
        return []
    ends = offsets + window_counts + routing.window - 1
    if routing.in_words:
        data, word_starts, word_ends, bounds = tokenise(texts, WORD_BYTE_CLASSES)
        starts, ends = (
            word_starts[bounds[row_indices] + offsets],
            word_ends[bounds[row_indices] + ends - 1],
        )
    else:
        data, bounds = flatten_texts(texts)
        starts, ends = bounds[row_indices] + offsets, bounds[row_indices] + ends
    buffer = data.tobytes()
    return [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
