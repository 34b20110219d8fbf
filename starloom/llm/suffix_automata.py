"""Remove passages that already occur earlier in the corpus, using matching statistics from suffix automata.

The *reference* is the set of candidate duplicate passages, sharded by :mod:`starloom.llm.passages`. Each shard gets a
word-level suffix automaton (Blumer et al., 1985), built in corpus order. Streaming a text through the automaton gives,
for each word, the length of the match ending at that word and the position of its first occurrence.

If the measured reference size is small, the automata are broadcast and documents are matched without being shuffled.
A larger reference would not fit in memory, so each automaton stays in the task that built it and matches only the
passages routed to that task. Both strategies give the same result.
"""

import pickle
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import WORD_BYTE_CLASSES, concat_ranges, tokenise
from starloom.llm.passages import (
    HOT_ROUTE_THRESHOLD,
    POSITION_COLUMNS,
    SPANS_SCHEMA,
    Passages,
    RoutingConfig,
    find_repeats,
    documents_to_passages,
    count_removed_units,
    extract_shared_passages,
    with_spans,
)
from starloom.llm.tasks import Columns, make_chunked_udf, map_shards
from starloom.sources.scratch import Workspace


def remove_repeated_words(
    docs: DataFrame,
    *,
    min_words: int = 20,
    shard_words: int = 2**16,
    broadcast_words: int = 2**19,
    crowd: int = HOT_ROUTE_THRESHOLD,
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs under a lower id or earlier in the same text.

    Words are split on whitespace and compared without normalisation. Returns one row per input row: ``doc_id``,
    ``document``, ``n_words``, ``spans`` (the maximal removed word ranges, ``[start, end)``), ``n_removed`` and
    ``kept_text``, which preserves the whitespace after each retained word.

    Null text has no words, and null ids sort last. Different texts with the same id are ordered by hash; rows with the
    same id and text are treated as one document and get the same result. ``shard_words``, ``broadcast_words`` and
    ``crowd`` only affect speed and memory use.
    """
    routing = RoutingConfig(
        True, sorted({max(2 * min_words // 5, 1), min_words}), shard_words, crowd
    )
    with Workspace(docs.sparkSession) as workspace:
        reference = extract_shared_passages(
            documents_to_passages(docs), routing, workspace
        )
        if reference.size <= broadcast_words:
            docs_with_spans = _match_against_reference(
                docs, reference, min_words, shard_words
            )
        else:
            repeats = find_repeats(
                reference,
                routing,
                partial(_match_shard, min_words=min_words),
                workspace,
            )
            docs_with_spans = with_spans(docs, repeats, min_words)
    cleaned = make_chunked_udf(_remove_spans, "n_words long, kept_text string")(
        "text", "spans"
    )
    return docs_with_spans.withColumn("rest", cleaned).select(
        "doc_id",
        "document",
        "rest.n_words",
        "spans",
        count_removed_units().alias("n_removed"),
        "rest.kept_text",
    )


class SuffixAutomaton:
    """A minimal suffix automaton that recognises every contiguous subsequence of a word sequence."""

    def __init__(self, words: Sequence[bytes]) -> None:
        # Per state: transitions, suffix link, longest substring length, and end position of the first occurrence.
        self._states = transitions, links, max_lengths, first_ends = (
            [{}],
            [-1],
            [0],
            [-1],
        )
        last = 0
        for position, word in enumerate(words):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            max_lengths.append(position + 1)
            first_ends.append(position)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                max_lengths.append(max_lengths[state] + 1)
                first_ends.append(first_ends[target])
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
                links[target] = clone
                target = clone
            links[last] = target

    def first_starts(self, words: Sequence[bytes], window_size: int) -> list[int]:
        """Return where each window of ``window_size`` words first starts in the indexed sequence, or -1 if absent."""
        transitions, links, max_lengths, first_ends = self._states
        starts, state, match_length = [], 0, 0
        for word in words:
            while (target := transitions[state].get(word)) is None and state:
                state = links[state]
                match_length = max_lengths[state]
            if target:
                state, match_length = target, match_length + 1
                # Follow the suffix link, since the trailing window may occur earlier than the full match does.
                if max_lengths[links[state]] >= window_size:
                    state, match_length = links[state], window_size
            starts.append(
                first_ends[state] - window_size + 1
                if match_length >= window_size
                else -1
            )
        return starts[window_size - 1 :]


class ReferenceShard:
    """A suffix automaton over one shard's distinct passages, with the corpus position of each word."""

    def __init__(self, passages: pa.Table, window_size: int) -> None:
        self._window = window_size
        ordered = passages.sort_by([(name, "ascending") for name in POSITION_COLUMNS])
        encoded = ordered["content"].combine_chunks().dictionary_encode()
        _, first_rows = np.unique(encoded.indices.to_numpy(), return_index=True)
        # The empty word never occurs in a text, so it is a sentinel that stops matches at passage boundaries.
        texts = [[*content.split(), b""] for content in encoded.dictionary.to_pylist()]
        self._automaton = SuffixAutomaton([word for words in texts for word in words])
        self._places = _places(
            ordered.select(POSITION_COLUMNS).take(first_rows),
            np.array([len(words) for words in texts]),
        )

    def matches(self, texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match texts, given with their corpus positions, against the automaton.

        Returns the window count per text, each window's first start in the automaton (or -1), and whether that
        occurrence precedes the window in the corpus.
        """
        encoded = texts["content"].combine_chunks().dictionary_encode()
        starts_by_text = [
            self._automaton.first_starts(text.split(), self._window)
            for text in encoded.dictionary.to_pylist()
        ]
        counts = np.array([len(starts) for starts in starts_by_text])
        content_ids = encoded.indices.to_numpy()
        first_starts = np.array(
            [start for starts in starts_by_text for start in starts], np.int64
        )
        first_starts = first_starts[
            concat_ranges(
                (np.cumsum(counts) - counts)[content_ids], counts[content_ids]
            )
        ]
        seen_earlier = np.zeros(len(first_starts), bool)
        tied = first_starts >= 0
        for reference_key, window_key in zip(
            self._places, _places(texts, counts[content_ids])
        ):
            seen_earlier |= tied & (reference_key[first_starts] < window_key)
            tied &= reference_key[first_starts] == window_key
        return counts[content_ids], first_starts, seen_earlier


def _places(texts: pa.Table, counts: np.ndarray) -> list[np.ndarray]:
    """Return the corpus positions of the first ``counts`` words of each text, as one array per position column."""
    doc_ids, versions, starts = (texts[name].to_numpy() for name in POSITION_COLUMNS)
    return [
        np.repeat(doc_ids, counts),
        np.repeat(versions, counts),
        concat_ranges(starts, counts),
    ]


def _match_shard(shard: pa.Table, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    _, first_starts, seen_earlier = ReferenceShard(shard, min_words).matches(shard)
    # Duplicate rows tie for the first position, so pick just one as the window's representative.
    candidates = np.flatnonzero(~seen_earlier)
    is_representative = np.zeros(len(first_starts), bool)
    is_representative[
        candidates[np.unique(first_starts[candidates], return_index=True)[1]]
    ] = True
    return seen_earlier, is_representative


def _match_against_reference(
    docs: DataFrame, reference: Passages, min_words: int, shard_words: int
) -> DataFrame:
    def build_automaton(shard: pa.Table) -> Columns:
        return [[pickle.dumps(ReferenceShard(shard, min_words))]]

    automata = map_shards(
        reference.rows,
        "route",
        reference.size // shard_words + 1,
        build_automaton,
        "shard binary",
    )
    shards = docs.sparkSession.sparkContext.broadcast(
        [pickle.loads(row.shard) for row in automata.collect()]
    )

    def find_spans(*columns: pa.Array) -> list[list[tuple[int, int]]]:
        texts = pa.table(list(columns), ["content", *POSITION_COLUMNS])
        counts = np.zeros(len(texts), int)
        seen_earlier = False
        for shard in shards.value:
            counts, _, seen_in_shard = shard.matches(texts)
            seen_earlier |= seen_in_shard
        masks_by_text = np.split(
            np.broadcast_to(seen_earlier, counts.sum()), np.cumsum(counts)[:-1]
        )
        return [
            _merge_windows(np.flatnonzero(mask), min_words) for mask in masks_by_text
        ]

    docs_with_spans = documents_to_passages(docs).withColumn(
        "spans",
        make_chunked_udf(find_spans, SPANS_SCHEMA)("content", *POSITION_COLUMNS),
    )
    return docs_with_spans.withColumn("doc_id", F.col("document.doc_id").cast("long"))


def _merge_windows(starts: np.ndarray, window_size: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into maximal spans. ``starts`` must be sorted."""
    is_span_start = np.diff(starts, prepend=-window_size - 1) > window_size
    return list(
        zip(
            starts[is_span_start].tolist(),
            (starts[np.roll(is_span_start, -1)] + window_size).tolist(),
        )
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[tuple[int, bytes]]:
    words = tokenise(texts, WORD_BYTE_CLASSES)
    results, offset = [], 0
    starts_by_text = np.split(words.starts, words.bounds[1:-1])
    for text, starts, text_spans in zip(
        texts.cast(pa.binary()).to_pylist(), starts_by_text, spans.to_pylist()
    ):
        bounds = np.append(starts - offset, len(text))[
            [word_index for span in text_spans for word_index in span.values()]
        ].tolist()
        results.append(
            (
                len(starts),
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
                ),
            )
        )
        offset += len(text)
    return results
