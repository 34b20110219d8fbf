"""Test byte-level and word-level substring deduplication against brute-force sliding-window references."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import passages
from starloom.llm.suffix_arrays import TieredSuffixIndex, remove_repeated_bytes
from starloom.llm.suffix_automata import SuffixAutomaton, remove_repeated_words
from tests.llm.corpora import make_edge_case_docs, prose, positions_to_spans, table
from tests.support import to_multiset

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, max_examples=300)


def make_overlapping_docs() -> list[tuple[int | None, str | None]]:
    """Build documents with passages of varying length repeated within and across them, plus edge cases."""
    rng = random.Random(7)
    source_words = prose(0, 400).split()

    def make_passage(seed: int) -> str:
        start = rng.choice([0, rng.randrange(300)])
        return (
            " ".join(source_words[start : start + rng.randint(5, 110)])
            + f" {prose(seed, rng.randint(0, 30))}"
        )

    texts = [
        rng.choice([" ", "\n", " \t "]).join(make_passage(3 * n + k) for k in (1, 2, 3))
        for n in range(60)
    ]
    texts += [
        "ab " * 140,
        "c " * 21,
        "d" * 400,
        "e" * 401,
        f"{prose(500, 90)} and {prose(500, 90)}",
    ]
    return [*enumerate(texts), *make_edge_case_docs()]


def expected_bytes(docs, length):
    contents = [(text or "").encode() for _, text in docs]
    counts = Counter(
        content[i : i + length]
        for content in contents
        for i in range(len(content) - length + 1)
    )
    for (doc_id, _), content in zip(docs, contents):
        duplicate_mask = np.zeros(len(content), bool)
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                duplicate_mask[i : i + length] = True
        kept_bytes = np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(
            content
        ), duplicate_mask.sum(), kept_bytes, *positions_to_spans(
            np.flatnonzero(duplicate_mask).tolist()
        )


def expected_words(docs, length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        words, duplicate_positions = (text or "").encode().split(), set()
        for i in range(len(words) - length + 1):
            if (window := tuple(words[i : i + length])) in seen:
                duplicate_positions.update(range(i, i + length))
            seen.add(window)
        kept_text = b" ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(duplicate_positions),
            kept_text,
            *positions_to_spans(duplicate_positions),
        )
    return [results[doc] for doc in docs]


@HYPOTHESIS_SETTINGS
@given(
    st.text("a\0é", min_size=12, max_size=60).map(str.encode),
    st.integers(1, 12),
    st.integers(1, 9),
)
def test_tiered_index_flags_all_repeats_and_keeps_levels_sorted_and_compacted(
    data, length, batch_size
):
    index = TieredSuffixIndex(np.frombuffer(data, np.uint8), length)
    starts = np.arange(len(data) - length + 1)
    batches = np.split(starts, range(batch_size, len(starts), batch_size))
    for batch in batches:
        index.add(batch)
    windows = [data[start : start + length] for start in starts]
    assert index.repeated[starts].tolist() == [
        windows.count(window) > 1 for window in windows
    ]
    assert len(index.levels) == len(batches).bit_count()
    for level in index.levels:
        assert [windows[start] for start in level.starts] == sorted(
            windows[start] for start in level.starts
        )


@HYPOTHESIS_SETTINGS
@given(st.text("abc", max_size=50), st.text("abcd", max_size=50), st.integers(1, 6))
def test_automaton_finds_first_occurrence_of_each_window(reference, text, window_size):
    expected = [
        reference.find(text[i : i + window_size])
        for i in range(len(text) - window_size + 1)
    ]
    assert SuffixAutomaton(reference).first_starts(text, window_size) == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"crowd": 3, "batch_suffixes": 100}], ids=["plain", "crowded"]
)
def test_byte_dedup_removes_all_occurrences(spark, sizes):
    rows = remove_repeated_bytes(
        table(spark, make_overlapping_docs()), **sizes
    ).collect()
    actual = (
        (row.doc_id, row.n_bytes, row.n_removed, row.kept_bytes, *map(tuple, row.spans))
        for row in rows
    )
    assert to_multiset(actual) == to_multiset(
        expected_bytes(make_overlapping_docs(), 400)
    )


def test_byte_span_can_split_multibyte_character(spark):
    result_df = remove_repeated_bytes(
        table(spark, [(1, "abcdefghé"), (2, "abcdefghè")]), min_bytes=9
    )
    assert to_multiset(result_df.select("doc_id", "kept_bytes")) == to_multiset(
        [(1, b"\xa9"), (2, b"\xa8")]
    )


@pytest.mark.parametrize(
    "sizes",
    [
        {"shard_words": 3000, "crowd": 3},
        {"broadcast_words": 0},
        {"broadcast_words": 0, "crowd": 3},
    ],
    ids=["broadcast", "routed", "crowded"],
)
def test_word_dedup_keeps_only_first_occurrence(spark, sizes):
    rows = remove_repeated_words(
        table(spark, make_overlapping_docs()), **sizes
    ).collect()
    actual = (
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            b" ".join(row.kept_text.encode().split()),
            *map(tuple, row.spans),
        )
        for row in rows
    )
    assert to_multiset(actual) == to_multiset(
        expected_words(make_overlapping_docs(), 20)
    )


def test_word_dedup_preserves_whitespace(spark):
    result_df = remove_repeated_words(
        table(spark, [(1, "a b c"), (2, " x\n\na b  c y\tz\n")]), min_words=3
    )
    assert to_multiset(result_df.select("doc_id", "kept_text")) == to_multiset(
        [(1, "a b c"), (2, " x\n\ny\tz\n")]
    )


def test_boilerplate_is_spread_across_shards_and_pruned_before_reshuffle(
    spark, monkeypatch
):
    shard_stats, map_shards = [], passages.map_shards

    def map_shards_spy(df, key, *args):
        shard_stats.append(
            df.groupBy(key).count().agg(F.max("count"), F.sum("count")).first()
        )
        return map_shards(df, key, *args)

    monkeypatch.setattr(passages, "map_shards", map_shards_spy)
    docs = [
        (n, f"{prose(n, 40)} {prose(0, 90)} {prose(n + 1000, 40)}")
        for n in range(1, 301)
    ]
    result_df = remove_repeated_bytes(table(spark, docs), crowd=20).select(
        "doc_id", "n_bytes", "n_removed", "kept_bytes"
    )
    assert to_multiset(result_df) == to_multiset(
        row[:4] for row in expected_bytes(docs, 400)
    )
    assert len(shard_stats) > 1 and all(
        max_rows <= 40 and total_rows <= 2 * shard_stats[0][1]
        for max_rows, total_rows in shard_stats
    ), shard_stats
