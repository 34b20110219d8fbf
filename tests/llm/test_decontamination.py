"""Test benchmark matching against a dynamic-programming edit distance reference."""

import math
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.decontamination import ItemIndex, fewest_edits, find_leaks
from tests.brute_force import edit_distance
from tests.llm.corpora import make_edge_case_docs, prose, table
from tests.support import to_multiset, make_df


def reference_min_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abé", min_size=1, max_size=90), st.text("abéz", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert fewest_edits(pattern, text) == reference_min_edit_distance(pattern, text)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.text("ab", min_size=4, max_size=16), max_size=6),
    st.text("ab", min_size=10, max_size=80),
    st.sampled_from([0, 0.1, 0.25, 0.6]),
)
def test_finds_all_matches_within_edit_threshold(items, text, error_rate):
    distances = [
        (item_id, reference_min_edit_distance(item, text))
        for item_id, item in enumerate(items)
    ]
    expected = [
        (n, False, edits)
        for n, edits in distances
        if edits <= math.floor(error_rate * len(items[n]))
    ]
    assert sorted(ItemIndex(enumerate(items), error_rate, 1).leaks(text)) == expected


@pytest.mark.parametrize("shard_chars", [10_000, 150])
def test_finds_copied_reformatted_and_edited_items(spark, shard_chars):
    first, second = prose(1, 30), prose(2, 30)
    items = [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, "one")]
    docs = [
        (1, f"{prose(11, 50)} {first} {prose(12, 50)}"),
        (2, first.upper().replace(" ", " —\n")),
        (3, f"{prose(13, 30_000)} {first[:40]}qq{first[40:]}"),
        (4, first[: len(first) // 2]),
        (None, f"{first} {second}"),
    ]
    benchmark = make_df(spark, "item_id long, text string", items)
    rows = find_leaks(
        table(spark, docs + make_edge_case_docs()), benchmark, shard_chars=shard_chars
    ).collect()
    assert len(rows) == len(docs + make_edge_case_docs())
    assert to_multiset(
        (row.doc_id, *map(tuple, row.leaks)) for row in rows if row.is_contaminated
    ) == to_multiset(
        [
            (1, (1, False, 0)),
            (2, (1, False, 0)),
            (3, (1, False, 2)),
            (None, (None, False, 0), (1, False, 0)),
        ]
        + [(9003, (5, False, 0))]
    )


def test_short_items_match_only_at_word_boundaries():
    # Synthetic questions, and synthetic texts that quote or misspell them.
    index = ItemIndex(
        [(1, "帐篷有几根杆？"), (2, "Who pitched it?"), (3, "one"), (4, "?!")], 0.1, 20
    )
    texts = [
        "他问帐篷有几根杆呢",
        "Straße: WHO pitched\nit",
        "So who piched it?",
        "Just one!",
        "someone on earth?!",
    ]
    assert list(map(index.leaks, texts)) == [
        [(1, False, 0)],
        [(2, False, 0)],
        [(2, False, 1)],
        [(3, False, 0)],
        [],
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.text("ab", min_size=1, max_size=19),
    st.lists(st.text("ab", min_size=1, max_size=5), min_size=1, max_size=10),
    st.sampled_from([0, 0.1, 0.25, 0.6]),
)
def test_short_item_matches_only_word_ngrams_within_edit_threshold(
    item, words, error_rate
):
    ngrams = (
        "".join(words[start:end])
        for start, end in combinations(range(len(words) + 1), 2)
    )
    edits = min(edit_distance(item, ngram) for ngram in ngrams)
    expected = (
        [(1, False, edits)] if edits <= math.floor(error_rate * len(item)) else []
    )
    assert ItemIndex([(1, item)], error_rate, 20).leaks(" ".join(words)) == expected


def test_detects_partial_leak_from_long_line():
    lines = [prose(1, 12), prose(2, 30), prose(3, 4)]
    index = ItemIndex([(7, "\n".join(lines))], 0.1, 20, min_line_length=40)
    texts = [" ".join(lines), f"{lines[0]}\n{lines[2]}", lines[2]]
    assert list(map(index.leaks, texts)) == [[(7, False, 0)], [(7, True, 0)], []]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_leaks(
        table(spark, make_edge_case_docs()),
        make_df(spark, "item_id long, text string", []),
    )
    assert result_df.filter("NOT is_contaminated").count() == len(make_edge_case_docs())


@pytest.mark.parametrize("shard_chars", [150, 10**6], ids=["apart", "together"])
def test_duplicate_item_ids_return_best_match_regardless_of_sharding(
    spark, shard_chars
):
    first, second = prose(1, 30), prose(2, 30)
    items = make_df(spark, "item_id long, text string", [(7, first), (7, f"q{second}")])
    docs = table(
        spark, [(1, f"{first} {second}"), (None, second), (None, second), (2, None)]
    )
    rows = find_leaks(docs, items, shard_chars=shard_chars).collect()
    expected = [(1, (7, False, 0)), (None, (7, False, 1)), (None, (7, False, 1)), (2,)]
    assert to_multiset(
        (row.doc_id, *map(tuple, row.leaks)) for row in rows
    ) == to_multiset(expected)
