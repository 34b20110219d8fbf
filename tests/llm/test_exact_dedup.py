"""Test exact deduplication against a dictionary-based reference."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.exact_dedup import exact_duplicates
from starloom.llm.radix_trie import RadixTrie
from starloom.sources.scratch import Workspace
from tests.llm.corpora import make_edge_case_docs, prose, table
from tests.support import to_multiset


def expected_rows(docs, fold_case, select_id):
    groups = defaultdict(list)
    for doc_id, text in docs:
        content = (text or "").encode()
        groups[content.lower() if fold_case else content].append(doc_id)
    for content, ids in groups.items():
        canonical_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(ids):
            yield doc_id, canonical_id, len(ids), i == ids.index(canonical_id), sha256(
                content
            ).digest()


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\0", max_size=7).map(str.encode)))
def test_trie_behaves_like_dict(keys):
    trie, reference = RadixTrie(), {}
    for value, key in enumerate(keys):
        assert trie.setdefault(key, value) == reference.setdefault(key, value)
    assert sorted(trie.items()) == sorted(reference.items())


@pytest.mark.parametrize(
    ("fold_case", "keep", "choose"), [(False, "smallest", min), (True, "largest", max)]
)
def test_keeps_one_row_per_duplicate_group(spark, fold_case, keep, choose):
    docs = [
        *enumerate(["Tent", "tENT", "Tent ", "Ten", "É", "é", *["crowd"] * 300]),
        *make_edge_case_docs(),
    ]
    result_df = exact_duplicates(table(spark, docs), fold_case=fold_case, keep=keep)
    assert to_multiset(result_df) == to_multiset(expected_rows(docs, fold_case, choose))


def test_spilled_subtrees_are_deduplicated_in_later_passes(spark, monkeypatch):
    passes, measured = [], Workspace.measured
    monkeypatch.setattr(
        Workspace,
        "measured",
        lambda *args, **kwargs: passes.append(1) or measured(*args, **kwargs),
    )
    docs = [(doc_id, prose(doc_id % 30, 10)) for doc_id in range(36)]
    assert to_multiset(
        exact_duplicates(table(spark, docs), trie_bytes=3000)
    ) == to_multiset(expected_rows(docs, False, min))
    assert len(passes) > 2
