"""Test line deduplication against hand-computed results."""

import pytest

from starloom.llm.line_dedup import drop_frequent_lines
from tests.llm.corpora import make_edge_case_docs, table
from tests.support import to_multiset

BANNER = "é" * 39 + "a"


def test_keeps_frequent_line_only_for_largest_doc_id(spark):
    docs = [
        (1, f"{BANNER}\nfirst\n"),
        (2, f"second\n \t{'é' * 39}A\r"),
        (3, BANNER),
        (4, f"{BANNER}\n\n{BANNER}"),
        (5, f"{BANNER}\n{BANNER}"),
        (6, "É" * 39 + "a"),
        (None, f"{BANNER}\nunnamed"),
    ]
    result_df = drop_frequent_lines(table(spark, docs)).selectExpr(
        "doc_id", "n_lines", "size(dropped_lines)", "kept_text"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (1, 3, 1, "first\n"),
            (2, 2, 1, "second"),
            (3, 1, 1, ""),
            (4, 3, 2, ""),
            (5, 2, 0, docs[4][1]),
            (6, 1, 0, docs[5][1]),
            (None, 2, 1, "unnamed"),
        ]
    )


def test_keeps_short_and_infrequent_lines(spark):
    short_line_docs = [(doc_id, BANNER[1:]) for doc_id in range(10, 20)]
    infrequent_line_docs = [
        (doc_id, f"{BANNER}\n{BANNER}") for doc_id in (1, 2, 3, 4, 4, None, None)
    ]
    docs = short_line_docs + infrequent_line_docs + make_edge_case_docs()
    result_df = drop_frequent_lines(table(spark, docs)).select("doc_id", "kept_text")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, text or "") for doc_id, text in docs
    )


@pytest.mark.parametrize(("keep", "keepers"), [("smallest", [(0,)]), (None, [])])
def test_keep_option_controls_which_document_retains_line(spark, keep, keepers):
    result_df = drop_frequent_lines(
        table(spark, [(doc_id, BANNER) for doc_id in range(5)]), keep=keep
    )
    assert to_multiset(
        result_df.filter("kept_text != ''").select("doc_id")
    ) == to_multiset(keepers)
