"""Test license scanning against a brute-force window search, using notices embedded in synthetic text."""

import math
import random
import re

from starloom.llm.license_templates import LICENSE_NOTICES
from starloom.llm.licenses import WINDOW_SCALE, scan_licenses
from starloom.sources import scratch
from tests.llm.corpora import make_edge_case_docs, prose, table
from tests.support import to_multiset, physical_plan

NOTICES = [(name, text) for name, texts in LICENSE_NOTICES.items() for text in texts]


def shingles(text: str) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def max_containment(notice: str, text: str) -> float:
    notice_shingles = set(shingles(notice))
    text_shingles = shingles(text)
    stride = 2 ** math.ceil(math.log2(len(shingles(notice)) * WINDOW_SCALE))
    windows = (
        text_shingles[start : start + 2 * stride]
        for start in range(0, len(text_shingles), stride)
    )
    return max(len(notice_shingles.intersection(window)) for window in windows) / len(
        notice_shingles
    )


def test_each_notice_matches_only_its_own_license(spark):
    docs = [
        (n, f"{prose(n, n)}\n# {text.upper()} {prose(-n, 20)}")
        for n, (_, text) in enumerate(NOTICES)
    ]
    rows = (
        scan_licenses(table(spark, docs + make_edge_case_docs()))
        .select("doc_id", "licenses")
        .collect()
    )
    expected = [(n, name) for n, (name, _) in enumerate(NOTICES)] + [
        (doc_id,) for doc_id, _ in make_edge_case_docs()
    ]
    assert to_multiset((doc_id, *licenses) for doc_id, licenses in rows) == to_multiset(
        expected
    )


def test_banding_finds_all_windows_meeting_containment_threshold(spark):
    rng, docs = random.Random(1), []
    for doc_id in range(200):
        words = rng.choice(NOTICES)[1].split()
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["oops"]
        docs.append(
            (
                doc_id,
                f"{prose(doc_id, rng.randint(3, 99))} {' '.join(words)} {rng.choice(NOTICES)[1]}",
            )
        )
    result_df = scan_licenses(table(spark, docs)).selectExpr(
        "doc_id", "inline(matches)"
    )
    all_scores = (
        (doc_id, name, max_containment(notice, text))
        for doc_id, text in docs
        for name, notice in NOTICES
    )
    assert to_multiset(
        result_df.select("doc_id", "license", "containment")
    ) == to_multiset(row for row in all_scores if row[2] >= 0.8)


def test_reports_match_offsets_for_null_and_duplicate_ids(spark):
    text = f"{prose(1, 20_000)} Shared under the Tent Pact! {prose(2, 5)}"
    result_df = scan_licenses(
        table(spark, [(None, text), (1, text), (1, text), (1, "other")]),
        {"Tent": ["the tent pact"]},
    )
    expected = [(doc_id, "Tent", 1.0, 20_002, 20_004) for doc_id in (None, 1, 1)]
    assert to_multiset(
        result_df.selectExpr("doc_id", "inline(matches)")
    ) == to_multiset(expected)


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch):
    dfs = []
    monkeypatch.setattr(
        "starloom.llm.licenses.written",
        lambda df: dfs.append(df) or scratch.written(df),
    )
    dfs.append(scan_licenses(table(spark, [(1, "All rights reserved.")])))
    assert not re.search("Python|Pandas|Arrow", "".join(map(physical_plan, dfs)))
