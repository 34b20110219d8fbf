"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from starloom.llm.simhash import drop_near_duplicates, near_duplicates
from tests.llm.corpora import make_edge_case_docs, prose, table
from tests.support import to_multiset


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_near_duplicate_chains() -> list[tuple[int | None, str | None]]:
    """Build chains of near-duplicate documents through successive one-word edits, plus edge cases."""
    rng = random.Random(3)
    texts = ["two words", "TWO\twords", "É", "é"]
    for seed in range(6):
        words = prose(seed, 600).split()
        for _ in range(30):
            words[rng.randrange(600)] = "edit"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_docs()]


@pytest.mark.parametrize(
    ("radius", "sizes"),
    [(2, {}), (2, {"tile_size": 3, "bucket_size": 8}), (4, {"bucket_size": 1})],
)
def test_clusters_match_pairwise_comparison(spark, radius, sizes):
    fingerprints = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in make_near_duplicate_chains()
    ]
    clusters = {value: {value} for _, value in fingerprints}
    for left, right in combinations(clusters, 2):
        if (left ^ right).bit_count() <= radius:
            clusters.update(
                dict.fromkeys(merged := clusters[left] | clusters[right], merged)
            )
    expected = [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in fingerprints
                    if other in clusters[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]
    rows = near_duplicates(
        table(spark, make_near_duplicate_chains()), radius=radius, **sizes
    ).collect()
    assert max(map(len, clusters.values())) > 5
    assert to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == to_multiset(expected)


def test_keeps_exactly_one_row_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(table(spark, make_edge_case_docs())).select(
        "doc_id"
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        zip([9000, 9003, 9004, 9005, 9006, 9007, 9008, 9008, None, -(2**63)])
    )
