"""Test customer clustering and matching against brute-force pairwise comparison and injected duplicates."""

import math
from datetime import date, timedelta
from itertools import combinations, pairwise
from random import Random

import pytest

from starloom.identity import matching, queries
from starloom.operators.components import with_component
from starloom.operators.similarity import build_fuzzy_edges, find_fuzzy_pairs
from starloom.plans.extracts import Extracts
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS
from tests import brute_force
from tests.support import to_multiset, make_df, physical_plan, sample_dir

PROFILE_SCHEMA = "node bigint, first_name string, last_name string, birthdate date, gender string, country string"


def _inject_typo(rng: Random, text: str, alphabet: str) -> str:
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(["", *alphabet])
        + text[position + rng.randrange(2) :]
    )


@pytest.mark.parametrize("links_per_task", [0, 50, 10_000])
def test_connected_components_of_long_chain_star_and_isolated_nodes(
    spark, links_per_task
):
    rng = Random(3)
    nodes = rng.sample(range(-(2**61), 2**61), 700)
    edges = [*pairwise(nodes[:300]), *((nodes[300], node) for node in nodes[300:500])]
    edges += [tuple(rng.choices(nodes[500:], k=2)) for _ in range(90)]
    nodes_df = make_df(spark, "node bigint", [(node,) for node in nodes])
    labelled_df = with_component(
        nodes_df,
        "node",
        make_df(spark, "a bigint, b bigint", edges * 2),
        links_per_task,
    )
    actual = brute_force.group_distinct_values(
        labelled_df.select("component", "node").collect()
    )
    assert actual == {
        min(component): component
        for component in brute_force.connected_components(nodes, edges)
    }


@pytest.mark.parametrize("small_block", [1, 1000])
def test_fuzzy_components_and_pairs_match_brute_force(spark, small_block):
    rng, alphabet = Random(4), "abcdefghé😀"
    # Synthetic words and typos. A shared prefix creates an oversized block for one of the three
    # segments, which forces pattern-based blocking.
    words = [
        "".join(rng.choices(alphabet, k=length))
        for length in [0, 1, 2, 3, 5, 7, 8, 9, 13, 40] * 3
    ]
    words += [
        "aa" + "".join(rng.choices("ijklmnopqrstuvwxyz😀", k=4)) for _ in range(50)
    ]
    for _ in range(3):
        words += [
            _inject_typo(rng, _inject_typo(rng, word, alphabet), alphabet)
            for word in rng.sample(words, 50)
        ]
    rows = [(node, node % 5 == 0, word) for node, word in enumerate(words)]
    expected = {
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and brute_force.edit_distance(a[2], b[2]) <= 2
    }
    edges = set(
        to_multiset(
            build_fuzzy_edges(
                make_df(spark, "node bigint, block boolean, text string", rows),
                small_block,
            )
        )
    )
    assert edges <= expected
    assert brute_force.connected_components(
        range(len(rows)), edges
    ) == brute_force.connected_components(range(len(rows)), expected)
    assert to_multiset(
        find_fuzzy_pairs(
            make_df(spark, "node bigint, block boolean, text string", rows), small_block
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("data", ["odd", "sample"])
def test_duplicate_clusters_match_brute_force(spark, odd_dir, data):
    data_dir = odd_dir if data == "odd" else sample_dir("sf0.01")
    read_silver = Extracts(spark, data_dir).silver
    customers = {
        row.cst_id: row
        for row in read_silver(CUSTOMERS).collect()
        if row.cst_firstname and row.cst_lastname
    }
    birthdates = brute_force.group_distinct_values(
        read_silver(DEMOGRAPHICS)
        .filter("bdate != '1900-01-01'")
        .select("cid", "bdate")
        .collect()
    )
    ids_by_birthdate = brute_force.group_distinct_values(
        (day, row.cst_id)
        for row in customers.values()
        for day in birthdates[row.cst_key]
    )

    def names_match(a, b):
        names = [
            (customers[a][name].lower(), customers[b][name].lower())
            for name in ("cst_firstname", "cst_lastname")
        ]
        return any(x == y for x, y in names) and all(
            x == y or brute_force.edit_distance(x, y) <= 2 for x, y in names
        )

    edges = [
        pair
        for ids in ids_by_birthdate.values()
        for pair in combinations(ids, 2)
        if names_match(*pair)
    ]
    expected = [
        (
            member,
            min(cluster),
            len(cluster),
            max(cluster, key=lambda n: (customers[n].cst_create_date or date.min, -n)),
        )
        for cluster in brute_force.connected_components(customers, edges)
        for member in cluster
        if len(cluster) > 1
    ]
    assert to_multiset(
        queries.duplicate_customer_clusters(spark, data_dir)
    ) == to_multiset(expected)


def _people_with_duplicates() -> list[list]:
    rng, alphabet = Random(5), "abcdefghiklmnoprstuz"
    # Synthetic profiles. A third have a default birthdate, and every tenth is duplicated with a typo or a null field.
    first_names, last_names = (
        ["".join(rng.choices(alphabet, k=7)) for _ in range(count)]
        for count in (300, 1500)
    )
    profiles = [
        [
            node,
            rng.choice(first_names),
            rng.choice(last_names),
            date(1970, 1, 1) + timedelta(rng.randrange(15_000) if node % 3 else 0),
            rng.choice(["male", "female"]),
            rng.choice(["chile", "japan", "norway", "peru"]),
        ]
        for node in range(3000)
    ]
    for original in profiles[::10]:
        duplicate = [original[0] + 10_000, *original[1:]]
        name_index = rng.choice([1, 2])
        duplicate[name_index] = _inject_typo(rng, duplicate[name_index], alphabet)
        if rng.random() < 0.4:
            duplicate[rng.randrange(1, 6)] = None
        profiles.append(duplicate)
    return profiles + [
        [node, None, None, None, None, None] for node in range(20_000, 20_050)
    ]


def test_duplicate_without_birthdate_is_queued_regardless_of_name_block_size(spark):
    profiles = _people_with_duplicates()
    block_sizes = (10, 11, 500)
    for size in block_sizes:
        name, days = [f"maria{size}" * 3, f"smith{size}" * 3], range(1, size)
        profiles += [
            [
                size * 10**5 + day,
                *name,
                date(1950, 1, 1) + timedelta(day),
                "female",
                "peru",
            ]
            for day in days
        ]
        profiles.append([size * 10**5, *name, None, "female", None])
    scored_df = matching.score_pairs(
        *matching.fit_model(make_df(spark, PROFILE_SCHEMA, profiles)),
        review_from=0.0005,
    )
    candidates_df = scored_df.filter(
        "customer_id_a % 100000 = 0 AND customer_id_a > 0 AND last_name_match = 'same'"
    )
    assert to_multiset(candidates_df.groupBy("customer_id_a").count()) == to_multiset(
        (size * 10**5, size - 1) for size in block_sizes
    )


def test_matching_finds_injected_duplicates_despite_typos_and_nulls(spark):
    fitted = matching.fit_model(
        make_df(spark, PROFILE_SCHEMA, _people_with_duplicates())
    )
    queue = matching.build_review_queue(matching.score_pairs(*fitted)).collect()
    true_matches = [
        row for row in queue if row.customer_id_b - row.customer_id_a == 10_000
    ]
    predicted_matches = [row for row in queue if row.decision == "match"]
    assert len(true_matches) >= 0.85 * 300
    assert (
        sum(row in true_matches for row in predicted_matches)
        >= 0.97 * len(predicted_matches)
        > 100
    )
    assert sum(row.match_probability for row in queue) == pytest.approx(
        len(true_matches), rel=0.15
    )
    assert any(row.birthdate_match is None for row in true_matches)
    assert all(row.customer_id_b < 20_000 for row in queue)


def test_scores_match_brute_force_with_typos_in_both_names_and_null_birthdate(spark):
    rng, alphabet = Random(6), "abcdefghiklmnoprstuz"
    # Synthetic profiles. Every fifth is duplicated with a typo in each name, usually with a null birthdate.
    profiles = []
    for node in range(1000, 1250):
        names = ["".join(rng.choices(alphabet, k=7)) for _ in range(2)]
        birthdate = date(1970, 1, 1) + timedelta(node)
        attributes = [
            rng.choice(["male", "female", None]),
            rng.choice(["chile", "japan", "peru"]),
        ]
        profiles.append([node, *names, birthdate, *attributes])
        if node % 5 == 0:
            typos = [_inject_typo(rng, name, alphabet) + "x" for name in names]
            profiles.append(
                [
                    node + rng.choice([-1000, 1000]),
                    *typos,
                    None if node % 3 else birthdate,
                    *attributes,
                ]
            )
    features_df, model = matching.fit_model(make_df(spark, PROFILE_SCHEMA, profiles))

    def compute_match_probability(a, b):
        odds = math.exp(model.log_prior)
        for field, m_probs in model.same_person.items():
            if a[field] is None or b[field] is None:
                continue
            if a[field] == b[field]:
                odds *= m_probs["same"] * model.filled[field] / a[f"{field}_holders"]
            else:
                is_close = (
                    "close" in m_probs
                    and brute_force.edit_distance(a[field], b[field]) <= 2
                )
                level = "close" if is_close else "different"
                odds *= m_probs[level] / model.strangers[field][level]
        return odds / (1 + odds)

    scores = {
        (a.node, b.node): compute_match_probability(a, b)
        for a, b in combinations(features_df.orderBy("node").collect(), 2)
    }
    actual = matching.score_pairs(features_df, model).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        pair for pair, score in scores.items() if score >= 0.1
    )
    assert all(
        row.match_probability == pytest.approx(scores[row[:2]]) for row in actual
    )
    assert sum(row[2:5] == ("close", "close", None) for row in actual) >= 30


def test_review_queue_is_well_formed_on_edge_cases(spark, odd_dir):
    queue = queries.probabilistic_customer_matching(spark, odd_dir).collect()
    assert len({row[:2] for row in queue}) == len(queue)
    assert all(
        row.customer_id_a < row.customer_id_b and 0.1 <= row.match_probability <= 1
        for row in queue
    )


def test_candidates_are_not_broadcast_even_when_files_are_small(spark, written_plans):
    fitted = matching.fit_model(
        make_df(spark, PROFILE_SCHEMA, _people_with_duplicates()[:60])
    )
    written_plans.clear()
    block_df = make_df(
        spark,
        "block int, text string, node bigint",
        [(0, f"aa{node}", node) for node in range(40)],
    )
    plans = [
        physical_plan(matching.score_pairs(*fitted)),
        physical_plan(find_fuzzy_pairs(block_df, small_block=2)),
    ]
    assert not any("Broadcast" in plan for plan in [*plans, *written_plans])
