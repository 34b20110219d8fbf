"""Test the toxicity language models for correctness and held-out accuracy. All insults are synthetic."""

from itertools import islice, product

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.arrays import flatten_texts
from starloom.llm.documents import read_table
from starloom.llm.kneser_ney import fit_class_models
from starloom.llm.toxicity import fit_toxicity, toxicity_scores
from tests.llm.corpora import insulting, make_edge_case_docs, prose, table
from tests.support import to_multiset, make_df, sample_dir

LABELS_SCHEMA = "doc_id long, toxic int"


def fit_models_from_counts(counts: dict[str, tuple[int, int]]):
    return fit_class_models(
        *flatten_texts(pa.array(list(counts))), np.array(list(counts.values()))
    )


@pytest.mark.parametrize(
    "context", [b" ", b" te", b" zorb", b"zorba", b"ntpol", b"never"]
)
def test_model_probabilities_sum_to_one_in_each_context(context):
    models = fit_models_from_counts(
        {
            "tent": (900, 90),
            "tenth": (1, 0),
            "tentpole": (40, 5),
            "zorbas": (0, 30),
            "a": (70, 9),
        }
    )
    ngrams = int.from_bytes(context) * 256 + np.arange(1, 256)
    assert np.exp(models.log_likelihoods(ngrams)).sum(axis=0) == pytest.approx(
        [1, 1], abs=0.004
    )


def test_probability_matches_hand_computed_value():
    # One of the four distinct byte bigrams ends in "a", and there are three distinct final bytes.
    unigram_prob = (1 - 0.75) / 4 + 3 * 0.75 / 4 / 256
    expected = (3 - 0.75) / 4 + 2 * 0.75 / 4 * unigram_prob
    log_probs = fit_models_from_counts({"a": (2, 1), "b": (0, 1)}).log_likelihoods(
        np.array([int.from_bytes(b" a")])
    )
    assert np.exp(log_probs[0]) == pytest.approx([expected, expected], rel=1e-5)


def test_log_likelihood_ratio_of_rare_insult_increases_with_count():
    ngrams = np.array([int.from_bytes(b" zorb "[:end]) for end in range(2, 7)])
    models = (
        fit_models_from_counts({"tent": (900, 90), "zone": (50, 5), "zorb": (0, count)})
        for count in range(1, 5)
    )
    log_ratios = [
        model.log_likelihoods(ngrams).sum(axis=0) @ [-1, 1] for model in models
    ]
    assert (np.diff([0, *log_ratios]) > 0).all() and log_ratios[-1] > 1


def test_predicts_held_out_labels(spark):
    data_dir = sample_dir("sf0.1")
    scored_df = queries.toxicity(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    counts = to_multiset(scored_df.filter("held_out").select("toxic", "predicted"))
    assert (
        counts[1, 1] > 0.7 * (counts[1, 1] + counts[1, 0])
        and counts[0, 1] < 0.01 * counts[0, 0]
    )


def test_detects_unseen_toxic_documents_among_edge_cases(spark):
    train_docs = [
        (doc_id, (prose if doc_id % 4 else insulting)(doc_id, 100))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels += [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
        (777, 1),
        (9000, 0),
        (9005, 0),
        (9006, 0),
        (9007, 0),
    ]
    model = fit_toxicity(
        table(spark, train_docs + make_edge_case_docs()),
        make_df(spark, LABELS_SCHEMA, labels),
        docs_per_class=120,
    )
    toxic_docs = [(1, insulting(501, 60)), (None, insulting(502, 30_000).upper())]
    rows = toxicity_scores(
        table(spark, toxic_docs + make_edge_case_docs()), model
    ).collect()
    assert len(rows) == 2 + len(make_edge_case_docs()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert to_multiset(
        (row.doc_id, row.document.text) for row in rows if row.is_toxic
    ) == to_multiset(toxic_docs)


def test_model_covers_every_training_word(spark):
    words = [
        *map("".join, islice(product("abcdefghijkl", repeat=5), 210_000)),
        "z" * 300,
    ]
    docs = table(spark, [(doc_id, " ".join(words[doc_id::6])) for doc_id in range(6)])
    model = fit_toxicity(
        docs,
        make_df(spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(6)]),
    )
    prefix_ngrams = [int.from_bytes(f" {word[:5]}".encode()) for word in words]
    assert np.isin(prefix_ngrams, model.models.value.grams).sum() == len(words)


def test_empty_labels_flag_no_documents(spark):
    docs = table(spark, make_edge_case_docs())
    scores = toxicity_scores(
        docs, fit_toxicity(docs, make_df(spark, LABELS_SCHEMA, []))
    )
    assert scores.filter("NOT is_toxic").count() == len(make_edge_case_docs())
