"""Test the held-out accuracy and sampling distribution of importance resampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.documents import read_table
from starloom.llm.quality import fit_log_ratios, resample
from tests.llm.corpora import make_edge_case_docs, table
from tests.support import to_multiset, sample_dir


def test_selects_high_quality_held_out_documents(spark):
    docs, labels = (
        read_table(spark, sample_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    target = docs.join(
        labels.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id", "semi"
    )
    held_out = resample(docs, fit_log_ratios(docs, target), 0.86).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    selection_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.95 and selection_rates[0] < 0.25


def test_samples_documents_in_proportion_to_weight(spark):
    # With a ratio of 2 per feature, one token has weight 2, and two tokens plus their bigram have weight 8.
    docs = table(
        spark, [(doc_id, "a b" if doc_id % 2 else "a") for doc_id in range(20_000)]
    )
    counts_df = (
        resample(docs, np.full(16, np.log(2)), 0.03)
        .filter("selected")
        .groupBy("n_features")
        .count()
    )
    counts = dict(counts_df.collect())
    assert counts[1] + counts[3] == 600 and counts[3] / 600 == pytest.approx(
        0.8, abs=0.05
    )


def test_selects_exact_top_k_regardless_of_partitioning(spark):
    docs = table(spark, make_edge_case_docs())
    ratios = fit_log_ratios(docs, docs.filter("doc_id = 9005"))
    first, second = (
        resample(docs.repartition(num_partitions), ratios, 0.4)
        .drop("document")
        .collect()
        for num_partitions in (1, 5)
    )
    assert to_multiset(first) == to_multiset(second) and len(first) == len(
        make_edge_case_docs()
    )
    distinct_rows = sorted(set(first), key=lambda row: -row.draw)
    assert [(row.rank, row.selected) for row in distinct_rows] == [
        (rank, rank <= 6) for rank in range(1, 16)
    ]
    assert {row.log_weight for row in first if row.doc_id in (9000, 9001, 9002)} == {0}


def test_empty_target_yields_zero_log_ratios(spark):
    assert fit_log_ratios(
        table(spark, make_edge_case_docs()), table(spark, [])
    ) == pytest.approx(0)
