"""Test the corpus queries on sample data and empty tables, and the pipeline on synthetic cases."""

from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from starloom.llm import queries, sql
from starloom.llm.documents import read_table
from starloom.sources.scratch import written
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    insulting,
    make_edge_case_docs,
    prose,
    table,
)
from tests.llm.test_bpe import both, pack_token_ids
from tests.llm.test_repeats import expected_bytes
from tests.support import to_multiset, make_df, sample_dir

QUERIES = [
    queries.line_dedup,
    queries.benchmark_decontamination,
    queries.bpe_round_trip,
    queries.exact_dedup,
    queries.license_scan,
    queries.quality_resampling,
    queries.toxicity,
    queries.suffix_array_dedup,
    queries.substring_dedup,
    queries.simhash_near_dedup,
    corpus_pipeline.run,
]
SCHEMAS = {
    "documents": "doc_id long, text string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(spark: SparkSession, data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, tables.get(name, [])).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def sample_docs(spark: SparkSession, scale: str) -> list[tuple[int, str]]:
    return (
        read_table(spark, sample_dir(scale), "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_dedup, sql.LINE_DEDUP),
        (queries.exact_dedup, sql.EXACT_DEDUP),
        (queries.substring_dedup, sql.SUBSTRING_DEDUP),
    ],
    ids=["lines", "exact", "substrings"],
)
def test_query_matches_reference_sql(spark, query, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir('sf0.01')}/documents.parquet").create_view(
        "documents"
    )
    actual = query(spark, sample_dir("sf0.01")).toArrow()
    expected = pa.table(connection.sql(statement))
    assert (
        actual.sort_by("doc_id").to_pylist() == expected.sort_by("doc_id").to_pylist()
    )


def test_token_digests_match_tiktoken(spark):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sample_docs(spark, "sf0.01")
        for ids in [both()[1].encode_ordinary(text)]
    ]
    assert to_multiset(
        queries.bpe_round_trip(spark, sample_dir("sf0.01"))
    ) == to_multiset(expected)


def test_suffix_array_dedup_digests_match_brute_force(spark):
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, kept_bytes, *spans in expected_bytes(
            sample_docs(spark, "sf0.001"), 400
        )
    ]
    assert to_multiset(
        queries.suffix_array_dedup(spark, sample_dir("sf0.001"))
    ) == to_multiset(expected)


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("no_documents"))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, no_documents, query):
    assert query(spark, no_documents).collect() == []


def test_each_stage_removes_expected_content_and_preserves_columns(spark, tmp_path):
    banner, item = prose(700, 12), prose(701, 30)
    train_docs = [
        (n, (prose if n % 4 else insulting)(n, 100), None) for n in range(200)
    ]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(200)]
    data_dir = write_corpus(
        spark, tmp_path, documents=train_docs, labels=labels, benchmark=[(1, item)]
    )
    test_docs = [(n, f"{banner}\n{prose(600 + n, 80)}") for n in range(1, 6)]
    test_docs += [
        (6, insulting(606, 80)),
        (7, prose(601, 80).replace("k", "K")),
        (8, f"{prose(608, 80)} {item}"),
    ]
    docs = table(spark, test_docs + make_edge_case_docs()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    ids_by_stage = []
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir))
        rows = docs.collect()
        assert docs.dtypes == expected_dtypes and all(
            row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
        )
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        ids_by_stage.append(
            sorted(row.doc_id for row in rows if row.doc_id in range(9))
        )
    assert ids_by_stage == [
        [1, 2, 3, 4, 5, 7, 8],
        [1, 2, 3, 4, 5, 7, 8],
        [1, 2, 3, 4, 5, 8],
        [1, 2, 3, 4, 5],
    ]
    assert [row.doc_id for row in rows if banner in (row.text or "")] == [5] and len(
        rows
    ) == 5 + 10

    tokenized_rows = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    expected = (
        (row.doc_id, True, *both()[1].encode_ordinary(row.text or "")) for row in rows
    )
    assert to_multiset(
        (row.doc_id, row.round_trips, *row.token_ids) for row in tokenized_rows
    ) == to_multiset(expected)
