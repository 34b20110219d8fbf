"""Test that checkpointed runs resume after a failure and never mix results from different stages or corpora."""

import pytest

from starloom.llm.runs import run_stages
from tests.support import to_multiset


@pytest.fixture
def folders(spark, tmp_path):
    spark.range(10).selectExpr("id AS doc_id", "string(id) AS text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path), str(tmp_path / "output")


def make_filter_step(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def stopping(spark, docs, data_dir):
    return docs.filter("assert_true(doc_id < 8, 'Forced stop') IS NULL")


def test_failed_run_resumes_after_last_completed_stage(spark, folders):
    with pytest.raises(Exception, match="Forced stop"):
        run_stages(
            spark,
            [("even", make_filter_step("doc_id % 2 = 0")), ("large", stopping)],
            *folders,
        )
    even, large = run_stages(
        spark, [("even", stopping), ("large", make_filter_step("doc_id > 4"))], *folders
    )
    assert (even.row_count, large.row_count) == (5, 2)
    assert to_multiset(spark.read.parquet(large.path)) == to_multiset(
        [(6, "6"), (8, "8")]
    )


def test_new_stage_reruns_downstream_stages(spark, folders):
    run_stages(
        spark,
        [("all", make_filter_step("true")), ("large", make_filter_step("doc_id > 4"))],
        *folders,
    )
    results = run_stages(
        spark,
        [
            ("none", make_filter_step("false")),
            ("large", make_filter_step("doc_id > 4")),
        ],
        *folders,
    )
    assert [stage.row_count for stage in results] == [0, 0]
    with pytest.raises(ValueError, match="choose another folder"):
        run_stages(spark, [], f"{folders[0]}/other", folders[1])
