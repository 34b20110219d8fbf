"""Tokenize raw documents for training after removing toxic text, boilerplate, near duplicates and benchmark leaks."""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import stages
from starloom.llm.documents import read_table
from starloom.llm.runs import run_stages
from starloom.session import build_session
from starloom.sources.scratch import Workspace, written

STAGES = [
    ("toxicity", stages.without_toxic),
    ("line_dedup", stages.without_frequent_lines),
    ("simhash_near_dedup", stages.without_near_duplicates),
    ("benchmark_decontamination", stages.without_benchmark_leaks),
    ("bpe_encoding", stages.as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in upstream_stages:
            docs = workspace.written(stage(spark, docs, sf_dir))
        return written(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline into a persistent output directory and print each stage's row count and path."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output_dir",
        help="where the results go; name that of a stopped run to go on with it",
    )
    args = parser.parse_args()
    for stage in run_stages(build_session(), STAGES, args.data_dir, args.output_dir):
        print(stage.name, stage.row_count, stage.path, sep="\t")


if __name__ == "__main__":
    main()
