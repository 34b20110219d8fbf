"""Pipeline stages that turn raw documents into training tokens.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the other tables. All
but the last preserve their input columns, whatever their names. Null text is treated as empty, empty input produces
empty output, and null or duplicate ids are handled as documented by the stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe
from starloom.llm.decontamination import find_leaks
from starloom.llm.documents import to_corpus, read_table
from starloom.llm.line_dedup import drop_frequent_lines
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.toxicity import fit_toxicity, toxicity_scores


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the labelled data in ``data_dir``. Documents with no words are kept."""
    model = fit_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return toxicity_scores(docs, model).filter("NOT is_toxic").select("document.*")


def without_frequent_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and update ``n_chars`` if present. No rows are dropped."""
    cleaned = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    document = F.when(F.size("dropped_lines") > 0, cleaned).otherwise(F.col("document"))
    return (
        drop_frequent_lines(docs, min_length=40, min_docs=5)
        .select(document.alias("document"))
        .select("document.*")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``data_dir``, or any of an item's long lines.

    Lines are matched too because boilerplate removal may already have stripped parts of a widely quoted item.
    """
    flagged = find_leaks(
        docs, read_table(spark, data_dir, "benchmark"), min_line_length=40
    )
    return flagged.filter("NOT is_contaminated").select("document.*")


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips`` (decoding restores the text) for each row."""
    encoded = to_corpus(docs).withColumn(
        "tokens", bpe.round_trip("text", bpe.load_default_vocabulary(spark))
    )
    return encoded.selectExpr(
        "doc_id",
        "tokens.ids AS token_ids",
        "bigint(size(tokens.ids)) AS n_tokens",
        "tokens.decoded = binary(text) AS round_trips",
    )
