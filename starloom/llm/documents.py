"""Common document schema and helpers for the corpus operators.

Operators read two columns: the integer ``doc_id`` and ``text``, where null is treated as empty. Other columns may have
any name, because the entire input row is nested in the ``document`` struct. Select ``document.*`` from a result to
recover the input columns; otherwise Spark prunes them.

Ids are not necessarily unique, so results are joined to their rows on the id and ``version``, a hash of the text.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["doc_id", "version"]
# Word delimiters: space, and the characters from tab through carriage return.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def to_corpus(docs: DataFrame) -> DataFrame:
    """Project documents to ``doc_id``, ``version``, ``text`` (never null) and ``document``."""
    text = _text_or_empty("text")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
        F.struct("*").alias("document"),
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the output of :func:`to_corpus` to ``results``, which must have at most one row per id and version."""
    corpus = to_corpus(docs).drop("text")
    renamed_results = results.withColumnsRenamed({name: f"_of_{name}" for name in KEY})
    join_condition = [F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in KEY]
    # Avoid a broadcast join: results grow with the corpus, and compressed size is a poor estimate of their array sizes.
    joined = corpus.join(renamed_results.hint("merge"), join_condition, "left").drop(
        *(f"_of_{name}" for name in KEY)
    )
    return joined.withColumn("text", _text_or_empty("document.text"))


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _text_or_empty(column_name: str) -> Column:
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))
