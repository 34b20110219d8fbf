"""Run each corpus operator on a data directory's full ``documents`` table, returning one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe
from starloom.llm.decontamination import find_leaks
from starloom.llm.documents import ASCII_WHITESPACE, read_table
from starloom.llm.exact_dedup import exact_duplicates
from starloom.llm.licenses import scan_licenses
from starloom.llm.line_dedup import drop_frequent_lines
from starloom.llm.quality import fit_log_ratios, resample
from starloom.llm.simhash import near_duplicates
from starloom.llm.suffix_arrays import remove_repeated_bytes
from starloom.llm.suffix_automata import remove_repeated_words
from starloom.llm.toxicity import fit_toxicity, toxicity_scores
from starloom.operators.joins import broadcast_if_small


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by five or more documents and summarise each document's remaining text."""
    return drop_frequent_lines(
        _read_documents(spark, data_dir), min_length=40, min_docs=5, keep="largest"
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the matching item ids and the minimum edit distance."""
    return find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        F.col("is_contaminated").alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_min("leaks.edits").alias("fewest_edits"),
        F.col("leaks.item_id").alias("item_ids"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    tokens = bpe.round_trip(
        "text", bpe.load_default_vocabulary(spark), packed=True
    ).alias("tokens")
    encoded = _read_documents(spark, data_dir).select("doc_id", tokens)
    return encoded.selectExpr(
        "doc_id",
        "length(tokens.ids) DIV 4 AS n_tokens",
        "sha2(tokens.ids, 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text, ignoring ASCII case."""
    groups = exact_duplicates(
        _read_documents(spark, data_dir), fold_case=True, keep="largest"
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        (F.size("licenses") > 0).alias("has_license"),
        F.array_join("licenses", " AND ").alias("licenses"),
        F.array_max("matches.containment").alias("containment"),
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample towards documents labelled high quality, using the positive label rate as the sampling fraction."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    high_quality_ids = broadcast_if_small(
        labels.filter(F.col("quality") == 1).select("doc_id")
    )
    fraction = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    resampled = resample(
        docs,
        fit_log_ratios(docs, docs.join(high_quality_ids, "doc_id", "semi")),
        fraction,
    )
    score = F.col("log_weight") / F.greatest("n_features", F.lit(1))
    return resampled.select(
        "doc_id",
        F.col("selected").alias("kept"),
        score.alias("score"),
        "log_weight",
        "rank",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    scores = toxicity_scores(docs, fit_toxicity(docs, labels.filter(~_is_held_out())))
    predicted = F.col("is_toxic").cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once and summarise each document's remaining bytes."""
    return remove_repeated_bytes(
        _read_documents(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences that occur earlier in the corpus and summarise each document's remaining words."""
    single_spaced = F.trim(F.regexp_replace("kept_text", f"[{ASCII_WHITESPACE}]+", " "))
    return remove_repeated_words(_read_documents(spark, data_dir), min_words=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component (Hamming radius 2)."""
    groups = near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
