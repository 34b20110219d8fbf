"""Detect license notices in documents using only built-in Spark functions.

Each text is scanned in sliding windows of word shingles, with window size ``2 * stride`` and step ``stride``. A
template's stride is 1.25 times its length, rounded up to a power of two, so a notice fits entirely in some window even
with a few inserted words. MinHash LSH bands select candidate templates for each window, and candidates are verified by
exact containment: the fraction of the template's shingles present in the window.

Shingles that appear in no template cannot contribute to containment, so they are filtered out before MinHashing. This
can only increase the collision probability, and leaves almost nothing to hash or shuffle for ordinary prose.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.documents import KEY, to_corpus, join_document_results
from starloom.llm.license_templates import LICENSE_NOTICES
from starloom.sources.scratch import written

# Allowed length of a notice as a multiple of its template's length.
WINDOW_SCALE = 1.25


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = LICENSE_NOTICES,
    *,
    shingle_words: int = 3,
    min_containment: float = 0.8,
    rows_per_band: int = 2,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Find the templates in ``notices`` that reach ``min_containment`` within a single window of a text.

    Words are case-insensitive runs of letters and digits, and a template must have at least ``shingle_words`` words.
    The number of LSH bands is chosen so that the worst-case false negative probability is at most
    ``miss_probability``. Templates are static configuration that does not grow with the data, so they are broadcast.

    Returns one row per input row: ``doc_id``, ``document``, ``matches`` and the sorted ``licenses``. Each match is a
    template's best window (the earliest on ties): ``license``, ``containment``, and zero-based ``first_word`` and
    ``last_word``. ``licenses`` excludes matches that overlap a better match, such as another version of the same
    license. Null or empty texts have no matches. Rows with null or duplicate ids are scanned normally.
    """
    templates = _build_templates(docs.sparkSession, notices, shingle_words)
    templates = written(
        _with_band_settings(templates, min_containment, rows_per_band, miss_probability)
    )
    template_bands = templates.select(
        "stride", "template", F.explode(_lsh_band_keys(rows_per_band)).alias("band")
    )
    windows = written(_build_candidate_windows(docs, templates, shingle_words))
    candidates = (
        windows.select(
            "place", "stride", F.explode(_lsh_band_keys(rows_per_band)).alias("band")
        )
        .join(F.broadcast(template_bands), ["stride", "band"])
        .select("place", "template")
        .distinct()
    )
    verified = written(
        _verify_candidates(candidates.join(windows, "place"), templates, shingle_words)
    )
    matches = F.coalesce("matches", F.array().cast(verified.schema["matches"].dataType))
    scanned = join_document_results(docs, verified).select(
        "doc_id", "document", matches.alias("matches")
    )
    return scanned.withColumn(
        "licenses", F.array_distinct(F.filter("matches", _is_best_match)["license"])
    )


def _with_shingles(
    df: DataFrame, keep_columns: Sequence[str], shingle_words: int
) -> DataFrame:
    """Explode ``text`` into one row per shingle, with the ``position`` of its first word."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    n_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(0))
    shifted = [
        F.slice("words", shift + 1, n_shingles).alias(f"word_{shift}")
        for shift in range(shingle_words)
    ]
    return (
        df.select(*keep_columns, words.alias("words"))
        .select(
            *keep_columns,
            F.posexplode(F.arrays_zip(*shifted)).alias("position", "parts"),
        )
        .select(*keep_columns, "position", F.concat_ws(" ", "parts.*").alias("shingle"))
    )


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]], shingle_words: int
) -> DataFrame:
    texts = [
        [name, text]
        for name, license_texts in notices.items()
        for text in license_texts
    ]
    exploded = spark.range(1).select(
        F.posexplode(F.lit(texts).cast("array<array<string>>")).alias(
            "template", "notice"
        )
    )
    templates = exploded.selectExpr(
        "template", "notice[0] AS license", "notice[1] AS text"
    )
    stride = F.pow(F.lit(2), F.ceil(F.log2(F.count("*") * WINDOW_SCALE))).cast("int")
    shingles = _with_shingles(
        templates, ["template", "license"], shingle_words
    ).groupBy("template", "license")
    return shingles.agg(
        F.collect_set("shingle").alias("shingles"), stride.alias("stride")
    )


def _with_band_settings(
    templates: DataFrame,
    min_containment: float,
    rows_per_band: int,
    miss_probability: float,
) -> DataFrame:
    """Add the shingle count required to match (``needs``), its minimum per stride, and the ``bands`` per stride."""
    by_stride = Window.partitionBy("stride")
    min_jaccard = F.col("needs") / (
        2 * F.col("stride") + F.size("shingles") - F.col("needs")
    )
    n_bands = F.ceil(
        F.ln(F.lit(miss_probability)) / F.log1p(-F.pow(min_jaccard, rows_per_band))
    )
    return templates.withColumn(
        "needs", F.ceil(F.round(F.size("shingles") * min_containment, 9))
    ).withColumns(
        {
            "least_need": F.min("needs").over(by_stride),
            "bands": F.max(n_bands).over(by_stride),
        }
    )


def _build_candidate_windows(
    docs: DataFrame, templates: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the windows that contain enough template shingles for a possible match."""
    template_shingles = templates.select(
        "stride", "least_need", "bands", F.explode("shingles").alias("shingle")
    ).distinct()
    block = F.expr("position DIV stride")
    return (
        _with_shingles(to_corpus(docs), KEY, shingle_words)
        .join(F.broadcast(template_shingles), "shingle")
        .withColumn("window", F.explode(F.array(block - 1, block)))
        .groupBy(
            F.struct(*KEY, "stride", "window").alias("place"),
            "stride",
            "least_need",
            "bands",
        )
        .agg(F.collect_set(F.struct("shingle", "position")).alias("placed"))
        .withColumn("shingles", F.array_distinct("placed.shingle"))
        .filter(F.size("shingles") >= F.col("least_need"))
    )


def _lsh_band_keys(rows_per_band: int) -> Column:
    """Return one LSH key per band of the MinHash signature of ``shingles``."""

    def minhash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform(
                "shingles",
                lambda shingle: F.xxhash64(band * rows_per_band + row, shingle),
            )
        )

    band_ids = F.sequence(F.lit(1), "bands")
    return F.transform(
        band_ids,
        lambda band: F.xxhash64(
            band, *(minhash(band, row) for row in range(rows_per_band))
        ),
    )


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, shingle_words: int
) -> DataFrame:
    template_shingles = templates.select(
        "template", "license", "needs", F.col("shingles").alias("wanted")
    )
    n_matched = F.size(F.array_intersect("shingles", "wanted"))
    positions = F.filter(
        "placed", lambda occurrence: F.array_contains("wanted", occurrence["shingle"])
    )["position"]
    match = F.struct(
        "license",
        (n_matched / F.size("wanted")).alias("containment"),
        F.array_min(positions).alias("first_word"),
        (F.array_max(positions) + shingle_words - 1).alias("last_word"),
    )
    return (
        candidates.join(F.broadcast(template_shingles), "template")
        .filter(n_matched >= F.col("needs"))
        .groupBy(*(f"place.{name}" for name in KEY), "template")
        .agg(F.min(F.struct(-n_matched, match.alias("match")))["match"].alias("match"))
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
    )


def _is_best_match(match: Column) -> Column:
    def is_better_overlapping_match(other: Column) -> Column:
        overlaps = (other["first_word"] <= match["last_word"]) & (
            match["first_word"] <= other["last_word"]
        )
        return overlaps & (other["containment"] > match["containment"])

    return ~F.exists("matches", is_better_overlapping_match)
