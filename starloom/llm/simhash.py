"""Group near duplicates by SimHash (Charikar, 2002), using exact, tiled comparison of fingerprints.

A tile is a bounded set of distinct fingerprints with the same popcount. Two tiles are compared by computing the
Hamming distance (XOR and popcount) of every pair, unless their popcounts differ by more than the radius.

To scale linearly on a large corpus, tiles are built within buckets. Fingerprints within the radius match in at least
one of ``radius + 1`` bit blocks, so each block provides a bucket key, whose bit width depends on the corpus size. No
matches are missed, and a skewed bucket is simply split into more tiles.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.documents import KEY, to_corpus, join_document_results
from starloom.llm.tasks import Columns, make_chunked_udf, map_chunks
from starloom.operators.components import find_local_components, with_component
from starloom.operators.joins import lookup
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import Workspace, written

SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
_BYTE_OFFSETS = np.arange(8) * 256


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's signed 64-bit fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on whitespace, with ASCII letters lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle. A text that is null or has no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            _compute_fingerprint(text.lower().split(), shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    return make_chunked_udf(compute_fingerprints, "long")(F.coalesce(text, F.lit("")))


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    tile_size: int = 512,
    bucket_size: int = 4096
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row: ``doc_id``, ``document``, ``fingerprint`` and ``component_id``, the smallest id in
    the group. All texts with no words fall into one group. Rows with null or duplicate ids are grouped normally, and
    ``component_id`` is null only if every id in the group is null. ``tile_size`` and ``bucket_size`` affect only speed
    and memory use.
    """
    groups = _assign_duplicate_groups(
        docs, shingle_words, radius, tile_size, bucket_size
    )
    return join_document_results(docs, groups).select(
        "doc_id", "document", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 2,
    tile_size: int = 512,
    bucket_size: int = 4096
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` group, choosing the smallest id."""
    flags = _assign_duplicate_groups(
        docs, shingle_words, radius, tile_size, bucket_size
    ).select(*KEY, "is_first", "is_repeated")
    deduplicated = join_document_results(docs, flags).filter("is_first")
    # Only incur the cost of dropDuplicates when a retained row has copies with the same key.
    if not flags.filter("is_first AND is_repeated").isEmpty():
        deduplicated = deduplicated.dropDuplicates(KEY)
    return deduplicated.select("document.*")


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(),
        minlength=8 * 256,
    )
    bit_counts = byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int, bucket_size: int
) -> DataFrame:
    """Return the fingerprint, group id, and ``is_first`` and ``is_repeated`` flags for each id and version."""
    with Workspace(docs.sparkSession) as workspace:
        hashed = to_corpus(docs).select(
            *KEY, simhash("text", shingle_words).alias("fingerprint")
        )
        hashed = workspace.written(
            hashed.groupBy(*hashed.columns).agg((F.count("*") > 1).alias("is_repeated"))
        )
        sort_key = F.struct(F.col("doc_id").isNull().alias("is_unnamed"), *KEY)
        fingerprints, metrics = workspace.measured(
            hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
            n=F.count("*"),
        )
        bucket_bits = min(
            math.ceil(math.log2(max(metrics["n"] / bucket_size, 1))), 63 // (radius + 1)
        )
        edges = _build_similarity_edges(
            workspace.written(
                _build_tiles(fingerprints, radius, bucket_bits, tile_size)
            ),
            radius,
        )
        components = workspace.written(
            with_component(fingerprints, "fingerprint", edges)
        )
        representatives = components.groupBy("component").agg(
            F.min("first").alias("first")
        )
        assignments = lookup(
            hashed,
            lookup(components.drop("first"), representatives, ["component"]),
            ["fingerprint"],
        )
        labels = {
            "component_id": F.col("first.doc_id"),
            "is_first": sort_key == F.col("first"),
        }
        return written(assignments.withColumns(labels).drop("component", "first"))


def _build_tiles(
    fingerprints: DataFrame, radius: int, bucket_bits: int, tile_size: int
) -> DataFrame:
    """Group fingerprints into tiles of ``members``, keyed by ``bucket``, popcount (``ones``) and salt (``part``)."""
    blocks = range(radius + 1 if bucket_bits else 1)
    values = [
        F.shiftrightunsigned("fingerprint", block * (64 // (radius + 1)))
        for block in blocks
    ]
    buckets = F.array(
        *(
            value.bitwiseAND(2**bucket_bits - 1) + (block << bucket_bits)
            for block, value in enumerate(values)
        )
    )
    bucketed = fingerprints.select(
        "fingerprint",
        F.explode(buckets).alias("bucket"),
        F.bit_count("fingerprint").alias("ones"),
    )
    tile_counts = bucketed.groupBy("bucket", "ones").agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    return (
        lookup(bucketed, tile_counts, ["bucket", "ones"], "inner")
        .groupBy(
            "bucket", "ones", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _build_similarity_edges(tiles: DataFrame, radius: int) -> DataFrame:
    """Compare each tile with itself and with later tiles in its bucket whose popcount is at most ``radius`` higher."""
    left_tiles = tiles.withColumn(
        "reach", F.explode(F.sequence("ones", F.col("ones") + radius))
    )
    right_tiles = tiles.toDF("bucket", "reach", "other_part", "others")
    is_ordered_pair = (F.col("ones") < F.col("reach")) | (
        F.col("part") <= F.col("other_part")
    )
    pairs = lookup(
        left_tiles, right_tiles, ["bucket", "reach"], "inner", is_ordered_pair
    )
    repartitioned = pairs.repartition(
        get_shuffle_partitions(tiles.sparkSession),
        "bucket",
        "ones",
        "reach",
        "part",
        "other_part",
    )
    return map_chunks(
        repartitioned.select("members", "others"),
        "members",
        partial(_compare_fingerprints, radius=radius),
        "a long, b long",
    )


def _compare_fingerprints(
    chunks: Iterator[pa.RecordBatch], radius: int
) -> Iterator[Columns]:
    """Yield edges linking fingerprints within ``radius``, reducing cliques to star graphs over the same nodes."""
    for chunk in chunks:
        star_edges = []
        for left, right in zip(
            *(column.to_numpy(zero_copy_only=False) for column in chunk.columns)
        ):
            distances = np.bitwise_count(
                left.view(np.uint64)[:, None] ^ right.view(np.uint64)
            )
            left_indices, right_indices = np.divmod(
                np.flatnonzero(distances <= radius), len(right)
            )
            pairs = np.column_stack([left[left_indices], right[right_indices]])
            star_edges.append(find_local_components(pairs[pairs[:, 0] != pairs[:, 1]]))
        yield [np.concatenate(endpoints) for endpoints in zip(*star_edges)]
