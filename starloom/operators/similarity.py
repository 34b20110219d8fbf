"""Exact similarity join for strings within edit distance 2, avoiding all-pairs comparison in large blocks.

Input rows have a ``block``, a ``text`` and an integer ``node``. Matching has three stages:

1. Strings in small blocks are compared pairwise.
2. Large blocks are sub-blocked by splitting each string into three segments, since two edits leave at least one
   segment intact (Li et al., "Pass-Join", 2011). Small sub-blocks are compared pairwise.
3. The remaining large sub-blocks are matched on patterns with two wildcards. All strings that match a pattern are
   within two edits of each other, so they are paired without comparison, or each linked to the pattern's minimum node.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import integer_divide
from starloom.operators.joins import lookup, force_shuffle_join
from starloom.operators.projection import union_all
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import written

MAX_EDITS = 2
# Blocks with more rows than this are split into sub-blocks.
SMALL_BLOCK = 32

# Possible positions of an intact segment in a matching string: (extra length of that string, segment index, shift).
_SEGMENT_ALIGNMENTS = [
    (length_diff, segment_index, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment_index in range(MAX_EDITS + 1)
    for shift in range(-segment_index, segment_index + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment_index
]


def is_within_edit_distance(left: Column, right: Column) -> Column:
    """Check whether the Levenshtein distance between two strings, in code points, is at most 2."""
    return F.levenshtein(left, right, MAX_EDITS) >= 0


def with_block_size(rows: DataFrame) -> DataFrame:
    """Add the size of each ``block`` as ``members`` and drop single-row blocks."""
    sizes_df = (
        rows.groupBy("block").agg(F.count("*").alias("members")).filter("members > 1")
    )
    return lookup(rows, force_shuffle_join(sizes_df), ["block"], "inner")


def links_to_smallest(rows: DataFrame, *keys: str) -> DataFrame:
    """Connect nodes that share ``keys`` with an edge from the minimum node ``a`` to every other node ``b``."""
    min_nodes_df = (
        rows.groupBy(*keys)
        .agg(F.min("node").alias("a"), F.max("node").alias("last"))
        .filter("a < last")
    )
    return (
        lookup(rows, force_shuffle_join(min_nodes_df), keys, "inner")
        .filter("a < node")
        .selectExpr("a", "node AS b")
    )


def build_fuzzy_edges(rows: DataFrame, small_block: int = SMALL_BLOCK) -> DataFrame:
    """Return edges ``a < b`` between similar strings in each block: not all pairs, but enough to keep connectivity."""
    return _find_similar_pairs(rows, small_block, links_to_smallest)


def find_fuzzy_pairs(rows: DataFrame, small_block: int = SMALL_BLOCK) -> DataFrame:
    """Return all distinct pairs ``a < b`` of similar strings in each block."""
    return _find_similar_pairs(rows, small_block, _self_join_pairs).distinct()


def _find_similar_pairs(
    rows: DataFrame, small_block: int, build_edges: Callable[..., DataFrame]
) -> DataFrame:
    blocks_df = written(with_block_size(rows))
    is_small = F.col("members") <= small_block
    large_blocks_df = blocks_df.filter(~is_small)
    if large_blocks_df.isEmpty():
        return _compared(blocks_df)
    segments_df = large_blocks_df.withColumn(
        "third", F.explode(_blocking_segments(F.col("text")))
    )
    sub_blocks_df = written(
        with_block_size(
            segments_df.select(
                F.struct("block", "third").alias("block"), "text", "node"
            )
        )
    )
    # A string has about 2 * length^2 patterns, so for long strings pairwise comparison stays cheaper in larger blocks.
    use_pairwise = is_small | (F.col("members") <= F.pow("block.third.length", 2))
    remaining_df = (
        sub_blocks_df.filter(~use_pairwise)
        .select("block.block", "text", "node")
        .distinct()
    )
    pattern_edges_df = build_edges(
        _wildcard_patterns(remaining_df), "block", "head", "middle", "tail"
    )
    return union_all(
        [
            _compared(blocks_df.filter(is_small)),
            _compared(sub_blocks_df.filter(use_pairwise)),
            pattern_edges_df,
        ]
    )


def _self_join_pairs(rows: DataFrame, *keys: str) -> DataFrame:
    left_df, right_df = (rows.selectExpr(*keys, f"node AS {side}") for side in "ab")
    return lookup(
        left_df, force_shuffle_join(right_df), keys, "inner", F.expr("a < b")
    ).select("a", "b")


def _compared(rows: DataFrame) -> DataFrame:
    left_df, right_df = (
        rows.selectExpr("block", f"node AS {side}", f"text AS text_{side}")
        for side in "ab"
    )
    pairs_df = left_df.join(force_shuffle_join(right_df), "block")
    return pairs_df.filter(
        F.expr("a < b") & is_within_edit_distance(F.col("text_a"), F.col("text_b"))
    ).select("a", "b")


def _blocking_segments(text: Column) -> Column:
    """Return a string's three segments and the substrings that could be a segment of a match no longer than it."""

    def build_segment(length_diff: int, segment_index: int, shift: int) -> Column:
        length = F.greatest(F.length(text) - length_diff, F.lit(0))
        start, end = (
            integer_divide(length * i, MAX_EDITS + 1)
            for i in (segment_index, segment_index + 1)
        )
        substring = F.substr(text, start + shift + 1, end - start)
        return F.struct(
            length.alias("length"),
            F.lit(segment_index).alias("place"),
            substring.alias("letters"),
        )

    return F.array_distinct(
        F.array(*(build_segment(*alignment) for alignment in _SEGMENT_ALIGNMENTS))
    )


def _wildcard_patterns(rows: DataFrame) -> DataFrame:
    """Generate every pattern of a string with two wildcards, each replacing zero or one character.

    Position ``2n`` is just before character n; position ``2n + 1`` is the character itself.
    """
    return (
        rows.repartition(get_shuffle_partitions(rows.sparkSession), "node")
        .selectExpr("*", "explode(sequence(0, 2 * length(text))) AS first")
        .selectExpr(
            "*", "explode(sequence(first + first % 2, 2 * length(text))) AS second"
        )
        .selectExpr(
            "block",
            "node",
            "left(text, first DIV 2) AS head",
            "substr(left(text, second DIV 2), (first + 1) DIV 2 + 1) AS middle",
            "substr(text, (second + 1) DIV 2 + 1) AS tail",
        )
    )
