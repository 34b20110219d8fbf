"""Detect benchmark contamination in documents using approximate string matching.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so every match contains at least one piece unchanged. A
single pass over a document finds all exact piece matches, and Myers' bit-parallel algorithm (1999) then computes the
exact edit distance around them. No match within the edit budget is missed.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import KEY, to_corpus, join_document_results
from starloom.llm.tasks import make_chunked_udf
from starloom.operators.ordering import with_running_aggregates
from starloom.operators.projection import union_all
from starloom.sources.scratch import Workspace, written

LEAKS_SCHEMA = "array<struct<item_id: long, in_part: boolean, edits: int>>"

_ASCII_NON_ALNUM = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Whitespace and punctuation in the Latin-1, General Punctuation, CJK and full-width blocks.
_UNICODE_PUNCTUATION = re.compile(
    r"[\u0080-\u00bf\u2000-\u206f\u3000-\u3004\u3008-\u301f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
)
# Matches a word in a space-delimited script, or any other single character.
_WORD = re.compile(r"[^\W_\u0080-\u00bf\u0e00-\u1dff\u2000-\U0010ffff]+|.", re.DOTALL)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.1,
    min_length: int = 20,
    min_line_length: float = math.inf,
    shard_chars: int = 2_000_000,
) -> DataFrame:
    """For each row, list the ``benchmark`` items (``item_id``, ``text``) that match a substring of its text.

    Both sides are :func:`normalised`, and an item may differ in up to ``error_rate`` of its characters. Items shorter
    than ``min_length`` must match on word boundaries to avoid false positives inside other words; in scripts without
    spaces they may start and end anywhere. Items that are null or empty after normalisation never match, and duplicate
    items count once. Each line of an item with at least ``min_line_length`` characters is also searched for separately,
    to detect items that were split up.

    Returns ``doc_id``, ``document``, ``leaks`` (per ``item_id``: the partial-match flag ``in_part`` and the minimum
    ``edits``) and ``is_contaminated``. Null or empty texts have no leaks. Null or duplicate ids on either side are
    passed through.

    Items are broadcast in shards of about ``shard_chars`` characters, which only affects speed and memory use. Each
    shard requires one scan of the documents. With a single shard nothing is materialised or shuffled. With multiple
    shards, each scan materialises only its matches, and the documents are shuffled once to join with them.
    """

    def broadcast_index(shard: DataFrame) -> Broadcast[ItemIndex]:
        index = ItemIndex(shard.collect(), error_rate, min_length, min_line_length)
        return docs.sparkSession.sparkContext.broadcast(index)

    shards = _shard_benchmark(benchmark, shard_chars)
    if len(shards) == 1:
        results = to_corpus(docs).withColumn(
            "leaks", _search_index(broadcast_index(shards[0]))
        )
    else:
        results = join_document_results(
            docs, _search_shards(docs, map(broadcast_index, shards))
        )
    leaks = F.sort_array(F.coalesce("leaks", F.array().cast(LEAKS_SCHEMA)))
    return results.select(
        "doc_id",
        "document",
        leaks.alias("leaks"),
        (F.size(leaks) > 0).alias("is_contaminated"),
    )


def normalised(text: str) -> str:
    """Case-fold the text and remove whitespace and punctuation, so that formatting does not affect edit distance."""
    return _UNICODE_PUNCTUATION.sub(
        "", text.encode().translate(None, _ASCII_NON_ALNUM).decode().casefold()
    )


def fewest_edits(pattern: str, text: str, whole: bool = False) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` to any substring of ``text``.

    If ``whole`` is set, compare against the entire text instead.
    """
    char_masks: dict[str, int] = defaultdict(int)
    for position, char in enumerate(pattern):
        char_masks[char] |= 1 << position
    # Bit i of ``v_pos`` and ``v_neg`` marks a +1 or -1 vertical delta from row i to i + 1 of the current column.
    last_row_mask = 1 << (len(pattern) - 1)
    all_rows_mask = (1 << len(pattern)) - 1
    v_pos, v_neg = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for match_mask in map(char_masks.__getitem__, text):
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        if h_pos & last_row_mask:
            distance += 1
        elif h_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        h_pos = h_pos << 1 | whole
        v_neg = h_pos & diag_zero & all_rows_mask
        v_pos = (h_neg << 1 | ~(h_pos | diag_zero)) & all_rows_mask
    return distance if whole else min_distance


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    in_part: bool
    text: str
    budget: int
    half_pieces: list[str]


class ItemIndex:
    """Aho-Corasick index over the pieces of one shard of benchmark items."""

    def __init__(
        self,
        items: Iterable[tuple[int | None, str]],
        error_rate: float,
        min_length: int,
        min_line_length: float = math.inf,
    ) -> None:
        if not 0 <= error_rate < 1:
            raise ValueError("The error rate must be at least 0 and below 1")
        self._min_length = min_length
        self._items: list[_BenchmarkItem] = []
        self._pieces = ahocorasick.Automaton()
        postings_by_piece = defaultdict(list)
        patterns = {}
        for item_id, text in items:
            lines = (
                line
                for line in map(normalised, text.split("\n"))
                if len(line) >= min_line_length
            )
            patterns |= {(item_id, line): True for line in lines} | {
                (item_id, normalised(text)): False
            }
        for (item_id, text), is_partial in patterns.items():
            if text:
                max_edits = math.floor(error_rate * len(text))
                for offset, piece in _split_evenly(text, max_edits + 1):
                    postings_by_piece[piece].append(
                        (len(self._items), offset + len(piece) - 1)
                    )
                half_pieces = [
                    half for _, half in _split_evenly(text, 2 * max_edits + 2)
                ]
                self._items.append(
                    _BenchmarkItem(item_id, is_partial, text, max_edits, half_pieces)
                )
        for piece, postings in postings_by_piece.items():
            self._pieces.add_word(piece, postings)
        self._pieces.make_automaton()

    def leaks(self, text: str | None) -> list[tuple[int | None, bool, int]]:
        """Return each matching item's id, whether only a line of it matched, and the minimum edit distance."""
        if not text or not self._items:
            return []
        normalised_text = normalised(text)
        starts_by_item = defaultdict(set)
        for end, postings in self._pieces.iter(normalised_text):
            for item_index, end_in_item in postings:
                starts_by_item[item_index].add(end - end_in_item)
        matches_by_id = defaultdict(list)
        boundaries = None
        for item_index, starts in starts_by_item.items():
            item = self._items[item_index]
            if len(item.text) >= self._min_length:
                edits = _verify_match(item, normalised_text, starts)
            else:
                boundaries = boundaries or _find_word_boundaries(text)
                edits = _verify_word_aligned_match(
                    item, normalised_text, starts, boundaries
                )
            if edits <= item.budget:
                matches_by_id[item.item_id].append((item.in_part, edits))
        return [(item_id, *min(matches)) for item_id, matches in matches_by_id.items()]


def _split_evenly(text: str, count: int) -> Iterator[tuple[int, str]]:
    return (
        (start, text[start:end])
        for start, end in pairwise(len(text) * i // count for i in range(count + 1))
    )


def _verify_match(item: _BenchmarkItem, text: str, starts: set[int]) -> int:
    """Return the item's minimum edit distance near the candidate ``starts``, capped at ``item.budget + 1``."""
    min_distance = item.budget + 1
    for region in _iter_candidate_regions(
        text, sorted(starts), item.budget, len(item.text) + item.budget
    ):
        if item.text in region:
            return 0
        # Each edit affects at most one half piece, so this cheap prefilter rejects most false positives.
        if (
            sum(map(region.__contains__, item.half_pieces))
            >= len(item.half_pieces) - item.budget
        ):
            min_distance = min(min_distance, fewest_edits(item.text, region))
    return min_distance


def _find_word_boundaries(text: str) -> set[int]:
    """Return the offsets in the :func:`normalised` text where a word can start or end."""
    return set(
        accumulate((len(normalised(word)) for word in _WORD.findall(text)), initial=0)
    )


def _verify_word_aligned_match(
    item: _BenchmarkItem, text: str, starts: set[int], boundaries: set[int]
) -> int:
    """Like :func:`_verify_match`, but only for substrings that start and end on word ``boundaries``."""
    shifts = range(-item.budget, item.budget + 1)
    spans = (
        (start + left, start + len(item.text) + right)
        for start, left, right in product(starts, shifts, shifts)
    )
    candidates = {
        text[start:end]
        for start, end in spans
        if start in boundaries and end in boundaries
    }
    return min(
        (fewest_edits(item.text, candidate, whole=True) for candidate in candidates),
        default=item.budget + 1,
    )


def _iter_candidate_regions(
    text: str, positions: list[int], before: int, after: int
) -> Iterator[str]:
    """Yield the regions around sorted ``positions``, merging overlaps so that no character is verified twice."""
    first_position = positions[0]
    for position, next_position in pairwise([*positions, math.inf]):
        if position + after < next_position - before:
            yield text[max(first_position - before, 0) : position + after]
            first_position = next_position


def _shard_benchmark(benchmark: DataFrame, shard_chars: int) -> list[DataFrame]:
    """Split the distinct, non-empty items into shards that exceed ``shard_chars`` by less than one item."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter(F.length("text") > 0)
        .distinct()
    )
    total_chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if total_chars <= shard_chars:
        return [items]
    with_offsets = written(
        with_running_aggregates(
            items.withColumn("chars", F.length("text")),
            [],
            items.columns,
            sums=["chars"],
        )
    )
    shard_id = F.floor(F.col("chars_before") / shard_chars)
    return [
        with_offsets.filter(shard_id == i).select(*items.columns)
        for i in range(math.ceil(total_chars / shard_chars))
    ]


def _search_shards(
    docs: DataFrame, indexes: Iterable[Broadcast[ItemIndex]]
) -> DataFrame:
    """Return the ``leaks`` for each id and version with at least one match. Workers hold one index at a time."""
    with Workspace(docs.sparkSession) as workspace:
        shard_matches = []
        for index in indexes:
            results = to_corpus(docs).withColumn("leaks", _search_index(index))
            shard_matches.append(
                workspace.written(
                    results.select(*KEY, F.explode("leaks").alias("leak"))
                )
            )
            index.destroy()
        best_matches = (
            union_all(shard_matches)
            .groupBy(*KEY, "leak.item_id")
            .agg(F.min("leak").alias("leak"))
        )
        return written(
            best_matches.groupBy(*KEY).agg(F.collect_list("leak").alias("leaks"))
        )


def _search_index(index: Broadcast[ItemIndex]) -> Column:
    def search_chunk(texts: pa.Array) -> list:
        return list(map(index.value.leaks, texts.to_pylist()))

    return make_chunked_udf(search_chunk, LEAKS_SCHEMA)("text")
