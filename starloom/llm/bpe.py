"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is. Each byte prefix of a pre-tokenised
piece therefore has exactly one valid last token: the one compatible with the last token of the preceding prefix. This
*prefix table* is filled left to right and backtracked right to left. An entry never depends on later bytes, so an
append only adds entries, and an edit only changes entries up to the end of the affected pieces.

The functions here take and return columns. They require no shuffle and do not depend on row ids or other columns.
"""

import os
from base64 import b64decode
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from itertools import accumulate
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starloom.llm.pieces import SPLIT_PATTERN, pretokenise
from starloom.llm.tasks import make_chunked_udf

# Per-worker cache limits: number of token pairs, number of prefixes, and prefix length.
REMEMBERED_PAIRS = 2**17
REMEMBERED_PREFIXES = 600_000
LONGEST_REMEMBERED = 64


class Vocabulary:
    """Tokens indexed by rank, which is also their id. Each must be a byte or the merge of two lower-ranked tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self.pattern = regex.compile(pattern)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = [
            tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)
        ]
        self._ranks = ranks
        self._endings = {
            token[start:] for token in ranks for start in range(len(token))
        }
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        for rank, token in sorted(tokens_by_rank.items()):
            if len(token) > 1:
                self._halves[rank] = self._last_merge(token, rank)
                self._merged[self._halves[rank]] = rank

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)

    def __getstate__(self) -> dict:
        """Exclude process-local caches from the pickled state."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_remembered_fit", "_prefixes")
        }

    def packed_ids(self, text: str) -> bytes:
        """Encode a text as token ids packed into little-endian 32-bit integers."""
        return b"".join(
            map(
                self._prefixes.__getitem__,
                map(str.encode, pretokenise(text, self.pattern)),
            )
        )

    def last_token(
        self, piece: bytes, end: int, last_token_at: Callable[[int], int]
    ) -> int:
        """Return the only valid last token of ``piece[:end]``. ``last_token_at`` looks up shorter prefixes by length."""
        ranks = self._ranks
        suffixes = self._endings
        compatible = self._remembered_fit
        start = end - 1
        while start and piece[start - 1 : end] in suffixes:
            start -= 1
        while (token := ranks.get(piece[start:end])) is None or (
            start and not compatible(last_token_at(start), token)
        ):
            start += 1
        return token

    def extended(self, piece: bytes, table: list[int]) -> list[int]:
        """Extend a partial prefix table in place to cover all of ``piece``, and return it."""
        for end in range(len(table) + 1, len(piece) + 1):
            table.append(self.last_token(piece, end, lambda length: table[length - 1]))
        return table

    def read_back(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a prefix table to recover the token ids."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def revised(self, text: str, old_text: str, old_table: list[int]) -> list[int]:
        """Build the prefix table of ``text``, reusing entries for the prefix and suffix shared with ``old_text``."""
        data = np.frombuffer(text.encode(), np.uint8)
        old_data = np.frombuffer(old_text.encode(), np.uint8)
        prefix_end = _common_prefix_length(data, old_data)
        suffix_start = len(data) - _common_prefix_length(data[::-1], old_data[::-1])
        lengths = [len(piece.encode()) for piece in pretokenise(old_text, self.pattern)]
        old_lengths_by_offset = dict(zip(accumulate(lengths, initial=0), lengths))
        table = []
        for piece in map(str.encode, pretokenise(text, self.pattern)):
            if len(table) >= suffix_start:
                old_offset = len(table) - len(data) + len(old_data)
                num_unchanged = len(piece)
            else:
                old_offset = len(table)
                num_unchanged = max(prefix_end - len(table), 0)
            num_reused = min(
                num_unchanged, len(piece), old_lengths_by_offset.get(old_offset, 0)
            )
            table += self.extended(
                piece, old_table[old_offset : old_offset + num_reused]
            )
        return table

    def _fit(self, left: int, right: int) -> bool:
        """Check that a token pair is a valid encoding by undoing its merges and looking for a cross-boundary merge."""
        rank_limit = len(self.tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            left_merge_rank, right_merge_rank = (
                token if token in self._halves else -1 for token in (left, right)
            )
            if left_merge_rank > right_merge_rank:
                rank_limit, left = left, self._halves[left][1]
            elif right_merge_rank >= 0:
                # Rank ties go to the leftmost merge, which here is the one that crosses the token boundary.
                rank_limit, right = right + 1, self._halves[right][0]
            else:
                return True
        return False

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        for split_at in range(1, len(token)):
            parts = token[:split_at], token[split_at:]
            if all(
                len(part) == 1 or self._ranks.get(part, rank) < rank for part in parts
            ):
                left, right = map(self._ranks.__getitem__, parts)
                if self._fit(left, right):
                    return left, right
        raise ValueError(f"Token {rank} is not the merge of two earlier tokens")

    @cached_property
    def _remembered_fit(self) -> Callable[[int, int], bool]:
        return lru_cache(REMEMBERED_PAIRS)(self._fit)

    @cached_property
    def _prefixes(self) -> dict[bytes, bytes]:
        return _PrefixCache(self)


class _PrefixCache(dict):
    """Lazily populated prefix table shared by all short pieces. Maps each prefix to all of its packed token ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def __missing__(self, prefix: bytes) -> bytes:
        vocabulary = self._vocabulary
        if not 0 < len(prefix) <= LONGEST_REMEMBERED:
            return np.array(
                vocabulary.read_back(vocabulary.extended(prefix, [])), "<i4"
            ).tobytes()
        if len(self) >= REMEMBERED_PREFIXES:
            self.clear()
        last_id = vocabulary.last_token(
            prefix,
            len(prefix),
            lambda end: int.from_bytes(self[prefix[:end]][-4:], "little"),
        )
        self[prefix] = ids = self[
            prefix[: -len(vocabulary.tokens[last_id])]
        ] + last_id.to_bytes(4, "little")
        return ids


def load_default_vocabulary(
    spark: SparkSession, directory: str | None = None
) -> Broadcast[Vocabulary]:
    """Load and broadcast the 50k byte-level vocabulary from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(
        directory or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
    )
    return spark.sparkContext.broadcast(Vocabulary.from_rank_file(path))


def encode(text: Column | str, vocabulary: Broadcast[Vocabulary]) -> Column:
    """Return a text's token ids, encoding each pre-tokenised piece independently. Null or empty text yields no ids."""

    def encode_chunk(texts: pa.Array) -> pa.Array:
        return _unpack_token_ids(
            list(map(vocabulary.value.packed_ids, texts.to_pylist()))
        )

    return make_chunked_udf(encode_chunk, "array<int>")(_null_to_empty(text))


def decode(ids: Column | str, vocabulary: Broadcast[Vocabulary]) -> Column:
    """Decode an array of token ids to bytes. Return null if the array is null or contains a null or unknown id."""

    def decode_chunk(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(id_lists, vocabulary.value)

    return make_chunked_udf(decode_chunk, "binary")(ids)


def round_trip(
    text: Column | str, vocabulary: Broadcast[Vocabulary], *, packed: bool = False
) -> Column:
    """Return a struct of the ``ids`` from :func:`encode` and their ``decoded`` bytes, using one worker instead of two.

    If ``packed`` is set, the ids are returned as little-endian unsigned 32-bit integers, the format training jobs read.
    """

    def round_trip_chunk(texts: pa.Array) -> pa.Array:
        packed_ids = list(map(vocabulary.value.packed_ids, texts.to_pylist()))
        id_lists = _unpack_token_ids(packed_ids)
        ids = pa.array(packed_ids, pa.binary()) if packed else id_lists
        return pa.StructArray.from_arrays(
            [ids, _decode_token_ids(id_lists, vocabulary.value)], ["ids", "decoded"]
        )

    return make_chunked_udf(
        round_trip_chunk, f"ids {'binary' if packed else 'array<int>'}, decoded binary"
    )(_null_to_empty(text))


def build_prefix_table(
    text: Column | str,
    vocabulary: Broadcast[Vocabulary],
    earlier: tuple[Column | str, Column | str] | None = None,
) -> Column:
    """Return, for each byte, the last token of its piece up to that byte. Persist this for texts that will change.

    To update incrementally after an append or edit, pass the previous text and its table as ``earlier``. Only entries
    near the change are recomputed, and the result is identical to a full rebuild. Null is treated as empty in all
    three columns. The pieces produced by the split pattern must cover the entire text.
    """

    def build_tables(*columns: pa.Array) -> list[list[int]]:
        return list(
            map(vocabulary.value.revised, *(column.to_pylist() for column in columns))
        )

    old_text, old_table = earlier or (F.lit(None), F.lit(None))
    old_entries = F.coalesce(old_table, F.array().cast("array<int>"))
    return make_chunked_udf(build_tables, "array<int>")(
        _null_to_empty(text), _null_to_empty(old_text), old_entries
    )


def prefix_table_to_ids(
    table: Column | str, vocabulary: Broadcast[Vocabulary]
) -> Column:
    """Recover the token ids from the output of :func:`build_prefix_table`. A null table yields no ids."""

    def backtrack_tables(tables: pa.Array) -> list[list[int]]:
        return [vocabulary.value.read_back(table or []) for table in tables.to_pylist()]

    return make_chunked_udf(backtrack_tables, "array<int>")(table)


def _unpack_token_ids(packed: list[bytes]) -> pa.Array:
    offsets = [offset // 4 for offset in accumulate(map(len, packed), initial=0)]
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), "<i4"))


def _decode_token_ids(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    tokens = pa.array(vocabulary.tokens, pa.binary())
    flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
    )
    offsets = np.concatenate([[0], np.cumsum(id_lists.value_lengths().fill_null(0))])
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
    )


def _null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return int(np.argmax(np.append(left[: len(right)] != right[: len(left)], True)))
