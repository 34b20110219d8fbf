"""Find exact duplicate documents by comparing their texts byte for byte in Patricia tries.

Each scan task first deduplicates locally, so even a text that makes up a third of the corpus is shuffled only once per
task. Texts are then partitioned by length and content hash, and each partition's trie resolves their owner, the
document to keep. Tries are bucketed into subtrees by a few hash bits. When a trie exceeds its memory limit, its largest
subtree is spilled to the shared directory, then repartitioned and resolved in a later pass.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from itertools import count
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.documents import to_corpus
from starloom.llm.radix_trie import RadixTrie
from starloom.llm.tasks import Columns, map_chunks
from starloom.session import get_shuffle_partitions
from starloom.sources.scratch import Workspace, written

NUM_SUBTREES = 64
# Memory overhead per trie entry, excluding the text itself.
ENTRY_BYTES = 1024

# Tasks emit three kinds of rows: a document with its task-local owner, an unresolved text that may still have
# duplicates to merge, and a resolved text whose owner is final.
_MEMBER, _OPEN, _SETTLED = range(3)
_ROW_SCHEMA = "kind int, digest binary, owner long, rank long, copies long, merged_owners array<long>, content binary"


def exact_duplicates(
    docs: DataFrame,
    *,
    fold_case: bool = False,
    keep: Literal["smallest", "largest"] = "smallest",
    trie_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Group rows with identical text, ignoring ASCII case if ``fold_case`` is set. Null is treated as empty.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest or largest id), ``group_size``,
    ``kept`` and ``digest``, the SHA-256 of the text after any case folding. Exactly one row per group is kept, even if
    entire rows are duplicated. Null ids rank last, so ``keep_id`` is null only if every id in the group is null.

    Each task's trie is limited to roughly ``trie_bytes``, or to a single text if that is larger.
    """
    # Terminals store the minimum rank. Bitwise NOT reverses the order of the ids and is its own inverse.
    rank = {"smallest": F.col, "largest": F.bitwise_not}[keep]
    texts = to_corpus(docs).select(
        rank("doc_id").alias("rank"), F.col("text").cast("binary").alias("content")
    )
    rows = map_chunks(
        texts,
        "content",
        partial(_deduplicate_locally, fold_case=fold_case, limit=trie_bytes),
        _ROW_SCHEMA,
    )
    with Workspace(docs.sparkSession) as workspace:
        pass_outputs = []
        for seed in count():
            rows, sizes = workspace.measured(
                rows, open=F.sum(F.length("content") + ENTRY_BYTES)
            )
            pass_outputs.append(rows)
            if not sizes["open"]:
                break
            num_partitions = max(
                get_shuffle_partitions(docs.sparkSession),
                math.ceil(2 * sizes["open"] / trie_bytes),
            )
            partition_key = F.xxhash64(F.lit(seed), F.length("content"), "digest")
            unresolved = rows.filter(F.col("kind") == _OPEN).repartition(
                num_partitions, partition_key
            )
            rows = map_chunks(
                unresolved,
                "content",
                partial(_deduplicate_globally, seed=seed + 1, limit=trie_bytes),
                _ROW_SCHEMA,
            )
        resolved = written(_with_final_owners(reduce(DataFrame.union, pass_outputs)))
    return resolved.select(
        rank("rank").alias("doc_id"),
        rank("owner").alias("keep_id"),
        "group_size",
        "kept",
        "digest",
    )


@dataclass(slots=True)
class _Terminal:
    digest: bytes
    owner: int | None
    copies: int
    merged_owners: list[int | None]

    def absorb(self, other: "_Terminal") -> None:
        self.owner = min(
            (owner for owner in (self.owner, other.owner) if owner is not None),
            default=None,
        )
        self.copies += other.copies
        self.merged_owners += other.merged_owners


class _OwnerTrie:
    """A trie that buckets texts into subtrees by one digest byte and tracks the size of each subtree."""

    def __init__(self, seed: int) -> None:
        self.size = 0
        self._seed = seed
        self._subtrees: dict[int, RadixTrie[_Terminal]] = defaultdict(RadixTrie)
        self.subtree_sizes: Counter[int] = Counter()

    def subtree_of(self, digest: bytes) -> int:
        return digest[self._seed % len(digest)] % NUM_SUBTREES

    def insert(self, content: bytes, terminal: _Terminal) -> None:
        subtree = self.subtree_of(terminal.digest)
        added_bytes = 64 * len(terminal.merged_owners)
        stored = self._subtrees[subtree].setdefault(content, terminal)
        if stored is terminal:
            added_bytes += len(content) + ENTRY_BYTES
        else:
            stored.absorb(terminal)
        self.subtree_sizes[subtree] += added_bytes
        self.size += added_bytes

    def pop_heaviest(self) -> tuple[int, list[tuple[bytes, _Terminal]]]:
        [(subtree, _)] = self.subtree_sizes.most_common(1)
        self.size -= self.subtree_sizes.pop(subtree)
        return subtree, list(self._subtrees.pop(subtree).items())


def _deduplicate_locally(
    chunks: Iterator[pa.RecordBatch], fold_case: bool, limit: int
) -> Iterator[Columns]:
    trie = _OwnerTrie(0)

    def spill(target_bytes: int) -> Iterator[Columns]:
        while trie.size > target_bytes:
            rows = []
            for content, entry in trie.pop_heaviest()[1]:
                rows += [
                    (_MEMBER, entry.digest, entry.owner, rank, None, None, None)
                    for rank in entry.merged_owners
                ]
                rows.append(
                    (
                        _OPEN,
                        entry.digest,
                        entry.owner,
                        None,
                        entry.copies,
                        [entry.owner],
                        content,
                    )
                )
            yield list(zip(*rows))

    for chunk in chunks:
        for rank, content in zip(
            chunk["rank"].to_pylist(), chunk["content"].to_pylist()
        ):
            dedup_key = content.lower() if fold_case else content
            trie.insert(
                dedup_key, _Terminal(sha256(dedup_key).digest(), rank, 1, [rank])
            )
        yield from spill(limit)
    yield from spill(0)


def _deduplicate_globally(
    chunks: Iterator[pa.RecordBatch], seed: int, limit: int
) -> Iterator[Columns]:
    trie, spilled_subtrees = _OwnerTrie(seed), set()
    for chunk in chunks:
        spilled = []
        columns = (
            chunk[name].to_pylist()
            for name in ("content", "digest", "owner", "copies", "merged_owners")
        )
        for content, *fields in zip(*columns):
            terminal = _Terminal(*fields)
            if trie.subtree_of(terminal.digest) in spilled_subtrees:
                spilled.append((content, terminal))
            else:
                trie.insert(content, terminal)
        # Keep at least one subtree in memory so that every pass makes progress.
        while trie.size > limit and len(trie.subtree_sizes) > 1:
            subtree, entries = trie.pop_heaviest()
            spilled_subtrees.add(subtree)
            spilled += entries
        yield _build_text_rows(_OPEN, spilled)
    while trie.size:
        yield _build_text_rows(
            _SETTLED, [(None, terminal) for _, terminal in trie.pop_heaviest()[1]]
        )


def _build_text_rows(
    kind: int, entries: list[tuple[bytes | None, _Terminal]]
) -> Columns:
    rows = [
        (
            kind,
            entry.digest,
            entry.owner,
            None,
            entry.copies,
            entry.merged_owners,
            content,
        )
        for content, entry in entries
    ]
    return list(zip(*rows))


def _with_final_owners(rows: DataFrame) -> DataFrame:
    """Attach each document's final owner. Joining on the task-local owner splits a skewed group into one key per task."""
    members = rows.filter(F.col("kind") == _MEMBER).select(
        "rank", "digest", F.struct("digest", "owner").alias("nearby")
    )
    final_owners = (
        rows.filter(F.col("kind") == _SETTLED)
        .withColumn("merged", F.explode(F.array_distinct("merged_owners")))
        .select(
            F.struct("digest", F.col("merged").alias("owner")).alias("nearby"),
            "owner",
            "copies",
        )
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy("nearby").orderBy(F.asc_nulls_last("rank"))
        )
        == 1
    )
    is_kept = is_first & F.col("rank").eqNullSafe(F.col("owner"))
    joined = members.join(final_owners, "nearby")
    return joined.select(
        "rank",
        "owner",
        F.col("copies").alias("group_size"),
        is_kept.alias("kept"),
        "digest",
    )
