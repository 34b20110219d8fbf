"""Test prefix-table BPE against tiktoken and verify lossless round trips."""

import os
from base64 import b64decode
from functools import cache
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import bpe
from starloom.llm.pieces import pretokenise
from tests.llm.corpora import make_edge_case_docs, prose, table
from tests.support import make_df

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "'s",
        "'l",
        "l",
        "a",
        "aaa",
        "the",
        "ing",
        "0",
        "00",
        "é",
        "😀",
        "!",
        "=",
    ]
)
TEXTS = st.lists(FRAGMENTS | st.characters(exclude_categories=["Cs"]), max_size=40).map(
    "".join
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, max_examples=300)


@cache
def both(name: str = "byte_bpe_50k") -> tuple[bpe.Vocabulary, tiktoken.Encoding]:
    path = Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    reference = tiktoken.Encoding(
        name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Vocabulary.from_rank_file(str(path)), reference


def pack_token_ids(ids: list[int]) -> bytes:
    return b"".join(token.to_bytes(4, "little") for token in ids)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return spark.sparkContext.broadcast(both()[0])


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
@HYPOTHESIS_SETTINGS
@given(text=TEXTS)
def test_token_ids_match_tiktoken(name, text):
    vocab, reference = both(name)
    assert vocab.packed_ids(text) == pack_token_ids(reference.encode_ordinary(text))
    assert vocab.read_back(vocab.revised(text, "", [])) == reference.encode_ordinary(
        text
    )


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    assert not set(pretokenise(text, regex.compile(pattern))) ^ set(
        bytes(reference.encode_ordinary(text)).decode()
    )


@pytest.mark.parametrize("character", "\u1c89\u088f\U00011de0\U000323b0")
def test_recent_unicode_character_before_apostrophe_matches_tiktoken(character):
    vocab, reference = both()
    text = f"a{character}'s {character}'ll 1{character}"
    assert vocab.packed_ids(text) == pack_token_ids(reference.encode_ordinary(text))


@HYPOTHESIS_SETTINGS
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_prefix_table_update_matches_full_rebuild(prefix, old, new, suffix):
    vocab, _ = both()
    old_text = prefix + old + suffix
    new_text = prefix + new + suffix
    assert vocab.revised(
        new_text, old_text, vocab.revised(old_text, "", [])
    ) == vocab.revised(new_text, "", [])


def test_recomputes_only_entries_near_edit(monkeypatch):
    vocab, _ = both()
    text = prose(1, 500)
    calls = []
    last_token = vocab.last_token
    prefix_table = vocab.revised(text, "", [])
    monkeypatch.setattr(
        bpe.Vocabulary,
        "last_token",
        lambda _, *args: calls.append(1) or last_token(*args),
    )
    vocab.revised(f"{text}ing", text, prefix_table)
    assert len(calls) == 3
    vocab.revised(f"{text[:900]}q{text[900:]}", text, prefix_table)
    assert len(calls) < 25


def test_column_functions_round_trip_text(spark, vocabulary):
    docs = table(spark, [*make_edge_case_docs(), (1, "<|endoftext|> isn't special")])
    docs = docs.withColumn("ids", bpe.encode("text", vocabulary))
    round_trip_col = bpe.round_trip("text", vocabulary, packed=True)
    rows = docs.select(
        "text", "ids", bpe.decode("ids", vocabulary), round_trip_col
    ).collect()
    assert len(rows) == len(make_edge_case_docs()) + 1
    for text, ids, decoded, round_trip in rows:
        assert ids == both()[1].encode_ordinary(text or "")
        assert decoded == (text or "").encode() and round_trip == (
            pack_token_ids(ids),
            decoded,
        )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    ids_df = make_df(
        spark,
        "ids array<int>",
        [([64, 65],), ([],), (None,), ([64, None],), ([-1],), ([50_256],)],
    )
    decoded = [row[0] for row in ids_df.select(bpe.decode("ids", vocabulary)).collect()]
    assert decoded == [b"ab", b"", None, None, None, None]


def test_stored_prefix_tables_support_appends(spark, vocabulary):
    texts = [None, "", "they'l", "a long walk ", prose(1, 50)]
    stored_df = table(spark, enumerate(texts)).withColumn(
        "table", bpe.build_prefix_table("text", vocabulary)
    )
    updated_table = bpe.build_prefix_table(
        F.concat_ws("", "text", F.lit("l go")), vocabulary, earlier=("text", "table")
    )
    actual = dict(
        stored_df.select(
            "doc_id", bpe.prefix_table_to_ids(updated_table, vocabulary)
        ).collect()
    )
    assert actual == {
        doc_id: both()[1].encode_ordinary(f"{text or ''}l go")
        for doc_id, text in enumerate(texts)
    }


def test_rejects_token_not_produced_by_any_merge():
    with pytest.raises(ValueError, match="not the merge"):
        bpe.Vocabulary({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})
