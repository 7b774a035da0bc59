"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

from __future__ import annotations

import base64
import hashlib
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from bidlake.llm.bpe import (
    DEFAULT_RANKS,
    SPLIT_PATTERN,
    Vocabulary,
    with_decoded,
    with_round_trip,
    with_token_ids,
)
from tests.builders import make_df
from tests.llm.corpus import make_documents_df, generate_text

BYTES = [bytes([value]) for value in range(256)]


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def both(name: str) -> tuple[Vocabulary, tiktoken.Encoding]:
    path = Path(os.environ["TOKENIZER_DIR"], name)
    lines = map(bytes.split, path.read_bytes().splitlines())
    return Vocabulary.load(str(path)), make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.mark.parametrize("name", [DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
@given(
    st.lists(st.text("aeinst 'l0٣.!é中😀\n\t\x1c\x85\xa0\0", max_size=80), min_size=1)
)
def test_token_ids_match_tiktoken_and_round_trip(name, texts):
    vocab, reference = both(name)
    ids = vocab.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert vocab.decode(ids).to_pylist() == [text.encode() for text in texts]


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
    st.sampled_from([1, 30]),
)
def test_arbitrary_ranks_merge_leftmost_first_in_short_and_long_pieces(
    merges, text, repeats
):
    tokens = [*BYTES, *map(str.encode, merges)]
    expected = make_tiktoken_encoding(
        {token: rank for rank, token in enumerate(tokens)}
    ).encode_ordinary(text * repeats)
    assert Vocabulary(tokens).encode(pa.array([text * repeats])).to_pylist() == [
        expected
    ]


def test_edge_case_texts_round_trip(spark):
    vocab, reference = both(DEFAULT_RANKS)
    texts = [
        None,
        "",
        "<|endoftext|>",
        "it's  \n\n so",
        "it's  \n\n so",
        generate_text(1, 100_000),
    ]
    texts += ["=" * 20_000, generate_text(2, 3000).replace(" ", "")]
    df = make_documents_df(spark, enumerate(texts))
    decoded_rows = (
        with_decoded(with_token_ids(df, vocab), vocab).sort("doc_id").collect()
    )
    round_trip_rows = with_round_trip(df, vocab).sort("doc_id").collect()
    for text, decoded_row, round_trip_row in zip(
        texts, decoded_rows, round_trip_rows, strict=True
    ):
        ids = reference.encode_ordinary(text or "")
        raw = (text or "").encode()
        assert (
            decoded_row.token_ids == round_trip_row.token_ids == ids
            and round_trip_row.n_tokens == len(ids)
        )
        assert (
            round_trip_row.ids_sha256
            == hashlib.sha256(np.array(ids, "<u4")).hexdigest()
        )
        assert (
            decoded_row.decoded == raw
            and round_trip_row.decoded_sha256 == hashlib.sha256(raw).hexdigest()
        )


def test_nulls_decode_to_empty_bytes_and_invalid_inputs_raise(spark):
    df = make_df(spark, [(None,), ([104, None, 105],)], "token_ids array<int>")
    assert [row.decoded for row in with_decoded(df, Vocabulary(BYTES)).collect()] == [
        b"",
        b"hi",
    ]
    with pytest.raises(IndexError):
        Vocabulary(BYTES).decode(pa.array([[256]]))
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary(BYTES[1:])
