"""Tests that forced-boundary BPE encoding and decoding match the `tokenizers` library."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    documents,
    library_ids,
    library_tokenizer,
    make_edge_case_rows,
)
from tillworth.llm import bpe
from tillworth.llm.arrays import split_ranges_by_size
from tillworth.llm.fragments import decode_token_ids, load_vocabulary
from tillworth.sources.tables import create_local_df

TEXT_FRAGMENTS = [
    "'",
    "s",
    "ll",
    "r",
    "e",
    " ",
    "  ",
    "\n",
    "　",
    "\x85",
    "\x1c",
    "7",
    "é",
    "!",
    "<|endoftext|>",
    "<|",
    "|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_matches_tokenizers_library(encoder, texts):
    encoding = encoder.encode(pa.array(texts))
    assert [
        ids.tolist() for ids in np.split(encoding.ids, encoding.id_offsets[1:-1])
    ] == list(map(library_ids, texts))


def test_splits_word_at_byte_pair_absent_from_vocabulary(encoder, vocabulary):
    assert not any(b"qz" in token for token in vocabulary.tokens.to_pylist())
    assert encoder.encode(pa.array(["Iraqzone"])).cuts.tolist() == [0, 4, 8]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=12))
def test_decode_matches_tokenizers_library(vocabulary, ids):
    decoded = decode_token_ids(vocabulary, pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library_tokenizer().decode(ids, skip_special_tokens=False)
    ]


def test_edge_case_rows_round_trip(spark, vocabulary):
    docs = documents(spark, make_edge_case_rows(), clashing=["ids", "decoded"])
    expected = [
        (doc_id, library_ids(text), text or "")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(bpe.encode(docs, vocabulary, round_trip=True), expected)
    assert_rows_equal(
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary),
        [row[::2] for row in expected],
    )
    assert bpe.decode(bpe.encode(docs.limit(0), vocabulary), vocabulary).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded = create_local_df(
        spark, [(1, None), (2, [None, -1, 0, 10**6])], "doc_id long, ids array<long>"
    )
    assert_rows_equal(bpe.decode(encoded, vocabulary), [(1, ""), (2, "!")])


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ranges_cover_each_row_once_without_splitting_rows():
    assert list(split_ranges_by_size(np.array([0, 3, 3, 50, 1, 0]), 5)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert not list(split_ranges_by_size(np.array([], int), 5))
