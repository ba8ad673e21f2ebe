from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import bpe, queries
from tests.helpers import to_multiset
from tests.llm.corpora import (
    documents,
    preserves_internal_name_columns,
    get_executed_plan,
    read_rows,
    with_internal_name_columns,
)
from tests.llm.strategies import edge_case_texts


@pytest.fixture(scope="module")
def codec():
    return queries.load_byte_codec()


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    ).encode_ordinary


def test_query_matches_tiktoken_without_shuffle(spark, corpus, library):
    def summarize(text: str) -> tuple:
        token_ids = library(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )
        return len(token_ids), *digests

    result_df = queries.byte_bpe_round_trip(spark, corpus)

    input_rows = read_rows(corpus, "doc_id", "text")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *summarize(text or "")) for doc_id, text in input_rows
    )
    assert "Exchange" not in get_executed_plan(result_df)


@settings(max_examples=400, deadline=None)
@given(texts=edge_case_texts)
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    token_ids = codec.encode(pa.array(texts, pa.string()))

    assert token_ids.to_pylist() == [library(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=200, deadline=None)
@given(
    merges=st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    parts=st.tuples(*[st.text("ab", max_size=30)] * 3),
)
def test_join_is_a_monoid_for_any_merge_order(merges, parts):
    tokens = [bytes([value]) for value in range(256)] + [
        merge.encode() for merge in merges
    ]
    small_codec = bpe.BytePairCodec({token: rank for rank, token in enumerate(tokens)})
    a, b, c = (small_codec.reduce(part.encode()) for part in parts)

    expected = small_codec.merge("".join(parts).encode())
    assert (
        small_codec.join(small_codec.join(a, b), c)
        == small_codec.join(a, small_codec.join(b, c))
        == expected
    )


@pytest.mark.parametrize("unit", ["a", "abc", " ", "=-", "漢字", "0", "\n"])
def test_long_repeated_sequences_match_tiktoken(codec, library, unit):
    text = f" {unit * 5001}"

    assert codec.encode_text(text) == library(text)


def test_encode_and_decode_work_as_standalone_operators(spark, codec):
    docs_df = with_internal_name_columns(
        documents(spark, [(1, "naïve  café"), (None, None)])
    )
    result_df = bpe.decode(bpe.encode(docs_df, codec), codec)

    assert to_multiset(result_df, "doc_id", "decoded") == to_multiset(
        [(1, "naïve  café".encode()), (None, b"")]
    )
    assert preserves_internal_name_columns(result_df)


@pytest.mark.parametrize("unknown", [-1, 50_256, None])
def test_decode_rejects_unknown_token_ids(codec, unknown):
    with pytest.raises(IndexError):
        codec.decode(pa.array([[unknown]], pa.list_(pa.int32())))
