import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm import transducer
from gaugebook.llm.tokenizer import (
    SPLIT_PATTERN,
    Decoder,
    Encoder,
    decode_ids,
    encode_texts,
    load_vocabulary,
)
from tests.llm.corpus import EDGE_CASE_DOCS, EDGE_CASE_FRAGMENTS, make_dataframe


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
        ).map("".join),
        max_size=8,
    )
)
def test_token_ids_match_reference_encoder(encoder, public_encoding, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(public_encoding.encode_ordinary, texts)
    )


def test_unicode_splitting_matches_reference_encoder(encoder, public_encoding):
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        "".join(
            f"{chr(code_point)}'s " for code_point in code_points[start : start + 64]
        )
        for start in range(0, len(code_points), 64)
    ]
    actual = encoder.encode(pa.array(texts)).to_pylist()
    assert not [
        hex(ord(text[0]))
        for text, ids in zip(texts, actual)
        if ids != public_encoding.encode_ordinary(text)
    ]


def test_alternate_vocabulary_with_repeated_transition_table_overflow(monkeypatch):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 500)
    vocabulary = load_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    reference = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    rng = random.Random(0)
    tokens = [token.strip() for token in vocabulary.ranks]
    texts = [
        b"".join(rng.choices(tokens, k=rng.randint(1, 20))).decode(errors="ignore")
        for _ in range(1500)
    ]
    assert Encoder(vocabulary).encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


@pytest.mark.parametrize("unit", ["a", "ab", "-", "0", " ", "é"])
def test_lookahead_is_bounded_on_repetitive_input(encoder, public_encoding, unit):
    assert encoder.transducer.encode(
        unit.encode() * 5001
    ).tolist() == public_encoding.encode_ordinary(unit * 5001)
    assert encoder.transducer.lookahead <= 16


def test_rejects_tokens_without_valid_merge():
    with pytest.raises(ValueError, match="abc"):
        transducer.compile_merges({b"a": 0, b"b": 1, b"c": 2, b"abc": 3})


def test_streaming_buffers_incomplete_utf8_sequence(vocabulary):
    ids = [vocabulary.ranks[bytes([byte])] for byte in "a🙂é".encode()[:-1]]
    assert list(Decoder(vocabulary).stream(np.array([token]) for token in ids)) == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "�",
    ]


def test_edge_case_rows_round_trip(odd_docs, vocabulary, public_encoding):
    encoded = encode_texts(odd_docs, vocabulary, round_trip=True).withColumnRenamed(
        "decoded", "at_once"
    )
    actual = (
        decode_ids(encoded, vocabulary)
        .select("doc_id", "ids", "at_once", "decoded")
        .collect()
    )
    texts = [row.text or "" for row in EDGE_CASE_DOCS]
    ids = map(public_encoding.encode_ordinary, texts)
    assert actual == list(
        zip((row.doc_id for row in EDGE_CASE_DOCS), ids, texts, texts)
    )


def test_unknown_ids_are_replaced(spark, vocabulary):
    df = make_dataframe(
        spark, [(None,), ([],), ([64, None, -5, 10**6],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(df, vocabulary).collect()] == [
        "",
        "",
        "a���",
    ]


def test_empty_input(no_docs, vocabulary):
    assert decode_ids(encode_texts(no_docs, vocabulary), vocabulary).isEmpty()
