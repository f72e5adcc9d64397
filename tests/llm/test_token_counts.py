import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from gaugebook.llm.token_counts import (
    EDITS_TYPE,
    apply_edits,
    build_trees,
    count_tokens,
)
from gaugebook.llm.tokenizer import Encoder
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    EDGE_CASE_FRAGMENTS,
    make_dataframe,
    generate_text,
)

FRAGMENT_LISTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS))
TEXTS = st.builds(
    lambda fragments, repeats: "".join(fragments) * repeats,
    FRAGMENT_LISTS,
    st.integers(0, 20),
)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


@settings(deadline=None, max_examples=400)
@given(
    TEXTS,
    st.lists(
        st.tuples(st.floats(0, 1), st.sampled_from([0, 1, 2, 9, 60, 10**6]), TEXTS),
        max_size=8,
    ),
)
def test_counts_after_edits_match_full_retokenization(
    encoder, public_encoding, text, edits
):
    (tree,) = build_trees(pa.array([text]), encoder)
    for start_fraction, length, replacement in edits:
        start = int(start_fraction * len(text))
        expected = text[:start] + replacement + text[start + length :]
        text, _ = tree.edit(
            text, start, min(start + length, len(text)), replacement, encoder
        )
        assert text == expected
        assert tree.sums[1].tolist() == [
            len(text),
            len(public_encoding.encode_ordinary(text)),
        ]


@pytest.mark.parametrize("replacement", ["", "e", "l", " ", "'"])
def test_edit_can_merge_pre_tokens_across_leaf_boundary(
    encoder, public_encoding, replacement
):
    for prefix_tokens in range(9):
        text = " a" * prefix_tokens + "x'r we'lx  y \n\n z"
        for start in range(len(text)):
            (tree,) = build_trees(pa.array([""]), encoder)
            tree.edit("", 0, 0, text * 5, encoder)
            edited, _ = tree.edit(text * 5, start, start + 1, replacement, encoder)
            assert tree.tokens == len(public_encoding.encode_ordinary(edited))


def test_stored_trees_limit_recount_to_edited_region(
    spark, vocabulary, public_encoding
):
    text = generate_text(0, 5000)
    same_length_text = "a" * len(generate_text(0, 5000))
    edits = [
        (100, 4, "new words"),
        None,
        (100, 0, None),
        (-7, None, "<"),
        (10**9, 3, ">"),
    ]
    counted = count_tokens(
        make_dataframe(
            spark, [(text, edits), (text, None)], f"text string, edits {EDITS_TYPE}"
        ),
        vocabulary,
    )
    edited, unchanged = apply_edits(
        counted, vocabulary, col("edits"), tree_col="token_tree"
    ).collect()
    assert edited.text == f"<{text[:100]}new words{text[104:]}>"
    assert (
        edited.n_tokens == len(public_encoding.encode_ordinary(edited.text))
        and edited.recounted_chars < 600
    )
    assert (unchanged.text, unchanged.n_tokens, unchanged.recounted_chars) == (
        text,
        edited.tokens_before,
        0,
    )

    for new_text, expected_tokens in ((same_length_text, unchanged.n_tokens), ("a", 1)):
        replaced = counted.withColumn("text", lit(new_text))
        assert (
            apply_edits(replaced, vocabulary, lit(None), tree_col="token_tree")
            .first()
            .n_tokens
            == expected_tokens
        )


def test_edge_case_rows(odd_docs, vocabulary, public_encoding):
    edited = apply_edits(odd_docs, vocabulary, array(struct(lit(1), lit(2), lit("é"))))
    text_pairs = [
        (text, f"{text[:1]}é{text[3:]}")
        for text in (row.text or "" for row in EDGE_CASE_DOCS)
    ]
    counts = [
        tuple(len(public_encoding.encode_ordinary(text)) for text in pair)
        for pair in text_pairs
    ]
    assert edited.select("tokens_before", "n_tokens").collect() == counts
    assert count_tokens(odd_docs, vocabulary).select("n_tokens").collect() == [
        pair[:1] for pair in counts
    ]


def test_empty_input(no_docs, vocabulary):
    assert apply_edits(
        count_tokens(no_docs, vocabulary), vocabulary, lit(None), tree_col="token_tree"
    ).isEmpty()
