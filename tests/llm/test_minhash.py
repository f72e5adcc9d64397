import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugebook.llm.minhash import (
    CirculantSigner,
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    shingle_sets,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    row_multiset,
    make_dataframe,
    brute_force_components,
    generate_text,
    words,
)


def shingles(text, shingle_size):
    tokens = words(text)
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def expected_groups(rows, shingle_size):
    doc_shingles = [shingles(row.text, shingle_size) for row in rows]

    def is_near_duplicate(a, b):
        return bool(doc_shingles[a]) and 100 * len(
            doc_shingles[a] & doc_shingles[b]
        ) >= 80 * len(doc_shingles[a] | doc_shingles[b])

    components = brute_force_components([row.doc_id for row in rows], is_near_duplicate)
    return row_multiset(
        (row.doc_id, len(shingle_set), min_id, row.doc_id == min_id)
        for row, shingle_set, (_, min_id) in zip(rows, doc_shingles, components)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAé\x00 \n ", "abcdefgh"])).map("".join), min_size=2
    )
)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in shingle_sets([text.encode() for text in texts], 3)
    ]
    exact_sets = [shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


def test_signature_uses_circular_shifts_of_one_permutation():
    signer = CirculantSigner(MinHashConfig(bands=10, band_rows=2, universe_bits=6))
    (hashes,) = shingle_sets([generate_text(0, 12).encode()], 5)
    permuted = signer.scatter[hashes >> 58]
    assert signer.sign(hashes).tolist() == [
        np.roll(signer.ranks, -shift)[permuted].min() for shift in range(20)
    ]


def test_signature_match_rate_estimates_jaccard_similarity():
    signer = CirculantSigner(MinHashConfig())
    hashes = np.random.default_rng(0).integers(2**64, size=(200, 1000), dtype=np.uint64)
    match_rates = [
        (signer.sign(row[:900]) == signer.sign(row[100:])).mean() for row in hashes
    ]
    assert abs(np.mean(match_rates) - 0.8) < 0.01 and np.std(match_rates) < 0.03


def test_handles_transitive_matches_large_clusters_and_threshold_boundary(
    spark, any_limits
):
    rng = random.Random(0)
    unique_words = [f"w{index}" for index in range(400)]
    texts = [" ".join(unique_words[start : start + 60]) for start in range(100, 300, 5)]
    texts += [" ".join(unique_words[:length]) for length in (53, 43, 34)]
    for _ in range(90):
        variant = generate_text(1, 100).split()
        for position in rng.sample(range(100), rng.randint(1, 3)):
            variant[position] = "changed"
        texts.append(" ".join(variant))
    texts += [
        generate_text(2, 50) + " " + generate_text(seed, 15) for seed in range(30)
    ] + [generate_text(3, 20)] * 60
    rows = list(map(Doc, rng.sample(range(1000), len(texts)), texts))
    actual = row_multiset(
        near_duplicate_groups(
            make_dataframe(spark, rows), MinHashConfig(shingle_words=4, tile_rows=16)
        )
    )
    assert actual == expected_groups(rows, 4)
    component_by_id = {doc_id: component for doc_id, _, component, _ in actual}
    assert (
        component_by_id[rows[40].doc_id]
        == component_by_id[rows[41].doc_id]
        != component_by_id[rows[42].doc_id]
    )


def test_handles_edge_case_documents(odd_docs):
    assert row_multiset(near_duplicate_groups(odd_docs)) == expected_groups(
        EDGE_CASE_DOCS, 5
    )


def test_keeps_one_row_per_duplicate_group(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert row_multiset(deduped_df, *Doc._fields) == row_multiset(
        {row for row in EDGE_CASE_DOCS if row.doc_id not in (7, 2**63 - 1)}
    )


def test_handles_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).isEmpty()
