import numpy as np
import pytest

from gaugebook.llm.language import (
    LanguageFilters,
    identify_languages,
    filter_known_languages,
    train_filters,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    Doc,
    row_multiset,
    make_dataframe,
    generate_text,
)

TRAINING_DOCS = [
    Doc(seed, generate_text(seed, 80, lang), lang)
    for lang in SYLLABLES
    for seed in range(12)
]


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    return train_filters(make_dataframe(spark, TRAINING_DOCS))


def test_predicts_dominant_language_of_unseen_texts(spark, filters):
    rows = [
        Doc(0, generate_text(100 + length, length, lang), lang)
        for lang in SYLLABLES
        for length in (2, 10, 300)
    ]
    rows.append(
        Doc(
            1,
            generate_text(1, 20_000, "south") + " " + generate_text(2, 50_000),
            "north",
        )
    )
    predictions = identify_languages(make_dataframe(spark, rows), filters).collect()
    assert [row.lang_pred for row in predictions] == [row.lang for row in rows]
    assert all(0.6 < row.score <= 1 for row in predictions)


def test_score_corrects_for_false_positives(spark, filters):
    noise = (np.random.default_rng(0).random(filters.masks.shape) < 0.9).astype(
        np.uint8
    )
    saturated_filters = LanguageFilters(filters.languages, filters.masks | noise)
    unknown_text = "".join(
        np.random.default_rng(1).choice(list("αβγδεζηθικλμ中文字 "), 20_000)
    )
    (prediction,) = identify_languages(
        make_dataframe(spark, [Doc(0, unknown_text)]), saturated_filters
    ).collect()
    assert saturated_filters.false_positive_rates[0] > 0.8 and prediction.score < 0.2


def test_supports_more_than_eight_languages(spark):
    rows = [
        Doc(index, " ".join([chr(0x4E00 + 70 * index) * 3] * 5), f"l{index}")
        for index in range(19)
    ]
    docs = make_dataframe(spark, rows)
    assert row_multiset(
        identify_languages(docs, train_filters(docs)), "doc_id", "lang_pred"
    ) == row_multiset(docs, "doc_id", "lang")


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(spark, filters):
    sampled_filters = train_filters(
        make_dataframe(spark, TRAINING_DOCS), texts_per_language=1
    )
    retrained_filters = train_filters(
        make_dataframe(spark, TRAINING_DOCS[::-1] + TRAINING_DOCS[:5]),
        texts_per_language=1,
    )
    assert (sampled_filters.masks == retrained_filters.masks).all()
    assert 0 < np.count_nonzero(sampled_filters.masks) < np.count_nonzero(filters.masks)


def test_handles_edge_case_documents(odd_docs):
    filters = train_filters(odd_docs)
    predictions = identify_languages(odd_docs, filters).collect()
    has_letter = [any(map(str.isalpha, row.text or "")) for row in EDGE_CASE_DOCS]
    assert [row.lang_pred != "und" for row in predictions] == has_letter
    assert all(row.score == 0 for row in predictions if row.lang_pred == "und")
    filtered_df = filter_known_languages(odd_docs, filters)
    assert filtered_df.columns == odd_docs.columns
    assert row_multiset(filtered_df, *Doc._fields) == row_multiset(
        row for row, keep in zip(EDGE_CASE_DOCS, has_letter) if keep
    )


def test_rejects_unknown_script(spark, filters):
    docs = make_dataframe(
        spark, [Doc(0, "αυτό είναι ένα άλλο αλφάβητο"), Doc(1, generate_text(50, 20))]
    )
    assert row_multiset(filter_known_languages(docs, filters), "doc_id") == {(1,): 1}


def test_handles_empty_training_set(spark, no_docs):
    filters = train_filters(no_docs)
    docs = make_dataframe(spark, [Doc(0, "kal"), Doc(1, "7")])
    assert identify_languages(no_docs, filters).isEmpty()
    assert row_multiset(identify_languages(docs, filters), "lang_pred", "score") == {
        ("und", 0.0): 2
    }
    assert row_multiset(filter_known_languages(docs, filters), "doc_id") == {(0,): 1}
