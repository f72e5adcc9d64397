"""Test each stage in isolation on edge-case rows that upstream stages would normally filter out."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, row_multiset, words

DOCS_WITH_LETTERS = [
    row for row in EDGE_CASE_DOCS if any(map(str.isalpha, row.text or ""))
]


def collect_retained_docs(stage, docs):
    retained = stage(docs.sparkSession, docs, "")
    assert retained.dtypes == docs.dtypes
    return row_multiset(retained, *Doc._fields)


def test_language_id_keeps_prose_and_drops_texts_without_letters(odd_docs):
    retained = collect_retained_docs(corpus_pipeline.language_id, odd_docs)
    assert (
        row_multiset(row for row in EDGE_CASE_DOCS if len(words(row.text)) >= 25)
        <= retained
        <= row_multiset(DOCS_WITH_LETTERS)
    )


def test_language_id_without_labels(odd_docs):
    unlabelled = odd_docs.withColumn("lang", lit(None).cast("string"))
    assert collect_retained_docs(
        corpus_pipeline.language_id, unlabelled
    ) == row_multiset(row._replace(lang=None) for row in DOCS_WITH_LETTERS)


def test_exact_dedup_keeps_one_row_per_text(odd_docs):
    dropped_rows = [
        row
        for row in EDGE_CASE_DOCS
        if row.text is None or (row.doc_id, row.lang) == (6, "north")
    ]
    assert collect_retained_docs(corpus_pipeline.exact_dedup, odd_docs) == row_multiset(
        EDGE_CASE_DOCS
    ) - row_multiset(dropped_rows)


def test_near_dedup_keeps_one_row_per_cluster(odd_docs):
    expected = row_multiset(
        {row for row in EDGE_CASE_DOCS if row.doc_id not in (7, 2**63 - 1)}
    )
    assert collect_retained_docs(corpus_pipeline.near_dedup, odd_docs) == expected


def test_mix_samples_each_row_at_most_twice(odd_docs):
    mixed = collect_retained_docs(corpus_pipeline.mix, odd_docs)
    assert (
        row_multiset(row for row in EDGE_CASE_DOCS if words(row.text))
        <= mixed
        <= row_multiset(EDGE_CASE_DOCS * 2)
    )


def test_tokenize_adds_token_ids_to_every_row(spark, odd_docs, public_encoding):
    encoded = [
        (row, public_encoding.encode_ordinary(row.text or "")) for row in EDGE_CASE_DOCS
    ]
    expected = [
        (row.doc_id, row.lang, row.source, len(ids), ids, True) for row, ids in encoded
    ]
    assert corpus_pipeline.tokenize(spark, odd_docs, "").collect() == expected


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input(spark, no_docs, stage):
    assert stage(spark, no_docs, "").isEmpty()
