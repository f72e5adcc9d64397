"""Integration tests for the jobs and the pipeline on the sample corpus."""

import hashlib
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter

import corpus_pipeline
from gaugebook.definitions import get_job_sql
from gaugebook.llm import jobs
from gaugebook.llm.tables import read_table
from tests.comparing import assert_same_table, explain_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    row_multiset,
    make_dataframe,
    ascii_lower_bytes,
    words,
)


@pytest.fixture(scope="module")
def documents(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job", [jobs.exact_duplicate_documents, jobs.near_duplicate_documents]
)
def test_dedup_jobs_match_sql_despite_executor_loss(
    spark, sample_dir, losing_executors, job
):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        assert_same_table(
            job(spark, sample_dir).toArrow(),
            conn.sql(get_job_sql(job)).to_arrow_table(),
        )


def test_identifies_languages_of_held_out_documents(spark, sample_dir, documents):
    predictions = jobs.document_languages(spark, sample_dir).collect()
    assert row_multiset(row[:2] for row in predictions) == row_multiset(
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in documents
    )
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_documents_have_low_bits_per_byte(spark, sample_dir, documents):
    scores = jobs.document_scores(spark, sample_dir).toPandas()
    training_docs = [
        row for doc_id, row in documents.items() if zlib.crc32(b"%d" % doc_id) % 7 != 2
    ]
    assert set(scores.train_tokens) == {
        sum(len(words(row["text"])) + 1 for row in training_docs)
    }
    assert (len(scores), (~scores.held_out).sum()) == (
        len(documents),
        len(training_docs),
    )
    assert scores[scores.held_out].bits_per_byte.median() < 2.5


def test_token_digests_and_counts_match_tiktoken(
    spark, sample_dir, documents, public_encoding
):
    encoded = [
        (doc_id, public_encoding.encode_ordinary(row["text"]), row["text"])
        for doc_id, row in documents.items()
    ]
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert row_multiset(jobs.token_digests(spark, sample_dir)) == row_multiset(expected)
    assert row_multiset(
        jobs.document_token_counts(spark, sample_dir), "doc_id", "n_tokens"
    ) == row_multiset(row[:2] for row in expected)


@pytest.mark.parametrize(
    "job", [jobs.reply_ordered_chats, jobs.shuffled_shards, jobs.source_mix]
)
def test_plans_avoid_python_udfs_and_cross_joins(spark, sample_dir, monkeypatch, job):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(explain_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result = job(spark, sample_dir)
    assert plans and not result.isEmpty()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        explain_plan(result) + "".join(plans),
    )


def test_pipeline_applies_every_stage(
    spark, sample_dir, documents, public_encoding, monkeypatch
):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def capture_input_and_run(spark, docs, data_dir):
            assert docs.dtypes == read_table(spark, sample_dir, "documents").dtypes
            stage_inputs[name] = docs.collect()
            return stage(spark, docs, data_dir)

        return name, capture_input_and_run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    result = corpus_pipeline.run(spark, sample_dir).collect()
    raw, lang_filtered, exact_deduped, near_deduped, mixed = stage_inputs.values()
    assert len(lang_filtered) >= 0.99 * len(raw)
    assert sorted(ascii_lower_bytes(row.text) for row in exact_deduped) == sorted(
        {ascii_lower_bytes(row.text) for row in lang_filtered}
    )
    assert 0.8 * len(exact_deduped) < len(near_deduped) < len(exact_deduped) and set(
        mixed
    ) < set(near_deduped) < set(exact_deduped)
    words_before, words_after = (
        sum(len(words(row.text)) for row in rows) for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert sorted(row.doc_id for row in result) == sorted(row.doc_id for row in mixed)
    for row in result:
        assert row.round_trips and row.ids == public_encoding.encode_ordinary(
            documents[row.doc_id]["text"]
        )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, rows):
    make_dataframe(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(result) == bool(rows) and all(
        row.round_trips and row.n_tokens for row in result
    )
