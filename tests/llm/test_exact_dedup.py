import hashlib
from collections import defaultdict

import numpy as np
import pytest

from gaugebook.llm.exact_dedup import build_text_index, split_buckets
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    row_multiset,
    make_dataframe,
    ascii_lower_bytes,
    generate_text,
)


def expected_dedup_results(rows):
    ids_by_text = defaultdict(list)
    for row in rows:
        ids_by_text[ascii_lower_bytes(row.text)].append(row.doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text).hexdigest()


def test_directory_doubling_splits_only_overfull_buckets():
    assert split_buckets(np.array([1, 1, 1, 1, 1, 1, 1, 1]), 8).tolist() == [0]
    assert split_buckets(np.array([1, 1, 1, 1, 2, 2, 2, 2]), 4).tolist() == [0, 0, 1, 2]
    assert split_buckets(np.array([9, 3, 1, 1, 0, 1, 1, 1]), 4).tolist() == [
        0,
        1,
        2,
        2,
        3,
        3,
        3,
        3,
    ]


@pytest.mark.parametrize("key_bits", [63, 3])
def test_handles_skew_and_hash_collisions(spark, configure, tmp_path, key_bits):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rows = [
        Doc(doc_id, generate_text(doc_id % 70 if doc_id % 3 else 0, 12))
        for doc_id in range(300)
    ]
    index = build_text_index(
        make_dataframe(spark, rows),
        str(tmp_path / "index"),
        bucket_bytes=4000,
        key_bits=key_bits,
    )
    assert row_multiset(index.verdicts()) == row_multiset(expected_dedup_results(rows))
    assert max(map(len, index.directory.overflow.values())) > 1
    assert key_bits == 3 or index.directory.depth >= 3
    assert list(tmp_path.glob("index/*.parquet"))


def test_handles_edge_case_documents(odd_docs):
    index = build_text_index(odd_docs)
    expected = list(expected_dedup_results(EDGE_CASE_DOCS))
    assert row_multiset(index.verdicts()) == row_multiset(expected)
    assert index.survivors().columns == odd_docs.columns
    assert row_multiset(index.survivors(), "doc_id") == row_multiset(
        (doc_id,) for doc_id, _, _, is_kept, _ in expected if is_kept
    )
    assert row_multiset(index.survivors(), *Doc._fields) <= row_multiset(EDGE_CASE_DOCS)


def test_handles_empty_input(no_docs):
    assert build_text_index(no_docs).verdicts().isEmpty()
