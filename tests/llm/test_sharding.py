from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from gaugebook.llm.rows import with_identity
from gaugebook.llm.sharding import fisher_yates, shuffle_into_shards
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, row_multiset, make_dataframe


def assert_balanced_contiguous_shards(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments.elements())
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    assert assignments == row_multiset(
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    )


def test_all_permutations_are_equally_likely(spark):
    permutation_counts = (
        spark.range(24_000).groupBy(fisher_yates(lit(4), col("id"))).count().collect()
    )
    assert len(permutation_counts) == 24
    assert all(
        sorted(permutation) == [0, 1, 2, 3] and abs(count - 1000) < 130
        for permutation, count in permutation_counts
    )


def test_shards_are_balanced_shuffled_and_independent_of_partitioning(
    spark, tmp_path, any_limits
):
    rows = [Doc(doc_id, f"text {doc_id}") for doc_id in range(2000)] + [
        Doc(-1, "again")
    ] * 1003
    docs = make_dataframe(spark, rows)
    sharded = shuffle_into_shards(docs, 7, str(tmp_path / "shards"), bucket_rows=16)
    assert row_multiset(sharded, *Doc._fields) == row_multiset(rows)
    assert_balanced_contiguous_shards(row_multiset(sharded, "shard", "slot"), 7)
    assignments = np.array(
        sharded.filter("doc_id >= 0").select("doc_id", "shard", "slot").collect()
    )
    assert np.abs(np.corrcoef(assignments.T)[0, 1:]).max() < 0.08
    assert max(row_multiset(sharded.filter("doc_id < 0"), "shard").values()) < 190
    assert all(
        (np.diff(pq.read_table(file)["slot"]) == 1).all()
        for file in tmp_path.glob("shards/shard=*/*.parquet")
    )
    assert row_multiset(
        shuffle_into_shards(docs.repartition(5), 7, bucket_rows=16, task_bytes=20_000)
    ) == row_multiset(sharded)


def test_edge_case_rows_with_more_shards_than_rows(odd_docs):
    sharded = shuffle_into_shards(odd_docs, 40)
    assert set(sharded.columns) == set(odd_docs.columns)
    assert row_multiset(sharded, *Doc._fields) == row_multiset(EDGE_CASE_DOCS)
    assert_balanced_contiguous_shards(row_multiset(sharded, "shard", "slot"), 40)
    assert row_multiset(
        shuffle_into_shards(odd_docs, 40, seed=1), "doc_id", "shard"
    ) != row_multiset(sharded, "doc_id", "shard")


def test_many_duplicate_rows_get_unique_identities(spark):
    df = with_identity(spark.range(25_001).select(lit("same").alias("text")))
    assert df.agg(F.count("*"), count_distinct("identity")).first() == (25_001, 25_001)


def test_empty_input(no_docs):
    assert shuffle_into_shards(no_docs, 3).isEmpty()
