"""Probabilistic prefilters preserve all rows and matches at any filter size, and avoid shuffling most rows."""

from collections import Counter
from datetime import date

import pytest

from gaugebook import limits
from gaugebook.operators.joins import sparse_lookup_join
from gaugebook.operators.sieve import split_candidate_duplicates
from gaugebook.plans.maintenance import archive_delivery_diff
from tests.builders import date_range, make_reading, write_tables
from tests.comparing import assert_matches_sql_definition, measured_rows, rows_of


@pytest.mark.parametrize("filter_bytes, least_single", [(0, 0), (10**6, 2900)])
def test_duplicate_keys_are_never_classified_as_unique(
    spark, configure, filter_bytes, least_single
):
    configure(
        {limits.BROADCAST_BYTES.key: filter_bytes, limits.GROUP_FINGERPRINTS.key: 700}
    )
    key_expr = "CASE WHEN id < 5000 THEN id % 4000 WHEN id < 5900 THEN -1 END AS key"
    df = spark.range(6000, numPartitions=3).selectExpr("id", key_expr)
    candidate_rows, unique_rows = map(rows_of, split_candidate_duplicates(df, ["key"]))
    assert sorted(candidate_rows + unique_rows) == rows_of(df.dropna())
    key_counts = Counter(key for _, key in candidate_rows + unique_rows)
    assert len(unique_rows) >= least_single and all(
        key_counts[key] == 1 for _, key in unique_rows
    )


@pytest.mark.parametrize(
    "how, key_type", [("semi", "long"), ("anti", "long"), ("anti", "int")]
)
def test_sparse_lookup_matches_plain_join_with_saturated_filter(
    spark, configure, how, key_type
):
    configure({limits.BROADCAST_BYTES.key: 0})
    fact_df = spark.range(3000).selectExpr("nullif(id % 2000, 7) AS key", "id")
    lookup_df = spark.range(0, 2000, 3).selectExpr(
        f"cast(nullif(id, 9) AS {key_type}) AS key"
    )
    assert rows_of(sparse_lookup_join(fact_df, lookup_df, ["key"], how)) == rows_of(
        fact_df.join(lookup_df, "key", how)
    )


def test_delivery_diff_shuffles_only_keys_with_multiple_rows(spark, tmp_path):
    days = date_range(date(2020, 1, 1), 200)
    rows = [
        make_reading(f"AA{station}", day, "PRCP", station or None)
        for station in range(100)
        for day in days
    ]
    lines = [
        {
            "file_year": 2020,
            "line": f"{station},{day:%Y%m%d},PRCP,{day.day % 3 or ''},,,,",
        }
        for station in ("AA1", "BB1")
        for day in days
    ]
    data_dir = write_tables(
        tmp_path, observations=rows + rows[::999], daily_lines=lines + lines[::99]
    )
    with measured_rows(spark) as metrics:
        assert_matches_sql_definition(
            archive_delivery_diff, archive_delivery_diff(spark, data_dir), data_dir
        )
    assert 0 < metrics["shuffled"] < len(rows) / 10
