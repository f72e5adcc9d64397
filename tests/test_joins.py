"""Test that skew-aware joins and rankings return the same rows as their standard equivalents."""

from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    desc,
    lead,
    repeat,
    row_number,
    spark_partition_id,
)

from gaugebook import limits
from gaugebook.operators.grid import to_points
from gaugebook.operators.joins import lookup_join, many_to_many_join, unordered_pairs
from gaugebook.operators.neighbours import median_of_neighbours
from gaugebook.operators.ranking import with_position_and_next_value, top_per_group
from tests.comparing import measured_rows, explain_plan, rows_of


@pytest.fixture
def facts(spark) -> DataFrame:
    """Return a skewed fact table where half the rows share one hot key and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 != 0 THEN string(id % 50) END AS key"
    return spark.range(600, numPartitions=4).selectExpr("id", key_expr)


@pytest.fixture
def table(spark) -> DataFrame:
    return spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("3", 3), ("absent", 4), (None, 5)],
        "key string, label int",
    )


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_standard_join(facts, table, any_limits, how):
    assert rows_of(lookup_join(facts, table, ["key"], how)) == rows_of(
        facts.join(table, "key", how)
    )


def test_lookup_join_broadcasts_by_measured_size(facts, table, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, limits.BROADCAST_BYTES.key: 1000}
    )
    assert "BroadcastHashJoin" in explain_plan(lookup_join(facts, table, ["key"]))
    large_table = table.withColumn("notes", array(repeat("key", 500)))
    assert "BroadcastHashJoin" not in explain_plan(
        lookup_join(facts, large_table, ["key"])
    )


def test_lookup_join_distributes_hot_key_across_partitions(facts, table, low_limits):
    assert largest_task_share(lookup_join(facts, table, ["key"], "inner")) < 0.4


def test_many_to_many_join_emits_each_pair_once_without_skew(facts, low_limits):
    left = facts.filter("id < 200")
    right = facts.filter("id < 100").withColumnRenamed("id", "other_id")
    pairs = many_to_many_join(left, right, ["key"])
    assert rows_of(pairs) == rows_of(left.join(right, "key"))
    assert largest_task_share(pairs) < 0.3


def test_hot_keys_beyond_broadcast_limit_are_split(facts, low_limits, configure):
    configure({limits.BROADCAST_TILINGS.key: 0})
    left = facts.filter("id < 200")
    right = facts.filter("id < 100").withColumnRenamed("id", "other_id")
    assert largest_task_share(many_to_many_join(left, right, ["key"])) < 0.3


def test_unordered_pairs_emits_each_pair_once_without_skew(spark, low_limits):
    pairs = unordered_pairs(spark.range(200), "id").select("first.id", "second.id")
    assert rows_of(pairs) == list(combinations(range(200), 2))
    assert largest_task_share(pairs) < 0.3


@pytest.mark.parametrize("count", [0, 1, 8, 9])
def test_unordered_pairs_at_block_boundaries(spark, low_limits, count):
    pairs = unordered_pairs(spark.range(count), "id").select("first.id", "second.id")
    assert rows_of(pairs) == list(combinations(range(count), 2))


def test_medians_distribute_colocated_sites_across_partitions(spark, low_limits):
    coordinates = "IF(id % 3 = 0, 0, id / 10) AS latitude", "0D AS longitude"
    columns = "string(id) AS station_id", *coordinates, "array(id) AS days"
    medians = median_of_neighbours(
        to_points(spark.range(600).selectExpr(*columns)), "days", [], 30
    )
    assert medians.count() == 600 and largest_task_share(medians) < 0.3


@pytest.mark.parametrize("tile_rows", [100, 1000])
def test_medians_shuffle_sites_instead_of_pairs(spark, configure, tile_rows):
    configure({limits.TILE_ROWS.key: tile_rows})
    sites = range(300)
    columns = (
        "id AS station_id",
        "id / 1000 - 0.1 AS latitude",
        "7D AS longitude",
        "array(id) AS days",
    )
    with measured_rows(spark) as row_counts:
        medians = rows_of(
            median_of_neighbours(
                to_points(spark.range(len(sites)).selectExpr(*columns)), "days", [], 50
            )
        )
    assert medians == [
        (site, 0, site, len(sites) - 1, median(set(sites) - {site})) for site in sites
    ]
    assert row_counts["shuffled"] < 30 * len(sites)


@pytest.mark.parametrize("threshold", [1, 1000])
def test_top_per_group(facts, configure, threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    ranked = facts.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    )
    assert rows_of(top_per_group(facts, ["key"], [desc("id")], 3)) == [
        row for row in rows_of(ranked) if row[-1] <= 3
    ]


def test_position_and_next_value_match_row_number_and_lead(facts, any_limits):
    df = facts.dropna()
    window = Window.partitionBy("key").orderBy("id")
    expected = df.select("*", row_number().over(window), lead("id").over(window))
    assert rows_of(with_position_and_next_value(df, ["key"], ["id"], "id")) == rows_of(
        expected
    )
