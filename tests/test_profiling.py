"""Compare approximate counts and samples with exact results."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc

from gaugebook.operators.profiling import sample_per_group
from gaugebook.plans import overview
from gaugebook.sources.archive import ParquetArchive
from tests.comparing import rows_of, sql_rows

EXACT_STATION_COUNTS_SQL = """
    SELECT file_year, element, count(DISTINCT station_id)
    FROM observations JOIN core_elements USING (element)
    WHERE station_id IS NOT NULL
    GROUP BY CUBE (file_year, element)
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_station_counts_are_within_tolerance(spark, data_dir):
    exact = {row[:2]: row[2] for row in sql_rows(EXACT_STATION_COUNTS_SQL, data_dir)}
    estimated = {
        row[:2]: row[2]
        for row in rows_of(overview.approx_station_counts(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03)


def test_stratified_sample_has_expected_size_and_distribution_per_year(spark, data_dir):
    population = sql_rows("FROM observations", data_dir)
    sample = rows_of(overview.stratified_observation_sample(spark, data_dir))
    assert Counter(sample) <= Counter(population)
    for year in {row[-1] for row in population}:
        year_sample, year_population = (
            [row for row in rows if row[-1] == year] for rows in (sample, population)
        )
        assert len(year_sample) == min(1000, len(year_population))
        for key_fn in (lambda row: row[2], lambda row: row[1] and row[1].month):
            sample_counts = Counter(map(key_fn, year_sample))
            for value, count in Counter(map(key_fn, year_population)).items():
                assert sample_counts[value] / len(year_sample) == pytest.approx(
                    count / len(year_population), abs=0.06
                )


def test_sample_depends_on_seed_but_not_on_partitioning(spark, awkward_dir):
    df = ParquetArchive(spark, awkward_dir).observations()
    repartitioned_df = df.repartition(5).sortWithinPartitions(desc("obs_value"))
    baseline = rows_of(sample_per_group(df, ["file_year"], 50, seed=1))
    assert (
        rows_of(sample_per_group(repartitioned_df, ["file_year"], 50, seed=1))
        == baseline
    )
    assert rows_of(sample_per_group(df, ["file_year"], 50, seed=2)) != baseline


def test_duplicate_rows_are_sampled_proportionally(spark):
    df = spark.range(90_000).selectExpr("1 AS year", "IF(id < 30000, -1, id) AS value")
    sample = rows_of(sample_per_group(df, ["year"], 300, seed=0))
    assert (len(sample), sample.count((1, -1))) == (300, 100)
