"""Test sigma clipping against a pure-Python reference that uses exact rational arithmetic."""

import random
import statistics
from fractions import Fraction

import pytest

from gaugebook.operators.clipping import sigma_clipped_statistics
from gaugebook.plans.climate import clipped_temperature_means
from tests.comparing import rows_of, sql_rows

GROUPED_VALUES_SQL = """
    SELECT station_id, element, month(obs_date), list(obs_value)
    FROM observations
    WHERE element IN ('TMAX', 'TMIN') AND station_id IS NOT NULL AND obs_date IS NOT NULL AND obs_value IS NOT NULL
    GROUP BY ALL
    ORDER BY ALL
"""


def reference_sigma_clip(values: list[int]) -> tuple:
    retained = values
    while True:
        mean = Fraction(sum(retained), len(retained))
        variance = (
            Fraction(sum(value * value for value in retained), len(retained)) - mean**2
        )
        inliers = [value for value in retained if (value - mean) ** 2 <= 9 * variance]
        if inliers == retained:
            return (
                len(retained),
                len(values) - len(retained),
                pytest.approx(mean),
                pytest.approx(statistics.pstdev(retained)),
            )
        retained = inliers


@pytest.mark.parametrize("archive", ["sample_dir", "awkward_dir"])
def test_temperature_means(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    expected = [
        (*keys, *reference_sigma_clip(values))
        for *keys, values in sql_rows(GROUPED_VALUES_SQL, data_dir)
    ]
    assert rows_of(clipped_temperature_means(spark, data_dir)) == expected


def test_edge_cases(spark, any_limits):
    groups = {
        "constant": [5] * 4,
        "exactly on the limit": [1] * 9 + [8],
        "exactly on the limit, wide": [-(2**31)] * 9 + [2**31 - 1],
        "just beyond the limit": [1] * 10 + [8],
        "one outlier after the other": [0] * 30 + [10, 1000, 100_000, 10_000_000],
        "single": [-3],
    }
    df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]],
        "name string, x int",
    )
    assert rows_of(sigma_clipped_statistics(df, ["name"], "x")) == [
        (name, *reference_sigma_clip(groups[name])) for name in groups
    ]


def test_random_histograms(spark):
    rng, groups = random.Random(0), {}
    for name in range(200):
        bound = rng.choice([5, 100_000, 2**31 - 1])
        values = [
            rng.randint(-bound, bound) // rng.choice([1, 50, 50, 50])
            for _ in range(rng.randint(1, 12))
        ]
        groups[name] = [
            value for value in values for _ in range(rng.choice([1, 2, 40]))
        ]
    df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]], "name int, x int"
    )
    assert rows_of(sigma_clipped_statistics(df, ["name"], "x")) == [
        (name, *reference_sigma_clip(groups[name])) for name in groups
    ]
