"""Test that every job with a SQL definition returns exactly the same rows as that query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from gaugebook.definitions import get_job_sql
from gaugebook.jobs import JOBS
from tests.comparing import assert_matches_sql_definition, assert_same_table, run_sql

JOBS_WITH_DEFINITIONS = [name for name, job in JOBS.items() if get_job_sql(job)]

# Jobs that switch execution plans when a table or key exceeds a size limit.
SIZE_DEPENDENT_JOBS = [
    "archive_upsert",
    "closest_pair_per_country",
    "closest_station_pairs",
    "country_pair_distances",
    "country_temperature_export",
    "missing_tmax_interpolation",
    "nearest_stations",
    "neighbour_rainfall_correlation",
    "neighbour_temperature_check",
    "observation_revision_history",
    "observations_enriched",
    "rainfall_incremental_refresh",
    "sorted_archive_export",
    "station_catalog_build",
    "station_metadata_validation",
    "station_pairs_within_radius",
    "stream_rainfall_by_country_year",
    "unmatched_observations",
]


@pytest.fixture(scope="module")
def results(request, spark) -> dict[tuple[str, str], Future]:
    """Return futures for the selected tests by (archive, job). Jobs run concurrently, as each leaves most cores idle."""

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            (case["archive"], case["name"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["archive"])
            )
            for case in cases
        }


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
@pytest.mark.parametrize("archive", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_sql(request, results, archive, name):
    expected = run_sql(get_job_sql(JOBS[name]), request.getfixturevalue(archive))
    assert_same_table(results[archive, name].result(), expected)


@pytest.mark.parametrize(
    "name, parameters, default_sql, changed_sql",
    [
        ("closest_station_pairs", {"count": 1200}, "LIMIT 100", "LIMIT 1200"),
        ("country_pair_distances", {"country": "US"}, "'NZ%'", "'US%'"),
        ("nearest_stations", {"count": 1}, "rank <= 5", "rank <= 1"),
        ("reporting_gaps", {"min_days": 1}, ">= 7", ">= 1"),
        ("station_pairs_within_radius", {"radius_km": 0}, "<= 10", "<= 0"),
        ("station_pairs_within_radius", {"radius_km": 3000}, "<= 10", "<= 3000"),
    ],
)
def test_job_matches_sql_with_custom_parameters(
    spark, sample_dir, name, parameters, default_sql, changed_sql
):
    expected = run_sql(
        get_job_sql(JOBS[name]).replace(default_sql, changed_sql), sample_dir
    )
    assert_same_table(JOBS[name](spark, sample_dir, **parameters).toArrow(), expected)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_with_large_data_plan(spark, awkward_dir, low_limits, name):
    assert_matches_sql_definition(
        JOBS[name], JOBS[name](spark, awkward_dir), awkward_dir
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_DEFINITIONS]
)
@pytest.mark.parametrize("archive", ["empty_dir"])
def test_job_without_sql_runs_on_empty_archive(results, archive, name):
    assert results[archive, name].result().num_columns
