"""Properties of the physical plans that matter on a large archive."""

import re
from datetime import date

import pytest

from gaugebook import limits
from gaugebook.jobs import JOBS
from gaugebook.schemas import READING_KEY
from tests.builders import date_range, make_reading, station_line, write_tables
from tests.comparing import assert_matches_sql_definition, measured_rows, explain_plan

BUSY_ROWS = 30_000


def find_column_scans(plan: str, column: str) -> list[str]:
    """Return the plan's scan nodes that read ``column``."""
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"ReadSchema: .*\b{column}:", node)
    ]


@pytest.mark.parametrize(
    "name, pushed, columns",
    [
        ("core_element_counts", "In(element", {"element"}),
        ("tmin_without_tmax_summary", "In(element, [TMAX,TMIN])", {*READING_KEY}),
        ("tmin_without_tmax_days", "IsNotNull(element)", {*READING_KEY}),
        ("wettest_country_years", "EqualTo(element,PRCP)", {*READING_KEY, "obs_value"}),
        (
            "record_high_days",
            "IsNull(quality_flag)",
            {*READING_KEY, "obs_value", "quality_flag"},
        ),
    ],
)
def test_archive_is_scanned_once_with_predicate_pushdown_and_column_pruning(
    spark, sample_dir, name, pushed, columns
):
    (scan,) = find_column_scans(explain_plan(JOBS[name](spark, sample_dir)), "element")
    assert pushed in scan
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])) == columns


def test_station_census_scans_station_list_once(spark, sample_dir):
    plan = explain_plan(JOBS["station_census"](spark, sample_dir))
    assert len(find_column_scans(plan, "line")) == len(
        ["stations", "inventory", "countries"]
    )


@pytest.mark.parametrize(
    "name",
    [
        "station_pairs_within_radius",
        "closest_station_pairs",
        "country_pair_distances",
        "neighbour_temperature_check",
    ],
)
def test_distance_jobs_use_equi_joins_and_no_python_udfs(spark, awkward_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas",
        explain_plan(JOBS[name](spark, awkward_dir)),
    )


def test_ranking_applies_partial_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 1, Partial",
        explain_plan(JOBS["country_extremes"](spark, sample_dir)),
    )


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write ``BUSY_ROWS`` TMIN readings across ten stations, and a station list with 1,000 entries."""
    days = date_range(date(2012, 1, 1), BUSY_ROWS // 10)
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        station_lines=[station_line(f"AA{i}", 1.0, 1.0) for i in range(1, 1001)],
        observations=[
            make_reading(f"AA{i}", day, "TMIN", 1) for i in range(10) for day in days
        ],
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("observations_enriched", 0),
        ("unmatched_observations", 0),
        ("tmin_without_tmax_days", 0),
        ("observation_deduplicate", 0),
        ("sorted_archive_export", 1),
    ],
)
def test_observation_shuffle_count(spark, busy_dir, configure, name, shuffles):
    """The full station list exceeds the broadcast limit configured here."""
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, limits.BROADCAST_BYTES.key: 10_000}
    )
    with measured_rows(spark) as metrics:
        assert_matches_sql_definition(JOBS[name], JOBS[name](spark, busy_dir), busy_dir)
    assert metrics["shuffled"] / BUSY_ROWS == pytest.approx(shuffles, abs=0.2)


def test_deduplication_shuffles_only_duplicate_readings(spark, tmp_path):
    keys = [
        (f"AA{i}", day, "TMIN")
        for i in range(100)
        for day in date_range(date(2020, 1, 1), 200)
    ]
    originals = [
        make_reading(*key, i % 7 or None, source_flag="ab")
        for i, key in enumerate(keys)
    ]
    duplicates = [
        make_reading(*key, step, file_year=2022)
        for step in (101, 202)
        for key in keys[::step]
    ]
    job = JOBS["observation_deduplicate"]
    data_dir = write_tables(tmp_path, observations=originals + duplicates)
    with measured_rows(spark) as metrics:
        assert_matches_sql_definition(job, job(spark, data_dir), data_dir)
    assert 0 < metrics["shuffled"] < len(keys) / 10


def test_clipping_uses_no_python_udfs(spark, sample_dir):
    assert not re.search(
        "Python|Pandas",
        explain_plan(JOBS["clipped_temperature_means"](spark, sample_dir)),
    )
