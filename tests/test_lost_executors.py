"""Test that jobs return correct results after repeated loss of executor shuffle output and cached blocks."""

import pytest

from gaugebook.jobs import JOBS
from tests.comparing import assert_matches_sql_definition


@pytest.mark.parametrize(
    "name",
    ["closest_station_pairs", "sorted_archive_export", "observation_revision_history"],
)
def test_recovers_from_lost_shuffle_output_and_cached_blocks(
    spark, awkward_dir, losing_executors, name
):
    result = JOBS[name](spark, awkward_dir)
    for _ in range(2):
        losing_executors()
        assert_matches_sql_definition(JOBS[name], result, awkward_dir)
