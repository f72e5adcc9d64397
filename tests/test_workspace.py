import os
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gaugebook import workspace
from tests.comparing import explain_plan


def test_checkpoints_are_written_to_configured_folder(spark):
    folder = Path(spark.conf.get(workspace.SHARED_FOLDER_KEY))
    existing_checkpoints = set(folder.glob("*/rdd-*"))
    df = workspace.materialize(spark.range(3))
    assert set(folder.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3


def test_iterative_joins_do_not_inflate_size_estimate(spark):
    state = spark.range(10, numPartitions=1)
    for _ in range(4):
        state, total = workspace.materialize_as_table_with_total(
            state.join(state, "id").join(state, "id"), F.sum("id")
        )
    assert total == 45
    assert re.search(r"sizeInBytes=[0-9.]+ (B|KiB)", explain_plan(state, "cost"))


def test_iteration_state_retains_only_latest_snapshot(spark):
    state = workspace.IterationState()
    snapshot_files = [
        state.save(spark.range(3), count("*"))[0].inputFiles()[0] for _ in range(3)
    ]
    assert [os.path.exists(file.removeprefix("file:")) for file in snapshot_files] == [
        False,
        False,
        True,
    ]


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_KEY):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_nested_scratch_folder_cleanup_preserves_outer_folder(spark):
    with workspace.scratch_folder(spark, "outer") as outer:
        with workspace.scratch_folder(spark, "inner") as inner:
            assert os.path.isdir(inner)
        assert os.path.isdir(outer) and not os.path.exists(inner)
