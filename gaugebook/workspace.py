"""Materialize intermediate results on shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint directory, setting it on the SparkContext if needed.

    It may be left unset only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    shared_dir = (spark.conf.get(SHARED_FOLDER_KEY, None) or current_dir).rstrip("/")
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_KEY} to a folder that all executors can reach"
            )
        shared_dir = _temporary_folder()
    if not current_dir or urlparse(shared_dir).path not in current_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="gaugebook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, for use when the caller gives no output path."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def _create_scratch_folder(
    spark: SparkSession, name: str
) -> tuple[str, Callable[[], None]]:
    """Create a shared scratch directory that is deleted on exit. Return its path and a callback to delete it early."""
    scratch_dir = spark._jvm.org.apache.hadoop.fs.Path(new_output_path(spark, name))
    fs = scratch_dir.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.mkdirs(scratch_dir)
    fs.deleteOnExit(scratch_dir)

    def cleanup() -> None:
        fs.delete(scratch_dir, True)
        fs.cancelDeleteOnExit(scratch_dir)

    return scratch_dir.toString(), cleanup


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a new scratch directory on shared storage and delete it when the context exits."""
    scratch_dir, cleanup = _create_scratch_folder(spark, name)
    try:
        yield scratch_dir
    finally:
        cleanup()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory for a temporary table that is deleted on exit."""
    return f"{_create_scratch_folder(spark, 'step')[0]}/rows"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_total(rows: DataFrame, total: Column) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also compute the count or sum ``total`` in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, total.alias("total"))),
        observation.get["total"] or 0,
    )


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet for compression, column pruning and accurate size statistics."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession))


def materialize_as_table_with_total(
    rows: DataFrame, total: Column, path: str | None = None
) -> tuple[DataFrame, int]:
    """Like ``materialize_as_table``, but also compute the count or sum ``total`` in the same pass."""
    observation = Observation()
    saved_df = _write_and_read_back(
        rows.observe(observation, total.alias("total")),
        path or new_scratch_path(rows.sparkSession),
    )
    return saved_df, observation.get["total"] or 0


class IterationState:
    """The state of an iterative algorithm, retaining only the latest iteration.

    The state is written as a table because a checkpoint inherits Spark's size estimate. Joins multiply estimates,
    so after a dozen iterations they have millions of digits and query planning stalls.
    """

    def __init__(self):
        self._remove_previous = lambda: None

    def save(self, rows: DataFrame, total: Column) -> tuple[DataFrame, int]:
        """Save via ``materialize_as_table_with_total``, invalidating the DataFrame returned by the previous call."""
        scratch_dir, cleanup = _create_scratch_folder(rows.sparkSession, "step")
        result = materialize_as_table_with_total(rows, total, f"{scratch_dir}/rows")
        self._remove_previous()
        self._remove_previous = cleanup
        return result


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
