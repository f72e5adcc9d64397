"""Read, write and maintain Parquet tables. Each table assumes a single writer at a time."""

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugebook.sources.storage import Folder

# Marks a table or partition as fully written.
COMPLETE_MARKER = "_COMPLETE"

_CHANGES_DIR = "_changes"
_DROPPED_MARKER = "_DROPPED"
_READY_MARKER = "_READY"
_STARTED_MARKER = "_STARTED"

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table with ``rows`` and return a DataFrame that reads the new table."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int) -> Iterator[None]:
    """Temporarily allow at least ``open_files`` concurrent writers per task. Tasks sort only beyond that limit."""
    previous_limit = spark.conf.get(_MAX_WRITERS_KEY, None)
    spark.conf.set(_MAX_WRITERS_KEY, max(open_files, int(previous_limit or 0)))
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_MAX_WRITERS_KEY)
        else:
            spark.conf.set(_MAX_WRITERS_KEY, previous_limit)


def load_once(
    rows: DataFrame, path: str, partition_by: Sequence[str], marker_content: str = ""
) -> DataFrame:
    """Return a table, first loading ``rows`` into it unless a previous load completed.

    ``marker_content`` is stored in the ``COMPLETE_MARKER`` file. An interrupted load is rerun.
    Data written to the folder by any other means is never overwritten.
    """
    table_dir = Folder(rows.sparkSession, path)
    if table_dir.exists(COMPLETE_MARKER):
        recover_pending_replacements(rows.sparkSession, path)
    elif table_dir.has_match("[^_.]*") and not table_dir.exists(_STARTED_MARKER):
        raise FileExistsError(f"{path} holds data that no load has put there")
    else:
        table_dir.mark(_STARTED_MARKER)
        overwrite_partitions(rows, path, partition_by, "*=*")
        table_dir.mark(COMPLETE_MARKER, marker_content)
    return read_table(rows.sparkSession, path, rows.schema)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], pattern: str
) -> None:
    """Move the partitions matching a glob pattern to ``_changes``, then write ``rows`` to the table.

    ``rows`` must not be derived from this table, so that rerunning the write recovers from an interruption.
    """
    table_dir = Folder(rows.sparkSession, path)
    change_path = _new_change_path()
    for partition in table_dir.matching(pattern):
        table_dir.move(partition, f"{change_path}/old/{partition}")
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by).parquet(path)


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    partitions: Collection[Sequence[int]] | None = None,
) -> None:
    """Replace ``partitions`` with ``rows``, which may be derived from those same partitions.

    Partitions are identified by their values. By default, every top-level partition with new rows is fully replaced.

    An interrupted in-place overwrite would destroy its own input, so new partitions are written to a staging
    folder and then renamed into the table. ``recover_pending_replacements`` can finish the renames after
    a failure. Listed partitions with no new rows are dropped. Replaced files are kept in
    ``_changes/<time>/old`` for rollback; cleanup is left to the storage retention policy.
    """
    table_dir = Folder(rows.sparkSession, path)
    change_path = _new_change_path()
    rows.write.partitionBy(*partition_by).parquet(f"{table_dir.path}/{change_path}/new")
    if partitions is None:
        staged_paths = table_dir.matching(f"{change_path}/new/*=*")
    else:
        staged_paths = [
            "/".join([change_path, "new", *map("{}={}".format, partition_by, values)])
            for values in partitions
        ]
    for staged_path in staged_paths:
        table_dir.mark(
            f"{staged_path}/{COMPLETE_MARKER if table_dir.exists(staged_path) else _DROPPED_MARKER}"
        )
    table_dir.mark(f"{change_path}/{_READY_MARKER}")
    recover_pending_replacements(rows.sparkSession, path)


def recover_pending_replacements(spark: SparkSession, path: str) -> None:
    """Finish the renames of an interrupted ``replace_partitions``. Call this before reading the table."""
    table_dir = Folder(spark, path)
    for marker_path in table_dir.matching(
        f"{_CHANGES_DIR}/*/new/{{*=*,*=*/*=*}}/{{{COMPLETE_MARKER},{_DROPPED_MARKER}}}"
    ):
        staged_path, _, marker_name = marker_path.rpartition("/")
        change_path, partition = staged_path.split("/new/")
        if table_dir.exists(f"{change_path}/{_READY_MARKER}"):
            if table_dir.exists(partition):
                table_dir.move(partition, f"{change_path}/old/{partition}")
            table_dir.move(
                staged_path,
                (
                    f"{change_path}/dropped/{partition}"
                    if marker_name == _DROPPED_MARKER
                    else partition
                ),
            )


def _new_change_path() -> str:
    return f"{_CHANGES_DIR}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
