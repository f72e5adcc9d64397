"""Helpers for comparing a job's result with its SQL definition."""

import io
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gaugebook.definitions import get_job_sql, with_shared_ctes
from gaugebook.schemas import TABLES


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in TABLES:
            table_path = Path(data_dir, f"{name}.parquet")
            if table_path.exists():
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                conn.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return conn.sql(sql).to_arrow_table()


def sql_rows(query: str, data_dir: str | Path) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(with_shared_ctes(query), data_dir).to_pylist()
    ]


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in sorted order, nulls first."""
    return sorted(
        map(tuple, result.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def explain_plan(result: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain(mode)
    return stdout.getvalue()


@contextmanager
def measured_rows(spark: SparkSession) -> Iterator[Counter]:
    """Count the input (``read``) and shuffle write (``shuffled``) records of Spark jobs run in this context."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    row_counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Stage info may be missing: Spark evicts skipped stages first from its retained stages.
        if tracker.getStageInfo(stage_id):
            metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            row_counts.update(
                read=metrics.inputRecords(), shuffled=metrics.shuffleWriteRecords()
            )


def assert_matches_sql_definition(
    job: Callable, result: DataFrame, data_dir: str | Path
) -> None:
    assert_same_table(result.toArrow(), run_sql(get_job_sql(job), data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a rounding tolerance."""
    assert _column_signatures(actual) == _column_signatures(
        expected
    ), f"{_column_signatures(actual)} instead of {_column_signatures(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in fields_floats_last
        if not pa.types.is_list(field.type)
    ]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                rtol=1e-9,
                atol=1e-8,
                equal_nan=False,
                err_msg=field.name,
            )
        elif not actual_col.cast(expected_col.type).equals(expected_col):
            mismatch_index = next(
                index
                for index, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} instead of {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def _column_signatures(table: pa.Table) -> list[str]:
    return [
        (
            f"{field.name} {field.type.value_type}[]"
            if pa.types.is_list(field.type)
            else f"{field.name} {field.type}"
        )
        for field in table.schema
    ]
