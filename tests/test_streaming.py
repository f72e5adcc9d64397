"""Tests that streaming jobs match their SQL definitions regardless of arrival order or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugebook.operators.sessions import affected_dates
from gaugebook.streaming import feed, observations
from gaugebook.streaming.upsert_table import UpsertTable
from tests import awkward
from tests.builders import update, write_parquet
from tests.comparing import assert_matches_sql_definition, rows_of

STREAMED_TABLES = {
    observations.stream_daily_ingest: "daily_lines",
    observations.stream_rainfall_by_country_year: "observations",
    observations.stream_tmin_without_tmax: "observations",
    feed.stream_latest_readings: "observation_updates",
    feed.stream_hourly_feed_audit: "observation_updates",
    feed.stream_station_sessions: "observation_updates",
}


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_out_of_order_input_with_restart_and_batch_replay(spark, tmp_path, job):
    table_name = STREAMED_TABLES[job]
    tables = awkward.build_tables()
    rows = [
        {"line_no": line_no, **row} for line_no, row in enumerate(tables[table_name])
    ]
    source, output = tmp_path / "in", tmp_path / "out"
    write_parquet(
        source / "station_lines.parquet", "station_lines", tables["station_lines"]
    )

    def write_input_file(part: int) -> None:
        write_parquet(
            source / f"{table_name}.parquet" / f"{part}.parquet",
            table_name,
            rows[part::3],
        )

    write_input_file(0)
    write_input_file(1)
    assert_matches_sql_definition(
        job, job(spark, str(source), str(output), batch_bytes=1), source
    )

    # Delete the second batch's commit log entry to simulate a failure after it wrote its output.
    for commit_file in ("1", ".1.crc", "1.crc", ".1.crc.crc"):
        (output / "checkpoint/commits" / commit_file).unlink(
            missing_ok=commit_file != "1"
        )
    write_input_file(2)
    assert_matches_sql_definition(
        job, job(spark, str(source), str(output), batch_bytes=1), source
    )


def test_feed_audit_handles_skewed_station_when_lookup_is_too_large_to_broadcast(
    spark, tmp_path, low_limits
):
    stations = awkward.build_tables()["station_lines"]
    skewed_station = max(line[:11].strip(" ") for line in stations)
    rows = [
        update(i, 30 * i, skewed_station if i % 3 else f"ZZ{i}", None, "PRCP", 1)
        for i in range(240)
    ]
    write_parquet(tmp_path / "station_lines.parquet", "station_lines", stations)
    write_parquet(
        tmp_path / "observation_updates.parquet",
        "observation_updates",
        rows + rows[:50],
    )
    assert [
        row[1:] for row in rows_of(feed.stream_hourly_feed_audit(spark, str(tmp_path)))
    ] == [(120, 0, 40)] * 2


def test_stream_with_trigger_interval_ingests_until_stopped(spark, tmp_path):
    def write_input_file(name: str) -> None:
        write_parquet(
            tmp_path / name, "daily_lines", [{"file_year": 2021, "line": name}]
        )
        (tmp_path / name).rename(tmp_path / "in/daily_lines.parquet" / name)

    (tmp_path / "in/daily_lines.parquet").mkdir(parents=True)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            observations.stream_daily_ingest,
            spark,
            str(tmp_path / "in"),
            interval="1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                for name in ("first", "second"):
                    write_input_file(name)
                    query.processAllAvailable()
                # The first call can return based on a directory listing taken just before the file arrived.
                query.processAllAvailable()
            finally:
                query.stop()
    assert rows_of(future.result().select("station_id")) == [("first",), ("second",)]


def test_late_update_merges_multi_day_sessions(spark, tmp_path):
    hours_by_batch = [[*range(0, 100, 5), *range(105, 200, 5), 400], [100]]
    for part, hours in enumerate(hours_by_batch):
        rows = [update(hour, 3600 * hour, "AA1", None, "PRCP", 1) for hour in hours]
        write_parquet(
            tmp_path / f"in/observation_updates.parquet/{part}.parquet",
            "observation_updates",
            rows,
        )
        sessions = feed.stream_station_sessions(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), gap_minutes=300
        )
        assert [row[-1] for row in rows_of(sessions)] == [[20, 19, 1], [40, 1]][part]


def test_batch_reads_only_dates_of_affected_sessions(spark):
    timestamp_exprs = (
        f"TIMESTAMP_NTZ '2023-01-10 23:55' AS {name}"
        for name in ("first_sent", "last_sent")
    )
    changes = spark.range(1).selectExpr("'AA1' AS station_id", *timestamp_exprs)
    spans = [("AA1", 1, 3), ("AA1", 11, 13), ("AA1", 20, 20), ("BB2", 5, 15)]
    rows = [
        (station, date(2023, 1, first_day), date(2023, 1, last_day))
        for station, first_day, last_day in spans
    ]
    sessions = spark.createDataFrame(
        rows, "station_id string, first_date date, last_date date"
    ).coalesce(1)
    assert [day.day for day in affected_dates(changes, sessions, 10)] == [
        10,
        11,
        12,
        13,
    ]


def test_upsert_table_handles_replays_and_compaction(spark, tmp_path):
    schema = StructType().add("key", "string").add("value", "integer")
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], deleted="value < 0", max_batches=2
    )
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": -1},
        {"b": 2, "c": 2},
        {},
        {"a": 3, "c": -1, None: 3},
    ]
    expected_state = {}
    for batch_id, changes in enumerate(batches):
        expected_state.update(changes)
        for _ in range(2):
            table.upsert(
                spark.createDataFrame(list(changes.items()), schema).coalesce(1),
                batch_id,
            )
        assert set(rows_of(table.read())) == {
            (key, value) for key, value in expected_state.items() if value >= 0
        }
    assert len(list(tmp_path.glob("batch_id=*"))) == 2


def test_aggregating_upsert_is_idempotent_per_batch(spark, tmp_path):
    schema = StructType().add("key", "string").add("value", "long")
    table = UpsertTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        combined=[F.sum("value").alias("value")],
        max_batches=2,
    )
    for batch_id, increments in enumerate(
        [{"a": 1, None: 1}, {"a": 10}, {"b": 100, None: 100}]
    ):
        for _ in range(2):
            table.upsert(
                spark.createDataFrame(list(increments.items()), schema).coalesce(1),
                batch_id,
            )
    assert set(rows_of(table.read())) == {("a", 11), ("b", 100), (None, 101)}
    assert len(list(tmp_path.glob("batch_id=*"))) == 2
