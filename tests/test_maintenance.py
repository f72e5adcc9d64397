"""Maintenance jobs are idempotent and recover from a failure at any step."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest

from gaugebook import limits
from gaugebook.plans import audits, delivery, maintenance
from gaugebook.sources.archive import ParquetArchive
from gaugebook.sources.storage import Folder
from gaugebook.streaming.observations import (
    stream_daily_ingest,
    stream_tmin_without_tmax,
)
from tests import awkward
from tests.builders import (
    date_range,
    part_files,
    make_reading,
    update,
    write_delivery,
    write_files,
    write_parquet,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql_definition,
    measured_rows,
    rows_of,
    sql_rows,
)

CONVERTED_TOTALS_SQL = """
    SELECT year(obs_date), element, count(*), sum(obs_value) FROM daily_rows GROUP BY ALL ORDER BY ALL NULLS FIRST
"""

OBSERVATIONS = [
    make_reading("AA1", date(2018, 1, 1), "PRCP", 1),
    make_reading("AA1", date(2019, 1, 1), "PRCP", 2),
    make_reading("AA1", date(2020, 1, 1), "PRCP", 3, file_year=2021),
    make_reading("BB1", date(2020, 1, 1), "PRCP", 4, file_year=2021),
    make_reading("BB1", None, "PRCP", 5, file_year=2022),
]
UPDATES = [
    update(1, 0, "AA1", date(2019, 1, 1), "PRCP", None, is_delete=True),
    update(2, 0, "AA1", date(2020, 1, 1), "PRCP", 30),
]


@pytest.fixture
def small_dir(tmp_path) -> str:
    """Write an archive whose updates empty 2019, move a late reading from 2021 to 2020, and leave 2018 unchanged."""
    reissued_lines = [
        {"file_year": 2021, "line": "AA1,20210101,TMAX,7,,,,"},
        {"file_year": 2022, "line": " "},
    ]
    return write_tables(
        tmp_path / "in",
        observations=OBSERVATIONS,
        observation_updates=UPDATES,
        daily_lines=reissued_lines,
    )


def run_with_injected_failure(
    monkeypatch, method: str, call_no: int, job, *job_args
) -> None:
    """Run a job and interrupt it just before its ``call_no``-th call to the given ``Folder`` method."""
    call_counter = count(1)
    original_method = getattr(Folder, method)

    def fail_on_nth_call(*args):
        if next(call_counter) == call_no:
            raise InterruptedError
        original_method(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, method, fail_on_nth_call)
        job(*job_args)


@pytest.mark.parametrize(
    "job",
    [
        maintenance.archive_upsert,
        maintenance.year_file_reload,
        maintenance.rainfall_incremental_refresh,
    ],
)
def test_rerun_is_idempotent_and_preserves_unaffected_partitions(
    spark, small_dir, tmp_path, job
):
    table_dir = tmp_path / "table"
    job(spark, small_dir, str(table_dir))
    (unaffected_partition,) = table_dir.glob("*=2018")
    files_before = part_files(unaffected_partition)
    assert_matches_sql_definition(job, job(spark, small_dir, str(table_dir)), small_dir)
    assert part_files(unaffected_partition) == files_before


def test_reload_rejects_directory_with_unrelated_files(spark, small_dir, tmp_path):
    with pytest.raises(FileExistsError):
        maintenance.year_file_reload(
            spark, small_dir, write_files(tmp_path / "taken", {"notes.txt": ["keep"]})
        )


def test_already_applied_updates_rewrite_no_files(spark, awkward_dir, tmp_path):
    maintenance.archive_upsert(spark, awkward_dir, str(tmp_path))
    files_before = part_files(tmp_path)
    maintenance.archive_upsert(spark, awkward_dir, str(tmp_path))
    assert part_files(tmp_path) == files_before


@pytest.mark.parametrize(
    "method, call_no", [("mark", 2), ("mark", 4), *(("move", n) for n in range(1, 6))]
)
def test_upsert_recovers_from_interruption(
    spark, small_dir, tmp_path, monkeypatch, method, call_no
):
    job = maintenance.archive_upsert
    job_args = (spark, small_dir, str(tmp_path / "table"))
    run_with_injected_failure(monkeypatch, method, call_no, job, *job_args)
    assert_matches_sql_definition(job, job(*job_args), small_dir)


@pytest.mark.parametrize(
    "job", [maintenance.archive_upsert, maintenance.rainfall_incremental_refresh]
)
def test_incremental_updates_are_applied_to_existing_table(
    spark, small_dir, tmp_path, job
):
    job(spark, small_dir, str(tmp_path / "table"))
    reinsert = update(3, 60, "AA1", date(2019, 1, 1), "PRCP", 20)
    stale_update = update(4, -60, "AA1", date(2020, 1, 1), "PRCP", 40)
    same_partition_insert = update(5, 60, "AA1", date(2020, 1, 2), "PRCP", 50)
    updates = [*UPDATES, reinsert, stale_update, same_partition_insert]
    write_parquet(
        tmp_path / "in/observation_updates.parquet", "observation_updates", updates
    )
    assert_matches_sql_definition(
        job, job(spark, small_dir, str(tmp_path / "table")), small_dir
    )


def test_deleting_missing_reading_is_noop(spark, tmp_path):
    unmatched_delete = update(
        1, 0, "ZZ1", date(2019, 1, 1), "PRCP", None, is_delete=True
    )
    data_dir = write_tables(
        tmp_path, observations=OBSERVATIONS, observation_updates=[unmatched_delete]
    )
    assert_matches_sql_definition(
        maintenance.archive_upsert,
        maintenance.archive_upsert(spark, data_dir),
        data_dir,
    )


def test_conversion_resumes_without_reprocessing_committed_years(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table_dir = tmp_path / "table"
    original_mark = Folder.mark
    job_args = (
        spark,
        write_delivery(tmp_path / "in", awkward.build_tables()),
        str(table_dir),
    )

    def fail_before_2021_commit(folder, name, note=""):
        if name.endswith("2021") and note:
            raise InterruptedError
        original_mark(folder, name, note)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "mark", fail_before_2021_commit)
        maintenance.archive_partitioned_convert(*job_args)
    committed_files = sorted(table_dir.glob("*/file_year=2014/part-*"))

    assert rows_of(maintenance.archive_partitioned_convert(*job_args)) == sql_rows(
        CONVERTED_TOTALS_SQL, awkward_dir
    )
    assert (
        committed_files
        and sorted(table_dir.glob("*/file_year=2014/part-*")) == committed_files
    )


def test_import_detects_new_and_modified_files_for_imported_year(spark, tmp_path):
    delivery_dir = str(tmp_path / "in")
    archive_dir = str(tmp_path / "tables")
    batches = [
        {
            "daily/2021-01.csv.gz": ["AA1,20191231,PRCP,1,,,,"],
            "daily/2020.csv": ["AA1,20200101,PRCP,9,,,,"],
        },
        {"daily/2021-02.csv.bz2": ["AA1,20210201,PRCP,2,,,,"]},
        {"daily/2021-01.csv.gz": ["AA1,20210101,PRCP,3,,,,"]},
    ]
    for batch in batches:
        counts = dict(
            rows_of(
                maintenance.archive_import(
                    spark, write_files(tmp_path / "in", batch), archive_dir
                )
            )
        )
        source_rows = rows_of(delivery.daily_csv_load(spark, delivery_dir))
        assert rows_of(ParquetArchive(spark, archive_dir).observations()) == source_rows
        assert counts["observations"] == counts["daily_lines"] == len(source_rows)

    assert dict(rows_of(delivery.archive_volume_counts(spark, archive_dir)))["all"] == 3
    assert [
        row.obs_value
        for row in sorted(delivery.daily_head_sample(spark, archive_dir).collect())
    ] == [3, 2]
    assert delivery.daily_csv_quarantine(spark, archive_dir).isEmpty()
    assert rows_of(maintenance.year_file_reload(spark, archive_dir)) == [
        (2020, "PRCP", 1, 9),
        (2021, "PRCP", 2, 5),
    ]
    assert stream_daily_ingest(spark, archive_dir).count() == 3


def test_upsert_reapplies_update_after_year_reload(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        observations=[
            make_reading("AA1", date(year, 1, 1), "TMAX", 1) for year in (2018, 2021)
        ],
        observation_updates=[
            update(year, 0, "AA1", date(year, 1, 1), "TMAX", 99)
            for year in (2018, 2021)
        ],
        daily_lines=[{"file_year": 2021, "line": "AA1,20210101,TMAX,1,,,,"}],
    )
    job_args = spark, data_dir, str(tmp_path / "table")
    maintenance.archive_upsert(*job_args)
    unaffected_files = part_files(tmp_path / "table/file_year=2018")
    assert rows_of(maintenance.year_file_reload(*job_args)) == [
        (2018, "TMAX", 1, 99),
        (2021, "TMAX", 1, 1),
    ]
    assert rows_of(maintenance.archive_upsert(*job_args).select("obs_value")) == [
        (99,),
        (99,),
    ]
    assert part_files(tmp_path / "table/file_year=2018") == unaffected_files


def test_single_update_shuffles_few_rows_and_rewrites_one_bucket(
    spark, tmp_path, configure
):
    configure({limits.BUCKET_ROWS.key: 1000})
    keys = [
        (f"AA{station}", day, "PRCP")
        for station in range(40)
        for day in date_range(date(2019, 11, 1), 100)
    ]
    updates = [update(i, 0, *key, 2) for i, key in enumerate(keys[::8])]
    data_dir = write_tables(
        tmp_path / "in",
        observations=[make_reading(*key, 1) for key in keys],
        observation_updates=updates,
    )
    table_dir = tmp_path / "table"
    maintenance.archive_upsert(spark, data_dir, str(table_dir))
    files_before = set(table_dir.glob("*/bucket=*/part-*"))
    updates.append(update(999, 9, *keys[8], 3))
    write_parquet(
        tmp_path / "in/observation_updates.parquet", "observation_updates", updates
    )
    with measured_rows(spark) as metrics:
        merged_df = maintenance.archive_upsert(spark, data_dir, str(table_dir))
    assert 0 < metrics["shuffled"] < 40
    rewritten_files = files_before ^ set(table_dir.glob("*/bucket=*/part-*"))
    assert (
        len({file.parent for file in rewritten_files})
        == 1
        < len({file.parent for file in files_before})
    )
    assert_matches_sql_definition(maintenance.archive_upsert, merged_df, data_dir)


def test_updates_over_broadcast_limit_do_not_shuffle_archive(
    spark, tmp_path, configure
):
    configure({limits.BUCKET_ROWS.key: 5000, limits.BROADCAST_BYTES.key: 2000})
    keys = [
        (f"AA{station}", day, "PRCP")
        for station in range(200)
        for day in date_range(date(2019, 11, 1), 100)
    ]
    rows = [
        make_reading(*key, 1) for key in (*keys, keys[0], keys[1], (None, *keys[0][1:]))
    ]
    updates = [
        update(i, 0, *key, 2, is_delete=i % 3 == 1) for i, key in enumerate(keys[::67])
    ]
    data_dir = write_tables(tmp_path, observations=rows, observation_updates=updates)
    conf_before = spark.conf.getAll
    with measured_rows(spark) as metrics:
        merged_df = maintenance.archive_upsert(spark, data_dir)
    assert 0 < metrics["shuffled"] < len(rows) / 4
    assert spark.conf.getAll == conf_before
    assert_matches_sql_definition(maintenance.archive_upsert, merged_df, data_dir)


@pytest.mark.parametrize("open_files, shuffles", [(128, 0), (2, 1)])
def test_reload_shuffles_only_when_buckets_exceed_open_file_limit(
    spark, tmp_path, configure, open_files, shuffles
):
    configure({limits.BUCKET_ROWS.key: 1000, limits.OPEN_FILES.key: open_files})
    keys = [
        (f"AA{station}", day)
        for station in range(50)
        for day in date_range(date(2020, 11, 1), 100)
    ]
    rows = [make_reading(*key, "PRCP", 1) for key in keys]
    lines = [
        {"file_year": day.year, "line": f"{station},{day:%Y%m%d},PRCP,2"}
        for station, day in keys
    ]
    reissued_lines = [line for line in lines if line["file_year"] == 2021]
    data_dir = write_tables(tmp_path / "in", observations=rows, daily_lines=lines)
    table_dir = tmp_path / "table"
    with measured_rows(spark) as metrics:
        totals_df = maintenance.year_file_reload(spark, data_dir, str(table_dir))
    assert metrics["shuffled"] / len(rows + reissued_lines) == pytest.approx(
        shuffles, abs=0.01
    )
    assert len(list(table_dir.glob("file_year=2021/bucket=*"))) == 4
    assert_matches_sql_definition(maintenance.year_file_reload, totals_df, data_dir)


def test_incremental_refresh_skips_years_without_updates(spark, tmp_path):
    data_dir = tmp_path / "in"
    table_dir = str(tmp_path / "table")
    for year in range(2012, 2023):
        days = date_range(date(year, 1, 1), 5 if year in (2012, 2022) else 300)
        readings = [make_reading("AA1", day, "PRCP", 1) for day in days]
        write_parquet(
            data_dir / f"observations.parquet/{year}.parquet", "observations", readings
        )
    for updates in (
        [],
        [update(year, 0, "AA1", date(year, 1, 1), "PRCP", 7) for year in (2012, 2022)],
    ):
        write_parquet(
            data_dir / "observation_updates.parquet", "observation_updates", updates
        )
        with measured_rows(spark) as metrics:
            totals_df = maintenance.rainfall_incremental_refresh(
                spark, str(data_dir), table_dir
            )
    assert 0 < metrics["read"] < 300
    assert_matches_sql_definition(
        maintenance.rainfall_incremental_refresh, totals_df, data_dir
    )


def test_delivery_diff_reports_changed_removed_and_added_readings(spark, tmp_path):
    day = date(2021, 1, 1)
    rows = [
        make_reading(station, day, "PRCP", 1)
        for station in ("same", "same", "flag", "gone")
    ]
    lines = [
        "same,20210101,PRCP,1,,,,",
        "flag,20210101,PRCP,1,,X,,",
        "new,20210101,PRCP,,,,,",
        "undated,,PRCP,1,,,,",
    ]
    delivery_dir = write_files(tmp_path / "new", {"daily/2022.csv": lines})
    input_dirs = write_tables(tmp_path / "stored", observations=rows), delivery_dir
    assert rows_of(
        maintenance.archive_delivery_diff(spark, *input_dirs).drop(
            "obs_date", "element"
        )
    ) == [
        ("flag", "changed", 1, 1, [1], [1]),
        ("gone", "removed", 1, 0, [1], []),
        ("new", "added", 0, 1, [], []),
    ]


def test_large_year_partitions_are_bucketed_by_station(
    spark, awkward_dir, tmp_path, low_limits
):
    delivery_dir = write_delivery(tmp_path / "in", awkward.build_tables())
    table_dir = tmp_path / "table"
    totals_df = maintenance.archive_partitioned_convert(
        spark, delivery_dir, str(table_dir)
    )
    assert rows_of(totals_df) == sql_rows(CONVERTED_TOTALS_SQL, awkward_dir)
    pdfs = [
        pq.ParquetFile(file).read().to_pandas()
        for file in part_files(table_dir / "obs_year=2021/file_year=2021")
    ]
    stations = [station for pdf in pdfs for station in set(pdf.station_id)]
    assert len(pdfs) > 1 and len(stations) == len(set(stations))
    assert all(pdf.element.dropna().is_monotonic_increasing for pdf in pdfs)


def test_imported_archive_and_source_files_give_same_results(spark, tmp_path):
    delivery_dir = write_delivery(tmp_path / "in", awkward.build_tables())
    archive_dir = str(tmp_path / "tables")
    counts = dict(rows_of(maintenance.archive_import(spark, delivery_dir, archive_dir)))
    assert counts["station_lines"] == len(awkward.build_tables()["station_lines"])
    assert rows_of(audits.unmatched_observations(spark, archive_dir)) == rows_of(
        audits.unmatched_observations(spark, delivery_dir)
    )
    expected_df = (
        audits.tmin_without_tmax_days(spark, delivery_dir)
        .dropna()
        .groupBy("station_id")
        .count()
    )
    assert rows_of(
        stream_tmin_without_tmax(spark, archive_dir).select(
            "station_id", "unpaired_days"
        )
    ) == rows_of(expected_df)
