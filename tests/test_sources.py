"""Tests for reading and writing files. Malformed lines in these tests are synthetic."""

import gzip
import os
import random
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import lit

from gaugebook.definitions import with_shared_ctes
from gaugebook.plans import analysis, audits, catalog, delivery, exports, overview
from gaugebook.schemas import CORE_ELEMENTS
from gaugebook.sources.archive import TextArchive, ParquetArchive, open_archive
from gaugebook.sources.csv_files import save_csv
from gaugebook.sources.fixed_width import INVENTORY_LAYOUT, parse_fixed_width
from gaugebook.sources.text_files import read_lines
from tests import awkward
from tests.builders import (
    part_files,
    make_reading,
    station_line,
    write_delivery,
    write_files,
    write_tables,
    read_output_lines,
)
from tests.comparing import (
    assert_matches_sql_definition,
    assert_same_table,
    rows_of,
    run_sql,
    sql_rows,
)


@pytest.fixture(scope="module")
def awkward_files(tmp_path_factory) -> str:
    return write_delivery(
        tmp_path_factory.mktemp("awkward-files"), awkward.build_tables()
    )


def test_open_archive_detects_layout(spark, awkward_dir, awkward_files, tmp_path):
    assert isinstance(open_archive(spark, awkward_dir), ParquetArchive)
    assert isinstance(open_archive(spark, awkward_files), TextArchive)
    for invalid_path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError):
            open_archive(spark, str(invalid_path))


@pytest.mark.parametrize(
    "output", [".", "in", "in/../in/", "in/observations.parquet", "in/daily/results"]
)
def test_job_rejects_output_path_overlapping_its_archive(spark, tmp_path, output):
    with pytest.raises(ValueError, match="overwrite"):
        catalog.state_station_counts(
            spark, write_tables(tmp_path / "in"), f"{tmp_path.as_uri()}/{output}"
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_daily_csv_load_matches_sql_definition(
    spark, awkward_dir, awkward_files, configure, any_limits, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = run_sql(
        with_shared_ctes(
            "SELECT * EXCLUDE (line_no, file_year), file_year FROM daily_rows"
        ),
        awkward_dir,
    )
    assert_same_table(delivery.daily_csv_load(spark, awkward_files).toArrow(), expected)


@pytest.mark.parametrize(
    "job",
    [
        catalog.station_file_parse,
        catalog.station_metadata_validation,
        delivery.daily_csv_quarantine,
    ],
)
def test_line_numbers_are_preserved_across_file_splits(
    spark, awkward_dir, awkward_files, configure, job
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    assert_matches_sql_definition(job, job(spark, awkward_files), awkward_dir)


def test_line_numbers_are_preserved_when_split_size_changes_mid_job(
    spark, awkward_dir, awkward_files, configure
):
    stations = catalog.station_file_parse(spark, awkward_files)
    configure({"spark.sql.files.maxPartitionBytes": 700})
    assert_matches_sql_definition(catalog.station_file_parse, stations, awkward_dir)


def test_year_filter_prunes_input_files(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "daily/2015.csv.gz": ["a"],
            "daily/2016-1.csv": ["b"],
            "daily/2016-2.csv": ["c"],
        },
    )
    (tmp_path / "daily/2017.csv.gz").write_text("not gzip, so reading this file fails")
    counts = delivery.archive_volume_counts(spark, folder, ["2015", "2014-2016"])
    assert rows_of(counts) == [("2014-2016", 3), ("2015", 1)]
    assert delivery.daily_csv_load(spark, folder, [2016]).count() == 2
    head = delivery.daily_head_sample(spark, folder, 2016)
    assert rows_of(head.select("line_no", "station_id")) == [(1, "b"), (2, "c")]


def test_file_reports(spark, tmp_path):
    files = {
        "a/x y+%.txt": ["é", ""],
        "a/b/1.csv.gz": ["abc"] * 3,
        "a/b/empty.csv": [],
        "top.txt": ["t"],
    }
    folder = write_files(
        tmp_path / "with space", {**files, "a/_SUCCESS": [], "a/.x.crc": ["c"]}
    )
    compressed_bytes = os.path.getsize(f"{folder}/a/b/1.csv.gz")
    assert rows_of(delivery.source_file_report(spark, folder)) == [
        ("a/b/1.csv.gz", 3, 12, compressed_bytes),
        ("a/b/empty.csv", 0, 0, 0),
        ("a/x y+%.txt", 2, 4, 4),
        ("top.txt", 1, 2, 2),
    ]
    assert rows_of(delivery.folder_size_report(spark, folder)) == [
        (".", 4, compressed_bytes + 6, "a/b/1.csv.gz", "top.txt"),
        ("a", 3, compressed_bytes + 4, "a/b/1.csv.gz", "a/x y+%.txt"),
        ("a/b", 2, compressed_bytes, "a/b/1.csv.gz", "a/b/empty.csv"),
    ]


def test_head_lines_of_plain_and_gzip_files(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 4})
    folder = write_files(
        tmp_path,
        {"states.txt": ["b ", "", "b ", "d"] * 9, "daily/2021.csv.gz": ["z", "y"]},
    )
    assert rows_of(delivery.source_head_lines(spark, folder, lines=3)) == [
        ("daily/2021.csv.gz", 1, "z"),
        ("daily/2021.csv.gz", 2, "y"),
        ("states.txt", 1, "b "),
        ("states.txt", 2, ""),
        ("states.txt", 3, "b "),
    ]


def test_reports_handle_bom_and_missing_trailing_newline(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "marked.csv.gz": ["\ufeffab", "c"],
            "marked.txt": ["\ufeffab"],
            "small.csv.bz2": ["xyz"],
        },
    )
    (tmp_path / "open.csv.gz").write_bytes(gzip.compress(b"a\n") + gzip.compress(b"b"))
    assert rows_of(
        delivery.source_file_report(spark, str(tmp_path)).drop("stored_bytes")
    ) == [
        ("marked.csv.gz", 2, 8),
        ("marked.txt", 1, 6),
        ("open.csv.gz", 2, 3),
        ("small.csv.bz2", 1, 4),
    ]
    head_rows = rows_of(delivery.source_head_lines(spark, str(tmp_path)))
    assert [line for _, _, line in head_rows] == [
        "\ufeffab",
        "c",
        "\ufeffab",
        "a",
        "b",
        "xyz",
    ]


def test_reports_size_of_bom_only_plain_file(spark, tmp_path):
    (tmp_path / "mark.txt").write_text("\ufeff", encoding="utf-8")
    assert rows_of(
        delivery.source_file_report(spark, str(tmp_path)).drop("line_count")
    ) == [("mark.txt", 3, 3)]


def test_reports_on_ten_thousand_files(spark, tmp_path):
    folder = write_files(
        tmp_path, {f"{i % 10}/{i}.csv.gz": ["a", "b"] for i in range(10_000)}
    )
    assert (
        delivery.source_file_report(spark, folder)
        .where("line_count = 2 AND text_bytes = 4")
        .count()
        == 10_000
    )
    assert delivery.source_head_lines(spark, folder, lines=1).count() == 10_000
    assert [row[1] for row in rows_of(delivery.folder_size_report(spark, folder))] == [
        10_000
    ] + [1000] * 10


@pytest.mark.parametrize(
    "names",
    [["2021.csv", "2021.csv.gz"], ["2021.csv.xz"], ["late.csv"], ["2021/part.csv"]],
)
def test_daily_csv_load_rejects_unrecognized_or_duplicate_files(spark, tmp_path, names):
    with pytest.raises(ValueError, match=names[0][:4]):
        delivery.daily_csv_load(
            spark, write_files(tmp_path, {f"daily/{name}": ["a"] for name in names})
        )


def test_daily_glob_load_accepts_paths_folders_and_patterns(spark, tmp_path):
    names = ["in/a.txt", "in/b [1].csv.bz2", "in/deep/c.gz", "in/_SUCCESS", "other.csv"]
    folder = write_files(
        tmp_path,
        {name: [f"AA1,20210102,PRCP,{value},,,,"] for value, name in enumerate(names)},
    )
    expected = {
        "in": [0, 1, 2],
        "{in/*,in/deep/*,in/a.txt}": [0, 1, 2],
        "*/[ab]*": [0, 1],
        "other.csv": [4],
        "no*": [],
    }
    obs_date = date(2021, 1, 2)
    assert rows_of(delivery.daily_glob_load(spark, folder, list(expected))) == sorted(
        (pattern, names[value], "PRCP", 1, obs_date, obs_date, value)
        for pattern in expected
        for value in expected[pattern]
    )


def test_combined_run_metrics_match_individual_jobs(spark, awkward_files):
    def get_first_row(job) -> dict:
        return job(spark, awkward_files).first().asDict()

    sizes = {
        row[0]: row[1:3]
        for row in rows_of(delivery.folder_size_report(spark, awkward_files))
    }
    sample = delivery.daily_head_sample(spark, awkward_files).toPandas()
    volume_counts = rows_of(delivery.archive_volume_counts(spark, awkward_files))
    element_counts = dict(rows_of(overview.core_element_counts(spark, awkward_files)))
    assert get_first_row(analysis.analysis_figures_run) == {
        **dict(zip(("daily_files", "daily_bytes"), sizes["daily"])),
        "metadata_bytes": sizes["."][1] - sizes["daily"][1],
        "total_bytes": sizes["."][1],
        **get_first_row(catalog.metadata_row_counts),
        **get_first_row(catalog.station_census),
        "all_core_stations": catalog.stations_with_all_core_elements(
            spark, awkward_files
        ).count(),
        "precipitation_only_stations": catalog.stations_precipitation_only(
            spark, awkward_files
        ).count(),
        "sample_unknown_rows": (~sample.station_listed).sum(),
        "sample_uncovered_rows": (~sample.station_covered).sum(),
        **{
            f"rows_{scope.replace('-', '_')}": row_count
            for scope, row_count in volume_counts
        },
        **{
            f"{element.lower()}_rows": element_counts.get(element, 0)
            for element in CORE_ELEMENTS
        },
        **dict(
            zip(
                ("unpaired_days", "unpaired_stations"),
                get_first_row(audits.tmin_without_tmax_summary).values(),
            )
        ),
        **dict(
            zip(
                ("extract_rows", "extract_years"),
                get_first_row(exports.country_temperature_export_check).values(),
            )
        ),
    }


def test_split_report_flags_large_gzip_file_as_bottleneck(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 4000})
    lines = [str(random.Random(seed).random()) for seed in range(1000)]
    folder = write_files(
        tmp_path, {"2020.csv": lines, "2021.csv.gz": lines, "2022.csv.gz": lines[:5]}
    )
    report = (
        delivery.scan_split_report(spark, folder, block_bytes=4000)
        .toPandas()
        .set_index("path")
    )
    plain_splits = report.loc["2020.csv"]
    assert len(plain_splits) == plain_splits.parallel_reads.iloc[0] > 1
    assert (plain_splits.line_count.sum(), plain_splits.split_bytes.sum()) == (
        1000,
        os.path.getsize(f"{folder}/2020.csv"),
    )
    assert list(report.index[report.is_bottleneck]) == ["2021.csv.gz"]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        ",",
        '"',
        '""',
        "\\",
        '\\"',
        "\\N",
        "null",
        "#",
        "007",
        "é😀",
        "a\nb",
        "a\r\nb",
        "\t",
    ]
    df = spark.createDataFrame(
        product(texts, texts, [0.1, None]), "a string, b string, c double"
    )
    assert rows_of(save_csv(df, str(tmp_path), files=3)) == rows_of(df)
    assert len(part_files(tmp_path)) == 3


def test_sorted_export_is_ordered_across_part_files(spark, awkward_dir, tmp_path):
    write_files(tmp_path, {"part-99999.csv": ["left over"]})
    result = exports.sorted_archive_export(spark, awkward_dir, str(tmp_path), files=7)
    expected_lines = [
        ",".join("" if value is None else str(value) or '""' for value in row[1:])
        for row in rows_of(result)
    ]
    assert read_output_lines(tmp_path) == expected_lines
    assert len(part_files(tmp_path)) == 7
    assert_matches_sql_definition(exports.sorted_archive_export, result, awkward_dir)


def test_sorted_csv_distributes_duplicate_rows_across_files(spark, tmp_path):
    save_csv(
        spark.range(8000, numPartitions=8).select(lit("same").alias("text")),
        str(tmp_path),
        4,
        ["text"],
    )
    assert (
        max(len(file.read_text().splitlines()) for file in part_files(tmp_path)) <= 4000
    )


def test_export_check_counts_physical_output_lines(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        station_lines=[station_line("NZ1", 1.0, 1.0)],
        observations=[
            make_reading("NZ1", date(2020, 1, 1), "TMAX", 1, observation_time="07\n00")
        ],
    )
    assert rows_of(exports.country_temperature_export_check(spark, folder)) == [
        (1, 1, 2)
    ]


def test_rebuilt_inventory_round_trips(spark, awkward_dir, tmp_path):
    rebuilt = exports.inventory_rebuild(spark, awkward_dir, str(tmp_path)).drop("line")
    reloaded = parse_fixed_width(read_lines(spark, str(tmp_path)), INVENTORY_LAYOUT)
    assert rows_of(reloaded.select(*rebuilt.columns)) == rows_of(rebuilt)


def test_quarantine_accounts_for_every_line_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        rejected = delivery.daily_csv_quarantine(spark, awkward_dir, str(tmp_path))
    accepted = spark.read.parquet(str(tmp_path / "status=accepted"))
    assert dict(accepted.dtypes)["obs_date"] == "date"
    line_numbers = (
        accepted.dropna(subset=["obs_date", "obs_value"])
        .select("line_no")
        .union(rejected.select("line_no"))
    )
    assert rows_of(line_numbers) == sql_rows(
        "SELECT line_no FROM daily_rows ORDER BY line_no", awkward_dir
    )
