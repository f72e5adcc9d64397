"""End-to-end analysis tests on a synthetic dataset small enough to verify every result by hand."""

import pytest

from gaugebook.jobs import JOBS
from gaugebook.plans import analysis, rainfall
from tests.builders import (
    inventory_line,
    part_files,
    station_line,
    write_files,
    read_output_lines,
)
from tests.comparing import rows_of

FILES = {
    "network-stations.txt": [
        station_line(
            "NZX00000001",
            -40.9,
            174.98,
            5.0,
            name="KAPITI TEST",
            gsn="GSN",
            wmo="93401",
        ),
        station_line("NZX00000002", -40.9, 174.99, 6.0, name="KAPITI TEST B"),
        station_line(
            "NZX00000003",
            -43.95,
            -176.57,
            48.0,
            name="CHATHAM TEST",
            gsn="GSN",
            wmo="93403",
        ),
        station_line(
            "USX00000001", 40.0, -70.0, 12.0, "NY", "NY TEST", "GSN", "HCN", "72501"
        ),
        station_line("USX00000002", 41.0, -71.0, "", "NY", "NY CRN TEST", hcn="CRN"),
        station_line("RQX00000001", 18.4, -66.0, 3.0, "PR", "SAN JUAN TEST"),
        station_line("ECX00000001", -0.5, -78.0, 2800.0, name="NEAR EQUATOR TEST"),
        "ZZX00000001   1.0000    2.0000",
    ],
    "network-countries.txt": [
        "NZ New Zealand",
        "US United States",
        "RQ Puerto Rico [United States]",
        "EC Ecuador",
        "AA No Stations Land",
    ],
    "network-states.txt": ["NY NEW YORK", "PR PUERTO RICO", "WY WYOMING"],
    "network-inventory.txt": [
        inventory_line("NZX00000001", "PRCP", 1950, 2021),
        *(
            inventory_line("NZX00000001", element, 1960, 2021)
            for element in ("SNOW", "SNWD", "TMAX", "TMIN")
        ),
        inventory_line("NZX00000002", "TMIN", 1990, 2005),
        inventory_line("NZX00000002", "TAVG", 1991, 2019),
        inventory_line("USX00000001", "PRCP", 1900, 2020),
        inventory_line("USX00000002", "TMAX", 2021, 2021),
        inventory_line("RQX00000001", "PRCP", 2000, 2020),
        inventory_line("RQX00000001", "WT01", 2000, 2001),
        inventory_line("ECX00000001", "PRCP", 2015, 2019),
    ],
    "daily/2015.csv.gz": [
        "NZX00000001,20150101,TMIN,101,,,S,0700",
        "NZX00000001,20150101,TMAX,201,,,S,",
        "",
        "NZX00000001,20150102,TMIN,102,,,S,",
        "QQX00000001,20150101,PRCP,900,,,S,",
        "ZZX00000001,20150101,PRCP,7,,,S,",
        "USX00000001,20150101,PRCP,10,,,S,",
        "USX00000001,20150102,PRCP,20,,G,S,",
        "RQX00000001,20150101,PRCP,50,,,S,",
        "QQX00000001,notadate,TMIN,x,,,S,",
        "USX00000001,20150103,SNOW,3,T,,S,",
        "USX00000001,20150103,SNWD,4,,,S,",
        "USX00000001,20150103,WT01,1,,,S,",
    ],
    "daily/2016.csv.gz": [
        "NZX00000002,20160101,TMIN,90,,,S,",
        "NZX00000002,20160101,TMIN,91,,,S,",
        "USX00000001,20160101,PRCP,100,,,S,",
    ],
    "daily/2022.csv": ["NZX00000003,20170101,TMAX,150,,,S,"],
}

EXPECTED_ROW_COUNTS = [
    ("countries", 5),
    ("distances", 3),
    ("rainfall", 5),
    ("states", 3),
    ("stations", 8),
    ("temperatures", 6),
]

EXPECTED_RESULTS = {
    "metadata_row_counts": [(8, 5, 3, 12, 5)],
    "stations_with_all_core_elements": [("NZX00000001", 5)],
    "stations_precipitation_only": [("ECX00000001", 1), ("USX00000001", 1)],
    "station_census": [(8, 3, 3, 1, 1, 1, 4, 1)],
    "observation_station_audit": [(2015, 12, 2, 3), (2016, 3, 0, 0), (2022, 1, 0, 1)],
    "archive_volume_counts": [
        ("2015", 12),
        ("2015-2021", 15),
        ("2021", 0),
        ("all", 16),
    ],
    "core_element_counts": [
        ("PRCP", 6),
        ("SNOW", 1),
        ("SNWD", 1),
        ("TMAX", 2),
        ("TMIN", 5),
    ],
    "tmin_without_tmax_summary": [(3, 3)],
    "country_temperature_export_check": [(6, 3, 6)],
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("delivery"), FILES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_jobs_return_expected_results_from_raw_files(spark, delivery, name):
    assert rows_of(JOBS[name](spark, delivery)) == EXPECTED_RESULTS[name]


def test_head_sample_skips_blank_lines_and_validates_stations(spark, delivery):
    head = JOBS["daily_head_sample"](spark, delivery, year=2015, rows=5)
    assert rows_of(head.select("line_no", "station_listed", "station_covered")) == [
        (1, True, True),
        (2, True, True),
        (4, True, True),
        (5, False, False),
        (6, True, False),
    ]


def test_full_run_writes_all_six_outputs(spark, delivery, tmp_path):
    assert (
        rows_of(analysis.full_analysis_run(spark, delivery, str(tmp_path)))
        == EXPECTED_ROW_COUNTS
    )

    stations = sorted(read_output_lines(tmp_path / "stations"))
    assert (
        stations[1]
        == 'NZX00000001,-40.9000,174.9800,5.0,"",KAPITI TEST,GSN,"",93401,NZ,New Zealand,,1950,2021,5,5'
    )
    assert stations[-1] == 'ZZX00000001,1.0000,2.0000,"","","","","","",ZZ,,,,,,'
    assert len(part_files(tmp_path / "stations")) == 4
    assert sorted(read_output_lines(tmp_path / "states")) == [
        "NY,NEW YORK,2",
        "PR,PUERTO RICO,1",
        "WY,WYOMING,",
    ]
    distances = [
        float(line.split(",")[-1]) for line in read_output_lines(tmp_path / "distances")
    ]
    assert distances == pytest.approx([0.841, 771.042, 771.779], abs=0.002)
    assert (
        "NZX00000001,-40.9000,174.9800,2015-01-01,TMIN,101,,,S,0700"
        in read_output_lines(tmp_path / "temperatures")
    )
    assert read_output_lines(tmp_path / "rainfall") == [
        ",,2015,900.0",
        "US,United States,2016,100.0",
        "RQ,Puerto Rico [United States],2015,50.0",
        "US,United States,2015,15.0",
        "ZZ,,2015,7.0",
    ]


def test_full_run_writes_requested_number_of_temperature_files(
    spark, delivery, tmp_path
):
    assert (
        rows_of(analysis.full_analysis_run(spark, delivery, str(tmp_path), files=2))
        == EXPECTED_ROW_COUNTS
    )
    assert len(part_files(tmp_path / "temperatures")) == 2


def test_full_run_removes_stale_output_after_interruption(
    spark, delivery, tmp_path, monkeypatch
):
    def fail_after_partial_write(*_):
        write_files(tmp_path, {"rainfall/part-99999.csv": ["XX,Left Over,1999,1.0"]})
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rainfall, "rainfall_by_country_year", fail_after_partial_write)
        analysis.full_analysis_run(spark, delivery, str(tmp_path))
    assert (
        rows_of(analysis.full_analysis_run(spark, delivery, str(tmp_path)))
        == EXPECTED_ROW_COUNTS
    )
