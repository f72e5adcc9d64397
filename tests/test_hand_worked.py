"""Test climate jobs against hand-computed results, using synthetic records with values exactly on the thresholds."""

import math
from datetime import date

import pytest

from gaugebook.plans import audits, climate, learning, rainfall
from tests.builders import date_range, make_reading, station_line, write_tables
from tests.comparing import rows_of


def make_daily_series(
    station: str, element: str, start_date: date, values: list[int | None]
) -> list[dict]:
    return [
        make_reading(station, day, element, value)
        for day, value in zip(date_range(start_date, len(values)), values)
    ]


def test_heat_waves(spark, tmp_path):
    """The 90th percentile is the 27th of 30 values. Three exceed it at A; at B it is one of the four hot days."""
    start_date = date(2020, 6, 1)
    rows = make_daily_series(
        "A", "TMAX", start_date, [20] * 27 + [31, 35, 21]
    ) + make_daily_series("B", "TMAX", start_date, [20] * 26 + [30, 30, 31, 32])
    data_dir = write_tables(tmp_path, observations=rows)
    assert rows_of(climate.heat_waves(spark, data_dir)) == [
        ("A", date(2020, 6, 28), date(2020, 6, 30), 3, 35, 30)
    ]
    assert [
        climate.heat_waves(spark, data_dir, min_history=days).count()
        for days in (30, 31)
    ] == [1, 0]


def test_yearly_climate_indices(spark, tmp_path):
    values = {
        "TMAX": [250, 251, 0, -1, -2],
        "TMIN": [200, 201, 0, -1],
        "PRCP": [9, 10, 99, 100],
    }
    rows = [
        row
        for element in values
        for row in make_daily_series("A", element, date(2020, 1, 1), values[element])
    ]
    data_dir = write_tables(
        tmp_path, observations=[*rows, make_reading("B", date(2020, 1, 1), "PRCP", 0)]
    )
    assert rows_of(climate.yearly_climate_indices(spark, data_dir)) == [
        ("A", 2020, 5, 4, 4, 1, 2, 1, 1, 3, 1),
        ("B", 2020, 0, 0, 1, None, None, None, None, 0, 0),
    ]


def test_world_temperature_anomaly(spark, tmp_path):
    """A and B are averaged in the grid cell just north of the equator. A month with only nine values is excluded."""
    stations = {
        "A": (0.0, 20, 10),
        "B": (4.0, 60, 10),
        "C": (-60.0, -20, 10),
        "D": (30.0, 500, 9),
    }
    rows = [
        row
        for station, (_, warming, days) in stations.items()
        for year, value in ((2020, 0), (2021, warming))
        for row in make_daily_series(station, "TMAX", date(year, 1, 1), [value] * days)
    ]
    lines = [
        station_line(station, latitude, 1.0)
        for station, (latitude, _, _) in stations.items()
    ]
    result = climate.world_temperature_anomaly(
        spark, write_tables(tmp_path, observations=rows, station_lines=lines)
    )
    north_weight = math.cos(math.radians(2.5))
    south_weight = math.cos(math.radians(57.5))
    assert rows_of(result.filter("year(month_start) = 2021").drop("month_start")) == [
        ("north", 2, 1, pytest.approx(20)),
        ("south", 1, 1, pytest.approx(-10)),
        (
            "world",
            3,
            2,
            pytest.approx(
                (20 * north_weight - 10 * south_weight) / (north_weight + south_weight)
            ),
        ),
    ]


def test_station_trend_model(spark, tmp_path):
    """A has a 2000/year trend, seasonal amplitudes of 3000 and 4000, and only rounding error. C is one month short."""
    days = date_range(date(2012, 1, 1), 2 * 1461)
    elapsed_years = [(day - days[0]).days / 365.25 for day in days]
    values = [
        round(
            1000
            * (2 * t + 3 * math.cos(2 * math.pi * t) + 4 * math.sin(2 * math.pi * t))
        )
        for t in elapsed_years
    ]
    months = [date(2012 + month // 12, month % 12 + 1, 1) for month in range(24)]
    constant_rows = [
        make_reading(station, day, "TMAX", 7)
        for station, count in (("B", 24), ("C", 23))
        for day in months[:count]
    ]
    data_dir = write_tables(
        tmp_path,
        observations=make_daily_series("A", "TMAX", days[0], values) + constant_rows,
    )
    assert rows_of(learning.station_trend_model(spark, data_dir)) == [
        pytest.approx(("A", 2922, 2000, 5000, math.sqrt(1 / 12)), abs=0.03),
        pytest.approx(("B", 24, 0, 0, 0), abs=1e-5),
    ]


def test_longest_dry_spells(spark, tmp_path):
    """Any positive, negative or missing value ends a dry spell. The earliest three-day spell spans the year boundary."""
    rows = make_daily_series(
        "A", "PRCP", date(2019, 12, 27), [0, 0, 1, 0, 0, 0, None, 0, 0, 0, -1, 0]
    )
    result = rainfall.longest_dry_spells(
        spark, write_tables(tmp_path, observations=rows)
    )
    assert rows_of(result) == [("A", date(2019, 12, 30), date(2020, 1, 1), 3)]


def test_wettest_five_days(spark, tmp_path):
    """Windows end on 31 December (total 15), 1 January (16) and 2 January (16). The wetter four-day run is too short."""
    rows = make_daily_series(
        "A", "PRCP", date(2019, 12, 27), [1, 2, 3, 4, 5, 2, 2, None, 90, 90, 90, 90]
    )
    result = rainfall.wettest_five_days(
        spark, write_tables(tmp_path, observations=rows)
    )
    assert rows_of(result) == [
        ("A", 2019, 15, date(2019, 12, 31)),
        ("A", 2020, 16, date(2020, 1, 1)),
    ]


def test_deduplication_with_int32_bounds_and_edge_case_flags(spark, tmp_path):
    int32_min, int32_max = -(2**31), 2**31 - 1
    duplicates_by_key = {
        ("A", "TMAX"): [(int32_min, None, "a"), (int32_max, None, "\x7f")],
        ("A", "TMIN"): [(int32_min, "\x00", None), (int32_max, "X", None)],
        ("B", "TMAX"): [(None, None, "b"), (None, None, None)],
        ("C", "TMAX"): [(5, None, "é"), (5, None, "zz"), (9, "", "a")],
        ("D", "TMAX"): [(1, None, "b"), (2, None, "b"), (2, None, "B")],
    }
    rows = [
        make_reading(
            station,
            date(2020, 1, 1),
            element,
            value,
            quality_flag=quality,
            source_flag=source,
        )
        for (station, element), duplicates in duplicates_by_key.items()
        for value, quality, source in duplicates
    ]
    result = audits.observation_deduplicate(
        spark, write_tables(tmp_path, observations=rows)
    )
    assert [row[3:] for row in rows_of(result)] == [
        (int32_max, None, "\x7f", 2, 2),
        (int32_min, "\x00", None, 2, 2),
        (None, None, None, 2, 0),
        (5, None, "zz", 3, 2),
        (2, None, "B", 3, 2),
    ]
