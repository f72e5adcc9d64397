"""A synthetic archive of edge cases for the tests. Malformed lines are intentional."""

import random
from datetime import date

from tests.builders import (
    date_range,
    inventory_line,
    make_reading,
    station_line,
    update,
)

HOT_STATION = "USX00000001"
HOT_READING = (HOT_STATION, date(2020, 2, 29), "TMAX")

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_COLOCATED_IDS = [f"USS0000000{index}" for index in range(8)]
_SCATTERED_IDS = [f"USN0000000{index}" for index in range(5)]
_DATE_LINE_IDS = ["FJX00000001", "FJX00000002", "FJX00000003", "FJX00000004"]
_BAD_LATITUDES = ["1e1", "NaN", ".5", "5.", "-99.9", "٣"]
_EDGE_CASE_IDS = [
    "NZX00000001",
    "NZX00000002",
    "NZX00000005",
    "nzx00000001",
    "NZX00000001 ",
    "QQX00000001",
    "É😀X1",
    "",
    None,
]


def build_tables() -> dict[str, list]:
    rng = random.Random(1)
    observations = _observations(rng)
    return {
        "station_lines": _station_lines(rng),
        "inventory_lines": _inventory_lines(),
        "country_lines": _COUNTRY_LINES,
        "state_lines": [
            "NY NEW YORK",
            "NY NEW YORK AGAIN",
            "PR PUERTO RICO",
            "WY WYOMING",
            "",
            "ny lower",
        ],
        "observations": observations,
        "observation_updates": _updates(rng, observations),
        "daily_lines": _daily_lines(rng),
    }


_COUNTRY_LINES = [
    "NZ New Zealand   ",
    "NZ Aotearoa",
    "US United States",
    "US United States",
    "RQ Puerto Rico [United States]",
    "RQ Puerto Rico [United States]",
    "AQ Samoa [Old] [United States]",
    'FJ Fiji, "Islands" \\ Côte',
    "CQ An Island With A Name That Is Far Too Long [United States]",
    "EM Empty []",
    "BR Brackets [a]b]",
    "AA No Stations",
    "GL",
    "",
]


def _station_lines(rng: random.Random) -> list[str]:
    return [
        station_line(
            HOT_STATION, 40.0, -70.0, state="NY", gsn="GSN", hcn="HCN", wmo="00501"
        ),
        station_line(HOT_STATION, 10.0, 10.0, name="LISTED AGAIN ELSEWHERE"),
        *(
            station_line(station_id, 40.1, -70.1, state="NY", hcn="CRN")
            for station_id in _COLOCATED_IDS
        ),
        *(
            station_line(
                station_id, 40 + rng.random() / 2, -70 - rng.random() / 2, state="XX"
            )
            for station_id in _SCATTERED_IDS
        ),
        *(
            station_line(station_id, -17.0, longitude)
            for station_id, longitude in zip(
                _DATE_LINE_IDS, (180.0, -180.0, 179.99, -179.95)
            )
        ),
        *[
            station_line(
                "NZX00000001", -40.9, 174.98, name='A, "B" \\ C', gsn="gsn", hcn="hcn"
            )
        ]
        * 25,
        station_line("NZX00000002", -40.9, 174.99, name="ŌTAKI 😀 É", wmo="9 4"),
        station_line("NZX00000003", -40.9, 174.99, elevation=-999.9, name=""),
        station_line("NZX00000004", 40.9, -5.02, name="\\N"),
        station_line("NZX00000005", "4O.0", "", name='"'),
        station_line("NZX00000005", -41.0, 175.0, name="SOUND, BUT NOT FIRST"),
        station_line("NZX00000006", "-43.95", "-176.57", name="#1"),
        station_line("nzx00000007", -41.0, 175.0),
        station_line("RQX00000001", "+18.4", "-66", state="PR", name="null"),
        station_line("GLX00000001", 90.0, 0.0),
        station_line("GLX00000002", 90.0, 120.0),
        station_line("GLX00000003", 89.99, -60.0),
        station_line("AYX00000001", -90.0, 0.0),
        station_line("ECX00000001", "-0.0", "-0.0"),
        station_line("ECX00000002", "0.0", "0.0"),
        station_line("ECX00000003", -0.5, -0.5),
        station_line("É😀X1", 5.0, 5.0),
        station_line("ÉＡX1", 5.0, 5.0),
        *(
            station_line(f"BAD{index}", latitude, 1.0)
            for index, latitude in enumerate(_BAD_LATITUDES)
        ),
        station_line("BADEAST", 1.0, 180.0001),
        station_line("", 1.0, 1.0),
        station_line("ZZX00000001", 1.0, 2.0)[:30],
        station_line("ZZX00000002", 1.0, 3.0) + " AND MUCH MORE" * 20,
        "Z",
        "",
        "      ",
    ]


def _inventory_lines() -> list[str]:
    return [
        *(
            inventory_line(HOT_STATION, element, 1900, 2020)
            for element in ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")
        ),
        *(
            inventory_line("NZX00000001", element, 2020, 2022)
            for element in ("PRCP", "SNOW", "SNWD", "TMAX", "tmin")
        ),
        *[inventory_line("NZX00000002", "PRCP", 1990, 2005)] * 5,
        inventory_line("NZX00000002", "PRCP", 2015, 2019),
        inventory_line("NZX00000003", "PRCP", 2021, 2001),
        inventory_line("NZX00000004", "PRCP", "19x0", ""),
        inventory_line("NZX00000004", "", "-3", "+2"),
        inventory_line("RQX00000001", "WT01", 2020, 2020),
        inventory_line(_COLOCATED_IDS[0], "TMAX", "", 2022),
        inventory_line("QQX00000001", "PRCP", 2000, 2030),
        inventory_line("", "PRCP", 1950, 2021),
        inventory_line("ECX00000001", "PRCP", 1950, 2021)[:38],
        "",
    ]


def _observations(rng: random.Random) -> list[dict]:
    def generate_flags() -> dict:
        return {
            "quality_flag": rng.choice([None] * 20 + ["G", "X", ""]),
            "source_flag": rng.choice([None, "a", "A", "é"]),
            "observation_time": rng.choice([None, "0700", " ", ""]),
        }

    rows = []
    for station_id in [
        HOT_STATION,
        *_COLOCATED_IDS,
        *_SCATTERED_IDS,
        *_DATE_LINE_IDS,
        *_EDGE_CASE_IDS,
    ]:
        gap_start = rng.randrange(70)
        days = date_range(date(2019, 12, 20), 80)
        for day in [
            None,
            *days[:gap_start],
            *days[gap_start + rng.choice([6, 7, 8, 35]) :],
        ]:
            values = {
                "TMAX": rng.randrange(95, 105) + rng.choice([0] * 20 + [81, 400]),
                "TMIN": rng.randrange(0, 105),
                "PRCP": (
                    0
                    if station_id == _COLOCATED_IDS[0]
                    else rng.choice([0, 0, 0, 5, 12, -3])
                ),
                rng.choice(
                    ["SNOW", "SNWD", "WT01", "tmax", "TMIN ", "", None]
                ): rng.randrange(3),
            }
            for element, value in values.items():
                for duplicate_index in range(rng.choice([0] + [1] * 8 + [2, 3])):
                    obs_value = rng.choice([value + duplicate_index] * 30 + [None])
                    rows.append(
                        make_reading(
                            station_id, day, element, obs_value, **generate_flags()
                        )
                    )
    rows += [
        make_reading(*HOT_READING, rng.randrange(90, 110), **generate_flags())
        for _ in range(len(rows) // 2)
    ]
    rows += [
        make_reading("RQX00000001", day, "TMAX", index)
        for index, day in enumerate(date_range(date(2015, 1, 1), 800))
    ]
    rows += [
        make_reading("GLX00000001", day, "TMAX", 7)
        for day in date_range(date(2015, 1, 1), 800)[::9]
    ]
    rows += [
        make_reading("ECX00000003", date(2020, 1, 1), "TMIN", _INT_MAX),
        make_reading("ECX00000003", date(2020, 1, 1), "TMAX", _INT_MIN),
        make_reading("ECX00000003", date(2020, 1, 2), "TMIN", _INT_MIN),
        make_reading("ECX00000003", date(2020, 1, 2), "TMAX", _INT_MAX),
        *(
            make_reading("ECX00000003", day, "PRCP", _INT_MAX)
            for day in date_range(date(2019, 12, 29), 6)
        ),
        make_reading("ECX00000001", date(1763, 1, 31), "PRCP", 1),
        make_reading("ECX00000001", date(1969, 12, 31), "PRCP", None, file_year=2022),
        make_reading(
            "NZX00000002",
            date(2020, 1, 3),
            "TMIN",
            -5,
            file_year=2022,
            measurement_flag=",",
            source_flag='"',
        ),
    ]
    rng.shuffle(rows)
    return rows


def _updates(rng: random.Random, observations: list[dict]) -> list[dict]:
    keys = [
        (row["station_id"], row["obs_date"], row["element"])
        for row in rng.sample(observations, 150)
    ]
    rows = [
        update(
            index * 7,
            rng.randrange(120) * 120,
            *rng.choice(keys),
            rng.choice([None, 1, 2, 300]),
            is_delete=rng.random() < 0.3,
            quality_flag=rng.choice([None, "G"]),
        )
        for index in range(-100, 300)
    ]
    rows += [
        update(
            10_001, 0, "ECX00000001", date(1763, 1, 31), "PRCP", None, is_delete=True
        ),
        update(10_002, 600, "ECX00000001", date(2030, 1, 1), "PRCP", 4),
        update(
            10_003,
            1200.000001,
            "ECX00000001",
            date(2031, 1, 1),
            "PRCP",
            4,
            is_delete=True,
        ),
        update(2**63 - 1, 3600, "NZX00000002", date(2020, 1, 3), "TMIN", -6),
    ]
    rows += rng.sample(rows, 80)
    rng.shuffle(rows)
    return rows


def _daily_lines(rng: random.Random) -> list[dict]:
    dates = [
        "20200229",
        "20210229",
        "2021-03-04",
        "2021034",
        "202103045",
        "00000101",
        "17630101",
        " 20210101",
        "",
    ]
    values = [
        "+5",
        "-0",
        "007",
        "12.5",
        "1e3",
        " 5",
        "5 ",
        "٣",
        "2147483647",
        "2147483648",
        "-2147483648",
        "-",
        "",
    ]
    lines = [
        *(f"NZX00000001,{day},TMIN,1,,,S,0700" for day in dates),
        *(f"{HOT_STATION},20210101,PRCP,{value},T,G,s," for value in values),
        "NZX00000006,20200101,TMAX,1,,,S,",
        "QQX00000001,20200101,PRCP,1,,,S,,extra,fields",
        "NZX00000002,20150101,TMAX",
        ",20210101,PRCP,1,,,,",
        "É😀X1,20210101,,1,,,,",
        '"NZX00000001",20210101,"TM,AX",1,,,',
        " NZX00000001 ,20210101,tmax ,1, , , ," + "9" * 5000,
        "NZX00000001;20210101;TMAX;1;;;S;",
        "ID,DATE,ELEMENT,VALUE,M,Q,S,TIME",
        "#,\\,\t",
        ",,,,,,,",
        "\t",
        "   ",
        "",
    ]
    years = (2014, 2015, 2021)
    return [
        {"file_year": year, "line": line}
        for year in years
        for line in rng.sample(lines * 2, len(lines) * 2)
    ]
