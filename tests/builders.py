"""Helpers for building small test archives as Parquet tables or raw delivery files."""

import bz2
import gzip
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gaugebook.schemas import TABLES
from gaugebook.sources.archive import METADATA_FILES


def station_line(
    station_id,
    latitude,
    longitude,
    elevation=10.0,
    state="",
    name="TEST",
    gsn="",
    hcn="",
    wmo="",
) -> str:
    """Build a fixed-width station line. Numeric coordinates use the source file format; strings are used verbatim."""
    latitude, longitude = (
        value if isinstance(value, str) else f"{value:.4f}"
        for value in (latitude, longitude)
    )
    position = f"{latitude:>8} {longitude:>9} {elevation:>6}"
    return f"{station_id:11} {position} {state:2} {name:30} {gsn:3} {hcn:3} {wmo:5}"


def inventory_line(station_id, element, first_year, last_year) -> str:
    return (
        f"{station_id:11}  10.0000   20.0000 {element:4} {first_year:>4} {last_year:>4}"
    )


def make_reading(station_id, obs_date, element, obs_value, **overrides) -> dict:
    key = {"station_id": station_id, "obs_date": obs_date, "element": element}
    return {
        **key,
        "obs_value": obs_value,
        "file_year": obs_date.year if obs_date else 2021,
        **overrides,
    }


def update(
    update_id: int, offset_seconds: float, *fields, is_delete: bool = False, **overrides
) -> dict:
    issued_at = datetime(2023, 1, 1) + timedelta(seconds=offset_seconds)
    return {
        "update_id": update_id,
        "issued_at": issued_at,
        "is_delete": is_delete,
        **make_reading(*fields, **overrides),
    }


def date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(days=offset) for offset in range(num_days)]


def write_parquet(path: Path, name: str, rows: Iterable) -> None:
    """Write a table's rows to Parquet. Line table rows may omit ``line_no`` and may be plain strings."""
    records = [{"line": row} if isinstance(row, str) else row for row in rows]
    numbered_records = [
        {"line_no": line_no, **record} for line_no, record in enumerate(records, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(numbered_records, to_arrow_schema(TABLES[name])), path
    )


def write_tables(output_dir: Path, **tables: Iterable) -> str:
    """Write all tables of an archive. Omitted tables are written empty."""
    for name in TABLES:
        write_parquet(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_files(output_dir: Path, files: Mapping[str, Iterable[str]]) -> str:
    for name, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        compress = {".gz": gzip.compress, ".bz2": bz2.compress}.get(
            Path(name).suffix, bytes
        )
        (output_dir / name).write_bytes(compress(content))
    return str(output_dir)


def write_delivery(output_dir: Path, tables: Mapping[str, list]) -> str:
    """Write the line tables as their corresponding raw text files."""
    files = {
        filename: tables[name]
        for name, filename in METADATA_FILES.items()
        if tables.get(name)
    }
    for row in tables.get("daily_lines", []):
        files.setdefault(f"daily/{row['file_year']}.csv.gz", []).append(row["line"])
    return write_files(output_dir, files)


def part_files(output_dir: Path) -> list[Path]:
    """Return the part files of an output directory sorted by path, excluding those under ``_changes``."""
    return sorted(
        path for path in output_dir.rglob("part-*") if "_changes" not in path.parts
    )


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for path in part_files(output_dir)
        for line in path.read_text().splitlines()
    ]
