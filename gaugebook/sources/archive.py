"""Archive readers for the two supported formats: Parquet tables and raw text files.

Both implement the same interface, so batch jobs can run on either format.
"""

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Collection
from functools import cached_property
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, monotonically_increasing_id, substring

from gaugebook import limits
from gaugebook.schemas import DAILY_LINES, LINES, OBSERVATIONS, TABLES
from gaugebook.sources.daily import drop_blank_lines, parse_daily
from gaugebook.sources.fixed_width import (
    CODE_LIST_LAYOUT,
    INVENTORY_LAYOUT,
    STATION_LAYOUT,
    as_string_layout,
    parse_fixed_width,
)
from gaugebook.sources.storage import Folder
from gaugebook.sources.store import read_table
from gaugebook.sources.text_files import (
    is_hidden,
    escape_glob,
    empty_dataframe,
    number_in_file_order,
    read_lines_sequentially,
    read_lines,
)
from gaugebook.workspace import new_output_path, materialize_as_table

# Source file name for each metadata table.
METADATA_FILES = {
    "station_lines": "stations.txt",
    "inventory_lines": "inventory.txt",
    "country_lines": "countries.txt",
    "state_lines": "states.txt",
}

_YEAR_FILE_PATTERN = re.compile(r"daily/(?P<part>[0-9]{4}.*\.csv)(\.gz|\.bz2)?")
_LINES_PER_CHUNK = 1_000_000


class Archive(ABC):
    """A folder of observations and metadata. Metadata rows retain their source ``line_no``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @abstractmethod
    def metadata_lines(self, table_name: str) -> DataFrame:
        """Return ``line_no`` and ``line`` for one of the ``METADATA_FILES``."""

    @abstractmethod
    def daily_lines(
        self, years: Collection[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Return ``file_year`` and ``line`` for ``years`` (default: all), plus ``line_no`` if ``numbered``."""

    @abstractmethod
    def observations(self) -> DataFrame:
        """Return the typed daily fields and ``file_year``."""

    def observation_table(self) -> DataFrame:
        """Return ``observations`` for jobs that scan them repeatedly. Text files are parsed only once."""
        return self.observations()

    def result_folder(self, output: str | None, name: str) -> str:
        """Return ``output``, or a new output path if it is unset. Raise if it would overwrite the archive."""
        if not output:
            return new_output_path(self.spark, name)
        archive_path, output_path = (
            PurePosixPath(Folder(self.spark, path).uri) for path in (self.path, output)
        )
        input_paths = [
            archive_path / "daily",
            *(archive_path / f"{table}.parquet" for table in TABLES),
        ]
        if archive_path.is_relative_to(output_path) or any(
            output_path.is_relative_to(path) for path in input_paths
        ):
            raise ValueError(
                f"the output {output} would overwrite the archive in {self.path}"
            )
        return output

    def first_daily_lines(self, year: int, num_lines: int) -> DataFrame:
        """Return ``line_no`` and ``line`` for the first ``num_lines`` non-blank lines of a year."""
        lines_df = drop_blank_lines(self.daily_lines([year], numbered=True))
        return lines_df.select(*LINES.names).orderBy("line_no").limit(num_lines)

    def stations(self) -> DataFrame:
        return parse_fixed_width(self.metadata_lines("station_lines"), STATION_LAYOUT)

    def stations_as_text(self) -> DataFrame:
        """Return the station list with numeric fields as raw strings, including malformed values."""
        return parse_fixed_width(
            self.metadata_lines("station_lines"), as_string_layout(STATION_LAYOUT)
        )

    def inventory(self) -> DataFrame:
        return parse_fixed_width(
            self.metadata_lines("inventory_lines"), INVENTORY_LAYOUT
        )

    def countries(self) -> DataFrame:
        return parse_fixed_width(self.metadata_lines("country_lines"), CODE_LIST_LAYOUT)

    def states(self) -> DataFrame:
        return parse_fixed_width(self.metadata_lines("state_lines"), CODE_LIST_LAYOUT)


class ParquetArchive(Archive):
    """An archive with a Parquet file or folder named ``<name>.parquet`` for each of ``schemas.TABLES``."""

    def location(self, table_name: str) -> str:
        return f"{self.path}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.location(table_name), TABLES[table_name])

    def stream(self, table_name: str, batch_bytes: int) -> DataFrame:
        """Read a table as a stream that picks up newly added files."""
        reader = self.spark.readStream.schema(TABLES[table_name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The streaming file source only accepts a single-file table through a glob pattern.
        is_file = Folder(self.spark, self.path).is_file(f"{table_name}.parquet")
        source_path = (
            f"{self.path}/{{{table_name}.parquet}}"
            if is_file
            else self.location(table_name)
        )
        return reader.parquet(source_path).select(*TABLES[table_name].names)

    def metadata_lines(self, table_name: str) -> DataFrame:
        return self.table(table_name)

    def daily_lines(
        self, years: Collection[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        lines_df = self.table("daily_lines")
        if years is not None:
            lines_df = lines_df.filter(col("file_year").isin(list(years)))
        return lines_df if numbered else lines_df.drop("line_no")

    def observations(self) -> DataFrame:
        return self.table("observations")

    def updates(self) -> DataFrame:
        return self.table("observation_updates")


class TextArchive(Archive):
    """An archive with the ``METADATA_FILES`` and yearly files ``daily/<year>.csv``, ``.csv.gz`` or ``.csv.bz2``.

    Metadata file names may have a prefix, and a year may be split into parts, such as ``2021-03.csv.gz``.
    Missing files are treated as empty. Any other entry in ``daily``, or the same part in two codecs, raises an error
    to prevent silent data loss or duplicate loads. Marker and checksum files are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._folder = Folder(spark, path)
        if not (
            self._folder.exists("daily")
            or any(map(self.metadata_files, METADATA_FILES))
        ):
            raise FileNotFoundError(
                f"{path} has neither a folder daily nor a metadata file"
            )

    @cached_property
    def _all_year_files(self) -> list[str]:
        files_by_part = {}
        for name in self._visible("daily/*"):
            if not (match := _YEAR_FILE_PATTERN.fullmatch(name)):
                raise ValueError(
                    f"{name} in {self.path} is not a yearly file; daily_glob_load reads any name"
                )
            if (existing_name := files_by_part.setdefault(match["part"], name)) != name:
                raise ValueError(
                    f"{existing_name} and {name} in {self.path} are the same part in two codecs"
                )
        return list(files_by_part.values())

    def metadata_files(self, table_name: str) -> list[str]:
        return self._visible(f"*{METADATA_FILES[table_name]}")

    def year_files(self, years: Collection[int] | None = None) -> list[str]:
        return [
            name
            for name in self._all_year_files
            if years is None or _parse_file_year(name) in years
        ]

    def years(self) -> list[int]:
        return sorted({_parse_file_year(name) for name in self.year_files()})

    def stored_bytes(self, year: int) -> int:
        return sum(map(self._folder.size, self.year_files([year])))

    def fingerprint(self, year: int) -> str:
        """Return a hash of the names, sizes and modification times of a year's files."""
        file_stats = [
            (name, self._folder.size(name), self._folder.modified(name))
            for name in self.year_files([year])
        ]
        return hashlib.sha256(repr(file_stats).encode()).hexdigest()

    def metadata_lines(self, table_name: str) -> DataFrame:
        files = self.metadata_files(table_name)
        return (
            number_in_file_order(self._read(files))
            if files
            else empty_dataframe(self.spark, LINES)
        )

    def daily_lines(
        self, years: Collection[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        files = self.year_files(years)
        if not files:
            lines_df = empty_dataframe(self.spark, DAILY_LINES)
            return lines_df if numbered else lines_df.drop("line_no")
        file_year = (
            substring("_metadata.file_name", 1, 4).cast("int").alias("file_year")
        )
        lines_df = self._read(files).select(file_year, "line")
        return number_in_file_order(lines_df) if numbered else lines_df

    def first_daily_lines(self, year: int, num_lines: int) -> DataFrame:
        files = self.year_files([year])
        if len(files) != 1:
            return super().first_daily_lines(year, num_lines)
        return drop_blank_lines(
            read_lines_sequentially(self.spark, f"{self.path}/{files[0]}")
        ).limit(num_lines)

    def observations(self, years: Collection[int] | None = None) -> DataFrame:
        """Parse the yearly files.

        Gzip is not splittable, so each file is decompressed by a single task. If any gzip file is large, lines are
        repartitioned in chunks so that parsing and downstream stages use the whole cluster.
        """
        lines_df = self.daily_lines(years)
        gzip_sizes = [
            self._folder.size(name)
            for name in self.year_files(years)
            if name.endswith(".gz")
        ]
        if max(gzip_sizes, default=0) > limits.GZIP_BYTES.of(lines_df):
            chunk_id = floor(monotonically_increasing_id() / _LINES_PER_CHUNK)
            lines_df = lines_df.withColumn("chunk", chunk_id).repartition("chunk")
        return parse_daily(lines_df).select(*OBSERVATIONS.names)

    def observation_table(self) -> DataFrame:
        return materialize_as_table(self.observations())

    def _visible(self, pattern: str) -> list[str]:
        return [name for name in self._folder.matching(pattern) if not is_hidden(name)]

    def _read(self, files: list[str]) -> DataFrame:
        return read_lines(
            self.spark, [f"{self.path}/{escape_glob(name)}" for name in files]
        )


def _parse_file_year(file_path: str) -> int:
    return int(file_path.removeprefix("daily/")[:4])


def open_archive(spark: SparkSession, path: str) -> Archive:
    """Open the archive at ``path``, using Parquet tables if present and text files otherwise."""
    return (
        ParquetArchive(spark, path)
        if Folder(spark, path).has_match("*.parquet")
        else TextArchive(spark, path)
    )
