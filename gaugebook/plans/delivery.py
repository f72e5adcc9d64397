"""Jobs that profile, load and validate a delivery of raw text files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from gaugebook.operators import matching
from gaugebook.schemas import DAILY_FIELDS, DAILY_LINES
from gaugebook.sources import listing
from gaugebook.sources.archive import TextArchive, open_archive
from gaugebook.sources.daily import drop_blank_lines, parse_daily, validate_daily
from gaugebook.sources.storage import Folder
from gaugebook.sources.store import save_table


def source_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in a directory tree with its line count, uncompressed size and size on disk."""
    return listing.describe_files(spark, data_dir)


def folder_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file count, total bytes and first and last entry under each directory, without opening any files.

    The root directory is reported as ``.``.
    """
    return listing.folder_sizes(listing.list_files(spark, data_dir))


def scan_split_report(
    spark: SparkSession, data_dir: str, block_bytes: int | None = None
) -> DataFrame:
    """Report each file's input splits, to identify large gzip files that bottleneck a load."""
    return listing.scan_splits(spark, data_dir, block_bytes)


def source_head_lines(spark: SparkSession, data_dir: str, lines: int = 10) -> DataFrame:
    """Return the first raw lines of every plain or compressed file in a directory tree."""
    return listing.read_head_lines(spark, data_dir, lines)


def daily_csv_load(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Load the yearly CSV files as typed observations. Malformed fields become null and their rows are kept."""
    return TextArchive(spark, data_dir).observations(years)


def daily_glob_load(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = (
        "daily/*",
        "daily/20{1[5-9],2[0-1]}*",
        "daily/2021.csv.gz",
    ),
) -> DataFrame:
    """Load daily files of any name and compression by path or glob pattern, and summarise each file by element.

    Each pattern is relative to ``data_dir`` and is loaded separately, reading only the files it matches.
    """

    def load_pattern(pattern: str) -> DataFrame:
        observations = parse_daily(listing.read_glob_lines(spark, data_dir, pattern))
        return observations.withColumn("pattern", lit(pattern))

    aggregations = {
        "row_count": count("*"),
        "first_date": F.min("obs_date"),
        "last_date": F.max("obs_date"),
        "value_sum": F.sum("obs_value"),
    }
    return (
        reduce(DataFrame.union, map(load_pattern, dict.fromkeys(patterns)))
        .groupBy("pattern", "uri", "element")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(
            "pattern",
            listing.relative_path(Folder(spark, data_dir)),
            "element",
            *aggregations
        )
    )


def archive_volume_counts(
    spark: SparkSession,
    data_dir: str,
    scopes: Sequence[str] = ("2015", "2021", "2015-2021", "all"),
) -> DataFrame:
    """Count the observations in each scope: a single file year, a range of file years, or ``all``.

    Only files covered by a scope are read, and each is read once.
    """
    year_ranges = {scope: _parse_year_range(scope) for scope in scopes}
    years = (
        None
        if "all" in year_ranges
        else {year for year_range in year_ranges.values() for year in year_range}
    )
    yearly_counts = (
        drop_blank_lines(open_archive(spark, data_dir).daily_lines(years))
        .groupBy("file_year")
        .count()
    )
    totals = [
        F.sum(
            when(
                col("file_year").between(year_range.start, year_range.stop - 1),
                col("count"),
            )
        ).alias(scope)
        for scope, year_range in year_ranges.items()
    ]
    return (
        yearly_counts.agg(*totals)
        .fillna(0)
        .unpivot([], list(year_ranges), "scope", "row_count")
    )


def _parse_year_range(scope: str) -> range:
    start_year, _, end_year = ("0-9999" if scope == "all" else scope).partition("-")
    return range(int(start_year), int(end_year or start_year) + 1)


def daily_head_sample(
    spark: SparkSession, data_dir: str, year: int = 2021, rows: int = 1000
) -> DataFrame:
    """Load the first rows of one yearly file as a sample, and check their stations against the metadata."""
    archive = open_archive(spark, data_dir)
    sample = parse_daily(archive.first_daily_lines(year, rows))
    validated = matching.with_status(
        sample, matching.station_status(archive.stations(), archive.inventory())
    )
    return validated.select(
        "line_no", *DAILY_FIELDS.names, "station_listed", "station_covered"
    )


def daily_csv_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save valid daily lines as typed rows and quarantine the rest with a reason; return the quarantined rows.

    Both are written in one pass, to the ``status=accepted`` and ``status=quarantined`` partitions of one table,
    so they are replaced together and always come from the same run.
    """
    archive = open_archive(spark, data_dir)
    is_valid = isnull("reason")
    validated = validate_daily(archive.daily_lines(numbered=True)).withColumns(
        {
            "line": when(~is_valid, col("line")),
            "status": when(is_valid, "accepted").otherwise("quarantined"),
        }
    )
    stored = save_table(
        validated, archive.result_folder(output, "validated"), ["status"]
    )
    return stored.filter("status = 'quarantined'").select(*DAILY_LINES.names, "reason")
