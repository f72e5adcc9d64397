"""Jobs that build the stored tables and keep them up to date. Each is safe to rerun after an interruption.

``output`` is the path of the target table. A job that modifies a table first loads it from the archive, unless an
earlier run has already done so. The updates table is an append-only log: a late-arriving update is resolved
against all earlier updates with the same reading key.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from gaugebook import limits
from gaugebook.concurrency import run_concurrently
from gaugebook.functions.dates import obs_year
from gaugebook.functions.text import country_code
from gaugebook.operators import revisions
from gaugebook.operators.joins import lookup_join
from gaugebook.operators.profiling import count_table_rows
from gaugebook.operators.rainfall import country_year_totals
from gaugebook.schemas import OBSERVATIONS, READING_KEY
from gaugebook.sources import applied, store
from gaugebook.sources.archive import (
    METADATA_FILES,
    Archive,
    TextArchive,
    ParquetArchive,
    open_archive,
)
from gaugebook.sources.daily import parse_daily
from gaugebook.sources.storage import Folder
from gaugebook.workspace import (
    materialize,
    materialize_as_table,
    materialize_as_table_with_total,
)

_CONVERTED_SCHEMA = StructType(list(OBSERVATIONS)).add("obs_year", "integer")
_COUNTRY_YEAR_COLUMNS = ["country_code", "obs_year"]
_YEAR_COLUMNS = ["obs_year", "file_year"]
_YEAR_BUCKET_COLUMNS = ["file_year", "bucket"]

# An imported line's number is its year times this value, plus its position in that year's files.
_LINES_PER_YEAR = 10**12

# Maximum number of affected countries to push down as a scan filter.
_MAX_PUSHDOWN_COUNTRIES = 32


def archive_partitioned_convert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert a delivery's yearly files into a Parquet table partitioned by observation year; return its totals.

    A source year is skipped if it was already converted from files with the same names, sizes and timestamps.
    Each source year has its own subpartition under each observation year, so it can be replaced independently.
    Years missing from the delivery are retained.
    """
    delivery = TextArchive(spark, data_dir)
    output = delivery.result_folder(output, "by-observation-year")
    _convert_changed_years(delivery, output, lambda year: delivery.observations([year]))
    return _element_totals(
        store.read_table(spark, output, _CONVERTED_SCHEMA), "obs_year"
    )


def archive_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import a full delivery as an archive of Parquet tables for the other jobs; return each table's row count.

    Metadata tables are overwritten. A year's files are read only if they are new or changed, and a single read
    produces both the raw lines and the typed observations.
    """
    delivery = TextArchive(spark, data_dir)
    archive = ParquetArchive(spark, delivery.result_folder(output, "tables"))
    Folder(spark, archive.location("daily_lines")).make_folder("")

    def import_lines(year: int) -> DataFrame:
        lines = delivery.daily_lines([year], numbered=True)
        lines = lines.select(
            (col("line_no") + year * _LINES_PER_YEAR).alias("line_no"), "line"
        )
        stored = store.save_table(
            lines, f"{archive.location('daily_lines')}/file_year={year}"
        )
        return parse_daily(stored.withColumn("file_year", lit(year))).select(
            *OBSERVATIONS.names
        )

    def import_table(name: str) -> None:
        if name in METADATA_FILES:
            store.save_table(delivery.metadata_lines(name), archive.location(name))
        else:
            _convert_changed_years(delivery, archive.location(name), import_lines)

    table_names = ["observations", *METADATA_FILES]
    run_concurrently(spark, (partial(import_table, name) for name in table_names))
    return count_table_rows(
        {name: archive.table(name) for name in ("daily_lines", *table_names)},
        "table_name",
    )


def archive_delivery_diff(
    spark: SparkSession, data_dir: str, delivery_dir: str | None = None
) -> DataFrame:
    """List the readings that a new delivery would insert, delete or update in the stored archive.

    Incoming rows are read from the daily lines in ``delivery_dir`` (default: ``data_dir``). Neither input is modified.
    """
    delivery = open_archive(spark, delivery_dir or data_dir)
    incoming = (
        delivery.observations()
        if isinstance(delivery, TextArchive)
        else parse_daily(delivery.daily_lines())
    )
    return revisions.diff_observations(
        open_archive(spark, data_dir).observation_table(),
        materialize_as_table(incoming),
    )


def year_file_reload(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: Sequence[int] = (2021, 2022),
    reissue_dir: str | None = None,
) -> DataFrame:
    """Overwrite only the partitions of reissued years in the stored archive; return the table's totals.

    New rows are read from the daily lines in ``reissue_dir`` (default: ``data_dir``). A year with no new rows is
    left unchanged. The next ``archive_upsert`` reapplies any corrections missing from the new rows.
    """
    archive = open_archive(spark, data_dir)
    output = archive.result_folder(output, "archive")
    _, num_buckets = _load_bucketed_archive(archive, output)
    reissued = parse_daily(
        open_archive(spark, reissue_dir or data_dir).daily_lines(years)
    )
    applied.reset_applied_updates(spark, output)
    with store.unsorted_writes(spark, limits.OPEN_FILES.of(reissued)):
        store.replace_partitions(
            _prepare_archive_rows(reissued, num_buckets), output, _YEAR_BUCKET_COLUMNS
        )
    return _element_totals(store.read_table(spark, output, OBSERVATIONS), "file_year")


def archive_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored archive; return the merged table.

    The table is partitioned by year and station bucket. Only readings that a pending update may affect are
    shuffled, and only buckets with actual row changes are rewritten.
    """
    archive = ParquetArchive(spark, data_dir)
    output = archive.result_folder(output, "archive")
    stored, num_buckets = _load_bucketed_archive(archive, output)
    pending, pending_count = _get_pending_updates(archive.updates(), output)
    if pending_count:
        update_history = lookup_join(
            archive.updates(),
            pending.select(*READING_KEY).distinct(),
            READING_KEY,
            "semi",
        )
        latest = materialize_as_table(
            revisions.latest_updates(update_history).withColumn(
                "bucket", _bucket(num_buckets)
            )
        )
        changed_partitions = (
            revisions.find_changed_rows(stored, latest)
            .select(*_YEAR_BUCKET_COLUMNS)
            .distinct()
            .collect()
        )
        partition_ids = [
            year * num_buckets + bucket for year, bucket in changed_partitions
        ]
        is_changed = (col("file_year").cast("long") * num_buckets + col("bucket")).isin(
            partition_ids
        )
        merged = revisions.apply_updates(stored.filter(is_changed), latest).filter(
            is_changed
        )
        with store.unsorted_writes(spark, limits.OPEN_FILES.of(merged)):
            store.replace_partitions(
                merged, output, _YEAR_BUCKET_COLUMNS, changed_partitions
            )
        applied.record_applied_updates(pending, output)
    return store.read_table(spark, output, OBSERVATIONS)


def observation_revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save every version of each updated reading with its validity period, for auditing past results."""
    archive = ParquetArchive(spark, data_dir)
    return store.save_table(
        revisions.revision_history(archive.updates()),
        archive.result_folder(output, "revisions"),
    )


def rainfall_incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored rainfall totals per country and year; return the refreshed table.

    Only country-years affected by pending updates are recomputed. They are recomputed from source rows rather
    than adjusted by deltas, so rerunning an interrupted refresh can't double-count.
    """
    archive = ParquetArchive(spark, data_dir)
    output = archive.result_folder(output, "rainfall-totals")
    observations, updates = (
        df.filter("element = 'PRCP'")
        for df in (archive.observations(), archive.updates())
    )
    stored = store.load_once(country_year_totals(observations), output, ["obs_year"])
    pending, pending_count = _get_pending_updates(updates, output)
    if pending_count:
        affected_keys = materialize(
            pending.select(country_code(), obs_year()).distinct()
        )
        years = sorted(
            year for (year,) in affected_keys.select("obs_year").distinct().collect()
        )
        scan_filter = _year_predicate(years) & _country_predicate(affected_keys)

        def filter_affected(rows: DataFrame) -> DataFrame:
            candidates = rows.filter(scan_filter).select(
                "*", country_code(), obs_year()
            )
            return lookup_join(
                candidates, affected_keys, _COUNTRY_YEAR_COLUMNS, "semi"
            ).drop(*_COUNTRY_YEAR_COLUMNS)

        corrected = revisions.apply_updates(
            filter_affected(observations),
            revisions.latest_updates(filter_affected(updates)),
        )
        unchanged = stored.filter(col("obs_year").isin(years)).join(
            affected_keys, _COUNTRY_YEAR_COLUMNS, "anti"
        )
        refreshed = unchanged.unionByName(country_year_totals(corrected)).repartition(
            "obs_year"
        )
        store.replace_partitions(
            refreshed, output, ["obs_year"], [[year] for year in years]
        )
        applied.record_applied_updates(pending, output)
    return store.read_table(spark, output, stored.schema)


def _convert_changed_years(
    delivery: TextArchive, path: str, load_year: Callable[[int], DataFrame]
) -> None:
    """Convert new or changed years concurrently.

    Each year's source fingerprint is recorded after its write, so an interrupted run keeps its completed years.
    """
    table_dir = Folder(delivery.spark, path)
    table_dir.make_folder("_converted")

    def convert_year(year: int) -> None:
        marker = f"_converted/{year}"
        fingerprint = delivery.fingerprint(year)
        if table_dir.note(marker) != fingerprint:
            table_dir.mark(marker)
            rows = load_year(year).select("*", obs_year())
            num_buckets = delivery.stored_bytes(year) // limits.YEAR_BYTES.of(rows) + 1
            rows = _repartition_by_bucket(rows, num_buckets, _YEAR_COLUMNS).drop(
                "bucket"
            )
            store.overwrite_partitions(
                rows, path, _YEAR_COLUMNS, f"obs_year=*/file_year={year}"
            )
            table_dir.mark(marker, fingerprint)

    run_concurrently(
        delivery.spark, (partial(convert_year, year) for year in delivery.years())
    )


def _load_bucketed_archive(archive: Archive, path: str) -> tuple[DataFrame, int]:
    """Return the stored archive and its bucket count per year, sized from the largest year on the initial load."""
    rows = archive.observations()
    num_buckets = int(Folder(archive.spark, path).note(store.COMPLETE_MARKER) or 0)
    if not num_buckets:
        (max_year_rows,) = (
            rows.groupBy("file_year").count().agg(zeroifnull(F.max("count"))).first()
        )
        num_buckets = max_year_rows // limits.BUCKET_ROWS.of(rows) + 1
    with store.unsorted_writes(archive.spark, limits.OPEN_FILES.of(rows)):
        return (
            store.load_once(
                _prepare_archive_rows(rows, num_buckets),
                path,
                _YEAR_BUCKET_COLUMNS,
                str(num_buckets),
            ),
            num_buckets,
        )


def _prepare_archive_rows(rows: DataFrame, num_buckets: int) -> DataFrame:
    """Add the ``bucket`` column, shuffling only if the bucket count exceeds the per-task open file limit."""
    if num_buckets > limits.OPEN_FILES.of(rows):
        return _repartition_by_bucket(rows, num_buckets, ["file_year"])
    return rows.withColumn("bucket", _bucket(num_buckets))


def _bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("station_id"), lit(num_buckets)).cast("int")


def _repartition_by_bucket(
    rows: DataFrame, num_buckets: int, years: Sequence[str]
) -> DataFrame:
    """Add ``bucket``. With multiple buckets, repartition by year and bucket and sort by element, station and date.

    A delivery is sorted by date, so a task reading a large one sees each station once and gains nothing from
    partial aggregation. This layout lets downstream jobs aggregate whole months before the shuffle and skip
    elements they don't need.
    """
    bucketed = rows.withColumn("bucket", _bucket(num_buckets))
    if num_buckets == 1:
        return bucketed
    rebalanced = bucketed.hint("rebalance", *years, "bucket")
    return rebalanced.sortWithinPartitions(*years, "element", "station_id", "obs_date")


def _get_pending_updates(updates: DataFrame, table_path: str) -> tuple[DataFrame, int]:
    """Return the ids and reading keys of updates not yet applied to the table, along with their count."""
    update_keys = updates.select("update_id", *READING_KEY).dropna(subset=READING_KEY)
    return materialize_as_table_with_total(
        applied.filter_unapplied_updates(update_keys, table_path), count("*")
    )


def _year_predicate(years: Iterable[int]) -> Column:
    """Build a balanced OR tree with one date range per year, so a scan can skip the years in between."""
    ranges = [
        expr(f"obs_date BETWEEN make_date({year}, 1, 1) AND make_date({year}, 12, 31)")
        for year in years
    ]
    while len(ranges) > 1:
        ranges = [
            reduce(operator.or_, ranges[start : start + 2])
            for start in range(0, len(ranges), 2)
        ]
    return ranges[0]


def _country_predicate(affected_keys: DataFrame) -> Column:
    countries = (
        affected_keys.select("country_code")
        .distinct()
        .take(_MAX_PUSHDOWN_COUNTRIES + 1)
    )
    prefix_filters = (col("station_id").startswith(country) for (country,) in countries)
    return (
        reduce(operator.or_, prefix_filters)
        if len(countries) <= _MAX_PUSHDOWN_COUNTRIES
        else lit(True)
    )


def _element_totals(observations: DataFrame, year: str) -> DataFrame:
    return observations.groupBy(year, "element").agg(
        count("*").alias("row_count"), F.sum("obs_value").alias("value_sum")
    )
