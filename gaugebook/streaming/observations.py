"""Streaming jobs for observations and raw daily lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, lit
from pyspark.sql.types import StructType

from gaugebook.functions.dates import obs_year
from gaugebook.functions.masks import first_date, last_date
from gaugebook.functions.text import country_code
from gaugebook.operators.joins import prepare_lookup_join
from gaugebook.operators.quality import find_unpaired_months
from gaugebook.operators.stations import distinct_station_ids
from gaugebook.sources.archive import ParquetArchive
from gaugebook.sources.daily import parse_daily
from gaugebook.sources.store import read_table
from gaugebook.streaming.runner import MAX_BATCH_BYTES, run_stream
from gaugebook.streaming.upsert_table import UpsertTable


def stream_daily_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Parse new daily lines and append them to a typed table. The file sink's log ensures exactly-once writes."""
    archive = ParquetArchive(spark, data_dir)
    output = archive.result_folder(output, "ingest")
    parsed_df = parse_daily(archive.stream("daily_lines", batch_bytes))
    run_stream(
        spark,
        parsed_df.writeStream.format("parquet").option("path", f"{output}/table"),
        output,
        interval,
    )
    return read_table(spark, f"{output}/table", parsed_df.schema)


def stream_rainfall_by_country_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the mean rainfall per country and year. Unknown stations are grouped under a null country.

    Each micro-batch is pre-aggregated by station and year before joining the station list, to avoid join skew.
    """
    archive = ParquetArchive(spark, data_dir)
    output = archive.result_folder(output, "live-rainfall")
    readings_df = archive.stream("observations", batch_bytes).filter(
        "element = 'PRCP' AND obs_value IS NOT NULL"
    )
    join_country = prepare_lookup_join(
        distinct_station_ids(archive.stations()).select("station_id", country_code()),
        ["station_id"],
    )
    keys = ["country_code", "obs_year"]
    sum_aggs = [F.sum(name).alias(name) for name in ("value_count", "total")]
    schema = StructType.fromDDL(
        "country_code string, obs_year int, value_count long, total long"
    )
    table = UpsertTable(spark, f"{output}/table", schema, keys, combined=sum_aggs)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        station_years_df = batch_df.groupBy("station_id", "obs_year").agg(*sum_aggs)
        table.upsert(
            join_country(station_years_df).groupBy(keys).agg(*sum_aggs), batch_id
        )

    rainfall_df = readings_df.select(
        "station_id",
        obs_year(),
        lit(1).alias("value_count"),
        expr("obs_value AS total"),
    )
    run_stream(
        spark, rainfall_df.writeStream.foreachBatch(upsert_batch), output, interval
    )
    return table.read().selectExpr(
        *keys, "value_count", "total / value_count AS average_rainfall"
    )


def stream_tmin_without_tmax(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Count each station's days with a TMIN but no TMAX. A day is no longer counted once its TMAX arrives.

    State is limited to two day bitmasks per station and month, regardless of the row count.
    """
    archive = ParquetArchive(spark, data_dir)
    output = archive.result_folder(output, "owed-maxima")
    readings_df = archive.stream("observations", batch_bytes)
    months_df = find_unpaired_months(
        readings_df.filter("station_id IS NOT NULL AND obs_date IS NOT NULL")
    )
    table = UpsertTable(
        spark,
        f"{output}/table",
        months_df.schema,
        ["station_id", "month_start"],
        deleted="unpaired = 0",
    )
    run_stream(
        spark,
        months_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        output,
        interval,
    )
    unpaired_by_station = table.read().groupBy("station_id")
    return unpaired_by_station.agg(
        F.sum(bit_count("unpaired")).alias("unpaired_days"),
        F.min(first_date("month_start", col("unpaired"))).alias("first_date"),
        F.max(last_date("month_start", col("unpaired"))).alias("last_date"),
    )
