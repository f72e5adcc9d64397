"""Streaming jobs for the live feed of inserted, corrected and deleted readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, isnull, lit, window
from pyspark.sql.types import StructType

from gaugebook.functions.masks import id_bit, id_mask_index, bitmask_agg
from gaugebook.operators.joins import prepare_lookup_join
from gaugebook.operators.revisions import latest_updates
from gaugebook.operators.sessions import (
    SLOT_KEY,
    affected_dates,
    changed_sessions,
    slot_activity,
)
from gaugebook.operators.stations import distinct_station_ids
from gaugebook.schemas import READING_KEY
from gaugebook.sources.archive import ParquetArchive
from gaugebook.streaming.runner import MAX_BATCH_BYTES, run_stream
from gaugebook.streaming.upsert_table import UpsertTable


def stream_latest_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table with the latest value of every updated reading.

    Deletes are kept in state as tombstones, so a late-arriving older update cannot restore a deleted reading.
    """
    archive = ParquetArchive(spark, data_dir)
    output = archive.result_folder(output, "latest-readings")
    columns = [*READING_KEY, "obs_value", "quality_flag", "update_id", "issued_at"]
    updates_df = archive.stream("observation_updates", batch_bytes)
    latest_df = latest_updates(updates_df.select(*columns, "is_delete"))
    table = UpsertTable(
        spark, f"{output}/table", latest_df.schema, READING_KEY, deleted="is_delete"
    )
    run_stream(
        spark,
        latest_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        output,
        interval,
    )
    return table.read().select(*columns)


def stream_hourly_feed_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    interval: str | None = None,
) -> DataFrame:
    """Count distinct updates, deletes and updates from unknown stations per hour.

    Each hour's update IDs are stored as bitmasks. This deduplicates resent updates before the shuffle and spreads
    a busy hour over one key per mask. The station list is joined per micro-batch, where hot keys can be detected.
    """
    archive = ParquetArchive(spark, data_dir)
    output = archive.result_folder(output, "feed-audit")
    join_stations = prepare_lookup_join(
        distinct_station_ids(archive.stations()), ["station_id"]
    )
    metric_filters = {
        "update_count": None,
        "delete_count": col("is_delete"),
        "unknown_station_count": isnull("is_listed"),
    }
    masks = {
        f"{name}_ids": bitmask_agg(id_bit("update_id"), condition)
        for name, condition in metric_filters.items()
    }
    schema = StructType.fromDDL(
        ", ".join(
            [
                "hour_start timestamp_ntz",
                *(f"{name} long" for name in ("id_word", *masks)),
            ]
        )
    )
    merge_aggs = [bit_or(name).alias(name) for name in masks]
    table = UpsertTable(
        spark, f"{output}/table", schema, ["hour_start", "id_word"], combined=merge_aggs
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = join_stations(batch_df).groupBy(
            "hour_start", id_mask_index("update_id").alias("id_word")
        )
        table.upsert(
            grouped.agg(*(mask.alias(name) for name, mask in masks.items())), batch_id
        )

    hour_start = window("issued_at", "1 hour").start.alias("hour_start")
    updates_df = archive.stream("observation_updates", batch_bytes).select(
        hour_start, "update_id", "is_delete", "station_id"
    )
    run_stream(
        spark, updates_df.writeStream.foreachBatch(upsert_batch), output, interval
    )
    return (
        table.read()
        .groupBy("hour_start")
        .agg(*(F.sum(bit_count(f"{name}_ids")).alias(name) for name in metric_filters))
    )


def stream_station_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    interval: str | None = None,
    gap_minutes: int = 10,
) -> DataFrame:
    """Group each station's updates into transmission sessions. Late updates extend or merge stored sessions.

    Spark's session windows require either a watermark, which drops late updates, or complete mode, which
    rewrites every session in every batch. Instead, each micro-batch writes only the sessions it changed and reads
    only the dates those sessions span.
    """
    archive = ParquetArchive(spark, data_dir)
    output = archive.result_folder(output, "sessions")
    activity_df = slot_activity(
        archive.stream("observation_updates", batch_bytes), gap_minutes
    )
    slots_table = UpsertTable(
        spark,
        f"{output}/slots",
        activity_df.schema,
        ["slot_date", *SLOT_KEY, "id_word"],
    )
    empty_sessions_df = changed_sessions(
        slots_table.read().withColumn("is_changed", lit(False)), gap_minutes
    )
    sessions_table = UpsertTable(
        spark,
        f"{output}/table",
        empty_sessions_df.schema,
        SLOT_KEY,
        deleted="NOT opens_session",
    )

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        slots_table.upsert(changes_df, batch_id)
        changes_df = slots_table.changes_of(batch_id)
        affected_slots_df = (
            slots_table.read_with_batch()
            .filter(
                col("slot_date").isin(
                    affected_dates(
                        changes_df, sessions_table.read_versions(), gap_minutes
                    )
                )
            )
            .join(changes_df.select("station_id").distinct(), "station_id", "semi")
            .withColumn("is_changed", col("batch_id") == batch_id)
        )
        sessions_table.upsert(
            changed_sessions(affected_slots_df, gap_minutes), batch_id
        )

    run_stream(
        spark,
        activity_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output,
        interval,
    )
    return sessions_table.read().select(
        "station_id", "session_start", "session_end", "update_count"
    )
