"""Sessionization of station updates: a transmission session ends when inactivity exceeds the session gap.

Updates are pre-aggregated into slots, which are tumbling windows as long as the gap. A slot never spans two sessions,
and the time range bounds the number of slots per station, so even the busiest station has few rows to sort.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    sequence,
    to_date,
    when,
    window,
)

from gaugebook.functions.masks import id_bit, id_mask_index, bitmask_agg

SLOT_KEY = ("station_id", "slot_start")


def slot_activity(updates: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate first and last timestamps per station, slot and ``id_word``. The ``ids`` bitmask deduplicates updates."""
    return (
        updates.filter(isnotnull("station_id"))
        .select(
            "*", window("issued_at", f"{gap_minutes} minutes").start.alias("slot_start")
        )
        .groupBy(*SLOT_KEY, id_mask_index("update_id").alias("id_word"))
        .agg(
            F.min("issued_at").alias("first_sent"),
            F.max("issued_at").alias("last_sent"),
            bitmask_agg(id_bit("update_id")).alias("ids"),
        )
        .withColumn("slot_date", to_date("slot_start"))
    )


def affected_dates(
    changes: DataFrame, sessions: DataFrame, gap_minutes: int
) -> list[date]:
    """Return the dates of all slots that could share a session with a changed slot. The date range bounds the result size.

    Sessions never shrink, so ``sessions`` may safely include superseded versions.
    """
    gap = f"INTERVAL {gap_minutes} MINUTES"
    dates_within_gap_expr = (
        f"explode(sequence(date(first_sent - {gap}), date(last_sent + {gap}))) AS day"
    )
    station_dates = changes.selectExpr("station_id", dates_within_gap_expr).distinct()
    if not (
        dates := [day for (day,) in station_dates.select("day").distinct().collect()]
    ):
        return dates
    session_day = explode(sequence("first_date", "last_date")).alias("day")
    candidates = sessions.filter(
        (col("last_date") >= min(dates)) & (col("first_date") <= max(dates))
    )
    affected_sessions = (
        candidates.filter("first_date < last_date")
        .select("*", session_day)
        .join(station_dates, ["station_id", "day"], "semi")
    )
    return sorted(
        {
            *dates,
            *(
                day
                for (day,) in affected_sessions.select(session_day).distinct().collect()
            ),
        }
    )


def changed_sessions(activity: DataFrame, gap_minutes: int) -> DataFrame:
    """Return one row per slot for each session that contains an ``activity`` row flagged ``is_changed``.

    ``opens_session`` marks a session's first slot. The other rows are tombstones for sessions that previously started
    in those slots and have since been extended backwards or merged into an earlier session. All slots of a session
    start between its ``first_date`` and ``last_date``.
    """
    slots = activity.groupBy(*SLOT_KEY).agg(
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
        F.sum(bit_count("ids")).alias("updates"),
        bool_or("is_changed").alias("is_changed"),
    )
    station_window = Window.partitionBy("station_id").orderBy("slot_start")
    session_window = Window.partitionBy("station_id", "session_start")
    idle_time = col("first_sent") - lag("last_sent").over(station_window)
    gap = expr(f"INTERVAL {gap_minutes} MINUTES")
    return (
        slots.withColumn("opens_session", coalesce(idle_time > gap, lit(True)))
        .withColumn(
            "session_start",
            F.max(when(col("opens_session"), col("first_sent"))).over(station_window),
        )
        .select(
            *SLOT_KEY,
            "opens_session",
            "session_start",
            F.max("last_sent").over(session_window).alias("session_end"),
            F.sum("updates").over(session_window).alias("update_count"),
            bool_or("is_changed").over(session_window).alias("is_changed"),
        )
        .filter("is_changed")
        .drop("is_changed")
        .withColumns(
            {
                "first_date": to_date(col("session_start") - gap),
                "last_date": to_date("session_end"),
            }
        )
    )
