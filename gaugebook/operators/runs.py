"""Gaps-and-islands grouping of consecutive dates in a station's daily values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_sub


def group_consecutive_days(daily_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return one row per station and run of consecutive dates, with ``first_date``, ``last_date`` and a ``days`` count."""
    row_number = F.row_number().over(
        Window.partitionBy("station_id").orderBy("obs_date")
    )
    return (
        daily_df.withColumn("run", date_sub("obs_date", row_number))
        .groupBy("station_id", "run")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            count("*").cast("int").alias("days"),
            *agg_exprs,
        )
        .drop("run")
    )
