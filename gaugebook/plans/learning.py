"""Jobs that fit a model to the archive. Temperatures are in tenths of a degree, rainfall in tenths of a millimetre."""

from pyspark.sql import DataFrame, SparkSession

from gaugebook.models import breaks, climate_types, faults, missing_maximum, trends
from gaugebook.models.rainfall_surface import RainfallSurface, with_gauge_records
from gaugebook.operators.daily_values import daily_series
from gaugebook.operators.stations import get_station_sites
from gaugebook.sources.archive import open_archive
from gaugebook.workspace import materialize


def station_climate_types(
    spark: SparkSession, data_dir: str, types: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster the stations into climate types by their mean temperatures and rainfall; type 0 is the coldest."""
    means = climate_types.station_means(open_archive(spark, data_dir).observations())
    return climate_types.with_climate_type(means, types, seed)


def station_trend_model(
    spark: SparkSession, data_dir: str, min_months: int = 24
) -> DataFrame:
    """Fit a seasonal cycle and a warming trend to the maximum temperature of each station with enough history."""
    return trends.fit_trends(
        daily_series(open_archive(spark, data_dir).observations(), "TMAX"), min_months
    )


def missing_tmax_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the maximum temperature for days that have only a minimum.

    Every fifth day of the month is held out of training and also predicted, so the output can be used for evaluation.
    """
    return missing_maximum.predict_maxima(open_archive(spark, data_dir).observations())


def quality_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for faulty temperatures, using the quality flags as labels, and score the holdout set.

    Every fifth day of the month is held out. Its actual flags are returned with the scores for evaluation.
    """
    return faults.score_holdout(open_archive(spark, data_dir).observations())


def temperature_break_adjustment(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 1000.0,
    min_jump: float = 5.0,
    min_score: float = 4.5,
) -> DataFrame:
    """Detect and adjust for breakpoints in monthly temperatures relative to neighbours, e.g. after a relocation.

    A shift counts as a breakpoint if it is at least ``min_jump`` and at least ``min_score`` times its standard error.
    """
    archive = open_archive(spark, data_dir)
    return breaks.homogenise(
        archive.observations(),
        get_station_sites(archive.stations()),
        radius_km,
        min_jump,
        min_score,
    )


def rainfall_surface_model(
    spark: SparkSession, data_dir: str, confidence: float = 0.9
) -> DataFrame:
    """Predict yearly rainfall at every station from coordinates and elevation, with a prediction interval.

    Most stations have no rain gauge. Those that do are predicted out of sample, so they can be used for evaluation.
    """
    archive = open_archive(spark, data_dir)
    sites = get_station_sites(archive.stations()).select(
        "station_id", "latitude", "longitude", "elevation"
    )
    records = materialize(with_gauge_records(sites, archive.observations()))
    return RainfallSurface.fit(records).predict(records, confidence)
