"""Evaluate the models on holdout data and on synthetic data with known ground truth."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, isnull, lit, pmod, when, xxhash64, year

from gaugebook.models import climate_types, faults, missing_maximum
from gaugebook.models.fitting import is_holdout
from gaugebook.models.rainfall_surface import RainfallSurface
from gaugebook.plans import learning
from gaugebook.sources.archive import ParquetArchive
from gaugebook.workspace import materialize
from tests.builders import date_range, make_reading, station_line, write_tables
from tests.comparing import rows_of, sql_rows

STATION_MEANS_SQL = """
    SELECT
        station_id,
        avg(value) FILTER (element = 'TMAX'),
        avg(value) FILTER (element = 'TMIN'),
        avg(value) FILTER (element = 'PRCP')
    FROM daily_values
    WHERE element IN ('TMAX', 'TMIN', 'PRCP')
    GROUP BY station_id
    HAVING count(DISTINCT element) = 3
    ORDER BY station_id
"""
DAYS_WITH_TMIN_SQL = """
    SELECT station_id, obs_date, high.value, low.value
    FROM (FROM daily_values WHERE element = 'TMIN') low
    LEFT JOIN (FROM daily_values WHERE element = 'TMAX') high USING (station_id, obs_date)
    ORDER BY ALL
"""
HELD_OUT_CASES_SQL = """
    SELECT station_id, obs_date, element, obs_value, count(quality_flag) > 0
    FROM observations
    WHERE element IN ('TMAX', 'TMIN') AND station_id IS NOT NULL AND obs_value IS NOT NULL AND day(obs_date) % 5 = 0
    GROUP BY ALL
    ORDER BY ALL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def area_under_roc(scored_rows: list[tuple]) -> float:
    labels = np.array([row[-2] for row in scored_rows])
    ranks = pd.Series([row[-1] for row in scored_rows]).rank()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_climate_types_form_compact_clusters(spark, data_dir):
    result = rows_of(learning.station_climate_types(spark, data_dir))
    assert [row[:4] for row in result] == [
        pytest.approx(row) for row in sql_rows(STATION_MEANS_SQL, data_dir)
    ]

    means = np.array([row[1:4] for row in result])
    labels = np.array([row[4] for row in result])
    assert set(labels) == set(range(5))
    scaled_features = (means - means.mean(axis=0)) / means.std(axis=0)
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    nearest_labels = np.linalg.norm(
        scaled_features[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.95
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.4 * (
        scaled_features**2
    ).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_climate_types_are_independent_of_partitioning(spark, sample_dir):
    means_df = climate_types.station_means(
        ParquetArchive(spark, sample_dir).observations()
    )
    first, second = (
        rows_of(climate_types.with_climate_type(means_df.repartition(n), 5, 0))
        for n in (2, 7)
    )
    assert first == second


def test_tmax_model_outperforms_constant_range_baseline(spark, data_dir, sample_dir):
    daily_rows = sql_rows(DAYS_WITH_TMIN_SQL, data_dir)
    expected = [row for row in daily_rows if row[1].day % 5 == 0 or row[2] is None]
    result = rows_of(learning.missing_tmax_model(spark, data_dir))
    assert [row[:3] for row in result] == [row[:3] for row in expected]
    assert all(math.isfinite(row[3]) for row in result)

    if data_dir == sample_dir:
        mean_range = np.mean(
            [
                tmax - tmin
                for _, day, tmax, tmin in daily_rows
                if day.day % 5 and tmax is not None
            ]
        )
        errors = [
            (row[3] - tmax, tmin + mean_range - tmax)
            for row, (*_, tmax, tmin) in zip(result, expected)
            if tmax is not None
        ]
        model_mae, baseline_mae = np.abs(errors).mean(axis=0)
        assert model_mae <= 0.7 * baseline_mae


def test_holdout_tmax_does_not_leak_into_predictions(spark, sample_dir):
    observations_df = ParquetArchive(spark, sample_dir).observations()
    is_holdout_tmax = coalesce(is_holdout() & (col("element") == "TMAX"), lit(False))
    with_holdout, without_holdout = (
        rows_of(missing_maximum.predict_maxima(df).drop("actual_tmax"))
        for df in (
            observations_df,
            observations_df.where(~is_holdout_tmax).repartition(3),
        )
    )
    assert with_holdout == without_holdout


def test_fault_scores_rank_flagged_readings_first(spark, data_dir, sample_dir):
    result = rows_of(learning.quality_flag_model(spark, data_dir))
    assert [row[:5] for row in result] == sql_rows(HELD_OUT_CASES_SQL, data_dir)
    assert all(0 <= row[5] <= 1 for row in result)

    if data_dir == sample_dir:
        # An eighth of the sample's flags are label noise on normal readings, capping any model's AUC at about 0.94.
        assert area_under_roc(result) >= 0.9


def test_injected_faults_get_highest_scores(spark, sample_dir):
    is_injected = (
        pmod(xxhash64("station_id", "obs_date", "element", "obs_value"), lit(50)) == 0
    )
    clean_df = (
        ParquetArchive(spark, sample_dir).observations().where(isnull("quality_flag"))
    )
    spiked_value = col("obs_value") + when(is_injected, 250).otherwise(0)
    corrupted_df = clean_df.withColumns(
        {"quality_flag": when(is_injected, "X"), "obs_value": spiked_value}
    )
    assert area_under_roc(rows_of(faults.score_holdout(corrupted_df))) >= 0.99


def test_holdout_flags_do_not_leak_into_scores(spark, sample_dir):
    observations_df = ParquetArchive(spark, sample_dir).observations()
    inverted_flag = when(~is_holdout(), col("quality_flag")).when(
        isnull("quality_flag"), "X"
    )
    original_scores, inverted_flag_scores = (
        rows_of(faults.score_holdout(df).drop("is_flagged"))
        for df in (
            observations_df,
            observations_df.withColumn("quality_flag", inverted_flag).repartition(3),
        )
    )
    assert original_scores == inverted_flag_scores


@pytest.mark.parametrize("day", [date(2020, 1, 4), date(2020, 1, 5)])
@pytest.mark.parametrize(
    "job",
    [
        learning.station_climate_types,
        learning.missing_tmax_model,
        learning.quality_flag_model,
        learning.rainfall_surface_model,
    ],
)
def test_models_handle_minimal_training_data(spark, tmp_path, job, day):
    observations = [
        make_reading("AA1", day, element, 0) for element in ("TMAX", "TMIN", "PRCP")
    ]
    observations.append(make_reading("AA1", date(2020, 1, 10), "TMIN", 3))
    input_dir = write_tables(
        tmp_path,
        observations=observations,
        station_lines=[station_line("AA1", 1.0, 1.0)],
    )
    result = rows_of(job(spark, input_dir))
    assert result and all(math.isfinite(row[-1]) for row in result)


def test_break_adjustment_detects_injected_breaks_and_preserves_regional_shift(
    spark, tmp_path
):
    rng = random.Random(3)
    days = date_range(date(2010, 1, 1), 12 * 365)
    regional_signal = {
        day: rng.gauss(0, 40) + 30 * (day >= date(2016, 1, 1)) for day in days
    }
    breaks = {
        ("AA0", date(2013, 5, 1)): 25,
        ("AA0", date(2018, 9, 1)): -15,
        ("AA3", date(2015, 2, 1)): -20,
    }
    coordinates = {f"AA{i}": (45 + i / 9, 179.7 - i % 2 * 359.5) for i in range(7)} | {
        "BB0": (0.0, 0.0)
    }

    def simulate_temperature(station: str, day: date) -> int:
        seasonality = 100 * math.cos(day.timetuple().tm_yday / 58)
        shift = sum(
            size
            for (break_station, start), size in breaks.items()
            if break_station == station and day >= start
        )
        return round(
            seasonality
            + 10 * int(station[-1])
            + regional_signal[day]
            + shift
            + rng.gauss(0, 10)
        )

    input_dir = write_tables(
        tmp_path,
        station_lines=[
            station_line(station, *lat_lon) for station, lat_lon in coordinates.items()
        ],
        observations=[
            make_reading(station, day, "TMAX", simulate_temperature(station, day))
            for station in [*coordinates, "UNLISTED1"]
            for day in days
            if rng.random() < 0.98 and (station, day.year) != ("AA5", 2014)
        ],
    )
    result = (
        learning.temperature_break_adjustment(spark, input_dir)
        .toPandas()
        .set_index(["station_id", "month_start"])
    )

    assert result.break_size.dropna().to_dict() == pytest.approx(breaks, abs=3)
    neighbour_diff = result.adjusted_value["AA0"] - result.mean_value["AA1"]
    assert (
        neighbour_diff.std()
        < 5
        < (result.mean_value["AA0"] - result.mean_value["AA1"]).std()
    )
    isolated_pdf = result.loc[["BB0", "UNLISTED1"]]
    assert (
        len(isolated_pdf) == 2 * 144
        and not isolated_pdf.neighbour_count.any()
        and not isolated_pdf.adjustment.any()
    )


def test_break_adjustment_uses_exact_distances_and_returns_sparse_months(
    spark, tmp_path
):
    """Along a meridian, one site is 999.9 km from AA0 and two are 1000.1 km from it."""
    offsets_km = {"AA0": 0, "AA1": 999.9, "AA2": 1000.1, "AA3": -1000.1}
    days = [
        *date_range(date(2020, 1, 1), 15),
        *date_range(date(2021, 1, 1), 15),
        *date_range(date(2022, 1, 1), 14),
    ]
    input_dir = write_tables(
        tmp_path,
        station_lines=[
            station_line(station, math.degrees(km / 6373), 7.0)
            for station, km in offsets_km.items()
        ],
        observations=[
            make_reading(station, day, "TMAX", 100)
            for station in offsets_km
            for day in days
        ],
    )
    result_df = learning.temperature_break_adjustment(spark, input_dir)
    assert rows_of(
        result_df.select(
            "station_id", year("month_start"), "day_count", "neighbour_count"
        )
    ) == [
        (station, *month_stats)
        for station, neighbour_count in zip(offsets_km, (1, 2, 1, 0))
        for month_stats in (
            (2020, 15, neighbour_count),
            (2021, 15, neighbour_count),
            (2022, 14, 0),
        )
    ]


def test_rainfall_surface_predicts_held_out_gauges(spark, sample_dir):
    result = learning.rainfall_surface_model(spark, sample_dir).toPandas()
    all_sites = [
        site for (site,) in sql_rows("SELECT station_id FROM sites", sample_dir)
    ]
    assert sorted(result.station_id) == sorted(all_sites)
    assert result.predicted_rainfall.between(
        result.lower_rainfall, result.upper_rainfall
    ).all()

    gauges_pdf = result[result.gauge_days >= 200]
    model_mae = (
        (gauges_pdf.predicted_rainfall - gauges_pdf.observed_rainfall).abs().mean()
    )
    assert (
        model_mae
        < (gauges_pdf.observed_rainfall.mean() - gauges_pdf.observed_rainfall)
        .abs()
        .mean()
    )
    assert (
        gauges_pdf.observed_rainfall.between(
            gauges_pdf.lower_rainfall, gauges_pdf.upper_rainfall
        ).mean()
        >= 0.7
    )


def test_rainfall_surface_recovers_synthetic_field(spark):
    rng = np.random.default_rng(4)
    sites_pdf = pd.DataFrame(
        {
            "latitude": rng.uniform(-5, 5, 2500),
            "longitude": (rng.uniform(175, 185, 2500) + 180) % 360 - 180,
            "elevation": rng.uniform(0, 2000, 2500),
        }
    )
    field = (
        90
        + 20 * np.sin(sites_pdf.latitude) * np.cos(sites_pdf.longitude % 360)
        + sites_pdf.elevation / 100
    )
    sites_pdf["truth"] = (field + rng.normal(0, 2, 2500)) ** 2
    train_pdf = (
        sites_pdf[:2000]
        .rename(columns={"truth": "observed_rainfall"})
        .assign(gauge_days=3650)
    )
    model = RainfallSurface.fit(materialize(spark.createDataFrame(train_pdf)))

    holdout_pdf = model.predict(spark.createDataFrame(sites_pdf[2000:])).toPandas()
    assert (
        holdout_pdf.predicted_rainfall - holdout_pdf.truth
    ).std() < 0.3 * holdout_pdf.truth.std()
    assert (
        0.83
        <= holdout_pdf.truth.between(
            holdout_pdf.lower_rainfall, holdout_pdf.upper_rainfall
        ).mean()
        <= 0.97
    )

    points = [(-60.0, 0.0, 500.0), (0.0, -179.99999, 500.0), (0.0, 179.99999, 500.0)]
    predictions_df = model.predict(
        spark.createDataFrame(
            points, "latitude double, longitude double, elevation double"
        )
    )
    remote, west, east = (row[3:] for row in rows_of(predictions_df))
    assert west == pytest.approx(east, rel=1e-3)
    assert remote[2] - remote[1] > 2 * (east[2] - east[1])
