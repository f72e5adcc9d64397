"""Climate types: k-means clusters of the stations' mean temperatures and rainfall."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, get, lit

from gaugebook.models.fitting import feature_vector
from gaugebook.operators.daily_values import daily_values, element_value
from gaugebook.workspace import materialize, materialize_with_total

_MEAN_COLUMN_ELEMENTS = {"mean_tmax": "TMAX", "mean_tmin": "TMIN", "mean_prcp": "PRCP"}
_STATIONS_PER_TASK = 50_000


def station_means(observations: DataFrame) -> DataFrame:
    """Return the mean daily TMAX, TMIN and PRCP for each station that has all three."""
    means = (
        avg(element_value(element)).alias(name)
        for name, element in _MEAN_COLUMN_ELEMENTS.items()
    )
    return (
        daily_values(observations, list(_MEAN_COLUMN_ELEMENTS.values()))
        .groupBy("station_id")
        .agg(*means)
        .dropna()
    )


def with_climate_type(means: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add the ``climate_type`` cluster label, numbered from coldest to warmest. The three means have equal weight."""
    means, station_count = materialize_with_total(means, count("*"))
    if means.select(*_MEAN_COLUMN_ELEMENTS).distinct().limit(2).count() < 2:
        return means.withColumn("climate_type", lit(0))

    # Initial centroids are sampled per partition, so reproducibility requires deterministic partitioning and row order.
    partitioned = means.repartition(
        station_count // _STATIONS_PER_TASK + 1, "station_id"
    )
    points = materialize(partitioned.sortWithinPartitions("station_id")).withColumn(
        "means", feature_vector(list(_MEAN_COLUMN_ELEMENTS))
    )
    scaler = StandardScaler(inputCol="means", outputCol="features", withMean=True)
    model = Pipeline(
        stages=[scaler, KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005)]
    ).fit(points)

    centroids = [tuple(centroid) for centroid in model.stages[-1].clusterCenters()]
    cluster_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(points).select(
        *means.columns, get(cluster_ranks, "prediction").alias("climate_type")
    )
