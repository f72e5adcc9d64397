"""Jobs based on great-circle distances between stations, in km.

They operate on sites: the first record for each station id, provided it has valid coordinates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from gaugebook.functions.text import country_code, to_number
from gaugebook.operators import network, proximity
from gaugebook.operators.grid import LOCATION_COLUMNS
from gaugebook.operators.ranking import top_per_group
from gaugebook.operators.stations import get_station_sites
from gaugebook.sources.archive import open_archive
from gaugebook.sources.csv_files import save_csv


def _load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_station_sites(open_archive(spark, data_dir).stations())


def _filter_by_country(stations: DataFrame, country: str) -> DataFrame:
    return stations.filter(col("station_id").startswith(country))


def country_pair_distances(
    spark: SparkSession, data_dir: str, country: str = "NZ"
) -> DataFrame:
    """Compute the distance between every pair of stations in one country."""
    sites = get_station_sites(
        _filter_by_country(open_archive(spark, data_dir).stations(), country)
    ).select("station_id", *LOCATION_COLUMNS)
    pairs = proximity.pairwise_distances(sites)
    return pairs.selectExpr(
        "station_id AS id1", "other_station_id AS id2", "distance_km"
    )


def country_distance_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    country: str = "NZ",
    files: int = 2,
) -> DataFrame:
    """Save one country's distinct station distances as CSV in ascending order, keeping the lowest id pair for each.

    Both the input coordinates and the exported distances use single precision.
    """
    archive = open_archive(spark, data_dir)
    sites = get_station_sites(
        _filter_by_country(archive.stations_as_text(), country)
        .withColumn("written", struct(*LOCATION_COLUMNS))
        .withColumns({name: to_number(col(name)) for name in LOCATION_COLUMNS})
    ).select(
        "station_id", "written", *(col(name).cast("float") for name in LOCATION_COLUMNS)
    )
    # Among sites with identical coordinates, only the two lowest ids can be in the lowest id pair for any distance.
    sites = top_per_group(sites, LOCATION_COLUMNS, ["station_id"], 2).drop("rank")
    pairs = proximity.pairwise_distances(sites).selectExpr(
        "station_id AS id1",
        "written.latitude AS latitude1",
        "written.longitude AS longitude1",
        "other_station_id AS id2",
        "other_written.latitude AS latitude2",
        "other_written.longitude AS longitude2",
        "float(distance_km) AS distance_km",
    )
    deduplicated = top_per_group(pairs, ["distance_km"], ["id1", "id2"], 1).drop("rank")
    return save_csv(
        deduplicated, archive.result_folder(output, "distances"), files, ["distance_km"]
    )


def closest_station_pairs(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Find the closest station pairs worldwide."""
    pairs = proximity.closest_pairs(
        _load_sites(spark, data_dir).withColumn("world", lit(0)), count, "world"
    )
    return pairs.selectExpr("rank AS pair_rank", "id1", "id2", "distance_km")


def closest_pair_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest station pair in each country, with no distance limit."""
    sites = _load_sites(spark, data_dir).select("*", country_code())
    site_counts = sites.groupBy("country_code").agg(F.count("*").alias("site_count"))
    return site_counts.join(
        proximity.closest_pairs(sites, 1, "country_code").drop("rank"), "country_code"
    )


def station_pairs_within_radius(
    spark: SparkSession, data_dir: str, radius_km: float = 10.0
) -> DataFrame:
    """List all pairs of stations within ``radius_km`` of each other."""
    return proximity.pairs_within_radius(_load_sites(spark, data_dir), radius_km)


def nearest_stations(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each station's ``count`` nearest neighbours, with no distance limit."""
    return proximity.nearest_neighbours(_load_sites(spark, data_dir), count)


def colocated_station_groups(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Group co-located stations into connected components, linking those within ``radius_km`` of each other."""
    return network.find_site_components(_load_sites(spark, data_dir), radius_km)


def reference_network_hops(
    spark: SparkSession, data_dir: str, radius_km: float = 5.0
) -> DataFrame:
    """Compute the minimum number of hops from each station to a GSN station in the neighbour graph."""
    seeded = _load_sites(spark, data_dir).withColumn(
        "is_seed", col("gsn_flag") == "GSN"
    )
    return network.hops_to_seeds(seeded, radius_km).withColumnRenamed(
        "origin", "reference_id"
    )


def station_network_thinning(
    spark: SparkSession, data_dir: str, radius_km: float = 10.0
) -> DataFrame:
    """Thin the network to stations more than ``radius_km`` apart, so that dense clusters don't dominate averages."""
    return network.thin_sites(_load_sites(spark, data_dir), radius_km)
