"""Size thresholds at which an operator switches to a more distributed plan.

Limits never affect results. Each can be overridden per session through its Spark config key.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit configured in the session that ``df`` belongs to."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


def full_task_count(spark: SparkSession) -> int:
    """Return the task count for stages that AQE would coalesce because their shuffle size understates their cost."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


# Maximum measured size, in bytes, at which a lookup table is broadcast.
BROADCAST_BYTES = ConfigLimit("spark.gaugebook.broadcastBytes", 64 * 1024 * 1024)

# Maximum rows per key that a single task joins or assigns row numbers to.
GROUP_ROWS = ConfigLimit("spark.gaugebook.groupRows", 100_000)

# Maximum key fingerprints, at four bytes each, checked for duplicates at once.
GROUP_FINGERPRINTS = ConfigLimit("spark.gaugebook.groupFingerprints", 1_000_000)

# Maximum rows per side in one tile of a many-to-many join.
TILE_ROWS = ConfigLimit("spark.gaugebook.tileRows", 1_000)

# Maximum row pairs of a many-to-many join that one task aggregates in memory.
TASK_PAIRS = ConfigLimit("spark.gaugebook.taskPairs", 250_000)

# Maximum edges that one graph traversal task holds in memory.
BLOCK_LINKS = ConfigLimit("spark.gaugebook.blockLinks", 500_000)

# Maximum locations in a grid cell for which all pairs are enumerated.
DENSE_CELL_LOCATIONS = ConfigLimit("spark.gaugebook.crowdPlaces", 64)

# Maximum absolute value for which a group's integer histogram is packed into one row.
NARROW_RANGE_VALUES = ConfigLimit("spark.gaugebook.narrowValues", 100_000)

# Maximum size, in bytes, of a gzip file that is decompressed and parsed in the same task.
GZIP_BYTES = ConfigLimit("spark.gaugebook.gzipBytes", 16 * 1024 * 1024)

# Maximum source bytes for a year to be stored in input order. Larger years are clustered by station.
YEAR_BYTES = ConfigLimit("spark.gaugebook.yearBytes", 128 * 1024 * 1024)

# Maximum rows per bucket within a year of the stored archive. An update rewrites the whole bucket.
BUCKET_ROWS = ConfigLimit("spark.gaugebook.bucketRows", 20_000_000)

# Maximum files a task keeps open, at a few MB each, to avoid sorting its rows by partition before writing.
OPEN_FILES = ConfigLimit("spark.gaugebook.openFiles", 128)

# Number of hottest join keys whose tilings are broadcast. At 32 bytes each, the default is a few hundred KB.
BROADCAST_TILINGS = ConfigLimit("spark.gaugebook.broadcastTilings", 10_000)
