"""Run streaming queries with the configuration shared by all streaming jobs."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gaugebook.session import apply_default_settings

# Maximum input size per micro-batch, so that a backlog is processed in restartable increments.
MAX_BATCH_BYTES = 64 * 1024**3

# State never expires, so store it in RocksDB to keep it off the JVM heap.
_ROCKSDB_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Prevents streams that start concurrently from unsetting each other's session config.
_STREAM_START_LOCK = threading.Lock()


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> None:
    """Process all available data and stop or, given a trigger ``interval`` such as ``5 minutes``, run until stopped."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(spark):
        query = writer.option("checkpointLocation", f"{output}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB defaults to the session. A stream copies the session config when it starts."""
    with _STREAM_START_LOCK:
        applied_keys = apply_default_settings(spark, _ROCKSDB_CONFIG)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
