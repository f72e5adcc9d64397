"""A Parquet sink for streaming upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from gaugebook.operators.ranking import top_per_group
from gaugebook.sources import store
from gaugebook.sources.storage import Folder
from gaugebook.sources.text_files import empty_dataframe


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: each micro-batch writes its changed rows, and reads return the latest row per key.

    Write cost scales with the changes rather than the table size, and a replayed batch overwrites its own partition.
    Once there are ``max_batches`` partitions they are compacted into one, which keeps reads cheap.

    If ``combined`` provides an aggregate for each non-key column, a key's rows are aggregated instead of replaced.
    Batches then store only their deltas, so the stream can be stateless.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    deleted: str = "false"
    combined: Sequence[Column] = ()
    max_batches: int = 100

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert or replace one row per key. A row matching the ``deleted`` predicate is a tombstone for its key."""
        store.recover_pending_replacements(self.spark, self.path)
        previous_ids = [
            stored_id for stored_id in self._batch_ids() if stored_id < batch_id
        ]
        if len(previous_ids) >= self.max_batches:
            compacted_df = self._current(previous_ids).withColumn(
                "batch_id", lit(max(previous_ids))
            )
            store.replace_partitions(
                compacted_df,
                self.path,
                ["batch_id"],
                [[stored_id] for stored_id in previous_ids],
            )
        store.save_table(
            changes.select(*self.schema.names), f"{self.path}/batch_id={batch_id}"
        )
        Folder(self.spark, self.path).mark(
            f"batch_id={batch_id}/{store.COMPLETE_MARKER}"
        )

    def read(self) -> DataFrame:
        """Return the current rows, ignoring partially written batches."""
        return self.read_with_batch().drop("batch_id")

    def read_with_batch(self) -> DataFrame:
        """Return the current rows with their ``batch_id`` partition column."""
        return self._current(self._batch_ids())

    def read_versions(self) -> DataFrame:
        """Return the current rows and any superseded versions that are still retained, without a shuffle."""
        return self._stored(self._batch_ids()).filter(f"NOT ({self.deleted})")

    def changes_of(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by the given batch."""
        return self._current(
            [stored_id for stored_id in self._batch_ids() if stored_id == batch_id]
        )

    def _batch_ids(self) -> list[int]:
        markers = Folder(self.spark, self.path).matching(
            f"batch_id=*/{store.COMPLETE_MARKER}"
        )
        return [
            int(marker.removeprefix("batch_id=").partition("/")[0])
            for marker in markers
        ]

    def _stored(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = StructType(list(self.schema)).add("batch_id", "long")
        if not batch_ids:
            return empty_dataframe(self.spark, schema)
        partition_paths = [f"{self.path}/batch_id={batch_id}" for batch_id in batch_ids]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )

    def _current(self, batch_ids: Sequence[int]) -> DataFrame:
        df = self._stored(batch_ids)
        if len(batch_ids) > 1 and self.combined:
            df = df.groupBy(*self.keys).agg(
                *self.combined, F.max("batch_id").alias("batch_id")
            )
        elif len(batch_ids) > 1:
            df = top_per_group(df, self.keys, [desc("batch_id")], 1).drop("rank")
        return df.filter(f"NOT ({self.deleted})")
