"""Exact deduplication using an extendible hash index on shared storage.

A directory maps the leading bits of a text's hash key to a bucket. Buckets over capacity are split, and the directory
doubles when a split needs another bit. Each bucket is a key range processed by one task, which chains texts with the
same key and compares their bytes, so hash collisions never merge different texts. Hot keys, whose duplicates can't be
spread by splitting, get overflow pages handled by separate tasks. The few resulting records are merged afterwards.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from gaugebook import limits
from gaugebook.llm.arrays import run_starts
from gaugebook.llm.rows import content_hash, limit_arrow_batch_size
from gaugebook.workspace import materialize_as_table_with_total, new_scratch_path

# Caps the directory at 2 ** 22 slots of 4 bytes each. Beyond that, buckets exceed their capacity.
MAX_DEPTH = 22

# Estimated overhead per record, excluding its text and ids.
_RECORD_BYTES = 64

# Small inputs use smaller buckets to keep all tasks busy, down to this minimum size.
_MIN_SHARE_BYTES = 1 << 17


@dataclass(frozen=True)
class HashDirectory:
    """Maps each ``depth``-bit key prefix to its bucket, and each hot key to its overflow pages."""

    buckets: np.ndarray
    overflow: dict[int, range]

    @property
    def depth(self) -> int:
        return len(self.buckets).bit_length() - 1

    @property
    def bucket_count(self) -> int:
        return int(self.buckets[-1]) + 1

    @property
    def page_count(self) -> int:
        return self.bucket_count + sum(map(len, self.overflow.values()))


@dataclass(frozen=True)
class TextIndex:
    """The indexed corpus, with one record per text and page. Its ``ids`` start with that of the top-ranked ``row``."""

    directory: HashDirectory
    records: DataFrame

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row."""
        members = self.records.select("*", posexplode("ids").alias("place", "doc_id"))
        return members.selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "stays AND place = 0 AS kept",
            "text_sha256",
        )

    def survivors(self) -> DataFrame:
        """Return the retained row for each distinct text, unchanged."""
        return self.records.filter("stays").select("row.*")


def build_text_index(
    docs: DataFrame,
    index_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 64 << 20,
    key_bits: int = 63,
) -> TextIndex:
    """Index all rows at a new ``index_path``, by default a temporary path on shared storage. Texts are shuffled once.

    Texts of any length are compared byte for byte after ASCII lowercasing; null equals empty. Exactly one row is kept
    per distinct text: the one with the largest id, with null ranking lowest. A content hash breaks ties on id, and
    identical rows count as duplicates. Other columns are passed through regardless of their names. Empty input
    produces an empty index.
    """
    spark = docs.sparkSession
    index_path = index_path or new_scratch_path(docs.sparkSession)
    combine = partial(_map_side_combine, text_col, key_bits)
    entries = _to_index_records(docs.select(id_col, text_col), id_col)
    loads = entries.mapInArrow(
        lambda batches: _estimate_loads(text_col, combine(batches)),
        "key long, load long",
    )
    directory = _build_directory(loads, bucket_bytes)

    entries = _to_index_records(docs, id_col)
    schema = StructType(list(entries.schema)).add("key", "long").add("page", "integer")
    routes = spark.sparkContext.broadcast((directory.buckets, directory.overflow))
    routed = entries.mapInArrow(
        lambda batches: _assign_pages(HashDirectory(*routes.value), combine(batches)),
        schema,
    )
    pages = _merge_within_partitions(
        routed.repartitionById(directory.page_count, "page"), text_col
    )
    pages = pages.withColumn("record", monotonically_increasing_id())
    pages.write.parquet(index_path)
    records = (
        spark.read.schema(pages.schema)
        .parquet(index_path)
        .withColumn("stays", lit(True))
    )
    return TextIndex(
        directory,
        (
            _merge_overflow_pages(records, directory, text_col)
            if directory.overflow
            else records
        ),
    )


def split_buckets(loads: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bucket of each directory slot, given per-prefix ``loads`` whose length is a power of two.

    Start with one bucket. While any bucket exceeds ``capacity`` and prefix bits remain, double the directory:
    each such bucket splits in two, and all other slots continue to share their existing bucket.
    """
    is_bucket_start = np.ones(1, bool)
    while len(is_bucket_start) < len(loads):
        over_capacity = loads.reshape(len(is_bucket_start), -1).sum(axis=1) > capacity
        if not over_capacity.any():
            break
        is_bucket_start = np.column_stack([is_bucket_start, over_capacity]).ravel()
    return (is_bucket_start.cumsum() - 1).astype(np.int32)


def _to_index_records(docs: DataFrame, id_col: str) -> DataFrame:
    """Wrap each row in its own index record."""
    doc_id = col(id_col).cast("long")
    columns = (
        struct("*"),
        doc_id,
        content_hash(docs),
        lit(1).cast("long"),
        array(doc_id).cast("array<long>"),
    )
    return (
        limit_arrow_batch_size(docs)
        .select(*columns)
        .toDF("row", "keep_id", "tie", "group_size", "ids")
    )


def _build_directory(loads: DataFrame, bucket_bytes: int) -> HashDirectory:
    """Plan the buckets from a histogram of the loads. Only a few rows per bucket are collected to the driver."""
    loads, total = materialize_as_table_with_total(
        loads.groupBy("key").agg(F.sum("load").alias("load")), F.sum("load")
    )
    capacity = min(
        bucket_bytes,
        max(_MIN_SHARE_BYTES, 2 * total // limits.full_task_count(loads.sparkSession)),
    )
    depth = min(MAX_DEPTH, (total // capacity).bit_length() + 2)
    is_hot_key = col("load") > max(capacity, total >> MAX_DEPTH) // 2
    histogram = (
        loads.filter(~is_hot_key)
        .groupBy(shiftright("key", 63 - depth))
        .sum("load")
        .toArrow()
    )
    prefix_loads = np.zeros(1 << depth, np.int64)
    prefix_loads[histogram[0].to_numpy()] = histogram[1].to_numpy()
    buckets = split_buckets(prefix_loads, capacity)

    overflow, next_page = {}, int(buckets[-1]) + 1
    for key, load in sorted(loads.filter(is_hot_key).collect()):
        overflow[key] = range(next_page, next_page + math.ceil(load / capacity))
        next_page = overflow[key].stop
    return HashDirectory(buckets, overflow)


def _merge_within_partitions(records: DataFrame, text_col: str) -> DataFrame:
    """Merge duplicates within each partition. Records are streamed in key order, so tasks hold one batch at a time."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            merged = _merge_duplicates(text_col, pa.concat_batches([*pending, batch]))
            last_key_start = run_starts(merged["key"].to_numpy())[-1]
            pending = [merged[last_key_start:]]
            yield with_digests(merged[:last_key_start])
        yield from map(with_digests, pending)

    def with_digests(batch: pa.RecordBatch) -> pa.RecordBatch:
        digests = [
            hashlib.sha256(text).hexdigest()
            for text in _normalize_texts(text_col, batch)
        ]
        return batch.append_column("text_sha256", pa.array(digests, pa.string()))

    schema = StructType(list(records.schema)).add("text_sha256", "string")
    return records.sortWithinPartitions("key").mapInArrow(merge_partition, schema)


def _merge_overflow_pages(
    records: DataFrame, directory: HashDirectory, text_col: str
) -> DataFrame:
    """Deduplicate across each key's overflow pages using the same rules, and join the results back to the records."""
    is_overflow = col("page") >= directory.bucket_count
    heads = records.filter(is_overflow).selectExpr(
        "row", "keep_id", "tie", "group_size", "array(record) AS ids", "key"
    )
    merge_results = (
        _merge_within_partitions(heads.repartition("key"), text_col)
        .select("keep_id", "group_size", posexplode("ids").alias("place", "record"))
        .selectExpr("record", "keep_id", "group_size", "place = 0 AS stays")
    )
    updated = (
        records.filter(is_overflow)
        .drop("keep_id", "group_size", "stays")
        .join(merge_results, "record")
    )
    return records.filter(~is_overflow).unionByName(updated)


def _normalize_texts(text_col: str, records: pa.RecordBatch) -> Iterator[bytes]:
    return (
        (text.as_py() or b"").lower()
        for text in records["row"].field(text_col).cast(pa.large_binary())
    )


def _map_side_combine(
    text_col: str, key_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each record's hash key and merge duplicates within each batch before the shuffle."""
    for batch in batches:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, _normalize_texts(text_col, batch)),
            np.uint64,
            len(batch),
        )
        keys = (hashes >> (64 - key_bits)) << (63 - key_bits)
        yield _merge_duplicates(
            text_col, batch.append_column("key", pa.array(keys.view(np.int64)))
        )


def _merge_duplicates(text_col: str, records: pa.RecordBatch) -> pa.RecordBatch:
    """Return one record per distinct text, ordered by the first occurrence of its key."""
    chains: dict[int, list[tuple[bytes, list[int]]]] = {}
    for index, (key, text) in enumerate(
        zip(records["key"].to_pylist(), _normalize_texts(text_col, records))
    ):
        chain = chains.setdefault(key, [])
        for seen_text, members in chain:
            if seen_text == text:
                members.append(index)
                break
        else:
            chain.append((text, [index]))

    sort_keys = [("keep_id", "descending"), ("tie", "descending")]
    ranks = np.argsort(pc.sort_indices(records, sort_keys).to_numpy()).tolist()
    groups = [
        sorted(members, key=ranks.__getitem__)
        for chain in chains.values()
        for _, members in chain
    ]
    if len(groups) == len(records):
        return records
    sizes = records["group_size"].to_pylist()
    ids = records["ids"].to_pylist()
    aggregates = {
        "group_size": [sum(sizes[member] for member in members) for members in groups],
        "ids": [
            [doc_id for member in members for doc_id in ids[member]]
            for members in groups
        ],
    }
    best = records.take([members[0] for members in groups])
    return pa.record_batch(
        [aggregates.get(name, best[name]) for name in best.schema.names],
        schema=best.schema,
    )


def _estimate_loads(
    text_col: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.binary_length(batch["row"].field(text_col)).fill_null(0).to_numpy()
        loads = _RECORD_BYTES + lengths + 8 * batch["group_size"].to_numpy()
        yield pa.record_batch({"key": batch["key"], "load": loads})


def _assign_pages(
    directory: HashDirectory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each record's ``page``. Overflow pages are chosen by partition id, so task retries are deterministic."""
    partition_id = TaskContext.get().partitionId()
    for batch in batches:
        keys = batch["key"].to_numpy()
        pages = directory.buckets[keys >> (63 - directory.depth)]
        for index, key in enumerate(keys.tolist()):
            if overflow_pages := directory.overflow.get(key):
                pages[index] = overflow_pages[partition_id % len(overflow_pages)]
        yield batch.append_column("page", pa.array(pages))
