"""Score texts with a byte-level context tree weighting model and an add-one smoothed word unigram baseline.

The model holds the counts of all byte n-grams and words in the training texts. It grows with the corpus, so it is
sharded across the cluster. N-grams are sharded by their last two context bytes, so each shard owns complete subtrees.
Only the top two levels (the ``crown``, at most 255 * 257 nodes) are shared by all shards.

For scoring, texts are partitioned into blocks. Each block requests its distinct keys from the shards that own them, so
a frequent word or context costs one lookup per block. Responses are returned as one array per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, length, lit, pmod, sequence

from gaugebook.llm import context_tree
from gaugebook.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_byte_ngrams,
    distinct,
    mix64,
    positions_by_value,
    run_starts,
    segment_sums,
    iter_text_chunks,
    hash_words,
)
from gaugebook.llm.rows import encode_utf8, with_identity
from gaugebook.workspace import materialize_as_table

# The two kinds of keys. Even shards hold words and odd shards hold n-grams.
_WORDS, _GRAMS = _KINDS = 0, 1

# The context depth at which the tree is split into shards.
_SHARD_DEPTH = 2

# Pads the initial context and marks the end of a text. This byte never occurs in UTF-8.
_BOUNDARY_BYTE = b"\xff"

# Key of the end-of-text token appended to every text.
_END_OF_TEXT_KEY = 0

# Per-task threshold for sorting buffered keys and for flushing aggregated counts.
_TASK_KEYS = 2_000_000

_MODEL_SCHEMA = (
    "shard int, keys binary, counts binary, distinct long, total long, replicas int, "
    "crown array<struct<nodes: long, zeros: long, ones: long, children: double>>"
)
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, n_bytes long, score double"


@dataclass(frozen=True)
class _ShardLayout:
    """Defines how keys are extracted from texts and assigned to shards."""

    depth: int
    shards_per_kind: int

    def keys(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """Yield (key kind, row slice, keys, key count per row) tuples, chunk by chunk."""
        for rows, chunk in iter_text_chunks(texts):
            words, offsets = hash_words(chunk)
            yield _WORDS, rows, np.insert(
                words, offsets[1:], _END_OF_TEXT_KEY
            ), np.diff(offsets) + 1
            padded = [
                b"".join((_BOUNDARY_BYTE * self.depth, text.lower(), _BOUNDARY_BYTE))
                for text in chunk
            ]
            for ngrams, counts in iter_byte_ngrams(padded, self.depth + 1):
                yield _GRAMS, rows, ngrams, counts

    def by_shard(self, kind: int, keys: np.ndarray) -> dict[int, np.ndarray]:
        hashes = (
            keys
            if kind == _WORDS
            else mix64(
                (keys >> 8 * (self.depth - _SHARD_DEPTH)) & (256**_SHARD_DEPTH - 1)
            )
        )
        return positions_by_value(
            2 * ((hashes >> 32) * self.shards_per_kind >> 32) + kind
        )


@dataclass(frozen=True)
class TextModel:
    """A trained model. ``tokens`` and ``vocabulary`` are total and distinct word counts, including end-of-text."""

    tokens: int
    vocabulary: int
    layout: _ShardLayout
    shards: DataFrame
    replicas: dict[int, int]
    crown: list[context_tree.TreeLevel]


def train_model(
    docs: DataFrame, text_col: str = "text", depth: int = 5, block_bytes: int = 32 << 20
) -> TextModel:
    """Train an unpruned model on the full texts, with A-Z lowercased and contexts of up to ``depth`` bytes (2 to 7).

    Null text is treated as empty, and duplicate rows count each time. Empty input gives a uniform byte distribution.
    The model has one shard of each kind per ``block_bytes`` of text.
    """
    if not _SHARD_DEPTH <= depth <= 7:
        raise ValueError(f"depth must lie between {_SHARD_DEPTH} and 7")
    texts = docs.select(encode_utf8(text_col).alias("text"))
    layout = _ShardLayout(
        depth, min(_block_count(texts, block_bytes), 256**_SHARD_DEPTH)
    )
    shards = materialize_as_table(
        texts.mapInArrow(
            partial(_count_partition_keys, layout),
            "shard int, keys binary, counts binary",
        )
        .repartitionById(2 * layout.shards_per_kind, "shard")
        .mapInArrow(partial(_merge_shard_counts, depth), _MODEL_SCHEMA)
    )
    shard_stats = shards.select("shard", "distinct", "total", "replicas").collect()
    word_shards = [row for row in shard_stats if row.shard % 2 == _WORDS]
    sums = (
        shards.select(inline("crown"))
        .groupBy("nodes")
        .sum("zeros", "ones", "children")
        .toArrow()
        .sort_by("nodes")
    )
    nodes, *node_stats = (column.to_numpy() for column in sums.columns)
    return TextModel(
        tokens=sum(row.total for row in word_shards),
        vocabulary=sum(row.distinct for row in word_shards),
        layout=layout,
        shards=shards.select("shard", "keys", "counts", "replicas"),
        replicas={row.shard: row.replicas for row in shard_stats if row.replicas > 1},
        crown=context_tree.compute_level_weights(
            context_tree.NodeStats(nodes.astype(np.uint64), *node_stats), _SHARD_DEPTH
        )[0],
    )


def score_texts(
    docs: DataFrame,
    model: TextModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, model ``score``, ``bits_per_byte`` and baseline metrics.

    The score is the log10 probability of the full text plus its end marker, which is included in ``n_bytes``. The
    baseline metrics are ``n_tokens`` (words plus end-of-text), ``n_known`` (tokens seen in training) and ``base_score``
    (log10 probability of all tokens). Null text is treated as empty, so only its end marker is scored. Every row gets
    its own result regardless of id, and identical texts get identical scores. Extra columns are ignored, and empty
    input returns no rows.
    """
    rows = docs.select(
        col(id_col).cast("long").alias("doc_id"), encode_utf8(text_col).alias("text")
    )
    num_blocks = _block_count(rows, block_bytes)
    blocks = assign_blocks(rows, num_blocks)
    build_requests = partial(_build_lookup_requests, model.layout, model.replicas)
    requests = blocks.mapInArrow(
        build_requests, "shard int, replica int, block int, keys binary"
    )
    replicas = model.shards.withColumn(
        "replica", explode(sequence(lit(0), col("replicas") - 1))
    )
    responses = (
        replicas.groupBy("shard", "replica")
        .cogroup(requests.groupBy("shard", "replica"))
        .applyInArrow(
            _make_shard_lookup(model.layout.depth, model.crown),
            "block int, shard int, answers binary",
        )
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(responses.repartitionById(num_blocks, "block").groupBy("block"))
        .applyInArrow(
            _make_block_scorer(model.layout, model.tokens + model.vocabulary + 1),
            _SCORE_SCHEMA,
        )
    )
    return scores.withColumn(
        "bits_per_byte", -col("score") * math.log2(10) / col("n_bytes")
    )


def assign_blocks(rows: DataFrame, count: int) -> DataFrame:
    """Assign each row a deterministic ``block`` and repartition by it. Duplicate rows are also spread across blocks."""
    block = pmod("identity", lit(count)).cast("int").alias("block")
    return with_identity(rows).select("row.*", block).repartitionById(count, "block")


class _KeyCounter:
    """Buffered key counter whose memory use scales with the number of distinct keys."""

    def __init__(self):
        self.keys = np.empty(0, np.uint64)
        self.counts = np.empty(0, np.int64)
        self._single = [self.keys]
        self._counted = []
        self._waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        if counts is None:
            self._single.append(keys)
        else:
            self._counted.append((keys, counts))
        self._waiting += len(keys)
        if self._waiting > _TASK_KEYS:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge the buffered keys and return all distinct keys in ascending order, with their counts."""
        parts = (
            (self.keys, self.counts),
            np.unique(np.concatenate(self._single), return_counts=True),
            *self._counted,
        )
        keys, counts = map(np.concatenate, zip(*parts))
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        self.keys, self.counts = keys[order[starts]], np.add.reduceat(
            counts[order], starts
        )
        self._single, self._counted, self._waiting = self._single[:1], [], 0
        return self.keys, self.counts


class _LookupTable:
    """Direct-mapped lookup table. On a collision the most frequent key gets the slot; the rest use binary search."""

    def __init__(self, keys: np.ndarray, uses: np.ndarray, values: np.ndarray):
        self._keys = keys
        self._values = values
        self._slot_bits = len(keys).bit_length() + 1
        frequency_order = np.argsort(
            uses.clip(max=0xFFFF).astype(np.uint16), kind="stable"
        )
        slot_to_index = np.zeros(1 << self._slot_bits, np.int32)
        slot_to_index[self._slots(keys[frequency_order])] = frequency_order
        self._table = np.column_stack([keys, values.view(np.uint64)]).take(
            slot_to_index, axis=0
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        entries = self._table.take(self._slots(keys), axis=0)
        values = entries[:, 1].view(np.float64)
        misses = np.flatnonzero(entries[:, 0] != keys)
        values[misses] = self._values[self._keys.searchsorted(keys[misses])]
        return values

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_RATIO_64 >> (64 - self._slot_bits)).view(np.int64)


def _block_count(rows: DataFrame, block_bytes: int) -> int:
    total_bytes = rows.agg(F.sum(length("text") + 16)).first()[0] or 0
    return max(
        math.ceil(total_bytes / block_bytes),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _unpack(packed: pa.BinaryScalar, dtype: type = np.uint64) -> np.ndarray:
    return np.frombuffer(packed.as_py(), dtype)


def _count_partition_keys(
    layout: _ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's keys, emitting one packed row per shard on each flush."""
    counters = [_KeyCounter() for _ in _KINDS]

    def flush(kind: int) -> Iterator[pa.RecordBatch]:
        (keys, counts), counters[kind] = counters[kind].settle(), _KeyCounter()
        for shard, indices in layout.by_shard(kind, keys).items():
            packed = {
                "keys": [keys[indices].tobytes()],
                "counts": [counts[indices].tobytes()],
            }
            yield pa.record_batch({"shard": np.int32([shard]), **packed})

    for batch in batches:
        for kind, _, keys, _ in layout.keys(batch["text"]):
            counters[kind].add(keys)
            if len(counters[kind].keys) > _TASK_KEYS:
                yield from flush(kind)
    for kind in _KINDS:
        yield from flush(kind)


def _merge_shard_counts(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge one shard's partial counts. Training load predicts lookup load, so hot shards get more replicas."""
    counter, shard, load = _KeyCounter(), None, 0
    for batch in batches:
        shard = batch["shard"][0].as_py()
        for keys, counts in zip(map(_unpack, batch["keys"]), batch["counts"]):
            counter.add(keys, _unpack(counts, np.int64))
            load += len(keys)
    if shard is None:
        return
    keys, counts = counter.settle()
    ngram_slice = slice(None if shard % 2 == _GRAMS else 0)
    _, crown = context_tree.compute_level_weights(
        context_tree.compute_leaf_stats(keys[ngram_slice], counts[ngram_slice], depth),
        depth - _SHARD_DEPTH + 1,
    )
    crown = pa.StructArray.from_arrays(
        [crown.nodes.astype(np.int64), *crown[1:]], crown._fields
    )
    yield pa.record_batch(
        {
            "shard": np.int32([shard]),
            "keys": [keys.tobytes()],
            "counts": [counts.tobytes()],
            "distinct": [len(keys)],
            "total": [counts.sum()],
            "replicas": np.int32([math.ceil(load / max(_TASK_KEYS, 8 * len(keys)))]),
            "crown": pa.ListArray.from_arrays([0, len(crown)], crown),
        }
    )


def _block_keys(
    layout: _ShardLayout, texts: pa.ChunkedArray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a block's distinct keys and counts for each kind. Keys are sorted, so responses can omit them."""
    counters = [_KeyCounter() for _ in _KINDS]
    for kind, _, keys, _ in layout.keys(texts):
        counters[kind].add(keys)
    return [counter.settle() for counter in counters]


def _build_lookup_requests(
    layout: _ShardLayout, replicas: dict[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    block = batches[0]["block"][0].as_py()
    for kind, (keys, _) in enumerate(
        _block_keys(layout, pa.Table.from_batches(batches)["text"])
    ):
        for shard, indices in layout.by_shard(kind, keys).items():
            routing_cols = np.int32(
                [[shard], [block % replicas.get(shard, 1)], [block]]
            )
            yield pa.record_batch(
                [*routing_cols, [keys[indices].tobytes()]],
                ["shard", "replica", "block", "keys"],
            )


def _make_shard_lookup(depth: int, crown: list[context_tree.TreeLevel]):
    """Return a function that resolves a shard's lookup requests to word counts or n-gram log10 probabilities."""

    def lookup_keys(model: pa.Table, requests: pa.Table) -> pa.Table:
        responses = []
        if len(requests):
            keys, counts = (
                b"".join(model[name].to_pylist()) for name in ("keys", "counts")
            )
            keys = np.frombuffer(keys, np.uint64)
            counts = np.frombuffer(counts, np.int64)
            keys_per_request = [_unpack(packed) for packed in requests["keys"]]
            all_keys = distinct(np.concatenate([keys, *keys_per_request]))
            if requests["shard"][0].as_py() % 2 == _WORDS:
                values = np.zeros(len(all_keys))
                values[all_keys.searchsorted(keys)] = counts
            else:
                levels, _ = context_tree.compute_level_weights(
                    context_tree.compute_leaf_stats(keys, counts, depth),
                    depth - _SHARD_DEPTH + 1,
                )
                values = context_tree.log10_probabilities(all_keys, levels + crown)
            responses = [
                values[all_keys.searchsorted(request_keys)].tobytes()
                for request_keys in keys_per_request
            ]
        return requests.select(["block", "shard"]).append_column(
            "answers", pa.array(responses, pa.binary())
        )

    return lookup_keys


def _make_block_scorer(layout: _ShardLayout, smoothed_total: int):
    """Return a function that scores a block's texts from its lookup responses."""

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = dict(zip(responses["shard"].to_pylist(), responses["answers"]))
        lookup_tables = []
        for kind, (keys, frequencies) in enumerate(_block_keys(layout, block["text"])):
            values = np.empty(len(keys))
            for shard, indices in layout.by_shard(kind, keys).items():
                values[indices] = _unpack(responses[shard], np.float64)
            lookup_tables.append(_LookupTable(keys, frequencies, values))

        lengths = np.zeros((len(_KINDS), len(block)), np.int64)
        log_probs = np.zeros((len(_KINDS), len(block)))
        known_counts = np.zeros(len(block), np.int64)
        for kind, rows, keys, counts in layout.keys(block["text"]):
            key_values = lookup_tables[kind][keys]
            if kind == _WORDS:
                known_counts[rows] = segment_sums(np.sign(key_values), counts)
                key_values = np.log10((key_values + 1) / smoothed_total)
            lengths[kind, rows] += counts
            log_probs[kind, rows] += segment_sums(key_values, counts)
        baseline = {
            "n_tokens": lengths[_WORDS],
            "n_known": known_counts,
            "base_score": log_probs[_WORDS],
        }
        return pa.table(
            {
                "doc_id": block["doc_id"],
                **baseline,
                "n_bytes": lengths[_GRAMS],
                "score": log_probs[_GRAMS],
            }
        )

    return score_block
