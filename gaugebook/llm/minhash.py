"""Near-duplicate text detection using circulant MinHash, LSH banding and exact Jaccard verification.

The output is connected components, so pairs already known to be connected can be skipped. Each bucket's members
are first compared only with its most central member (the pivot), which resolves a near-duplicate cluster of any size
in linear time. Members left outside their pivot's component are then compared with the whole bucket, in tiles.
Pairs are filtered and verified within each task, which emits only the edges that merge components.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)

from gaugebook.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    iter_text_chunks,
    hash_words,
)
from gaugebook.llm.rows import content_hash, limit_arrow_batch_size, encode_utf8
from gaugebook.llm.similarity import (
    compare_in_tiles,
    find_components,
    with_component_ids,
)
from gaugebook.operators.joins import lookup_join
from gaugebook.workspace import materialize_as_table, materialize_as_table_with_total

# Join key for matching results back to input rows, even when ids are null or not unique.
_ROW_KEY = ["id_hash", "text_hash"]

# Shingle budget for one block of a tile. Blocks with long texts hold fewer rows.
_BLOCK_SHINGLES = 1_000_000

# Number of shingles whose permuted values are gathered per chunk.
_GATHERED_SHINGLES = 512


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``min_percent``.
    With the default ``bands`` and ``band_rows``, the false negative rate at exactly 80% is 4 in a million.
    The permutations cover ``2 ** universe_bits`` positions, and a block holds up to ``tile_rows`` bucket members.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    band_rows: int = 6
    universe_bits: int = 20
    tile_rows: int = 1024
    seed: int = 0

    @property
    def coordinates(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching coordinates: five standard deviations below the mean at the threshold."""
        threshold = self.min_percent / 100
        return self.coordinates * threshold - 5 * math.sqrt(
            self.coordinates * threshold * (1 - threshold)
        )


class CirculantSigner:
    """Computes MinHash signatures from two permutations: one permutes the set, the other is rotated per coordinate."""

    def __init__(self, method: MinHashConfig):
        rng = np.random.default_rng(method.seed)
        self._position_shift = 64 - method.universe_bits
        self.scatter = rng.permutation(1 << method.universe_bits).astype(np.int32)
        self.ranks = rng.permutation(1 << method.universe_bits).astype(np.int32)
        wrapped_ranks = np.concatenate(
            [self.ranks, self.ranks[: method.coordinates - 1]]
        )
        self._shifts = sliding_window_view(wrapped_ranks, method.coordinates)

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature. Coordinate k is the minimum ``ranks[scatter[position] + k]``, with wraparound."""
        positions = self.scatter[(shingles >> self._position_shift).view(np.int64)]
        minima = np.full(self._shifts.shape[1], len(self.ranks), np.int32)
        for start in range(0, len(positions), _GATHERED_SHINGLES):
            np.minimum(
                minima,
                self._shifts[positions[start : start + _GATHERED_SHINGLES]].min(axis=0),
                out=minima,
            )
        return minima


def near_duplicate_groups(
    docs: DataFrame,
    method: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased, and compared in full using the 64-bit hashes of all
    their shingles. A text with too few words is a single shingle; null texts and texts with no words never match.
    Matching is by text, so duplicate rows and ids each get their own result. A null id is the component id only if
    the component has no other id. Other columns are ignored, and empty input returns no rows.
    """
    assignments = _assign_duplicate_groups(docs, method, id_col, text_col)
    return assignments.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``near_duplicate_groups``, plus all rows with no words.

    Ties on the id are broken by content hash. Rows are returned unchanged.
    """
    assignments = _assign_duplicate_groups(docs, method, id_col, text_col).filter(
        "n_shingles > 0"
    )
    assignments = materialize_as_table(
        assignments.select(
            *_ROW_KEY, "origin", expr("doc_id <=> component_id AS leads")
        )
    )
    ties = (
        assignments.filter("leads")
        .groupBy("origin")
        .count()
        .filter("count > 1")
        .selectExpr("origin", "true AS tied")
    )
    ties, tie_count = materialize_as_table_with_total(ties, count("*"))
    rows = docs.select(
        struct("*").alias("row"),
        content_hash(docs).alias("draw"),
        *_row_key(id_col, text_col),
    )
    if not tie_count:
        return lookup_join(
            rows,
            assignments.filter("NOT leads").select(_ROW_KEY).distinct(),
            _ROW_KEY,
            "anti",
        ).select("row.*")
    duplicates = (
        lookup_join(assignments, ties, ["origin"])
        .filter("tied OR NOT leads")
        .distinct()
    )
    tied_rows = lookup_join(rows, duplicates.filter("leads"), _ROW_KEY, "inner")
    resolved_ties = tied_rows.groupBy("origin").agg(min_by("row", "draw").alias("row"))
    return (
        lookup_join(rows, duplicates, _ROW_KEY, "anti")
        .select("row.*")
        .union(resolved_ties.select("row.*"))
    )


def shingle_sets(texts: Sequence[bytes], shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    word_hashes, offsets = hash_words(texts)
    shingles = _hash_shingles(word_hashes, shingle_words)
    for start, end in pairwise(offsets.tolist()):
        if end - start >= shingle_words:
            yield distinct(shingles[start : end - shingle_words + 1])
        else:
            yield _hash_shingles(word_hashes[start:end], max(1, end - start))


def _hash_shingles(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    shingle_count = max(0, len(word_hashes) - shingle_words + 1)
    hashes = word_hashes[:shingle_count]
    for offset in range(1, shingle_words):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + shingle_count]
    return mix64(hashes)


def _row_key(id_col: str, text_col: str) -> list[Column]:
    return [
        xxhash64(column).alias(name)
        for column, name in zip((id_col, text_col), _ROW_KEY)
    ]


def _assign_duplicate_groups(
    docs: DataFrame, method: MinHashConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's key, shingle count and component. Rows with identical shingle sets share one ``node``."""
    doc_id = col(id_col).cast("long").alias("doc_id")
    text = encode_utf8(text_col).alias("text")
    rows = limit_arrow_batch_size(docs).select(
        doc_id, *_row_key(id_col, text_col), text
    )
    schema = "doc_id long, id_hash long, text_hash long, n_shingles long, digest binary, signature binary"
    signatures = materialize_as_table(
        rows.mapInArrow(partial(_compute_signatures, method), schema)
    )
    nodes = materialize_as_table(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min(struct(*_ROW_KEY, "n_shingles", "signature")).alias("example"),
        )
        .select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "first_id",
            "example.*",
        )
    )
    components = with_component_ids(
        nodes.select("node", "digest", "first_id"),
        _find_components(nodes, rows, method),
    )
    assignments = lookup_join(
        signatures.drop("signature"),
        components.select("digest", "origin", "component_id"),
        ["digest"],
    )
    return assignments.withColumn("component_id", coalesce("component_id", "doc_id"))


def _find_components(
    nodes: DataFrame, rows: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Return the component label (``origin``) of every node with a verified edge."""
    members = _find_candidate_buckets(nodes, method)
    candidate_keys = nodes.join(members.select("node").distinct(), "node").select(
        "node", *_ROW_KEY
    )
    texts = (
        lookup_join(rows, candidate_keys, _ROW_KEY, "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    texts = materialize_as_table(texts.join(nodes.select("node", "signature"), "node"))
    pivot_edges, _ = _verify_candidates(_group_by_pivot(members), texts, method)
    components = find_components(pivot_edges)
    extra_edges, extra_edge_count = _verify_candidates(
        _group_non_pivot_members(members, components), texts, method
    )
    return (
        find_components(pivot_edges.union(extra_edges))
        if extra_edge_count
        else components
    )


def _find_candidate_buckets(nodes: DataFrame, method: MinHashConfig) -> DataFrame:
    """Return the members of multi-node LSH buckets. The ``pivot`` is the member with the largest total bucket size."""
    band = explode(sequence(lit(0), lit(method.bands - 1))).alias("band")
    band_values = col("signature").substr(
        col("band") * method.band_rows + 1, lit(method.band_rows)
    )
    bucket = xxhash64("band", band_values).alias("group")
    banded = nodes.select("*", band).select("node", "n_shingles", "band", bucket)
    bucket_sizes = (
        banded.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    )
    centrality = F.sum("size").over(Window.partitionBy("node"))
    members = materialize_as_table(
        lookup_join(banded, bucket_sizes, ["group"], "inner").withColumn(
            "company", centrality
        )
    )
    pivots = members.groupBy("group").agg(
        F.max(struct("company", "node")).node.alias("pivot")
    )
    return lookup_join(members, pivots, ["group"])


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Build one group per pivot, so it is compared once with each distinct member of its buckets."""
    pivot_members = members.selectExpr(
        "pivot AS group", "node", "n_shingles"
    ).distinct()
    return pivot_members.selectExpr(
        "*", "node AS origin", "node = group AS is_open", "0 AS band"
    )


def _group_non_pivot_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the buckets without their pivots. ``is_open`` flags members not yet in the pivot's component."""
    non_pivots = lookup_join(
        members.filter("size > 2 AND node != pivot"), components, ["node"]
    )
    return lookup_join(
        non_pivots,
        components.selectExpr("node AS pivot", "origin AS pivot_origin"),
        ["pivot"],
    ).selectExpr(
        "group",
        "node",
        "n_shingles",
        "coalesce(origin, node) AS origin",
        "coalesce(origin, node) != coalesce(pivot_origin, pivot) AS is_open",
        "band",
    )


def _verify_candidates(
    members: DataFrame, texts: DataFrame, method: MinHashConfig
) -> tuple[DataFrame, int]:
    """Compare ``is_open`` members with the rest of their group. Return edges spanning the matches, and their count."""
    group_sizes = members.groupBy("group").agg(
        count_if("is_open").alias("open_rows"),
        count_if(~col("is_open")).alias("closed_rows"),
        least(ceil(_BLOCK_SHINGLES / F.max("n_shingles")), lit(method.tile_rows)).alias(
            "tile_rows"
        ),
    )
    candidates = lookup_join(
        members, group_sizes.filter("open_rows > 0"), ["group"], "inner"
    ).join(texts, "node")
    return materialize_as_table_with_total(
        compare_in_tiles(
            candidates, partial(_verify_tile, method), "source long, target long"
        ),
        count("*"),
    )


def _compute_signatures(
    method: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its shingle set's size, 128-bit digest and signature (low byte of each coordinate)."""
    signer = None
    for batch in batches:
        signer = signer or CirculantSigner(method)
        signature_rows = [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                signer.sign(shingles).astype(np.uint8).tobytes(),
            )
            for shingles in _iter_shingle_sets(batch, method)
        ]
        passthrough = batch.drop_columns("text")
        column_names = [*passthrough.schema.names, "n_shingles", "digest", "signature"]
        yield pa.record_batch(
            [*passthrough.columns, *map(pa.array, zip(*signature_rows))], column_names
        )


def _iter_shingle_sets(
    batch: pa.RecordBatch, method: MinHashConfig
) -> Iterator[np.ndarray]:
    for _, texts in iter_text_chunks(batch["text"]):
        yield from shingle_sets(texts, method.shingle_words)


def _verify_tile(
    method: MinHashConfig,
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    wanted: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Verify a tile's candidate pairs by exact Jaccard similarity, skipping pairs that are already connected."""
    tile = pa.concat_batches([left, right])
    components = np.array(tile["origin"])
    sizes = tile["n_shingles"].to_numpy()
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint8
    ).reshape(len(tile), -1)
    pair_sizes = sizes[: len(left), None], sizes[len(left) :]
    wanted &= 100 * np.minimum(*pair_sizes) >= method.min_percent * np.maximum(
        *pair_sizes
    )

    @cache
    def get_shingles(i: int) -> np.ndarray:
        return next(shingle_sets([tile["text"][i].as_py()], method.shingle_words))

    def is_near_duplicate(i: int, j: int) -> bool:
        left_set = get_shingles(i)
        right_set = get_shingles(j)
        intersection_size = np.count_nonzero(
            right_set.take(right_set.searchsorted(left_set), mode="clip") == left_set
        )
        return 100 * intersection_size >= method.min_percent * (
            len(left_set) + len(right_set) - intersection_size
        )

    edges, band = [], tile["band"][0].as_py()
    for i in np.flatnonzero(wanted.any(axis=1)).tolist():
        candidates = len(left) + np.flatnonzero(
            wanted[i] & (components[len(left) :] != components[i])
        )
        for j in candidates[
            _select_candidate_pairs(
                signatures[candidates] == signatures[i], band, method
            )
        ].tolist():
            if components[i] != components[j] and is_near_duplicate(i, j):
                components[components == components[j]] = components[i]
                edges.append((i, j))
    if edges:
        yield pa.record_batch(
            [tile["node"].take(list(endpoints)) for endpoints in zip(*edges)],
            ["source", "target"],
        )


def _select_candidate_pairs(
    matches: np.ndarray, band: int, method: MinHashConfig
) -> np.ndarray:
    """Return indices of pairs with enough matching coordinates, best first. Skip pairs handled in an earlier band."""
    match_counts = matches.sum(axis=1, dtype=np.int16)
    candidates = np.flatnonzero(match_counts >= method.least_agreement)
    in_earlier_band = (
        matches[candidates]
        .reshape(-1, method.bands, method.band_rows)[:, :band]
        .all(axis=2)
        .any(axis=1)
    )
    candidates = candidates[~in_earlier_band]
    return candidates[np.argsort(-match_counts[candidates])]
