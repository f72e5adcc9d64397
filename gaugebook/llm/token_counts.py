"""Update token counts incrementally after edits, without re-encoding the full text.

Each document has a segment tree over its pre-tokens. A leaf stores the character and token counts of a short run of
pre-tokens, and an internal node stores the sums of its children. An edit is located using the character counts. Only
the affected leaves are re-split and re-encoded, and the change is propagated to the root.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from gaugebook.llm.arrays import to_list_array, chunk_slices
from gaugebook.llm.rows import sanitize_utf8, with_computed_columns
from gaugebook.llm.tokenizer import ENCODING_CHUNK_BYTES, Encoder, Vocabulary

# An edit replaces ``length`` characters at the zero-based offset ``start`` with ``replacement``.
EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"

# Pre-tokens per new leaf. A leaf is split when edits grow it beyond four times this size.
_LEAF_PIECES = 8

# Maximum lookahead, in characters, that the split pattern needs to find the end of a pre-token.
_CONTEXT_CHARS = 2

_CHARS, _TOKENS = 0, 1


class PieceTree:
    """Segment tree with character and token counts in ``sums``. The root is 1; node n has children 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @property
    def tokens(self) -> int:
        return int(self.sums[1, _TOKENS])

    def edit(
        self, text: str, start: int, end: int, replacement: str, encoder: Encoder
    ) -> tuple[str, int]:
        """Replace ``text[start:end]`` and update the tree. Return the new text and the re-encoded character count.

        Splitting restarts at a leaf that begins safely before the edit, and stops at the first old leaf boundary after
        it that coincides with the end of a pre-token. The pattern has no lookbehind, so later pre-tokens are unchanged.
        """
        edited = text[:start] + replacement + text[end:]
        first, offset = self._locate(max(0, start - _CONTEXT_CHARS))
        stop = first + 1
        boundary = offset + self.sums.item(first, _CHARS)
        pieces = []
        for match in encoder.pattern.finditer(edited, offset):
            pieces.append(match[0])
            old_position = match.end() + len(text) - len(edited)
            while boundary < old_position:
                boundary = boundary + self.sums.item(stop, _CHARS)
                stop = stop + 1
            if end <= old_position == boundary:
                break
        else:
            stop = len(self.sums)
        sizes = np.array(
            [(len(piece), encoder.count(piece)) for piece in pieces], np.int32
        ).reshape(-1, 2)
        self._replace(first, stop, sizes)
        return edited, sum(map(len, pieces))

    def _locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``position``."""
        node, offset = 1, 0
        while 2 * node < len(self.sums):
            node *= 2
            if position >= (right_offset := offset + self.sums.item(node, _CHARS)):
                node, offset = node + 1, right_offset
        return node, offset

    def _replace(self, first: int, stop: int, piece_sizes: np.ndarray) -> None:
        """Distribute pre-tokens over a range of leaves, rebuilding the tree from its leaves if they don't fit."""
        per_leaf = max(1, -(-len(piece_sizes) // (stop - first)))
        if per_leaf > 4 * _LEAF_PIECES:
            before = self.sums[len(self.sums) // 2 : first]
            after = self.sums[stop:]
            leaves = np.concatenate(
                [before, _build_leaves(piece_sizes, _LEAF_PIECES), after]
            )
            self.sums = _build_tree_sums(leaves[leaves[:, _CHARS] > 0])
            return
        leaves = _build_leaves(piece_sizes, per_leaf)
        self.sums[first:stop] = 0
        self.sums[first : first + len(leaves)] = leaves
        _update_ancestors(self.sums, first, stop)


def build_trees(texts: pa.Array, encoder: Encoder) -> list[PieceTree]:
    """Build a segment tree for each text from one full encoding pass."""
    words = encoder.words(texts)
    sizes = np.column_stack(
        [pc.utf8_length(words.distinct), words.ids.value_lengths()]
    ).take(words.sequence, axis=0)
    return [
        PieceTree(_build_tree_sums(_build_leaves(sizes[start:end], _LEAF_PIECES)))
        for start, end in pairwise(words.offsets)
    ]


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` for each full text, and a ``token_tree`` that ``apply_edits`` can update incrementally.

    Null or empty text has zero tokens. All rows, including duplicates, and other columns are preserved. Existing
    columns with an output column's name are replaced. No shuffle is required.
    """

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            for rows in chunk_slices(texts, ENCODING_CHUNK_BYTES):
                yield _tree_columns(build_trees(texts[rows], encoder))

    return with_computed_columns(
        docs,
        count_batches,
        sanitize_utf8(text_col),
        "n_tokens long, token_tree array<int>",
    )


def apply_edits(
    docs: DataFrame,
    vocabulary: Vocabulary,
    edits: Column,
    text_col: str = "text",
    tree_col: str | None = None,
) -> DataFrame:
    """Apply edits to each text and add ``n_tokens``, ``token_tree``, ``tokens_before`` and ``recounted_chars``.

    ``edits`` has type ``EDITS_TYPE``. Each edit applies to the result of the previous one, so edits may share a
    position or overlap. Positions are clamped to the text. A null text, list or replacement is treated as empty, a
    null number as 0 and a null edit as a no-op. ``tree_col`` holds trees from an earlier call with the same vocabulary.
    A tree that is missing or doesn't match the text length is built first. Rows and other columns are handled as in
    ``count_tokens``.
    """

    def edit_batches(batches: Iterator[pa.StructArray]) -> Iterator[list[pa.Array]]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for rows in chunk_slices(batch.field("text"), ENCODING_CHUNK_BYTES):
                texts, edit_lists, stored_trees = batch[rows].flatten()
                trees = _load_or_build_trees(texts, stored_trees, encoder)
                tokens_before = pa.array([tree.tokens for tree in trees])
                documents = zip(texts.to_pylist(), edit_lists.to_pylist(), trees)
                edited, recounted_chars = map(
                    pa.array,
                    zip(*(_edit_text(*document, encoder) for document in documents)),
                )
                yield [edited, *_tree_columns(trees), tokens_before, recounted_chars]

    tree = (col(tree_col) if tree_col else lit(None)).cast("array<int>").alias("tree")
    inputs = struct(
        sanitize_utf8(text_col).alias("text"),
        edits.cast(EDITS_TYPE).alias("edits"),
        tree,
    )
    schema = f"`{text_col}` string, n_tokens long, token_tree array<int>, tokens_before long, recounted_chars long"
    return with_computed_columns(docs, edit_batches, inputs, schema)


def _load_or_build_trees(
    texts: pa.Array, stored_trees: pa.ListArray, encoder: Encoder
) -> list[PieceTree]:
    sums = [
        np.array(tree.values if tree.is_valid else [], np.int32).reshape(-1, 2)
        for tree in stored_trees
    ]
    reusable = [
        len(tree) > 1 and tree[1, _CHARS] == chars
        for tree, chars in zip(sums, pc.utf8_length(texts).to_pylist())
    ]
    new_trees = iter(build_trees(texts.filter(np.logical_not(reusable)), encoder))
    return [
        PieceTree(tree) if is_reusable else next(new_trees)
        for tree, is_reusable in zip(sums, reusable)
    ]


def _edit_text(
    text: str, edits: list[dict | None] | None, tree: PieceTree, encoder: Encoder
) -> tuple[str, int]:
    recounted_chars = 0
    for edit in filter(None, edits or ()):
        start = min(max(edit["start"] or 0, 0), len(text))
        end = min(start + max(edit["length"] or 0, 0), len(text))
        text, chars = tree.edit(text, start, end, edit["replacement"] or "", encoder)
        recounted_chars += chars
    return text, recounted_chars


def _tree_columns(trees: Sequence[PieceTree]) -> list[pa.Array]:
    return [
        pa.array([tree.tokens for tree in trees]),
        to_list_array([tree.sums.ravel() for tree in trees]),
    ]


def _build_leaves(piece_sizes: np.ndarray, per_leaf: int) -> np.ndarray:
    return np.add.reduceat(
        piece_sizes, np.arange(0, len(piece_sizes), per_leaf), dtype=np.int32
    )


def _build_tree_sums(leaves: np.ndarray) -> np.ndarray:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = np.zeros((2 * width, 2), np.int32)
    sums[width : width + len(leaves)] = leaves
    _update_ancestors(sums, width, 2 * width)
    return sums


def _update_ancestors(sums: np.ndarray, first: int, stop: int) -> None:
    """Recompute the sums of all ancestors of the nodes in ``[first, stop)``."""
    while first > 1:
        first, stop = first // 2, (stop + 1) // 2
        sums[first:stop] = (
            sums[2 * first : 2 * stop : 2] + sums[2 * first + 1 : 2 * stop : 2]
        )
