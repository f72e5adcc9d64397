"""Context-tree weighting (CTW) computations on one task's partition of the tree.

Each byte is decomposed into eight binary decisions. Each decision has its own tree, whose nodes at depth d are the
contexts of the last d bytes. A node's weighted probability is the mean of its Krichevsky-Trofimov (KT) estimate and
the product over its children. Both depend only on counts, so the counts of the longest contexts determine the tree.

An n-gram encodes a context and the following byte as a little-endian integer. A node key holds the bits decided so
far, followed by the context with the most recent byte first, so dropping its last byte gives the parent's key.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from gaugebook.llm.arrays import run_starts

_BIT_POSITIONS = np.arange(8, dtype=np.uint64)[:, None]

# Number of n-grams scored per chunk.
_CHUNK_NGRAMS = 1 << 15


class NodeStats(NamedTuple):
    """Sorted ``nodes`` with their counts of ``zeros`` and ``ones``, and the log product over their ``children``."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    children: np.ndarray | None


class TreeLevel(NamedTuple):
    """The ``nodes`` at one depth, with each KT estimate of P(1) and its posterior weight versus deeper contexts."""

    nodes: np.ndarray
    chance_of_one: np.ndarray
    weight: np.ndarray


def compute_leaf_stats(ngrams: np.ndarray, counts: np.ndarray, depth: int) -> NodeStats:
    """Aggregate n-gram counts into statistics for the leaf nodes (the longest contexts)."""
    parts = []
    for bit_position in _BIT_POSITIONS:
        nodes, bits = _decompose_ngrams(ngrams, depth, bit_position)
        order = np.argsort(nodes, kind="stable")
        starts = run_starts(nodes[order])
        zeros, ones = (
            np.add.reduceat((counts * mask)[order], starts) for mask in (~bits, bits)
        )
        parts.append((nodes[order[starts]], zeros, ones))
    return NodeStats(*map(np.concatenate, zip(*parts)), None)


def compute_level_weights(
    stats: NodeStats, num_levels: int
) -> tuple[list[TreeLevel], NodeStats]:
    """Compute weights for ``num_levels`` levels bottom-up. Return those levels and the parent level's statistics."""
    levels = []
    for _ in range(num_levels):
        nodes, zeros, ones, log_children = stats
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1.0)
            - math.log(math.pi)
        )
        if log_children is None:
            log_ctw, weight = log_kt, np.ones(len(nodes))
        else:
            log_total = np.logaddexp(log_kt, log_children)
            log_ctw, weight = log_total - math.log(2), np.exp(log_kt - log_total)
        levels.append(TreeLevel(nodes, (ones + 0.5) / (zeros + ones + 1), weight))
        starts = run_starts(nodes >> 8)
        stats = NodeStats(
            nodes[starts] >> 8,
            *(np.add.reduceat(values, starts) for values in (zeros, ones, log_ctw))
        )
    return levels, stats


def log10_probabilities(ngrams: np.ndarray, levels: Sequence[TreeLevel]) -> np.ndarray:
    """Return log10 P(last byte | context) for each n-gram. ``levels`` must be ordered from deepest to root."""
    log_probs = np.empty(len(ngrams))
    for start in range(0, len(ngrams), _CHUNK_NGRAMS):
        nodes, bits = _decompose_ngrams(
            ngrams[start : start + _CHUNK_NGRAMS], len(levels) - 1, _BIT_POSITIONS
        )
        prob_one = np.full(nodes.shape, 0.5)
        for level in levels:
            if len(level.nodes):
                indices = level.nodes.searchsorted(nodes).clip(max=len(level.nodes) - 1)
                weight = np.where(
                    level.nodes[indices] == nodes, level.weight[indices], 0
                )
                prob_one += weight * (level.chance_of_one[indices] - prob_one)
            nodes >>= 8
        log_probs[start : start + _CHUNK_NGRAMS] = np.log10(
            np.where(bits, prob_one, 1 - prob_one)
        ).sum(axis=0)
    return log_probs


def _decompose_ngrams(
    ngrams: np.ndarray, depth: int, bit_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's leaf nodes and bit values at ``bit_positions``. A sentinel 1 bit encodes the path length."""
    prefixed = (ngrams >> 8 * depth) | 0x100
    context = ngrams & ((1 << 8 * depth) - 1)
    return ((prefixed >> (8 - bit_positions)) << 8 * depth) | context, (
        prefixed >> (7 - bit_positions)
    ) & 1 == 1


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma using Stirling's series at ``values + 8``, where it is accurate to twelve digits."""
    shifted = values + 8
    rising_factorial = values.copy()
    for offset in range(1, 8):
        rising_factorial *= values + offset
    square = shifted * shifted
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * square)) / square) / square
    ) / shifted
    return (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - np.log(rising_factorial)
    )
