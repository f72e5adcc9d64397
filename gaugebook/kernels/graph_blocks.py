"""Per-task graph algorithms on one block of edges. ``operators.graph`` partitions the edges and merges the results."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

_UNREACHED = np.iinfo(np.int64).max


def stars(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each ``node`` with its ``root``, the smallest node in its connected component within this block."""
    batches = list(batches)
    if not batches:
        return
    nodes, sources, targets = _index_nodes(pd.concat(batches))
    root = np.arange(len(nodes))
    while (root[sources] != root[targets]).any():
        np.minimum.at(
            root,
            np.maximum(root[sources], root[targets]),
            np.minimum(root[sources], root[targets]),
        )
        while (root != root[root]).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "root": nodes[root]})


def flood(key: tuple, links: pd.DataFrame, arrivals: pd.DataFrame) -> pd.DataFrame:
    """Run a multi-source BFS from ``arrivals`` within a block, keeping the minimum (``hops``, ``origin``) per node."""
    nodes, sources, targets = _index_nodes(links)
    source_order = np.argsort(sources)
    sources = sources[source_order]
    targets = targets[source_order]
    edge_offsets = np.searchsorted(sources, np.arange(len(nodes) + 1))

    # Pack (hops, origin) into one integer with the same sort order as the pair.
    origin_codes, origins = pd.factorize(arrivals["origin"], sort=True)
    hop_stride = len(origins)
    frontier = nodes.get_indexer(arrivals["node"])
    best = np.full(len(nodes), _UNREACHED)
    np.minimum.at(
        best, frontier, arrivals["hops"].to_numpy(np.int64) * hop_stride + origin_codes
    )
    while frontier.size:
        degrees = edge_offsets[frontier + 1] - edge_offsets[frontier]
        out_edges = np.repeat(
            edge_offsets[frontier + 1] - degrees.cumsum(), degrees
        ) + np.arange(degrees.sum())
        candidates = best[sources[out_edges]] + hop_stride
        neighbours = targets[out_edges]
        frontier = np.unique(neighbours[candidates < best[neighbours]])
        np.minimum.at(best, neighbours, candidates)

    reached = best != _UNREACHED
    hops, origin_codes = np.divmod(best[reached], hop_stride)
    return pd.DataFrame(
        {
            "node": nodes[reached],
            "hops": hops,
            "origin": origins[origin_codes],
            "block": key[0],
        }
    )


def _index_nodes(links: pd.DataFrame) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes, and each edge's source and target as indices into them."""
    codes, nodes = pd.factorize(
        pd.concat([links["source"], links["target"]]), sort=True
    )
    return nodes, codes[: len(links)], codes[len(links) :]
