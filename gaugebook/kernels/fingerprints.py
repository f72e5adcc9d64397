"""Duplicate fingerprint detection. The upper 32 bits form the ``group`` key, so only the lower 32 are shuffled."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CHUNK_ROWS = 2_000_000


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack fingerprints into one row per chunk and group, keeping at most two copies of each per chunk."""
    for chunk in _iter_chunks(batches):
        chunk.sort()
        fingerprints = np.concatenate([chunk[:2], chunk[2:][chunk[2:] != chunk[:-2]]])
        groups, starts = np.unique(fingerprints >> 32, return_index=True)
        lower_halves = [
            part.tobytes() for part in np.split(fingerprints.astype("<u4"), starts[1:])
        ]
        yield pa.record_batch(
            {"group": groups, "lower_halves": pa.array(lower_halves, pa.binary())}
        )


def repeated(packed: pa.Table) -> pa.Table:
    """Return the duplicate fingerprints in one group's ``pack`` output."""
    lower_halves = np.sort(
        np.frombuffer(b"".join(packed["lower_halves"].to_pylist()), "<u4")
    )
    duplicates = np.unique(lower_halves[1:][lower_halves[1:] == lower_halves[:-1]])
    return pa.table(
        {"_fingerprint": duplicates.astype(np.int64) | packed["group"][0].as_py() << 32}
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch.column(0).to_numpy())
        row_count += batch.num_rows
        if row_count >= _CHUNK_ROWS:
            yield np.concatenate(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield np.concatenate(buffer)
