"""NumPy and Arrow helpers that run inside a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of this size so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 17

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def run_slices(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal rows."""
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(*columns).tolist(), len(columns[0])])
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct integer to its positions, in ascending order."""
    order = np.argsort(values, kind="stable")
    return {
        int(values[order[run.start]]): order[run] for run in run_slices(values[order])
    }


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by integer ``keys`` into one batch per key. Groups must be of bounded size."""
    parts, current_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for run in run_slices(*columns):
            key = [column[run.start] for column in columns]
            if parts and key != current_key:
                yield pa.concat_batches(parts)
                parts = []
            parts.append(batch[run])
            current_key = key
    if parts:
        yield pa.concat_batches(parts)


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Build a ListArray with one list per input array. Requires at least one array."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays)
    )


def take_lists(
    offsets: np.ndarray, values: np.ndarray, indices: np.ndarray
) -> pa.ListArray:
    """Gather lists by index from ``offsets`` and ``values``. Faster than Arrow's take for short lists."""
    starts = np.take(offsets, indices)
    output_offsets = np.zeros(len(indices) + 1, np.int32)
    lengths = np.take(offsets, indices + 1) - starts
    np.cumsum(lengths, out=output_offsets[1:])
    value_indices = np.repeat(starts - output_offsets[:-1], lengths) + np.arange(
        output_offsets[-1]
    )
    return pa.ListArray.from_arrays(output_offsets, np.take(values, value_indices))


def chunk_slices(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` each, without splitting a text. The column must not contain nulls."""
    return run_slices(
        np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64) // chunk_bytes
    )


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield each of a binary column's ``chunk_slices`` together with its texts."""
    return ((chunk, texts[chunk].to_pylist()) for chunk in chunk_slices(texts))


def iter_byte_ngrams(
    texts: Sequence[bytes], length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all n-grams of ``length`` bytes (at most 8) as little-endian integers, with the n-gram count per text.

    Output chunks are bounded in size regardless of text length.
    """
    data, offsets = concat_texts(texts)
    windows = _sliding_windows(data)
    begins = offsets[:-1]
    ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    for chunk_start in range(0, offsets[-1], 2 * CHUNK_BYTES):
        starts, stops = (
            bound.clip(chunk_start, chunk_start + 2 * CHUNK_BYTES)
            for bound in (begins, ends)
        )
        ngrams = np.concatenate(
            [
                windows[start:stop]
                for start, stop in zip(starts.tolist(), stops.tolist())
            ]
        )
        ngrams &= _LOW_BYTE_MASKS[length]
        yield ngrams, stops - starts


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and each text's offset into the hashes.

    Words are split on ASCII whitespace.
    """
    data, offsets = concat_texts([b" " + text.lower() for text in texts])
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    # A word's hash is the sum over its 8-byte blocks, each mixed with its distance from the end of the word.
    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = _sliding_windows(data)[positions] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        return mix64(blocks + remaining.view(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) >> 3
    word_ids = np.repeat(long_words, extra_blocks)
    block_offsets = 8 * (
        np.arange(len(word_ids))
        + 1
        - np.repeat(extra_blocks.cumsum() - extra_blocks, extra_blocks)
    )
    np.add.at(
        hashes,
        word_ids,
        hash_blocks(
            starts[word_ids] + block_offsets, lengths[word_ids] - block_offsets
        ),
    )
    return hashes, np.searchsorted(starts, offsets)


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` whose lengths are given by ``counts``."""
    sums = np.zeros(len(counts))
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(values, (counts.cumsum() - counts)[non_empty])
    return sums


def concat_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, padded with 8 trailing spaces, and each text's offset."""
    return np.frombuffer(b"".join([*texts, b" " * 8]), np.uint8), np.cumsum(
        [0, *map(len, texts)]
    )


def _sliding_windows(data: np.ndarray) -> np.ndarray:
    """Return a view of the 8-byte window starting at each position."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
