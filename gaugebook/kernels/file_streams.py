"""Read files as byte streams, for reports that need details a line reader strips, such as a BOM or the final byte.

Each task processes part of a file listing, which provides each file's ``uri``.
"""

import io
from collections.abc import Iterator
from itertools import islice
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs

_CHUNK_BYTES = 1 << 20

# Maps Hadoop codec file extensions to Arrow codec names, or to None if Arrow can't read the format.
CODECS = {
    "gz": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "deflate": None,
    "lz4": None,
    "snappy": None,
}

FILE_STATS_SCHEMA = "uri string, line_count long, text_bytes long"
HEAD_LINES_SCHEMA = "uri string, line_rank int, line string"


def measure(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's ``line_count`` and ``text_bytes``. The last line counts even without a trailing newline."""
    for uri in (uri for listing in listings for uri in listing["uri"].to_pylist()):
        lines, size, unterminated = 0, 0, False
        with _open_input_stream(uri) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                lines, size, unterminated = (
                    lines + chunk.count(b"\n"),
                    size + len(chunk),
                    not chunk.endswith(b"\n"),
                )
        yield pa.record_batch(
            {"uri": [uri], "line_count": [lines + unterminated], "text_bytes": [size]}
        )


def heads(count: int, listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the first ``count`` lines of each file with their ``line_rank``, without reading the rest."""
    for uri in (uri for listing in listings for uri in listing["uri"].to_pylist()):
        with io.BufferedReader(_open_input_stream(uri)) as stream:
            lines = [
                line.removesuffix(b"\n").decode(errors="replace")
                for line in islice(stream, count)
            ]
        if lines:
            ranks = pa.array(range(1, len(lines) + 1), pa.int32())
            yield pa.record_batch(
                {"uri": [uri] * len(lines), "line_rank": ranks, "line": lines}
            )


def _open_input_stream(uri: str) -> pa.NativeFile:
    """Open a file, decompressing it based on its extension. Non-local file systems are accessed through libhdfs."""
    scheme, host, path, *_ = urlsplit(uri)
    suffix = path.rpartition(".")[2]
    if suffix in CODECS and not CODECS[suffix]:
        raise ValueError(f"{uri} is compressed in a format that can't be streamed")
    filesystem = (
        fs.LocalFileSystem()
        if scheme == "file"
        else fs.HadoopFileSystem(f"{scheme}://{host}", port=0)
    )
    return filesystem.open_input_stream(unquote(path), CODECS.get(suffix))
