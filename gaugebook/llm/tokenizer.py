"""Byte-level BPE encoding and decoding of whole texts. Both work row by row, without a shuffle."""

import base64
import codecs
import os
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from gaugebook.llm.arrays import CHUNK_BYTES, concat_texts, chunk_slices, take_lists
from gaugebook.llm.rows import sanitize_utf8, with_computed_columns
from gaugebook.llm.transducer import Transducer, compile_merges

# The published pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Size limit for the vocabulary file, since the vocabulary is sent to every executor.
MAX_VOCABULARY_BYTES = 32 << 20

# Bytes of text per encoding chunk. Words are deduplicated within each chunk.
ENCODING_CHUNK_BYTES = 2 << 20

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}".encode()


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ``ranks`` (also the token ids), ``merges`` and the pre-tokenization ``pattern``."""

    ranks: dict[bytes, int]
    merges: dict[int, tuple[int, int]]
    pattern: str


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a file of base64 tokens and ranks, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.

    The file only needs to exist on the machine that submits the job.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} has no token for some single byte")
    return Vocabulary(
        ranks, compile_merges(ranks), _restrict_to_known_characters(SPLIT_PATTERN)
    )


class EncodedWords(NamedTuple):
    """A batch of texts as dictionary-encoded words.

    ``distinct`` holds the unique words and ``ids`` their token ids. ``sequence`` holds the dictionary index of each
    word in text order, and ``offsets`` marks the text boundaries in ``sequence``.
    """

    distinct: pa.StringArray
    ids: pa.ListArray
    sequence: np.ndarray
    offsets: np.ndarray


class Encoder:
    """Per-task BPE encoder. Its transducer is built lazily from the input the task processes."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.pattern = regex.compile(vocabulary.pattern)

    @cached_property
    def transducer(self) -> Transducer:
        return Transducer(self._vocabulary.ranks, self._vocabulary.merges)

    def count(self, pretoken: str) -> int:
        """Return the number of tokens in a single pre-token."""
        return (
            1
            if (utf8 := pretoken.encode()) in self._vocabulary.ranks
            else len(self.transducer.encode(utf8))
        )

    def words(self, texts: pa.Array) -> EncodedWords:
        """Split texts into words (runs of whole pre-tokens, usually just one) and encode each distinct word once."""
        data, offsets = concat_texts(texts.cast(pa.large_binary()).to_pylist())
        is_boundary = _find_safe_boundaries(data)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary[: offsets[-1] + 1]).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        ).dictionary_encode()
        pretokens = self._split(words.dictionary)
        ids = self.transducer.encode_all(pretokens.values.cast(pa.binary()))
        ids = pa.ListArray.from_arrays(ids.offsets.take(pretokens.offsets), ids.values)
        return EncodedWords(
            words.dictionary,
            ids,
            words.indices.to_numpy(),
            bounds.searchsorted(offsets),
        )

    def _split(self, words: pa.StringArray) -> pa.ListArray:
        """Split each word into pre-tokens. Letter-only words skip the split pattern."""
        is_alpha = pc.match_substring_regex(words, r"^ ?\pL+$").to_numpy(
            zero_copy_only=False
        )
        unsplit = pa.ListArray.from_arrays(
            np.arange(len(words) + 1, dtype=np.int32), words
        )
        regex_split = pa.array(
            map(self.pattern.findall, words.filter(~is_alpha).to_pylist()), unsplit.type
        )
        indices = np.where(
            is_alpha, np.arange(len(words)), len(words) + (~is_alpha).cumsum() - 1
        )
        return pa.concat_arrays([unsplit, regex_split]).take(indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self.words(texts)
        ids = take_lists(
            words.ids.offsets.to_numpy(), words.ids.values.to_numpy(), words.sequence
        )
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


class Decoder:
    """Per-task BPE decoder. UTF-8 is decoded incrementally because a token can end mid-character."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing replacement character for unknown ids."""
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [
                tokens_by_id.get(rank, _REPLACEMENT_CHAR)
                for rank in range(max(tokens_by_id) + 2)
            ]
        )

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the characters completed by each chunk of ids, then flush any buffered bytes."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        unknown_id = len(self._spellings) - 1
        for ids in chunks:
            tokens = self._spellings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
            yield utf8_decoder.decode(
                tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
            )
        yield utf8_decoder.decode(b"", final=True)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.values.fill_null(-1).to_numpy()
        texts = []
        for start, end in pairwise(id_lists.offsets.to_pylist()):
            chunks = (
                ids[offset : min(offset + CHUNK_BYTES, end)]
                for offset in range(start, end, CHUNK_BYTES)
            )
            texts.append("".join(self.stream(chunks)))
        return pa.array(texts, pa.string())


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add each text's token ``ids``, without special tokens. With ``round_trip``, also add the ``decoded`` text.

    Null or empty text encodes to an empty list. Runtime is linear in text length, even for text without spaces. Ties
    between merges are broken leftmost first. All rows (including duplicates) and other columns are preserved, but an
    existing column with the same name as an output column is replaced.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)
        for texts in batches:
            for row_slice in chunk_slices(texts, ENCODING_CHUNK_BYTES):
                ids = encoder.encode(texts[row_slice])
                yield [ids, decoder.decode(ids)] if round_trip else [ids]

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_computed_columns(docs, encode_batches, sanitize_utf8(text_col), schema)


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Add the ``decoded`` text of each list of ids, replacing any existing column of that name.

    A null list decodes to an empty string. Null ids, unknown ids and invalid UTF-8 become U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        decoder = Decoder(vocabulary)
        for id_lists in batches:
            yield [decoder.decode(id_lists)]

    return with_computed_columns(
        df, decode_batches, coalesce(ids_col, array()), "decoded string"
    )


@cache
def _restrict_to_known_characters(pattern: str) -> str:
    """Restrict a pattern's letter and number classes to the characters in Arrow's Unicode tables.

    ``regex`` adopts new characters well before other encoders do, which would cause token id mismatches around them.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    matched = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    unknown_code_points = [
        ord(char)
        for char in matched.filter(pc.invert(pc.utf8_is_printable(matched))).to_pylist()
    ]
    if not unknown_code_points:
        return pattern
    runs = np.split(
        unknown_code_points, np.flatnonzero(np.diff(unknown_code_points) > 1) + 1
    )
    # Test the bounding range first, so the check short-circuits for most letters.
    bounding_range, *ranges = (
        f"{chr(run[0])}-{chr(run[-1])}" for run in (unknown_code_points, *runs)
    )
    return "(?V1)" + regex.sub(
        r"\\p\{[LN]\}", rf"[\g<0>--[[{bounding_range}]&&[{''.join(ranges)}]]]", pattern
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a pre-token regardless of the wider context.

    These are spaces adjacent to a visible ASCII character, and ASCII non-letters that follow an ASCII letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary_space = (data == 0x20) & (
        np.roll(is_visible, 1) | np.roll(is_visible, -1)
    )
    return is_boundary_space | (np.roll(is_letter, 1) & ~is_letter & (data < 0x80))
