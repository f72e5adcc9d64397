"""Language identification with bit-sliced Bloom filters of byte n-grams.

All languages share one slot table, with one bit per language in each slot. ANDing an n-gram's slots therefore gives
a bitmask of all languages that contain it, at the cost of a single Bloom filter lookup.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    broadcast,
    col,
    desc,
    lit,
    struct,
    when,
    xxhash64,
)

from gaugebook.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_byte_ngrams,
    concat_texts,
    run_slices,
    iter_text_chunks,
)
from gaugebook.llm.rows import encode_utf8, with_computed_columns
from gaugebook.operators.joins import lookup_join
from gaugebook.operators.ranking import top_per_group
from gaugebook.workspace import materialize_as_table

UNDETERMINED = "und"

# With the default number of slots, the filters for this many languages take 32 MB.
MAX_LANGUAGES = 256

_NGRAM_BYTES = 4

# An n-gram is assigned to every language where its frequency is at least this fraction of its highest frequency.
# Without this threshold, foreign words and boilerplate would put every n-gram into every language.
_MIN_RELATIVE_FREQUENCY = 0.25

# Lowercases ASCII letters, maps other ASCII bytes to a space, and leaves non-ASCII bytes unchanged.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``, most common first. ``masks[plane, slot]`` packs the bits of eight languages."""

    languages: tuple[str, ...]
    masks: np.ndarray

    @property
    def false_positive_rates(self) -> np.ndarray:
        """Per-language probability that both bits are set for an n-gram that was never added to the filter."""
        set_bit_counts = [
            np.count_nonzero(self.masks[i // 8] & (1 << i % 8))
            for i in range(len(self.languages))
        ]
        return (np.array(set_bit_counts) / self.masks.shape[1]) ** 2


def train_filters(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    texts_per_language: int = 4000,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Train filters with ``2 ** slot_bits`` slots on up to ``texts_per_language`` distinct texts per language.

    The texts with the smallest hashes are sampled, so the result is independent of row order. Duplicates count once.
    Rows with a null label or no letters are ignored; if no rows remain, the filters are empty.
    """
    labelled = docs.select(
        col(label_col).cast("string").alias("lang"), col(text_col).alias("text")
    )
    labelled = labelled.filter("lang IS NOT NULL").withColumn("draw", xxhash64("text"))
    text_hashes = materialize_as_table(
        labelled.filter(col("text").rlike(r"\p{L}")).select("lang", "draw").distinct()
    )
    lang_counts = (
        text_hashes.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} holds more than {MAX_LANGUAGES} languages")
    languages = tuple(row.lang for row in lang_counts)
    masks = np.zeros(((len(languages) + 7) // 8, 1 << slot_bits), np.uint8)
    if not languages:
        return LanguageFilters(languages, masks)

    # Hashes are uniform, so the smallest fall below a predictable cutoff. Prefilter on it to rank fewer rows.
    lang_index = array_position(lit(list(languages)), col("lang")).cast("int") - 1
    cutoffs = lit(
        [(2 * texts_per_language + 100) / row["count"] for row in lang_counts]
    )
    candidates = text_hashes.filter(col("draw") / 2.0**64 + 0.5 <= cutoffs[lang_index])
    sample_keys = top_per_group(
        candidates, ["lang"], ["draw"], texts_per_language
    ).drop("rank")
    sample = (
        lookup_join(labelled, sample_keys, ["lang", "draw"], "semi")
        .dropDuplicates(["lang", "draw"])
        .select(
            lang_index.cast("long").alias("lang"), encode_utf8("text").alias("text")
        )
        .sortWithinPartitions("lang")
    )
    counts = sample.mapInArrow(_count_ngrams, "lang long, gram long, uses long")
    ngrams = _select_characteristic_ngrams(
        materialize_as_table(
            counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        )
    )
    bits = ngrams.mapInArrow(partial(_set_bits, slot_bits), "cell long, bit int")
    cells = bits.groupBy("cell").agg(bit_or("bit").alias("mask")).toArrow()
    masks.reshape(-1)[cells["cell"].to_numpy()] = cells["mask"].to_numpy()
    return LanguageFilters(languages, masks)


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, without a shuffle.

    The score is the fraction of the full text's n-grams that match the predicted language, corrected for expected
    false positives. Ties go to the more common language. Null texts and texts with no letters get ``und`` with
    score 0, as do all texts if the filters are empty.
    """
    broadcast_masks = docs.sparkSession.sparkContext.broadcast(filters.masks)
    fp_rates = filters.false_positive_rates
    labels = pa.array([*filters.languages, UNDETERMINED])

    def predict(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        for texts in batches:
            for _, chunk in iter_text_chunks(texts):
                hits, ngram_counts = _popcounts(broadcast_masks.value, chunk)
                scores = hits[:, : len(fp_rates)] / np.maximum(ngram_counts, 1)[:, None]
                scores = ((scores - fp_rates) / np.maximum(1 - fp_rates, 1e-9)).clip(
                    0, 1
                )
                best_indices = np.column_stack([scores, ngram_counts == 0]).argmax(
                    axis=1
                )
                yield [
                    labels.take(best_indices),
                    pa.array(scores.max(axis=1, initial=0)),
                ]

    text_bytes = encode_utf8(when(col(text_col).rlike(r"\p{L}"), col(text_col)))
    return with_computed_columns(
        docs, predict, text_bytes, "lang_pred string, score double"
    )


def filter_known_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    text_col: str = "text",
    min_score: float = 0.2,
) -> DataFrame:
    """Return the rows, unchanged, whose text has a letter and scores at least ``min_score`` in a trained language.

    Empty filters cannot score anything, so in that case only texts with no letters are dropped.
    """
    if not filters.languages:
        return docs.filter(col(text_col).rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select(struct("*").alias("row")), filters, f"row.{text_col}"
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _select_characteristic_ngrams(counts: DataFrame) -> DataFrame:
    """Return the (language, n-gram) pairs that meet the relative frequency threshold for the filters."""
    totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
    rates = counts.join(broadcast(totals), "lang").selectExpr(
        "lang", "gram", "uses / total AS rate"
    )
    rates = rates.withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
    return rates.filter(
        col("rate") >= _MIN_RELATIVE_FREQUENCY * col("top_rate")
    ).select("lang", "gram")


def _extract_ngrams(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Extract byte n-grams from texts normalized to single-spaced words. Padding gives even one letter an n-gram."""
    data, offsets = concat_texts(
        [text.translate(_LETTER_TRANSLATION_TABLE) + b" " for text in texts]
    )
    is_letter = data != 0x20
    keep_mask = is_letter | np.roll(is_letter, 1)
    normalized, offsets = data[keep_mask].tobytes(), offsets - np.flatnonzero(
        ~keep_mask
    ).searchsorted(offsets)
    return iter_byte_ngrams(
        [b" %b " % normalized[start:end] for start, end in pairwise(offsets)],
        _NGRAM_BYTES,
    )


def _slots(ngrams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    """Compute the two slot indices of each n-gram using multiply-shift hashing."""
    base_hashes = ngrams * GOLDEN_RATIO_64
    return [
        (hashes >> (64 - slot_bits)).view(np.int64)
        for hashes in (base_hashes, base_hashes * GOLDEN_RATIO_64)
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang_ids = batch["lang"].to_numpy()
        for run in run_slices(lang_ids):
            for ngrams, _ in _extract_ngrams(batch["text"][run].to_pylist()):
                ngrams, counts = np.unique(ngrams.view(np.int64), return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": np.full(len(ngrams), lang_ids[run.start]),
                        "gram": ngrams,
                        "uses": counts,
                    }
                )


def _set_bits(
    slot_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plane, bit = np.divmod(batch["lang"].to_numpy(), 8)
        for slots in _slots(batch["gram"].to_numpy().view(np.uint64), slot_bits):
            yield pa.record_batch(
                {
                    "cell": (plane << slot_bits) + slots,
                    "bit": (1 << bit).astype(np.int32),
                }
            )


def _popcounts(
    masks: np.ndarray, texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Bloom filter hit count per language and its total n-gram count."""
    hits = np.zeros((len(texts), len(masks), 8))
    totals = np.zeros(len(texts), np.int64)
    for ngrams, counts in _extract_ngrams(texts):
        slots_a, slots_b = _slots(ngrams, masks.shape[1].bit_length() - 1)
        nonempty = np.flatnonzero(counts)
        bin_offsets = np.repeat(256 * np.arange(len(nonempty)), counts[nonempty])
        for plane, bits in enumerate(masks):
            histogram = np.bincount(
                bin_offsets + (bits.take(slots_a) & bits.take(slots_b)),
                minlength=256 * len(nonempty),
            )
            hits[nonempty, plane] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
        totals += counts
    return hits.reshape(len(texts), -1), totals
