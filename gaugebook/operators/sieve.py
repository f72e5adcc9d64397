"""Probabilistic pre-filters that let rows unaffected by a join or aggregation bypass the shuffle.

The filters may produce false positives but never false negatives, and rows with the same key stay in the same output.
Both outputs scan the input, which must therefore be a table or otherwise deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from gaugebook import limits
from gaugebook.kernels import fingerprints
from gaugebook.workspace import materialize, materialize_with_total

# Each key sets five bits in one word of one page. At four keys per word, the false positive rate is about 1 in 200.
_WORDS_PER_PAGE = 32
_KEYS_PER_PAGE = 4 * _WORDS_PER_PAGE
_BYTES_PER_PAGE = 8 * (_WORDS_PER_PAGE + 5)
_WORD_INDEX_EXPR = f"int(shiftright(_hash, 30) & {_WORDS_PER_PAGE - 1})"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in range(0, 30, 6)
)


def split_candidate_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup_df`` and definite non-matches. Key types must be identical.

    The lookup keys are broadcast as a Bloom filter. Its size is capped at the broadcast limit,
    beyond which the false positive rate increases.
    """
    key_hash = xxhash64(*keys).alias("_hash")
    hashes, key_count = materialize_with_total(lookup_df.select(key_hash), count("*"))
    page_count = (
        min(
            key_count // _KEYS_PER_PAGE,
            limits.BROADCAST_BYTES.of(df) // _BYTES_PER_PAGE,
        )
        + 1
    )
    page_index = shiftrightunsigned("_hash", 35) % page_count
    word_exprs = (
        f"bit_or(IF(word = {word_index}, bits, 0L))"
        for word_index in range(_WORDS_PER_PAGE)
    )
    # Repartition first: map-side aggregation would make every task shuffle a full-size filter.
    bloom_filter = materialize(
        hashes.withColumn("_page", page_index)
        .repartition("_page")
        .selectExpr("_page", f"{_WORD_INDEX_EXPR} AS word", f"{_BIT_MASK_EXPR} AS bits")
        .groupBy("_page")
        .agg(expr(f"array({', '.join(word_exprs)})").alias("_words"))
    )
    probed_df = (
        df.select("*", key_hash)
        .withColumn("_page", page_index)
        .join(broadcast(bloom_filter), "_page", "left")
    )
    might_match = expr(
        f"(_words[{_WORD_INDEX_EXPR}] & ({_BIT_MASK_EXPR})) <=> ({_BIT_MASK_EXPR})"
    )
    return probed_df.filter(might_match).select(*df.columns), probed_df.filter(
        ~might_match
    ).select(*df.columns)


def split_candidate_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate duplicates and rows with a unique key. Rows with a null in any key column are dropped.

    Duplicate detection shuffles four bytes per row, regardless of input order.
    """
    group_count = df.count() // limits.GROUP_FINGERPRINTS.of(df) + 1
    hashed_df = df.dropna(subset=list(keys)).withColumn(
        "_fingerprint", pmod(xxhash64(*keys), lit(group_count << 32))
    )
    duplicate_fingerprints = (
        hashed_df.select("_fingerprint")
        .mapInArrow(fingerprints.pack, "group long, lower_halves binary")
        .groupBy("group")
        .applyInArrow(fingerprints.repeated, "_fingerprint long")
    )
    candidate_duplicates, unique_df = split_candidate_matches(
        hashed_df, duplicate_fingerprints, ["_fingerprint"]
    )
    return candidate_duplicates.drop("_fingerprint"), unique_df.drop("_fingerprint")
