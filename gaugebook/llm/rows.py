"""Column expressions and row-level helpers shared by the operators."""

from collections.abc import Callable
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    expr,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from gaugebook.operators.joins import lookup_join
from gaugebook.session import apply_default_settings
from gaugebook.workspace import materialize_as_table_with_total

# Duplicates of a row are numbered in chunks of this size to spread the work across tasks.
_REPEATS_PER_TASK = 10_000


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit Arrow batches sent to Python to a few MB, unless the session already configures a size.

    Each batch is copied several times, off-heap and in the Python worker, so the default size strains executor memory.
    """
    apply_default_settings(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
    )
    return df


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(text, lit("")))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[Iterator[pa.Array]], Iterator[list[pa.Array]]],
    source: Column,
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by streaming Arrow batches of ``source`` through ``compute``.

    Only ``source`` is sent to Python. All other columns stay in the JVM.
    """
    names = StructType.fromDDL(schema).names

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            yield pa.StructArray.from_arrays(columns, names)
        pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic, or Spark would evaluate it again for a filter on its result.
    computed = limit_arrow_batch_size(df).withColumn(
        names[0], compute_udf.asNondeterministic()(source)
    )
    return computed.withColumns({name: computed[names[0]][name] for name in names})


def content_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns. Spark cannot hash maps, so rows containing one are cast to string first."""
    return xxhash64(
        struct("*").cast("string")
        if "map<" in df.schema.simpleString()
        else struct("*")
    )


def with_identity(df: DataFrame, **derived: Column) -> DataFrame:
    """Pack each row into a ``row`` struct and add ``identity``, a 64-bit hash that also distinguishes duplicates.

    Identities depend only on row content, so they are stable across reruns, task retries and partitionings.
    Only duplicate rows are shuffled: they are counted, then regenerated with a sequence number. ``derived`` columns
    are computed from the input and returned alongside the struct.
    """
    derived_cols = (column.alias(name) for name, column in derived.items())
    hashed = df.select(
        struct("*").alias("row"), *derived_cols, content_hash(df).alias("identity")
    )
    duplicate_ids, num_duplicate_ids = materialize_as_table_with_total(
        hashed.groupBy("identity").count().filter("count > 1").drop("count"), count("*")
    )
    if not num_duplicate_ids:
        return hashed
    rekeyed_duplicates = (
        lookup_join(hashed, duplicate_ids, ["identity"], "semi")
        .groupBy(hashed.columns)
        .count()
        .withColumn(
            "first", expr(f"explode(sequence(1L, count, {_REPEATS_PER_TASK}L))")
        )
        .repartition("identity", "first")
        .withColumn(
            "repeat",
            expr(
                f"explode(sequence(first, least(first + {_REPEATS_PER_TASK - 1}, count)))"
            ),
        )
        .select("row", *derived, xxhash64("identity", "repeat").alias("identity"))
    )
    return lookup_join(hashed, duplicate_ids, ["identity"], "anti").unionByName(
        rekeyed_duplicates
    )


def uniform(*inputs: Column | str) -> Column:
    """Hash the inputs to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*inputs), 11) / float(1 << 53)
