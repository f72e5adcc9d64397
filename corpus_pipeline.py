"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output, which is materialized between stages. Every stage processes full
texts of any length and returns no rows for empty input. All stages except the last return their rows unchanged,
preserving any extra columns regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, size

from gaugebook.llm.exact_dedup import build_text_index
from gaugebook.llm.jobs import MIX_BUDGET, MIX_WEIGHTS
from gaugebook.llm.language import filter_known_languages, train_filters
from gaugebook.llm.minhash import drop_near_duplicates
from gaugebook.llm.mixing import mix_sources, round_robin_weights
from gaugebook.llm.rows import word_count
from gaugebook.llm.tables import read_table
from gaugebook.llm.tokenizer import encode_texts, load_vocabulary
from gaugebook.workspace import IterationState


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages.

    Filtering depends only on the text, so duplicate rows are kept or dropped together, and a null label only excludes
    a row from training. Texts without letters, including null and empty ones, are dropped. A text that matches two
    languages equally is kept. If no row is labelled, every text containing a letter is kept.
    """
    return filter_known_languages(docs, train_filters(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the document with the largest id.

    Null and empty texts are treated as equal. A null id ranks lowest. For duplicate rows, or rows tied on id and text,
    a content hash selects exactly one. Nulls in other columns are hashed like any other value.
    """
    return build_text_index(docs).survivors()


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the one with the smallest id per cluster.

    Null and empty texts match nothing and are all kept. Non-null ids take precedence over null ids. For duplicate rows,
    or rows tied on a cluster's smallest id, a content hash that includes nulls selects exactly one.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words.

    A null source counts as its own source and sorts last. Null and empty texts have zero words and are sampled at their
    source's rate. Duplicate rows, and rows with equal or null ids, are separate documents. Seeded hashes break ties.
    """
    return mix_sources(
        docs, word_count("text"), round_robin_weights(MIX_WEIGHTS), MIX_BUDGET
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode back to the original text.

    Returns one row per input row, including duplicates. Null and empty texts produce no tokens; other nulls are
    preserved. Tied merges are applied leftmost first. Columns outside the ``documents`` schema are dropped.
    """
    encoded = encode_texts(
        docs.select("doc_id", "lang", "source", "text"),
        load_vocabulary(),
        round_trip=True,
    )
    round_trips = (col("decoded") == coalesce("text", lit(""))).alias("round_trips")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        round_trips,
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        docs, _ = state.save(stage(spark, docs, sf_dir), count("*"))
    return docs
