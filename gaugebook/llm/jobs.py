"""Corpus processing jobs over a directory of Parquet tables: ``documents``, ``embeddings`` and ``conversations``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from gaugebook.llm.exact_dedup import build_text_index
from gaugebook.llm.language import identify_languages, train_filters
from gaugebook.llm.minhash import MinHashConfig, near_duplicate_groups
from gaugebook.llm.mixing import plan_mix, round_robin_weights
from gaugebook.llm.projection_forest import ForestConfig, near_duplicate_vectors
from gaugebook.llm.quotations import format_chats, link_replies
from gaugebook.llm.rows import encode_utf8, word_count
from gaugebook.llm.scoring import score_texts, train_model
from gaugebook.llm.sharding import shuffle_into_shards
from gaugebook.llm.tables import read_table
from gaugebook.llm.token_counts import count_tokens
from gaugebook.llm.tokenizer import encode_texts, load_vocabulary
from gaugebook.workspace import materialize_as_table

# Default mix: source weights, assigned round-robin, and the output size as a multiple of the corpus size.
MIX_WEIGHTS, MIX_BUDGET = (5.0, 2.0, 1.0), 1.5

# Per-record overhead in a shard, in bytes, on top of the text.
_RECORD_BYTES = 16


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using Bloom filters trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_holdout(4)
    )
    predictions = identify_languages(
        docs.select("doc_id", "held_out", "text"),
        train_filters(docs.filter("NOT held_out")),
    )
    return predictions.drop("text")


def reply_ordered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation in reply order, with quoted text removed."""
    return format_chats(link_replies(read_table(spark, data_dir, "conversations")))


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, min_percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        MinHashConfig(shingle_words, min_percent),
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.95
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), ForestConfig(min_cosine)
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    shards: int = 40,
    output: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Shuffle documents into shards of equal row count in the new directory ``output`` and return a manifest.

    Shards are split by row count, so documents have no stable assignment when more shards are added.
    """
    sharded = shuffle_into_shards(
        read_table(spark, data_dir, "documents"), shards, output, seed
    )
    return sharded.select(
        "doc_id",
        (length(encode_utf8("text")).cast("long") + _RECORD_BYTES).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_scores(spark: SparkSession, data_dir: str, depth: int = 5) -> DataFrame:
    """Score each document using a context-tree model trained on six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_model(docs.filter(~_is_holdout(7)), depth=depth)
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    metric_cols = (
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "bits_per_byte",
    )
    return score_texts(docs, model).select(
        "doc_id", _is_holdout(7).alias("held_out"), *metric_cols
    )


def exact_duplicate_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map each document to the canonical copy of its text. Persist the index if ``output`` names a new directory."""
    return build_text_index(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), output
    ).verdicts()


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = MIX_WEIGHTS,
    budget: float = MIX_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to a mix of ``budget`` times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize_as_table(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    plan = plan_mix(sizes, col("size"), round_robin_weights(weights), budget, seed=seed)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document with the rank file ``vocabulary`` and return digests of both results."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, load_vocabulary(vocabulary), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and the tree used to update that count after edits."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, load_vocabulary(vocabulary)).drop("text")


def _is_holdout(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(2)
