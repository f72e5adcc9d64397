import pytest
import tiktoken
from pyspark.sql import DataFrame

from gaugebook.llm.tokenizer import SPLIT_PATTERN, Vocabulary, load_vocabulary
from tests.llm import corpus


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def public_encoding(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, corpus.EDGE_CASE_DOCS)
    )


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return corpus.make_dataframe(spark, [])
