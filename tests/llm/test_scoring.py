import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from gaugebook.llm import context_tree, scoring
from gaugebook.llm.scoring import assign_blocks, score_texts, train_model
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    row_multiset,
    make_dataframe,
    ascii_lower_bytes,
    generate_text,
    words,
)


class ReferenceContextTree:
    """Bit-by-bit reference implementation of context-tree weighting. The root holds the probability of all bits seen."""

    def __init__(self, depth):
        self.depth = depth
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0, 0.0))

    def decisions(self, text):
        padded = b"\xff" * self.depth + ascii_lower_bytes(text) + b"\xff"
        for offset in range(self.depth, len(padded)):
            bits = f"{padded[offset]:08b}"
            yield from (
                (padded[offset - self.depth : offset], bits[:index], int(bits[index]))
                for index in range(8)
            )

    def see(self, context, path, bit, learn):
        """Return the change in the root's log probability from observing the bit."""
        log_delta = 0.0
        for suffix_start in range(self.depth + 1):
            zeros, ones, log_kt, log_children, log_weighted = self.nodes[
                path, context[suffix_start:]
            ]
            log_kt += math.log(((zeros, ones)[bit] + 0.5) / (zeros + ones + 1))
            log_children += log_delta
            log_delta = (
                np.logaddexp(log_kt, log_children) - math.log(2)
                if suffix_start
                else log_kt
            ) - log_weighted
            if learn:
                self.nodes[path, context[suffix_start:]] = (
                    zeros + 1 - bit,
                    ones + bit,
                    log_kt,
                    log_children,
                    log_weighted + log_delta,
                )
        return log_delta

    def read(self, text, learn=False):
        return sum(
            self.see(*decision, learn) for decision in self.decisions(text)
        ) / math.log(10)


def expected_baseline_score(text, training_docs):
    counts = Counter(
        token for row in training_docs for token in (*words(row.text), None)
    )
    frequencies = [counts[token] for token in (*words(text), None)]
    smoothed_total = counts.total() + len(counts) + 1
    return (
        len(frequencies),
        sum(map(bool, frequencies)),
        pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in frequencies)
        ),
    )


@pytest.mark.parametrize("depth", [2, 5, 7])
def test_scores_match_sequential_reference(spark, depth):
    training_docs = [
        Doc(seed, generate_text(seed, 25, lang))
        for seed in range(3)
        for lang in ("north", "south")
    ] + [Doc(9, None)]
    texts = [
        training_docs[0].text.upper(),
        generate_text(50, 15),
        generate_text(51, 5, "east"),
        "",
        None,
    ]
    tree = ReferenceContextTree(depth)
    for row in training_docs:
        tree.read(row.text, learn=True)
    model = train_model(make_dataframe(spark, training_docs), depth=depth)
    actual = (
        score_texts(make_dataframe(spark, map(Doc, range(9), texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in actual] == pytest.approx(
        [tree.read(text) for text in texts], rel=1e-8
    )
    assert [row[1:4] for row in actual] == [
        expected_baseline_score(text, training_docs) for text in texts
    ]
    assert (
        model.tokens == 6 * 26 + 1
        and actual[1].bits_per_byte < 4 < actual[2].bits_per_byte
    )


def test_next_byte_probabilities_sum_to_one():
    ngrams, counts = np.unique(
        np.frombuffer(generate_text(0, 500).encode()[:2000], "<u4").astype(np.uint64),
        return_counts=True,
    )
    levels, _ = context_tree.compute_level_weights(
        context_tree.compute_leaf_stats(ngrams, counts, 3), 4
    )
    for context in (b"kal", b"zal", b"zzz"):
        query_ngrams = int.from_bytes(context, "little") + (
            np.arange(256, dtype=np.uint64) << 24
        )
        assert (
            10 ** context_tree.log10_probabilities(query_ngrams, levels)
        ).sum() == pytest.approx(1)


def test_hot_shard_replication_preserves_scores(spark, monkeypatch):
    docs = make_dataframe(
        spark, [Doc(seed, generate_text(seed % 50, 30)) for seed in range(150)]
    )
    expected = score_texts(docs, train_model(docs)).orderBy("doc_id").collect()
    monkeypatch.setattr(scoring, "_TASK_KEYS", 50)
    model = train_model(docs.repartition(30), block_bytes=3000)
    assert model.replicas
    np.testing.assert_allclose(
        score_texts(docs, model, block_bytes=4000).orderBy("doc_id").collect(),
        expected,
        rtol=1e-9,
    )


def test_duplicate_rows_are_distributed_across_blocks(spark):
    docs = make_dataframe(
        spark,
        [Doc(None, "again")] * 600
        + [Doc(doc_id, generate_text(doc_id, 3)) for doc_id in range(600)],
    )
    sizes = row_multiset(assign_blocks(docs, 8), "block")
    assert sizes.total() == 1200 and max(sizes.values()) < 200


def test_edge_case_rows(odd_docs):
    def sort_key(doc_id, size):
        return str(doc_id), size

    actual = score_texts(odd_docs, train_model(odd_docs)).collect()
    actual.sort(key=lambda row: sort_key(row.doc_id, row.n_bytes))
    rows = sorted(
        EDGE_CASE_DOCS,
        key=lambda row: sort_key(row.doc_id, len(ascii_lower_bytes(row.text))),
    )
    expected = [
        (
            row.doc_id,
            *expected_baseline_score(row.text, EDGE_CASE_DOCS),
            len(ascii_lower_bytes(row.text)) + 1,
        )
        for row in rows
    ]
    assert [row[:5] for row in actual] == expected
    assert all(-math.inf < row.score < 0 for row in actual)


def test_empty_input(spark, no_docs):
    model = train_model(no_docs)
    assert score_texts(no_docs, model).isEmpty()
    (row,) = score_texts(make_dataframe(spark, [Doc(0, "new words")]), model).collect()
    assert (row.n_known, row.base_score, row.bits_per_byte) == (0, 0, pytest.approx(8))
