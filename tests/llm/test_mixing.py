import math
import random
from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, when

from gaugebook.llm.mixing import mix_sources, plan_mix, round_robin_weights
from gaugebook.llm.rows import word_count
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, row_multiset, make_dataframe, words

WEIGHTS = (5, 2, 1)


def expected_targets(sizes):
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its cap."""
    weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(WEIGHTS))
    )
    targets = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source, share in shares.items() if share > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        rate = target / max(sizes[source], 1)
        assert (
            abs(sum(row.taken for row in rows_by_source[source]) - target)
            <= max(row.size for row in rows_by_source[source]) / 2
        )
        for row in rows_by_source[source]:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size
            assert math.floor(rate) <= row.copies <= math.ceil(rate)


def test_multilevel_rounding_is_unbiased_for_hot_source(spark, any_limits):
    rng = random.Random(0)
    sources = ["hot"] * 9000 + [
        name
        for index, name in enumerate("abcdefgijk")
        for _ in range(1 + 40 * index**2)
    ]
    rows = [
        (doc_id, source, rng.choice([0, 1, 30, 400]))
        for doc_id, source in enumerate(sources)
    ]
    docs = make_dataframe(spark, rows, "doc_id long, source string, words long")
    plan = plan_mix(docs, col("words"), round_robin_weights(WEIGHTS), 1.5).collect()
    assert_meets_targets(plan)
    for size in (0, 1, 30, 400):
        same_size_rows = [
            row for row in plan if row.source == "hot" and row.size == size
        ]
        rate = same_size_rows[0].target / same_size_rows[0].source_size
        assert rate % 1 and sum(row.copies for row in same_size_rows) / len(
            same_size_rows
        ) == pytest.approx(rate, abs=0.04)
    assert row_multiset(
        plan_mix(docs.repartition(7), col("words"), round_robin_weights(WEIGHTS), 1.5)
    ) == row_multiset(plan)


def test_meets_targets_with_high_source_cardinality(spark, any_limits):
    rng = random.Random(1)
    sources = [
        None,
        "",
        "Z",
        "é",
        "\uff5e",
        "🙂",
        *(f"site{number}" for number in range(1500)),
    ]
    rows = [
        (doc_id, source, int(rng.lognormvariate(4, 2)))
        for doc_id, source in enumerate(sources + sources[:99])
    ]
    docs = make_dataframe(spark, rows, "doc_id long, source string, words long")
    assert_meets_targets(
        plan_mix(docs, col("words"), round_robin_weights(WEIGHTS), 1.5).collect()
    )


def test_budget_above_all_caps_yields_max_copies(spark):
    docs = make_dataframe(
        spark,
        [
            Doc(0, "one", source="a"),
            Doc(1, "one two three", source="b"),
            Doc(2, "x y", source="c"),
        ],
    )
    mixed = mix_sources(
        docs, word_count("text"), round_robin_weights(WEIGHTS), budget=9
    )
    assert row_multiset(mixed, "doc_id") == {(0,): 2, (1,): 2, (2,): 2}


def test_source_with_null_weight_is_excluded(spark):
    docs = make_dataframe(
        spark, [Doc(0, "one two", source="a"), Doc(1, "one two", source="b")]
    )
    mixed = mix_sources(docs, word_count("text"), when(col("source") == "a", 1))
    assert row_multiset(mixed, "doc_id") == {(0,): 2}


def test_edge_case_rows(odd_docs):
    args = odd_docs, word_count("text"), round_robin_weights(WEIGHTS), 1.5
    plan = plan_mix(*args).collect()
    mixed = mix_sources(*args)
    assert row_multiset((row.doc_id, row.size) for row in plan) == row_multiset(
        (row.doc_id, len(words(row.text))) for row in EDGE_CASE_DOCS
    )
    assert_meets_targets(plan)
    assert mixed.columns == odd_docs.columns
    assert row_multiset(mixed, *Doc._fields) == row_multiset(
        row[:4] for row in plan for _ in range(row.copies)
    )


def test_empty_input(no_docs):
    assert plan_mix(no_docs, word_count("text"), lit(1)).isEmpty()
