"""Mix sources to target weights by pivotal sampling (dependent rounding), using only DataFrame operations.

A source's target gives each of its documents a fractional number of copies. Fractions are rounded pairwise: mass
(expected word count) is randomly transferred between two documents until one has a whole copy or none. Each step
preserves both the total mass and each document's expected value. Each group of documents is reduced to one fractional
residual, and residuals are combined in a tree reduction, so no source has to be collected into a single partition.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gaugebook.llm.rows import uniform, with_identity
from gaugebook.operators.joins import lookup_join, prepare_lookup_join
from gaugebook.operators.ranking import with_position_and_next_value
from gaugebook.workspace import materialize_as_table, materialize_as_table_with_total

# Average number of documents or residuals combined at each node of the reduction tree.
_FAN_IN = 64

_PLAN_COLUMNS = ("size", "source_size", "target", "copies", "taken")


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    return lit(list(weights))[((col("source_rank") - 1) % len(weights)).cast("int")]


def plan_mix(
    docs: DataFrame,
    size: Column,
    weight: Column,
    budget: float = 1.0,
    max_copies: int = 2,
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (copies times size) to every row.

    ``budget`` times the total size is allocated across sources by ``weight``, an expression over ``source``,
    ``source_size`` and ``source_rank`` (1-based, in code point order with nulls last). Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed. A source's sampled size differs from its
    target by at most half of one document: the final residual, which is rounded to the nearest whole copy. There may
    be as many sources as documents.

    A null source is treated as its own source, and a null size or weight as 0. Rows of size 0 are rounded
    independently, and sources of size 0 contribute nothing. Duplicate rows are separate documents. Existing columns
    with the output names are replaced. The result depends only on the seed and row content. Empty input returns no
    rows.
    """
    plan = _build_mix_plan(docs, size, weight, budget, max_copies, source_col, seed)
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in _PLAN_COLUMNS
    ]
    return plan.withColumn("taken", col("copies") * col("size")).select(
        *passthrough_cols, *_PLAN_COLUMNS
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weight: Column,
    budget: float = 1.0,
    max_copies: int = 2,
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and repeated ``copies`` times as computed by ``plan_mix``."""
    plan = _build_mix_plan(docs, size, weight, budget, max_copies, source_col, seed)
    return plan.select(inline(array_repeat("row", col("copies"))))


def _build_mix_plan(
    docs: DataFrame,
    size: Column,
    weight: Column,
    budget: float,
    max_copies: int,
    source_col: str,
    seed: int,
) -> DataFrame:
    """Return each ``row`` with its size, source stats and copy count. The join key is a struct so nulls match."""
    rows = with_identity(
        docs,
        key=struct(col(source_col).alias("source")),
        size=coalesce(size.cast("long"), lit(0)),
    )
    doc_sizes = materialize_as_table(rows.drop("row"))
    sources = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), count("*").alias("members")
    )
    constraints = {
        "weight": zeroifnull(weight.cast("double")),
        "cap": max_copies * col("source_size"),
    }
    sources, max_source_rows = materialize_as_table_with_total(
        _rank_sources(sources).withColumns(constraints), F.max("members")
    )
    join_targets = prepare_lookup_join(_targets(sources, budget), ["key"])

    fraction = col("rate") % 1
    fractional = join_targets(doc_sizes).filter(fraction > 0)
    candidate = struct(
        "size", "identity", (fraction * col("size")).alias("mass")
    ).alias("contender")
    selected = _select_rows_to_round_up(
        fractional.filter("size > 0").select("key", "members", candidate),
        max_source_rows,
        seed,
    )
    selected_empty = (
        fractional.filter("size <= 0")
        .filter(uniform(lit(seed), "identity") < fraction)
        .select("identity")
    )
    extra_copies = selected.union(selected_empty).distinct().withColumn("extra", lit(1))
    rows = lookup_join(join_targets(rows), extra_copies, ["identity"])
    return rows.withColumn(
        "copies", expr("CAST(floor(rate) AS int) + coalesce(extra, 0)")
    )


def _rank_sources(sources: DataFrame) -> DataFrame:
    """Add the ``source`` and ``source_rank`` columns."""
    with_sort_keys = sources.selectExpr(
        "*", "0 AS corpus", "key.source IS NULL AS is_unnamed", "key.source"
    )
    ranked = with_position_and_next_value(
        with_sort_keys, ["corpus"], ["is_unnamed", "source"], "source"
    )
    return ranked.select(
        *sources.columns, "source", col("position").alias("source_rank")
    )


def _targets(sources: DataFrame, budget: float) -> DataFrame:
    """Compute each source's ``target`` size and sampling ``rate`` (expected copies per document)."""
    target = least("cap", col("weight") * _compute_water_fill_level(sources, budget))
    rate = zeroifnull(try_divide(target, "source_size"))
    return sources.select(
        "key", "source_size", "members", target.alias("target"), rate.alias("rate")
    )


def _compute_water_fill_level(sources: DataFrame, budget: float) -> float:
    """Compute the target size per unit of weight for sources that stay below their caps.

    Each iteration divides the remaining budget among the uncapped sources, which may cap more of them. This is
    Newton's method on a concave, piecewise linear sum, so it converges exactly, and in a few iterations even for
    millions of sources.
    """
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = col("cap") <= col("weight") * level
        remaining = budget * F.sum("source_size") - zeroifnull(
            F.sum(when(is_capped, col("cap")))
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        capped_count, next_level = sources.agg(
            count_if(is_capped), try_divide(remaining, uncapped_weight)
        ).first()
        if capped_count == prev_capped_count or next_level is None:
            return level
        level = max(level, next_level)
        prev_capped_count = capped_count


def _select_rows_to_round_up(
    candidates: DataFrame, max_source_rows: int, seed: int
) -> DataFrame:
    """Return the ``identity`` of each candidate whose fraction is rounded up to a whole copy."""
    selected, subtree_size = [], 1
    while subtree_size < max_source_rows:
        subtree_size *= _FAN_IN
        bucket = pmod(
            xxhash64(lit(seed), lit(subtree_size), "contender.identity"),
            ceil(col("members") / subtree_size),
        )
        sorted_candidates = sort_array(collect_list("contender"), asc=False).alias(
            "lineup"
        )
        grouped = candidates.groupBy("key", "members", bucket).agg(sorted_candidates)
        results = materialize_as_table(
            grouped.select(
                "key",
                "members",
                _pivotal_sample(col("lineup"), seed, subtree_size).alias("outcome"),
            )
        )
        selected.append(results.select(explode("outcome.winners").alias("identity")))
        candidates = results.selectExpr(
            "key", "members", "outcome.residual AS contender"
        )
    selected.append(
        candidates.filter("2 * contender.mass >= contender.size").select(
            "contender.identity"
        )
    )
    return reduce(DataFrame.union, selected)


def _pivotal_sample(candidates: Column, seed: int, level: int) -> Column:
    """Reduce candidates pairwise to one ``residual`` and the rounded-up ids (``winners``). Mass is expected words."""

    def round_pair(acc: Column, candidate: Column) -> Column:
        residual = acc["residual"]
        mass = residual["mass"] + candidate["mass"]
        max_mass = least(residual["size"], mass)
        min_mass = greatest(mass - candidate["size"], lit(0.0))
        random_value = uniform(
            lit("duel"), lit(seed), lit(level), candidate["identity"]
        )

        def transfer_mass(receiver: Column, donor: Column) -> Column:
            rounded_up = make_state(
                donor,
                mass - receiver["size"],
                array_append(acc["winners"], receiver["identity"]),
            )
            return when(mass >= receiver["size"], rounded_up).otherwise(
                make_state(receiver, mass, acc["winners"])
            )

        residual_gains = (
            random_value * (max_mass - min_mass) < residual["mass"] - min_mass
        )
        return when(residual_gains, transfer_mass(residual, candidate)).otherwise(
            transfer_mass(candidate, residual)
        )

    def make_state(residual: Column, mass: Column, selected_ids: Column) -> Column:
        return struct(
            residual.withField("mass", mass).alias("residual"),
            selected_ids.alias("winners"),
        )

    initial_state = make_state(
        candidates[0], candidates[0]["mass"], array().cast("array<long>")
    )
    return aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, round_pair
    )
