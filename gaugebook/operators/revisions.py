"""Change data capture (CDC) for inserted, corrected and deleted readings.

Updates to a reading are ordered by ``issued_at`` and then ``update_id``, never by arrival order. Updates with
an incomplete reading key are ignored, and duplicate updates have no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, xxhash64, year

from gaugebook.operators.joins import sparse_lookup_join
from gaugebook.operators.ranking import with_position_and_next_value
from gaugebook.operators.sieve import split_candidate_duplicates
from gaugebook.schemas import DAILY_FIELDS, READING_KEY

_VERSION_ORDER = ("issued_at", "update_id")
_SIDES = ("stored", "delivered")


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each reading, including deletes. Supports batch and streaming input."""
    payload_cols = [
        name for name in updates.columns if name not in (*READING_KEY, *_VERSION_ORDER)
    ]
    return (
        updates.dropna(subset=READING_KEY)
        .groupBy(*READING_KEY)
        .agg(F.max(struct(*_VERSION_ORDER, *payload_cols)).alias("latest"))
        .select(*READING_KEY, "latest.*")
    )


def updates_to_observations(latest_df: DataFrame) -> DataFrame:
    """Convert the latest updates to observations, dropping deletes and deriving ``file_year`` from ``obs_date``."""
    return latest_df.filter("NOT is_delete").withColumn("file_year", year("obs_date"))


def find_changed_rows(observations: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the distinct rows that the latest updates remove or add, excluding rows with no net change.

    A reading may be stored in a later file than its date suggests, so all observations are scanned,
    but only matching rows are processed further.
    """
    matched_df = sparse_lookup_join(
        observations, latest_df.select(*READING_KEY), READING_KEY, "semi"
    )
    removed_df = matched_df.withColumn("change", lit(-1))
    added_df = updates_to_observations(latest_df).select(
        *observations.columns, lit(1).alias("change")
    )
    net_changes = (
        removed_df.unionByName(added_df)
        .groupBy(*observations.columns)
        .agg(F.sum("change").alias("change"))
    )
    return net_changes.filter("change != 0").drop("change")


def diff_observations(stored_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Return the readings whose row sets differ between the inputs, with each side's row count and values.

    A reading with only one row across both inputs needs no comparison and is not shuffled.
    Both inputs are scanned several times.
    """
    sides = zip(_SIDES, (stored_df, delivered_df))
    tagged_dfs = (
        df.select(*DAILY_FIELDS.names, lit(side).alias("side")) for side, df in sides
    )
    candidate_duplicates, unique_df = split_candidate_duplicates(
        DataFrame.union(*tagged_dfs), READING_KEY
    )
    values_expr = "IF(obs_value IS NULL, array(), array(coalesce(obs_value, 0)))"
    one_sided_changes = unique_df.selectExpr(
        *READING_KEY,
        "IF(side = 'stored', 'removed', 'added') AS change_type",
        *(f"bigint(side = '{side}') AS {side}_rows" for side in _SIDES),
        *(
            f"IF(side = '{side}', {values_expr}, array()) AS {side}_values"
            for side in _SIDES
        ),
    )
    return _compare_sides(candidate_duplicates).unionByName(one_sided_changes)


def _compare_sides(df: DataFrame) -> DataFrame:
    """Compute the ``diff_observations`` result for readings with any number of rows, each tagged with its ``side``."""
    side_counts = (count_if(col("side") == side).alias(side) for side in _SIDES)
    row_counts = df.groupBy(*DAILY_FIELDS.names).agg(*side_counts)
    agg_exprs = {
        **{f"{side}_rows": f"sum({side})" for side in _SIDES},
        **{
            f"{side}_values": f"sort_array(collect_set(IF({side} > 0, obs_value, NULL)))"
            for side in _SIDES
        },
    }
    change_type_expr = "CASE WHEN stored_rows = 0 THEN 'added' WHEN delivered_rows = 0 THEN 'removed' ELSE 'changed' END"
    # Spark sorts rows for collect_set, and a leading hash sorts much faster than similar station ids.
    return (
        row_counts.groupBy(xxhash64(*READING_KEY), *READING_KEY)
        .agg(
            expr("bool_or(stored = 0 OR delivered = 0)").alias("differs"),
            *(expr(agg_expr).alias(name) for name, agg_expr in agg_exprs.items()),
        )
        .filter("differs")
        .selectExpr(*READING_KEY, f"{change_type_expr} AS change_type", *agg_exprs)
    )


def apply_updates(observations: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Apply the latest upserts and deletes to the observations. This operation is idempotent."""
    unchanged_df = sparse_lookup_join(
        observations, latest_df.select(*READING_KEY), READING_KEY, "anti"
    )
    return unchanged_df.select(*observations.columns).union(
        updates_to_observations(latest_df).select(*observations.columns)
    )


def revision_history(updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each updated reading, with version numbers and validity periods."""
    versions = updates.dropna(subset=READING_KEY).select(
        *READING_KEY, *_VERSION_ORDER, "is_delete", "obs_value"
    )
    return with_position_and_next_value(
        versions.distinct(), READING_KEY, _VERSION_ORDER, "issued_at"
    ).selectExpr(
        "update_id",
        *READING_KEY,
        "int(position) AS version_no",
        "is_delete",
        "obs_value",
        "issued_at AS valid_from",
        "next_value AS valid_to",
        "next_value IS NULL AND NOT is_delete AS is_current",
    )
