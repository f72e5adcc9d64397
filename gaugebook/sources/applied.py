"""Log of the updates already applied to a stored table. Update ids are stored as bitmasks."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, zeroifnull

from gaugebook.functions.masks import id_bit, id_mask_index, bitmask_agg
from gaugebook.operators.joins import lookup_join
from gaugebook.sources.storage import Folder

# Marker file that points to the active log.
_CURRENT_MARKER = "_applied/_CURRENT"


def filter_unapplied_updates(updates: DataFrame, table_path: str) -> DataFrame:
    """Return the updates not yet recorded as applied to the table."""
    log_dir = _applied_log_folder(updates.sparkSession, table_path)
    if not log_dir.exists(""):
        return updates
    masks = updates.sparkSession.read.schema("id_word long, ids long").parquet(
        log_dir.path
    )
    masks = masks.groupBy("id_word").agg(bit_or("ids").alias("ids"))
    joined = lookup_join(
        updates.withColumn("id_word", id_mask_index("update_id")), masks, ["id_word"]
    )
    return joined.filter(
        zeroifnull(id_bit("update_id").bitwiseAND(col("ids"))) == 0
    ).select(*updates.columns)


def record_applied_updates(updates: DataFrame, table_path: str) -> None:
    """Record updates as applied after the table is written. If the job fails before this, a rerun reapplies them."""
    masks = updates.groupBy(id_mask_index("update_id").alias("id_word")).agg(
        bitmask_agg(id_bit("update_id")).alias("ids")
    )
    masks.write.mode("append").parquet(
        _applied_log_folder(updates.sparkSession, table_path).path
    )


def reset_applied_updates(spark: SparkSession, table_path: str) -> None:
    """Start a new, empty log. Call this before overwriting rows with data that may lack earlier corrections."""
    Folder(spark, table_path).mark(_CURRENT_MARKER, uuid.uuid4().hex)


def _applied_log_folder(spark: SparkSession, table_path: str) -> Folder:
    return Folder(
        spark,
        f"{table_path}/_applied/masks-{Folder(spark, table_path).note(_CURRENT_MARKER)}",
    )
