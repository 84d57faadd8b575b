"""Helpers for topic offsets and the offset ranges that consumers have committed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postflow.operators.ordering import Ordering, block_index
from postflow.schemas import PARTITION


def log_order() -> Ordering:
    """Order each partition by offset. Offsets are unique, so every block fits in one task."""
    return Ordering(PARTITION, "msg_offset", block_index("msg_offset"))


def get_offset_bounds(records: DataFrame) -> DataFrame:
    """Return the ``lowest`` and ``highest`` offset of each partition."""
    return records.groupBy(*PARTITION).agg(
        expr("min(msg_offset) AS lowest"), expr("max(msg_offset) AS highest")
    )


def filter_committed(batches: DataFrame) -> DataFrame:
    """Keep the progress log rows that advanced a consumer's offset: written or failed batches."""
    return batches.filter("outcome IN ('written', 'failed')")


def get_committed_intervals(batches: DataFrame) -> DataFrame:
    """Return the committed batches with their offset range as ``start`` and ``end`` columns."""
    return filter_committed(batches).withColumnsRenamed(
        {"from_offset": "start", "until_offset": "end"}
    )
