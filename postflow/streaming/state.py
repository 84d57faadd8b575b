"""Stateful operators whose state is stored in the stream's checkpoint."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, spark_partition_id


def deduplicate_stream(
    df: DataFrame, *keys: Column | str, forget_after: str | None = None
) -> DataFrame:
    """Keep the first row per key, however late duplicates arrive. Key comparison is null-safe.

    Spark's streaming deduplication shuffles all duplicates of a key to one task. To limit skew, a
    first pass salted by input partition ID reduces them to one per partition. Only the keys are
    kept in state, never the full row.

    ``forget_after``, an interval such as ``7 days``, sets a state TTL at the cost of letting
    later duplicates through. It uses processing time, so no row is ever dropped as late data.
    """
    key_names = [f"_identity_{i}" for i in range(len(keys))]
    key_cols = (col(key) if isinstance(key, str) else key for key in keys)
    keyed_df = df.withColumns(
        {**dict(zip(key_names, key_cols)), "_salt": spark_partition_id()}
    )
    if forget_after is None:
        deduped_df = keyed_df.dropDuplicates([*key_names, "_salt"]).dropDuplicates(
            key_names
        )
    else:
        deduped_df = (
            keyed_df.withColumn("_read_at", current_timestamp())
            .withWatermark("_read_at", forget_after)
            .dropDuplicatesWithinWatermark([*key_names, "_salt"])
            .dropDuplicatesWithinWatermark(key_names)
        )
    return deduped_df.select(*df.columns)
