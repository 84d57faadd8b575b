"""Many-to-one joins that stay balanced regardless of key skew.

Adaptive query execution only splits a hot key if the next operator does not rely on the join's
partitioning. It does not help a join followed by an aggregation or a window on the join key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit, pmod, xxhash64

from postflow.storage import Saved

NUM_BUCKETS = 1 << 16

# Rows per salt value, as a multiple of the mean bucket size. Replication adds at most 25% to a side.
LANE_SHARES = 4


def balanced_join(
    rows: DataFrame,
    side: DataFrame | Saved,
    on: str | Sequence[str],
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``side`` with few rows per key. ``how`` must be inner or a left join type.

    A small ``side`` is broadcast. Otherwise join keys are hashed to buckets, the rows of each skewed
    bucket are salted, and the matching bucket of ``side`` is replicated for every salt value.

    Detecting skew takes an extra pass over ``rows``, so streaming input is joined without salting.
    That pass is skipped if ``counted_in`` names a column of ``side`` with the row count per key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    saved_side = side if isinstance(side, Saved) else Saved(side)
    if saved_side.is_small or rows.isStreaming:
        return rows.join(saved_side.for_join(), join_keys, how)

    bucket = pmod(xxhash64(*join_keys), lit(NUM_BUCKETS)).alias("_bucket")
    count_source, count_expr = (
        (saved_side.rows, F.sum(counted_in)) if counted_in else (rows, count("*"))
    )
    bucket_sizes = Saved(
        count_source.groupBy(bucket).agg(count_expr.alias("count")),
        total=F.sum("count"),
    )
    rows_per_salt = (
        LANE_SHARES * (bucket_sizes.measures["total"] or 0) // NUM_BUCKETS + 1
    )
    salt_counts = bucket_sizes.rows.selectExpr(
        "_bucket", f"int(ceil(count / {rows_per_salt})) AS _lanes"
    )
    # Safe to broadcast: it always has fewer than NUM_BUCKETS rows.
    skewed_buckets = broadcast(salt_counts.filter("_lanes > 1"))

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = (
            df.select("*", bucket)
            .join(skewed_buckets, "_bucket", "left")
            .fillna(1, "_lanes")
        )
        return with_salt_counts.withColumn("_lane", expr(salt_sql)).drop(
            "_bucket", "_lanes"
        )

    # Salting by partition id spreads even identical rows and is deterministic across task retries.
    salted_rows = add_salt(rows, "spark_partition_id() % _lanes")
    replicated_side = add_salt(saved_side.rows, "explode(sequence(0, _lanes - 1))")
    return salted_rows.join(replicated_side, [*join_keys, "_lane"], how).drop("_lane")
