"""Select the top rows per group. Each task reduces its rows locally, so hot keys stay cheap."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from postflow.storage import broadcast_if_small

# Keys with more rows than this are pre-aggregated map-side before being shuffled to one task.
CROWD = 1_000


def greatest_row(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's maximum row by ``order``. Nulls sort lowest, and strings by code point."""
    return _pick_row_per_key(F.max, rows, keys, order)


def greatest_row_in_ranges(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like :func:`greatest_row`, but its single shuffle range-partitions the result by key.

    The input is scanned several times.
    """
    hot_keys = broadcast_if_small(
        rows.groupBy(*keys).count().filter(col("count") > CROWD).select(*keys)
    )
    pre_aggregated = greatest_row(
        rows.join(hot_keys, list(keys), "left_semi"), keys, order
    )
    candidates = rows.join(hot_keys, list(keys), "left_anti").unionByName(
        pre_aggregated
    )
    return greatest_row(candidates.repartitionByRange(*keys), keys, order)


def min_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's minimum row, using the same ordering as :func:`greatest_row`."""
    return _pick_row_per_key(F.min, rows, keys, order)


def _pick_row_per_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    selected_row = agg_func(struct(*order, *other_columns)).alias("_row")
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "_row.*")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each key's first ``n`` rows, with a 1-based row number in ``place``.

    Spark applies the limit before the shuffle too, so a task sends at most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)
