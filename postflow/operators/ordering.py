"""Window functions for groups that are too large for one task.

A plain window sorts each group in a single task. Here a group is split into blocks of consecutive
rows. Blocks are sorted in parallel, and only one summary per block is ordered across the group.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from postflow.storage import broadcast_if_small, materialize

BLOCK_BITS = 14


def block_index(column: Column | str, bits: int = BLOCK_BITS) -> Column:
    """Return the block index of an integer, with ``2 ** bits`` consecutive values per block."""
    return shiftright(column, bits)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def number_runs(
    df: DataFrame, window: WindowSpec, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Number consecutive runs of equal ``columns`` from 1, for groups that fit in one task."""
    value = struct(*columns)
    is_run_start = ~value.eqNullSafe(lag(value).over(window))
    return df.withColumn(output_col, is_run_start.cast("long")).withColumn(
        output_col, F.sum(output_col).over(window)
    )


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and ordered ``by`` a column that is unique in each group.

    ``block`` must be non-decreasing in ``by``. None of the three may be null.
    """

    keys: Sequence[str]
    by: Column | str
    block: Column

    @property
    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_block").orderBy(self.by)

    @property
    def _over_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_block")

    def sum_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the sum of ``value`` over the group's preceding rows, and the group's ``total``."""
        scanned = self._scan(df, F.sum, value)
        prefix_sum = expr("coalesce(_near, 0) + coalesce(_far, 0)")
        return scanned.withColumn(output_col, prefix_sum).drop("_near", "_far")

    def max_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the maximum ``value`` over the group's preceding rows; null for its first row."""
        scanned = self._scan(df, F.max, value)
        return scanned.withColumn(output_col, greatest("_near", "_far")).drop(
            "_near", "_far", "total"
        )

    def _scan(
        self, df: DataFrame, agg_func: Callable[..., Column], value: Column
    ) -> DataFrame:
        """Aggregate the block's earlier rows into ``_near`` and earlier blocks into ``_far``."""
        blocked = df.withColumn("_block", self.block)
        block_keys = [*self.keys, "_block"]
        block_aggregates = (
            blocked.groupBy(*block_keys)
            .agg(agg_func(value).alias("_own"))
            .select(
                *block_keys,
                agg_func("_own").over(_preceding_rows(self._over_blocks)).alias("_far"),
                agg_func("_own").over(Window.partitionBy(*self.keys)).alias("total"),
            )
        )
        local_prefix = agg_func(value).over(_preceding_rows(self._in_block))
        return (
            blocked.withColumn("_near", local_prefix)
            .join(block_aggregates, block_keys)
            .drop("_block")
        )

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the previous row's ``columns``; null for the first row."""
        value = struct(*columns)
        lagged = df.withColumn("_block", self.block).withColumns(
            {
                "previous": lag(value).over(self._in_block),
                "_closes": lead(lit(False), default=True).over(self._in_block),
            }
        )
        is_boundary = expr("previous IS NULL OR _closes")
        cross_block_lag = lag(value).over(
            Window.partitionBy(*self.keys).orderBy(self.by)
        )
        boundary_rows = lagged.filter(is_boundary).withColumn(
            "previous", coalesce("previous", cross_block_lag)
        )
        return (
            lagged.filter(~is_boundary)
            .unionByName(boundary_rows)
            .drop("_block", "_closes")
        )

    def number_runs(
        self, df: DataFrame, columns: Sequence[str], output_col: str
    ) -> DataFrame:
        """Number each group's runs of consecutive rows with equal ``columns``, starting at 1."""
        block_keys = [*self.keys, "_block"]
        blocked = df.withColumns({"_block": self.block, "_value": struct(*columns)})
        local_runs = materialize(number_runs(blocked, self._in_block, columns, "_run"))
        # A block's first run gets no new number if the previous block ended with the same value.
        continues_run = col("_first").eqNullSafe(lag("_last").over(self._over_blocks))
        cumulative_runs = expr("sum(_runs - _carries_on)").over(self._over_blocks)
        block_offsets = (
            local_runs.groupBy(*block_keys)
            .agg(
                expr("min_by(_value, _run) AS _first"),
                expr("max_by(_value, _run) AS _last"),
                expr("max(_run) AS _runs"),
            )
            .withColumn("_carries_on", continues_run.cast("long"))
            .select(*block_keys, (cumulative_runs - col("_runs")).alias("_shift"))
            .filter("_shift > 0")
        )
        return (
            local_runs.join(block_offsets, block_keys, "left")
            .withColumn(output_col, expr("_run + coalesce(_shift, 0)"))
            .drop("_block", "_value", "_run", "_shift")
        )


def number_rows(
    df: DataFrame, keys: Sequence[str], output_col: str, order: Sequence[str] = ()
) -> DataFrame:
    """Number each key's rows consecutively from 0, sorted by ``order`` if given.

    Rows are numbered within each partition and then shifted by a per-partition offset. Without
    ``order`` the rows are not shuffled at all.
    """
    if order:
        df = df.repartitionByRange(*keys, *order)
    indexed = materialize(
        df.sortWithinPartitions(*keys, *order).withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    cumulative_rows = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    partition_offsets = (
        indexed.groupBy(*keys, "_slice")
        .agg(expr("count(*) AS _rows"), expr("max(_serial) + 1 AS _end"))
        .select(*keys, "_slice", (cumulative_rows - col("_end")).alias("_shift"))
    )
    return (
        indexed.join(broadcast_if_small(partition_offsets), [*keys, "_slice"])
        .withColumn(output_col, expr("_serial + _shift"))
        .drop("_slice", "_serial", "_shift")
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: dict[str, str],
    bits: int = BLOCK_BITS,
) -> DataFrame:
    """Return exact order statistics of an integer column per key, with the row count in ``total``.

    ``ranks`` maps each output column to a 1-based rank, as a SQL expression over ``total``.
    """
    counts = df.groupBy(*keys, value_col).agg(expr("count(*) AS _rows"))
    ordering = Ordering(keys, value_col, block_index(value_col, bits))
    agg_exprs = [
        expr(f"max({value_col}) FILTER (WHERE _below < {rank}) AS {name}")
        for name, rank in ranks.items()
    ]
    ranked = ordering.sum_before(counts, col("_rows"), "_below")
    return ranked.groupBy(*keys, "total").agg(*agg_exprs)
