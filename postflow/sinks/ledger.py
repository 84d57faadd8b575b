"""Event history partitioned by day, for views that need a lookback without a watermark."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr

from postflow.functions.clock import DAY, MICROS_PER_SECOND
from postflow.operators.joins import balanced_join
from postflow.operators.sliding import SlidingWindow
from postflow.storage import Folder, Saved, commit_once, empty_frame, observe_metrics

DAY_MICROS = DAY * MICROS_PER_SECOND
MAX_PERIODS = 64


def epoch_day_sql(micros_expr: str) -> str:
    return f"(({micros_expr}) - pmod({micros_expr}, {DAY_MICROS})) div {DAY_MICROS}"


def day_ranges(start_expr: str, end_expr: str) -> Column:
    """Build an aggregate that collects the distinct epoch-day ranges spanned by the intervals."""
    return expr(
        f"collect_set(array({epoch_day_sql(start_expr)}, {epoch_day_sql(end_expr)}))"
    )


def overlaps_days(
    start_expr: str, end_expr: str, ranges: Iterable[tuple[int, int]]
) -> str:
    """Build a data-skipping SQL predicate for intervals that overlap any of the day ranges."""
    merged_ranges: list[list[int]] = []
    for first_day, last_day in sorted(ranges):
        if merged_ranges and first_day <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], last_day + 1)
        else:
            merged_ranges.append([first_day, last_day + 1])
    # With too many disjoint ranges, use one covering range to keep the predicate short.
    if len(merged_ranges) > MAX_PERIODS:
        merged_ranges = [[merged_ranges[0][0], merged_ranges[-1][1]]]
    predicates = (
        f"{end_expr} >= {lo * DAY_MICROS} AND {start_expr} < {hi * DAY_MICROS}"
        for lo, hi in merged_ranges
    )
    return " OR ".join(predicates) or "false"


class EventLedger:
    """An append-only log of a view's events, with event time in microseconds in column ``at``.

    A watermark would bound state by dropping late rows. These views persist their events to files
    instead, and read back only the day partitions that a batch affects. Files are never rewritten.
    """

    def __init__(self, folder: Folder, schema: str):
        self._folder, self._schema = folder, schema

    def append(self, batch_id: int, events_df: DataFrame) -> DataFrame:
        """Append a batch and return its events. A replay after a crash adds only missing days."""
        partitioned_df = events_df.selectExpr(
            "*", f"{epoch_day_sql('at')} AS day"
        ).hint("rebalance", "day")
        observed_df, observation = observe_metrics(
            partitioned_df, days=collect_set("day")
        )
        commit_once(
            observed_df, self._folder, f"batch={batch_id}", partition_by=["day"]
        )
        paths = [
            f"{self._folder}/day={day}/batch={batch_id}"
            for day in observation.get["days"]
        ]
        if not paths:
            return empty_frame(self._folder.spark, self._schema)
        return self._folder.spark.read.schema(self._schema).parquet(*paths)

    def before(self, batch_id: int, ranges: Iterable[tuple[int, int]]) -> DataFrame:
        """Read events from batches before ``batch_id`` within the given inclusive day ranges."""
        partition_names = {
            f"day={day}"
            for first_day, last_day in ranges
            for day in range(first_day, last_day + 1)
        }
        paths = [
            f"{self._folder}/{name}"
            for name in self._folder.names()
            if name in partition_names
        ]
        if not paths or batch_id == 0:
            return empty_frame(self._folder.spark, self._schema)
        reader = self._folder.spark.read.schema(f"{self._schema}, day long, batch long")
        events_df = reader.option("basePath", self._folder.path).parquet(*paths)
        return events_df.filter(col("batch") < batch_id).drop("day", "batch")

    def with_neighbours(
        self, batch_id: int, events_df: DataFrame, window: SlidingWindow
    ) -> DataFrame:
        """Append a batch and return new and prior events, exploded into the affected buckets."""
        new_events_df = window.spread(self.append(batch_id, events_df))
        if batch_id == 0:
            return new_events_df
        day_ranges_agg = day_ranges(
            f"cell * {window.length} - {window.before}",
            f"(cell + 1) * {window.length} - 1 + {window.after}",
        )
        affected_buckets = Saved(
            new_events_df.select(*window.cell).distinct(), days=day_ranges_agg
        )
        history_df = window.spread(
            self.before(batch_id, affected_buckets.measures["days"])
        )
        return new_events_df.unionByName(
            balanced_join(history_df, affected_buckets, window.cell, "left_semi")
        )
