"""Compute per-event sliding window totals without a self-join."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit

# Longer cells replicate fewer events; shorter ones spread a hot key over more tasks.
WINDOWS_PER_CELL = 4


@dataclass(frozen=True)
class SlidingWindow:
    """A window per ``key``, from ``at - before`` to ``at + after`` for an event at time ``at``.

    Times are in microseconds and are bucketed into cells a few windows long. Events near a boundary
    are replicated to the adjacent cell. Cells are independent, so a hot key spreads over many
    tasks, and a late event requires recomputing only its own cells.
    """

    key: str
    before: int = 0
    after: int = 0

    @property
    def length(self) -> int:
        return WINDOWS_PER_CELL * (self.before + self.after + 1)

    @property
    def cell(self) -> list[str]:
        return [self.key, "cell"]

    def _cell_of(self, time_sql: str) -> str:
        return f"({time_sql} - pmod({time_sql}, {self.length})) div {self.length}"

    def spread(self, events: DataFrame) -> DataFrame:
        """Replicate each event to every ``cell`` with a window that can contain it."""
        first_cell = self._cell_of(f"at - {self.after}")
        last_cell = self._cell_of(f"at + {self.before}")
        return events.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cell"
        )

    def totals(self, events: DataFrame) -> DataFrame:
        """Add each window's ``total`` of ``weight`` and its ``earliest`` time with positive weight.

        ``events`` is the output of :meth:`spread`, aggregated to one row per cell and ``at``.
        Replicas are dropped from the result. Both columns use expanding window frames, so the work
        is linear in the cell size.
        """
        start = Window.unboundedPreceding
        cell_window = Window.partitionBy(*self.cell)
        sum_through_end = F.sum("weight").over(
            cell_window.orderBy("at").rangeBetween(start, self.after)
        )
        sum_before_start = F.sum("weight").over(
            cell_window.orderBy("at").rangeBetween(start, -self.before - 1)
        )
        descending_window = cell_window.orderBy(desc("at")).rangeBetween(
            start, self.before
        )
        return (
            events.withColumns(
                {
                    "total": sum_through_end - coalesce(sum_before_start, lit(0)),
                    "earliest": expr("min(if(weight > 0, at, NULL))").over(
                        descending_window
                    ),
                }
            )
            .filter(f"cell = {self._cell_of('at')}")
            .withColumn("earliest", expr("if(total > 0, earliest, NULL)"))
        )
