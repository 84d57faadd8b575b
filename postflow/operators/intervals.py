"""Point-in-interval joins implemented with equi-joins only.

The number line is divided into cells at several levels, each sixteen times coarser than the one
below. An interval of any length spans a small, bounded number of cells, and a point probes one
cell per level in use. Intervals are half-open, from ``start`` (inclusive) to ``end`` (exclusive).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit

from postflow.operators.joins import balanced_join
from postflow.storage import Saved

# The coarsest level whose cells are no longer than the interval.
_TOP_LEVEL_SQL = "length(hex(end - start)) - 1"


def join_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """Join each point to the intervals with its key that contain it. Meant for disjoint intervals."""
    cells = (
        intervals.filter("start < end")
        .selectExpr("*", f"{_TOP_LEVEL_SQL} AS _level")
        .selectExpr(
            "*",
            "explode(sequence(start >> 4 * _level, end - 1 >> 4 * _level)) AS _cell",
        )
    )
    return _join_points_to_cells(points, cells, keys, position).filter(
        f"start <= {position} AND {position} < end"
    )


def join_coverage(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    position: str,
    *agg_exprs: Column,
) -> DataFrame:
    """Join each point to aggregates over the intervals that contain it, however many overlap.

    Intervals are tiled exactly with the coarsest cells that fit, then pre-aggregated per cell. Each
    point gets at most one row per level; aggregate these partial results to get its final value.
    """
    tiles = (
        intervals.filter("start < end")
        .selectExpr("*", f"explode(sequence(0, {_TOP_LEVEL_SQL})) AS _level")
        .selectExpr(
            "*", "-(-start >> 4 * _level) AS _low", "end >> 4 * _level AS _high"
        )
        .filter("_low < _high")
        .selectExpr(
            "*",
            "explode(array_union(sequence(_low, least(_low + 15, _high - 1)),"
            " sequence(greatest(_low, _high - 16), _high - 1))) AS _cell",
        )
        # Skip cells whose fifteen siblings are also in the interval: the parent cell covers them.
        .filter("_cell >> 4 << 4 < _low OR (_cell | 15) >= _high")
    )
    return _join_points_to_cells(
        points, tiles.groupBy(*keys, "_level", "_cell").agg(*agg_exprs), keys, position
    )


def _join_points_to_cells(
    points: DataFrame, cells: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    cell_index = Saved(cells, levels=collect_set("_level"))
    levels = sorted(cell_index.measures["levels"]) or [0]
    return (
        points.withColumn("_level", explode(lit(levels)))
        .selectExpr("*", f"{position} >> 4 * _level AS _cell")
        .transform(balanced_join, cell_index, [*keys, "_level", "_cell"])
        .drop("_level", "_cell")
    )
