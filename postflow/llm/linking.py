"""Tiled pairwise comparison and connected-component helpers for both near-duplicate operators."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from postflow.operators.graphs import connected_components
from postflow.operators.joins import balanced_join

# Approximate maximum number of rows on each side of a tile.
TILE_ROWS = 1024


def compare_in_tiles(
    members: DataFrame,
    nodes: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare each pair of ``left`` and ``right`` members of a ``group`` in exactly one tile.

    ``members`` has these three columns plus ``node`` and ``load``, the row's relative cost (1 for a
    typical row). Both sides of a large group are split into buckets so that no task holds more than
    two buckets. The columns of ``nodes`` are joined only after bucketing. ``compare`` is called
    once per tile; see :func:`get_tile_sides`.
    """
    bucket_counts = members.groupBy("group").agg(
        expr(f"int(ceil(sum(load) FILTER (WHERE left) / {TILE_ROWS})) AS lefts"),
        expr(f"int(ceil(sum(load) FILTER (WHERE right) / {TILE_ROWS})) AS rights"),
        expr("count(*) AS size"),
    )
    groups_with_pairs = bucket_counts.filter(
        "lefts > 0 AND rights > 0 AND size > 1"
    ).drop("size")
    bucket_columns = {
        "own_i": expr("if(left, pmod(hash(node), lefts), -1)"),
        "own_j": expr("if(right, pmod(hash(node), rights), -1)"),
    }
    tiles_expr = """inline(array_union(
        if(left, transform(sequence(0, rights - 1), j -> (own_i AS i, j AS j)), array()),
        if(right, transform(sequence(0, lefts - 1), i -> (i AS i, own_j AS j)), array())
    ))"""
    return (
        balanced_join(members, groups_with_pairs, "group")
        .withColumns(bucket_columns)
        .join(nodes, "node")
        .selectExpr("*", tiles_expr)
        .withColumns({"on_left": expr("i = own_i"), "on_right": expr("j = own_j")})
        .drop("load", "lefts", "rights", *bucket_columns)
        .groupBy("group", "i", "j")
        .applyInArrow(lambda tile: compare(tile), schema)
    )


def get_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides."""
    return np.flatnonzero(tile["on_left"].to_numpy()), np.flatnonzero(
        tile["on_right"].to_numpy()
    )


def find_tile_components(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each node in a tile to the smallest node in its connected component.

    ``src`` and ``dst`` are the row indices of each edge's endpoints. The result preserves
    connectivity with at most one edge per node.
    """
    order = np.argsort(nodes)
    ranks = np.argsort(order)
    roots = np.arange(len(nodes))
    src, dst = ranks[src], ranks[dst]
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return nodes[order[roots[ranks]]]


def assign_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace each node's ``least`` value with the minimum over its connected component."""
    labelled = nodes.join(connected_components(edges), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    component_mins = labelled.groupBy("component").agg(F.min("least").alias("least"))
    return balanced_join(labelled.drop("least"), component_mins, "component").drop(
        "component"
    )
