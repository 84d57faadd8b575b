"""Find each member's exact top-k nodes, scored by the edge weights from the nodes it has visited.

This is the product of two sparse matrices, members by nodes and nodes by nodes. A join would yield
a row per matching visit and edge, and a group for nearly every member-node pair. Instead, the
product is split into tiles of members by target nodes, and each emits only its top k per member.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from postflow.storage import Saved

# Approximate number of visits and edges per tile. Larger inputs are split into more tiles.
TILE_VISITS = 250_000
TILE_EDGES = 2_000_000


def score_top_candidates(visits: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """Return ``member``, unvisited ``node`` and ``score`` rows that include each member's top k.

    ``visits`` has distinct pairs of ``member`` and ``node``, with nodes numbered from 0. ``edges``
    has ``src``, ``dst``, a positive weight ``pull`` and the ``bonus`` of ``dst``. A node's score is
    the sum of the edge weights from a member's visited nodes, plus its bonus once. All ties at rank
    ``k`` are returned.
    """
    saved_visits = Saved(visits, last=F.max("node"))
    saved_edges = Saved(edges, last=F.max("dst"))
    num_nodes = (
        max(saved_visits.measures["last"] or 0, saved_edges.measures["last"] or 0) + 1
    )
    num_bands = saved_visits.count // TILE_VISITS + 1
    num_blocks = saved_edges.count // TILE_EDGES + 1
    members = (
        saved_visits.rows.groupBy("member")
        .agg(expr("sort_array(collect_list(int(node))) AS own"))
        .withColumn("band", expr(f"int(pmod(xxhash64(member), {num_bands}))"))
        .withColumn("block", expr(f"explode(sequence(0, {num_blocks - 1}))"))
    )
    adjacency = (
        saved_edges.rows.groupBy("src", expr(f"int(dst % {num_blocks}) AS block"))
        .agg(expr("collect_list((int(dst) AS dst, pull, bonus)) AS out"))
        .select("src", "block", "out.dst", "out.pull", "out.bonus")
        .withColumn("band", expr(f"explode(sequence(0, {num_bands - 1}))"))
    )

    # Nested functions are pickled by value, so executors do not need this package installed.
    def score_tile(members: pa.Table, adjacency: pa.Table) -> pa.Table:
        out_edges = {}
        bonuses = np.zeros(num_nodes)
        totals = np.zeros(num_nodes)
        for src, *edge_fields in zip(
            *adjacency.select(["src", "dst", "pull", "bonus"]).columns
        ):
            dst, weights, dst_bonuses = (
                field.values.to_numpy() for field in edge_fields
            )
            out_edges[src.as_py()], bonuses[dst] = (
                dst.astype(np.intp),
                weights,
            ), dst_bonuses
        row_indices, top_nodes, top_scores = [], [], []
        for row_index, visited in enumerate(members["own"].to_pylist()):
            totals[visited], reached = np.inf, [np.empty(0, np.intp)]
            for dst, weights in filter(None, map(out_edges.get, visited)):
                partial_sums = totals[dst]
                reached.append(dst[partial_sums == 0])
                totals[dst] = partial_sums + weights
            candidates = np.concatenate(reached)
            scores = totals[candidates] + bonuses[candidates]
            totals[candidates] = totals[visited] = 0
            if len(candidates) > k:
                top_k_mask = scores >= np.partition(scores, -k)[-k]
                candidates = candidates[top_k_mask]
                scores = scores[top_k_mask]
            row_indices += [row_index] * len(candidates)
            top_nodes += candidates.tolist()
            top_scores += scores.tolist()
        return pa.table(
            {
                "member": members["member"].take(pa.array(row_indices, pa.int64())),
                "node": pa.array(top_nodes, pa.int64()),
                "score": pa.array(top_scores, pa.float64()),
            }
        )

    member_type = visits.schema["member"].dataType.simpleString()
    tiles = members.groupBy("band", "block").cogroup(adjacency.groupBy("band", "block"))
    return tiles.applyInArrow(
        score_tile, f"member {member_type}, node long, score double"
    )
