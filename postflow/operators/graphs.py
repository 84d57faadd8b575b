"""Connected components and PageRank using joins and aggregations on ``src``/``dst`` edge tables.

Every step is checkpointed to shared storage, so lineage stays short and losing an executor only
recomputes one step.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from postflow.operators.joins import balanced_join
from postflow.storage import Saved

DAMPING = 0.85

# Number of PageRank iterations between checkpoints, where convergence is also checked.
CHECKPOINT_INTERVAL = 12

# If a node has more outgoing edges than this, they are salted across several tasks.
EDGES_PER_LANE = 1_000_000


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, preserving any other columns."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *other_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with a representative node of its ``component``.

    Randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the minimum hash, so the graph shrinks by a constant factor per iteration, even for a path.
    The first iteration only follows edges from ``dst`` to ``src``, contracting stars in one pass.
    """
    graph = Saved(edges.select("src", "dst"))
    mappings = []
    while graph.count or not mappings:
        rank_template = f"(xxhash64({{0}}, {len(mappings)}) AS rank, {{0}} AS node)"
        src_rank = rank_template.format("src")
        dst_rank = rank_template.format("dst")
        candidate = f"least({src_rank}, {dst_rank})" if mappings else src_rank
        endpoints = graph.rows.selectExpr(
            "explode(array(src, dst)) AS node", f"{candidate} AS offered"
        )
        mapping = Saved(
            endpoints.groupBy("node").agg(expr("min(offered).node AS component"))
        )
        contracted = Saved(
            balanced_join(graph.rows, mapping.renamed("src", "one"), "src")
            .transform(balanced_join, mapping.renamed("dst", "other"), "dst")
            .filter("one != other")
            .selectExpr("least(one, other) AS src", "greatest(one, other) AS dst")
            .distinct()
        )
        graph.discard()
        graph = contracted
        mappings.append(mapping)

    # Propagate labels back from the smallest graph: each node inherits its representative's label.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.renamed("component", "final")
        joined = balanced_join(mapping.rows, final_labels, "component", "left")
        labels = Saved(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels.rows


def page_rank(edges: DataFrame, tolerance: float = 0.0004) -> DataFrame:
    """Return each ``node`` and its ``rank``, given edges with a ``weight``. The ranks sum to 1.

    Dangling nodes distribute their rank uniformly over all nodes. That only scales the solution,
    so the iteration is ``x = 1 + DAMPING * inflow(x)``, normalised once at the end. Rank trapped
    in cycles converges slowest, at a known rate, so it is extrapolated after every checkpoint
    (Haveliwala et al., 2003).

    Iteration stops once the relative error of every ``x`` is within ``tolerance``, which bounds
    that of every rank by twice the tolerance. The error has two upper bounds: the last iteration's
    maximum absolute change, and its maximum relative change times a bound on the mean length of
    the paths into a node.
    """
    transitions = Saved(_build_transition_edges(edges), lanes=F.max("lane") + 1)
    ranks = Saved(
        transitions.rows.groupBy(col("src").alias("node")).agg(
            expr("1D AS x"), expr("1D AS x_start"), expr("max(lane) AS last_lane")
        )
    )
    path_length = math.log(ranks.count + 1, 1 / DAMPING) + 1 / (1 - DAMPING)
    error_bound = (
        f"least(max(abs(x - x_before)), {path_length}D * max(abs(1 - x_before / x)))"
    )
    extrapolation_factor = 1 / (DAMPING**-CHECKPOINT_INTERVAL - 1)
    extrapolated = expr(f"x + {extrapolation_factor}D * (x - x_start)")
    while True:
        current = ranks.rows.withColumns({"x": extrapolated, "x_start": extrapolated})
        for _ in range(CHECKPOINT_INTERVAL):
            current = _propagate_ranks(current, transitions)
        next_ranks = Saved(current, error=expr(error_bound), total=F.sum("x"))
        ranks.discard()
        ranks = next_ranks
        if (ranks.measures["error"] or 0) <= tolerance:
            total = lit(ranks.measures["total"]).cast("double")
            return ranks.rows.select("node", (col("x") / total).alias("rank"))


def _propagate_ranks(ranks: DataFrame, transitions: Saved) -> DataFrame:
    """Propagate each node's rank along its edges. Its self-loop carries its own state forward."""
    src_ranks = ranks.withColumnRenamed("node", "src")
    join_keys = ["src"]
    if (transitions.measures["lanes"] or 1) > 1:
        src_ranks = src_ranks.selectExpr(
            "*", "explode(sequence(0L, last_lane)) AS lane"
        )
        join_keys.append("lane")
    return (
        src_ranks.join(transitions.for_join(), join_keys)
        .groupBy(col("dst").alias("node"))
        .agg(
            expr("1 + sum(x * share) AS x"),
            expr("max(if(share = 0, x, NULL)) AS x_before"),
            expr("max(if(share = 0, x_start, NULL)) AS x_start"),
            expr("max(if(share = 0, last_lane, NULL)) AS last_lane"),
        )
    )


def _build_transition_edges(edges: DataFrame) -> DataFrame:
    """Compute each edge's damped ``share`` and add zero-share self-loops so no node is dropped."""
    outgoing = edges.groupBy("src").agg(
        expr("sum(weight) AS sent"),
        expr(f"(count(*) - 1) div {EDGES_PER_LANE} + 1 AS lanes"),
    )
    transitions = balanced_join(edges, outgoing, "src").selectExpr(
        "src",
        "dst",
        f"{DAMPING}D * weight / sent AS share",
        "pmod(xxhash64(dst), lanes) AS lane",
    )
    nodes = edges.selectExpr("explode(array(src, dst)) AS src").distinct()
    return transitions.unionByName(
        nodes.selectExpr("src", "src AS dst", "0D AS share", "0L AS lane")
    )
