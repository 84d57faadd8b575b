"""Detect communities in a weighted graph by modularity optimisation.

The search uses the two steps of the Louvain method (Blondel et al., 2008): moving a node and
merging two communities. Each iteration scores all moves and merges in one aggregation over the
edges, then applies a batch of whichever step type has the higher total gain.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, desc, expr, lit

from postflow.operators.graphs import add_reverse_edges
from postflow.storage import Saved, broadcast_if_small

# Fraction of the improving steps applied per iteration. Applying all would make neighbours swap.
_MOVE_PROBABILITY = 0.75


def find_communities(edges: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Return each ``node`` with its ``strength`` and ``community``, labelled by its minimum node.

    ``edges`` has one row per undirected edge, with ``src``, ``dst`` and a positive ``weight``. In
    the result, no single node move or community merge raises modularity by more than ``tolerance``.
    """
    directed_edges = Saved(add_reverse_edges(edges), total=F.sum("weight"))
    singletons = directed_edges.rows.groupBy(col("src").alias("node")).agg(
        expr("sum(weight) AS strength")
    )
    singletons = singletons.withColumn("community", concat(lit(":"), "node"))
    if not directed_edges.count:
        return singletons

    best = _CommunityAssignment(singletons, directed_edges)
    move_probability = _MOVE_PROBABILITY
    for seed in count():
        if best.is_settled(tolerance, patient=move_probability == _MOVE_PROBABILITY):
            break
        candidate = _CommunityAssignment(
            best.after_steps(move_probability, seed), directed_edges
        )
        if candidate.modularity > best.modularity:
            best, candidate, move_probability = candidate, best, _MOVE_PROBABILITY
        else:
            # The steps conflicted. Sample fewer, eventually falling back to the single best step.
            move_probability = move_probability / 3 if move_probability > 0.1 else 0.0
        candidate.discard()

    members = best.members.rows
    labels = members.groupBy("community").agg(expr("min(node) AS name"))
    labelled_members = members.join(broadcast_if_small(labels), "community")
    return labelled_members.selectExpr("node", "strength", "name AS community")


class _CommunityAssignment:
    """An assignment of nodes to communities, with its modularity and best candidate steps."""

    def __init__(self, members: DataFrame, directed_edges: Saved):
        self.members = Saved(members)
        self._steps = Saved(
            self._best_steps(directed_edges),
            modularity=expr("sum(if(merges, own_share, 0))"),
            merge_gain=expr("sum(if(merges, gain, 0))"),
            move_gain=expr("sum(if(merges, 0, gain))"),
            top_gain=F.max("gain"),
        )
        self._gains = self._steps.measures
        self.modularity: float = self._gains["modularity"]

    def is_settled(self, tolerance: float, patient: bool) -> bool:
        """Check for convergence using the best step's gain and, if ``patient``, the total gain."""
        total_gain = self._gains["merge_gain"] + self._gains["move_gain"]
        return self._gains["top_gain"] <= tolerance and not (
            patient and total_gain > 10 * tolerance
        )

    def after_steps(self, move_probability: float, seed: int) -> DataFrame:
        """Return the members after applying a sample of the moves or merges, whichever gain more.

        If ``move_probability`` is 0, only the single best step is applied.
        """
        steps = self._steps.rows.filter("gain > 0")
        if move_probability:
            is_merge = self._gains["merge_gain"] > self._gains["move_gain"]
            random_draw = f"pmod(xxhash64(mover, {seed}), 1000) / 1000"
            steps = steps.filter(
                f"merges = {is_merge} AND {random_draw} < {move_probability}"
            )
        else:
            steps = steps.orderBy(desc("gain"), "merges", "mover").limit(1)
            is_merge = steps.first().merges
        join_condition = col("community" if is_merge else "node") == col("mover")
        target = f"coalesce(target, concat({seed}, ':', node))"
        return self.members.rows.join(steps, join_condition, "left").selectExpr(
            "node", "strength", f"if(mover IS NULL, community, {target}) AS community"
        )

    def discard(self) -> None:
        self.members.discard()
        self._steps.discard()

    def _best_steps(self, directed_edges: Saved) -> DataFrame:
        """Return the best ``target`` and its ``gain`` for every ``mover`` (a node or a community).

        A null target means a new community. Merges only go from lower to higher total strength.
        """
        total = f"{directed_edges.measures['total']}D"
        members = self.members.for_join()
        community_strengths = self.members.rows.groupBy("community").agg(
            expr("sum(strength) AS size")
        )
        sources = members.selectExpr("node AS src", "strength", "community AS home")
        target_weights = (
            directed_edges.rows.join(sources, "src")
            .join(members.selectExpr("node AS dst", "community AS target"), "dst")
            .selectExpr(
                "stack(2, false, src, strength, true, home, NULL) AS (merges, mover, strength)",
                "home",
                "target",
                "weight",
            )
            .groupBy("merges", "mover", "strength", "home", "target")
            .agg(expr("sum(weight) AS weight"))
            .join(community_strengths.toDF("home", "home_size"), "home")
            .join(community_strengths.toDF("target", "target_size"), "target")
            .withColumn("strength", coalesce("strength", "home_size"))
        )
        # Modularity gain from placing a mover in the target community rather than in its own.
        other_strength = "(target_size - if(target = home, strength, 0))"
        insertion_gain = (
            f"2 * (weight / {total} - strength / {total} * {other_strength} / {total})"
        )
        is_eligible = "target != home AND (NOT merges OR (home_size, home) < (target_size, target))"
        internal_fraction = (
            f"coalesce(sum(weight) FILTER (WHERE target = home), 0) / {total}"
        )
        return (
            target_weights.selectExpr("*", f"{insertion_gain} AS worth")
            .groupBy("merges", "mover")
            .agg(
                expr(
                    f"max((worth, target)) FILTER (WHERE worth > 0 AND {is_eligible}) AS offer"
                ),
                expr(f"{internal_fraction} AS within"),
                expr(f"max(strength) / {total} AS own"),
                expr(f"max(home_size - strength) / {total} AS mates"),
            )
            .selectExpr(
                "merges",
                "mover",
                "offer.target",
                "greatest(coalesce(offer.worth, 0) - if(merges, 0, 2 * (within - own * mates)), 0)"
                " AS gain",
                "within - own * own AS own_share",
            )
        )
