"""Exact set-overlap join: find the pairs of members that share at least two tokens.

A self-join on token is quadratic in the frequency of the most common token. Prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006) avoids that: with tokens ordered by frequency, the rarer of two
shared tokens cannot be either member's most frequent token. Each member's most frequent token is
therefore excluded from candidate generation, and is only looked up to verify the candidate pairs.
A token shared by every member, such as a bot that posts in all channels, is never expanded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from postflow.operators.joins import balanced_join
from postflow.storage import Saved, materialize

# Members that share a token are compared in tiles of about TILE x TILE rows.
TILE = 256


def find_overlapping_pairs(
    member_tokens: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Return pairs ``first`` < ``second`` with their ``shared`` token count, if it is at least two.

    ``member_tokens`` has one row per ``member`` and ``token``. To count tokens conditionally,
    provide one row per member, token and ``cell``, and pass ``condition``: a token is shared if two
    rows ``a`` and ``b`` in the same cell satisfy it. The input is scanned several times.
    """
    if condition is None:
        member_tokens = member_tokens.withColumn("cell", lit(0))
        condition = lit(True)
        count_sql = "count(*)"
    else:
        count_sql = "count(DISTINCT token)"
    weighted_tokens = Saved(_with_cell_sizes(member_tokens))
    top_tokens = (
        weighted_tokens.rows.groupBy("member")
        .agg(
            expr("max((weight, token)) AS top"),
            expr("min((weight, token)) AS bottom"),
            expr("count(*) AS held"),
        )
        .filter("top != bottom")
        .drop("bottom")
    )
    prefix_tokens = balanced_join(weighted_tokens.rows, top_tokens, "member").filter(
        "token != top.token"
    )
    pair_sql = "(a.held, a.member), (b.held, b.member)"
    candidates = (
        _self_join_by_cell(prefix_tokens)
        .filter(condition)
        .groupBy(
            expr(f"least({pair_sql}).member AS quiet"),
            expr(f"greatest({pair_sql}).member AS busy"),
            # Of the two members' most frequent tokens, only the rarer one can be shared.
            expr("least(a.top, b.top).token AS left_out"),
        )
        .agg(expr(f"{count_sql} AS light_tokens"))
    )
    # Unless the tokens can be broadcast, the lookups scan the candidate pairs more than once.
    if not weighted_tokens.is_small:
        candidates = materialize(candidates)
    # Join the member with fewer rows first, so the larger one's cells do not fan out to every pair.
    smaller_side = weighted_tokens.nested(
        "a", quiet="member", left_out="token", cell="cell"
    )
    larger_side = weighted_tokens.nested(
        "b", busy="member", left_out="token", cell="cell"
    )
    return (
        balanced_join(candidates, smaller_side, ["quiet", "left_out"], "left")
        .transform(balanced_join, larger_side, ["busy", "left_out", "cell"], "left")
        .withColumn(
            "heavy_token", when(col("b").isNotNull() & condition, 1).otherwise(0)
        )
        .groupBy(
            expr("least(quiet, busy) AS first"), expr("greatest(quiet, busy) AS second")
        )
        .agg(expr("max(light_tokens + heavy_token) AS shared"))
        .filter("shared >= 2")
    )


def _with_cell_sizes(member_tokens: DataFrame) -> DataFrame:
    """Add the cell size and the token's maximum cell size (``weight``). Drop single-row cells."""
    cell_sizes = (
        member_tokens.groupBy("token", "cell")
        .agg(expr("count(*) AS crowd"))
        .filter("crowd > 1")
        .selectExpr("*", "max(crowd) OVER (PARTITION BY token) AS weight")
    )
    return balanced_join(member_tokens, cell_sizes, ["token", "cell"])


def _self_join_by_cell(df: DataFrame) -> DataFrame:
    """Pair rows ``a`` and ``b`` of different members in the same cell, emitting each pair once."""
    banded = df.selectExpr("*", f"(crowd - 1) div {TILE} + 1 AS bands").selectExpr(
        "*", "pmod(xxhash64(member), bands) AS band"
    )
    a = banded.selectExpr(
        "*", "band AS low", "explode(sequence(band, bands - 1)) AS high"
    )
    b = banded.selectExpr("*", "explode(sequence(0L, band)) AS low", "band AS high")
    return (
        a.alias("a")
        .join(b.alias("b").hint("merge"), ["token", "cell", "low", "high"])
        .filter("low < high OR a.member < b.member")
    )
