"""Detect coordinated posting and rank author influence based on shared titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from postflow.functions.clock import MICROS_PER_SECOND, MINUTE, time_bucket
from postflow.functions.text import content_hash, normalise_text
from postflow.operators.codec import flatten
from postflow.operators.graphs import add_reverse_edges, connected_components, page_rank
from postflow.operators.joins import balanced_join
from postflow.operators.overlap import find_overlapping_pairs
from postflow.plans.reports.titles import get_titled_posts
from postflow.sources.tables import read_table
from postflow.storage import materialize

COORDINATION_WINDOW_SECONDS = 10 * MINUTE


def build_title_spans(feed_posts: DataFrame, window_seconds: int) -> DataFrame:
    """Build one time span per author (``member``), title (``token``) and time bucket (``slot``).

    Buckets are ``window_seconds`` long. For a given title, a span matches all others in its bucket,
    and matches one in the next bucket if its ``ahead`` is at least that span's ``back``. Both
    bounds are clamped to the range that affects matching, so spans with the same matches compare
    equal. Spans with no other span in the same or an adjacent bucket are dropped.
    """
    spans = materialize(
        flatten(feed_posts)
        .select(
            col("author").alias("member"),
            normalise_text("title").alias("token"),
            "created_at",
        )
        .filter("member IS NOT NULL AND token != ''")
        .withColumn("token", content_hash("token"))
        .groupBy(
            "member", "token", time_bucket("created_at", window_seconds).alias("slot")
        )
        .agg(
            expr(
                f"unix_micros(min(created_at)) - {window_seconds * MICROS_PER_SECOND} AS back"
            ),
            expr("unix_micros(max(created_at)) AS ahead"),
        )
    )
    neighbour_bounds = (
        spans.groupBy("token", "slot")
        .agg(
            expr("count(*) AS spans"),
            expr("(min(back) AS low, max(back) AS high) AS backs"),
            expr("(min(ahead) AS low, max(ahead) + 1 AS high) AS aheads"),
        )
        .selectExpr("*", "explode(array(-1, 0, 1)) AS step")
        .groupBy("token", expr("slot - step AS slot"))
        .agg(
            expr("max(aheads) FILTER (WHERE step = -1) AS before"),
            expr("max(aheads) FILTER (WHERE step = 0) AS own"),
            expr("max(backs) FILTER (WHERE step = 1) AS after"),
            expr("sum(spans) AS spans"),
        )
        .filter("own IS NOT NULL AND spans > 1")
    )

    def clamp(value: str, low: str, high: str) -> str:
        return f"least(greatest({value}, {low}), {high})"

    lower, upper = (
        clamp(f"after.{bound}", "own.low", "own.high") for bound in ("low", "high")
    )
    return balanced_join(spans, neighbour_bounds, ["token", "slot"]).selectExpr(
        "member",
        "token",
        "slot",
        f"if(before IS NULL, 0, {clamp('back', 'before.low', 'before.high')}) AS back",
        f"if(after IS NULL, 0, {clamp('ahead', f'{lower} - 1', upper)}) AS ahead",
    )


def _group_equivalent_authors(spans: DataFrame) -> DataFrame:
    """Map each ``member`` with two or more titles to its group's ``node`` and ``size``.

    Authors in a group have identical spans, so they are linked to each other and share the same
    neighbours. The group's representative ``node`` is its smallest member.
    """
    span_columns = "token, slot, back, ahead"
    signatures = (
        spans.groupBy("member")
        .agg(
            expr(
                f"(bit_xor(xxhash64({span_columns})), bit_xor(xxhash64(1, {span_columns}))) AS signature"
            ),
            expr("min(token) != max(token) AS may_link"),
        )
        .filter("may_link")
    )
    groups = signatures.groupBy("signature").agg(
        expr("min(member) AS node"), expr("count(*) AS size")
    )
    return balanced_join(signatures, groups, "signature").select(
        "member", "node", "size"
    )


def find_author_rings(
    feed_posts: DataFrame, window_seconds: int = COORDINATION_WINDOW_SECONDS
) -> DataFrame:
    """Return each linked author with their ring (connected component).

    Two authors are linked if they posted at least two of the same titles within ``window_seconds``
    of each other. Only one representative per group of equivalent authors is compared, and degrees
    are derived from group sizes, so a burst from any number of accounts yields only a few pairs.
    """
    spans = materialize(build_title_spans(feed_posts, window_seconds))
    members = materialize(_group_equivalent_authors(spans))
    representatives = members.filter("member = node")
    bucketed_spans = spans.join(representatives, "member", "left_semi").withColumn(
        "cell", expr("explode(array(slot, slot + 1))")
    )
    within_window = expr(
        "a.slot = b.slot OR if(a.slot < b.slot, b.back <= a.ahead, a.back <= b.ahead)"
    )
    group_edges = find_overlapping_pairs(bucketed_spans, within_window).selectExpr(
        "first AS src", "second AS dst"
    )
    edges = materialize(
        group_edges.union(representatives.filter("size > 1").select("node", "node"))
    )

    degrees = (
        balanced_join(
            add_reverse_edges(edges).distinct(),
            representatives.selectExpr("node AS dst", "size"),
            "dst",
        )
        .groupBy(col("src").alias("node"))
        .agg(expr("sum(size - int(src = dst)) AS links"))
    )
    linked_groups = representatives.join(connected_components(edges), "node").join(
        degrees, "node"
    )
    rings = linked_groups.groupBy("component").agg(
        expr("min(node) AS ring"), expr("sum(size) AS ring_size")
    )
    group_rings = balanced_join(linked_groups, rings, "component").select(
        "node", "ring", "ring_size", "links"
    )
    author_rings = balanced_join(members, group_rings, "node")
    return author_rings.selectExpr("member AS author", "ring", "ring_size", "links")


def coordinated_author_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts that repeatedly post the same titles within minutes of each other."""
    return find_author_rings(read_table(spark, data_dir, "feed_posts"))


def build_repost_edges(documents: DataFrame) -> DataFrame:
    """Build edges from reposter (``src``) to original author (``dst``), weighted by count."""
    posts = materialize(
        get_titled_posts(documents, "author").filter("author IS NOT NULL")
    )
    original_authors = (
        posts.groupBy("title_key")
        .agg(expr("min_by(author, (stamp, id)) AS dst"), expr("count(*) AS posts"))
        .filter("posts > 1")
    )
    return (
        balanced_join(posts, original_authors, "title_key")
        .filter("author != dst")
        .groupBy(col("author").alias("src"), "dst")
        .agg(expr("count(*) AS weight"))
    )


def compute_author_influence(documents: DataFrame) -> DataFrame:
    """Compute each author's PageRank in the repost graph and the number of reposts received."""
    edges = materialize(build_repost_edges(documents))
    repost_counts = edges.groupBy(col("dst").alias("node")).agg(
        expr("sum(weight) AS received")
    )
    return (
        page_rank(edges)
        .join(repost_counts, "node", "left")
        .selectExpr(
            "node AS author",
            "coalesce(received, 0) AS reposts_received",
            "rank AS influence",
        )
    )


def author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by reposts of their titles, giving more weight to influential reposters."""
    return compute_author_influence(read_table(spark, data_dir, "stored_posts"))
