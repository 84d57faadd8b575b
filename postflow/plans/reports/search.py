"""Keyword search over the stored titles, ranked by BM25 (Robertson and Zaragoza, 2009)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, size

from postflow.functions.clock import utc_day
from postflow.functions.text import distinct_terms, terms
from postflow.operators.joins import balanced_join
from postflow.operators.picking import greatest_row, top_n_per_key
from postflow.operators.posts import get_latest_posts
from postflow.sources.tables import read_table
from postflow.storage import (
    Folder,
    Saved,
    broadcast_if_small,
    observe_metrics,
    run_folder,
    write_table,
)

# Term frequency saturation (k1) and document length normalisation (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Maximum number of query terms to push down to the file scan as a filter.
MAX_PUSHDOWN_TERMS = 1_000


class TitleIndex:
    """A file-backed inverted index of posts, postings and inverse document frequencies (IDF)."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def build(self, posts: DataFrame) -> "TitleIndex":
        """Index distinct posts by ``id`` and ``title``, skipping titles with no terms."""
        titles = posts.select("id", "title", size(terms("title")).alias("size")).filter(
            "size > 0"
        )
        observed, metrics = observe_metrics(
            titles, mean_size=expr("coalesce(avg(size), 1)")
        )
        indexed = write_table(observed, self._folder / "posts")

        length_norm = 1 - BM25_B + BM25_B * col("size") / metrics.get["mean_size"]
        tf_weight = (
            (BM25_K1 + 1) * col("count") / (col("count") + BM25_K1 * length_norm)
        )
        # Sort each file by term to enable data skipping without skew from frequent terms.
        postings = write_table(
            indexed.select("id", "size", explode(terms("title")).alias("term"))
            .groupBy("id", "size", "term")
            .count()
            .select("term", "id", tf_weight.alias("weight"))
            .sortWithinPartitions("term"),
            self._folder / "postings",
        )
        idf_expr = (
            f"ln(1 + ({metrics.get['rows']} - count + 0.5D) / (count + 0.5D)) AS rarity"
        )
        term_idf = postings.groupBy("term").count().selectExpr("term", idf_expr)
        write_table(term_idf, self._folder / "terms")
        return self

    def search(self, queries: DataFrame, key: str, top_n: int = 10) -> DataFrame:
        """Return the most relevant posts for each query row (``key``, ``text``, ``search_id``).

        A non-null ``search_id`` excludes that post from the query's results. Ranking rounds
        relevance to six decimals and breaks ties by id.
        """
        query_terms = queries.select(
            key, "search_id", explode(distinct_terms("text")).alias("term")
        )
        term_idf = (self._folder / "terms").read("term string, rarity double")
        matched_terms = Saved(term_idf.join(broadcast_if_small(query_terms), "term"))
        postings = (self._folder / "postings").read(
            "term string, id string, weight double"
        )
        if matched_terms.count <= MAX_PUSHDOWN_TERMS:
            pushdown_terms = [
                row.term for row in matched_terms.rows.select("term").collect()
            ]
            postings = postings.filter(col("term").isin(pushdown_terms))
        scored = (
            balanced_join(postings, matched_terms, "term")
            .filter("NOT id <=> search_id")
            .groupBy(key, "search_id", "id")
            .agg(expr("sum(rarity * weight) AS relevance"))
        )
        top_hits = top_n_per_key(
            scored, [key], [F.round("relevance", 6).desc(), "id"], top_n
        )
        results = (
            (self._folder / "posts")
            .read("id string, title string")
            .join(broadcast_if_small(top_hits), "id")
        )
        return results.select(key, "search_id", "place", "id", "title", "relevance")


def search_stored_titles(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Index the stored titles, and find the posts most similar to each day's top feed post."""
    posts = get_latest_posts(read_table(spark, data_dir, "stored_posts"), "title")
    index = TitleIndex(run_folder(spark, "title-index")).build(posts)
    observations = (
        read_table(spark, data_dir, "feed_posts")
        .filter(size(terms("title")) > 0)
        .select(utc_day("fetched_at").alias("day"), "score", "id", "title")
    )
    top_posts = greatest_row(observations, ["day"], ["score", "id", "title"])
    return index.search(
        top_posts.selectExpr("day", "id AS search_id", "title AS text"), "day", top_n
    )
