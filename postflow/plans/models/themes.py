"""Cluster post titles into themes and track their weekly trends."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    coalesce,
    col,
    desc,
    expr,
    flatten,
    get,
    lit,
    unwrap_udt,
    when,
    zip_with,
)

from postflow.functions.clock import utc_week_start
from postflow.functions.text import distinct_terms
from postflow.operators.mixture import fit_mixture
from postflow.operators.ordering import Ordering
from postflow.operators.picking import top_n_per_key
from postflow.operators.posts import earliest_posts
from postflow.plans.models.common import RUNAWAY_ITERATIONS, build_hashing_tf
from postflow.sources.tables import read_table
from postflow.storage import (
    Saved,
    broadcast_if_small,
    materialize,
    run_folder,
    write_table,
)

NO_THEME = -1
KEYWORDS_PER_THEME = 5


class ThemeModel:
    """A mixture model in which each theme is a term distribution and each title has one theme.

    Training uses classification EM (Celeux and Govaert, 1992): fit naive Bayes to the current
    labels, relabel every title, and repeat until convergence. Every term that appears in at least
    two titles is used, weighted by inverse document frequency.
    """

    # Convergence tolerance: stop when an iteration relabels at most this fraction of the titles.
    SETTLED = 0.005

    def __init__(self, posts: DataFrame, themes: int):
        """Fit at most ``themes`` themes to posts with ``id``, ``subreddit`` and ``terms``."""
        hashing_tf = build_hashing_tf(posts, "terms", themes).setOutputCol("counts")
        self._words = self._mixture = None
        if posts.isEmpty():
            return
        idf = IDF(minDocFreq=2, inputCol="counts", outputCol="features")
        idf_model = idf.fit(hashing_tf.transform(posts))
        self._words = PipelineModel([hashing_tf, idf_model])
        # Materialize first so that the filter and the initial assignment don't rehash the terms.
        feature_indices = when(col("known"), _slots("counts")).alias("slots")
        hashed = Saved(
            self._with_features(posts).select("id", "subreddit", feature_indices)
        )
        valid_titles = hashed.rows.filter("slots IS NOT NULL").fillna("", "subreddit")
        training_data = Saved(_assign_initial_themes(valid_titles, themes))
        hashed.discard()
        if training_data.count:
            self._mixture = fit_mixture(
                training_data.rows,
                themes,
                idf_model.idf.toArray(),
                self.SETTLED,
                RUNAWAY_ITERATIONS,
            )
        training_data.discard()

    def _with_features(self, posts: DataFrame) -> DataFrame:
        has_known_terms = array_max(unwrap_udt("features")["values"]) > 0
        return self._words.transform(posts).withColumn("known", has_known_terms)

    def label(self, posts: DataFrame) -> DataFrame:
        """Add the most likely ``theme`` given each post's ``terms``, and its ``confidence``.

        Posts with no known terms get ``NO_THEME``. Streaming DataFrames are also supported.
        """
        if self._mixture is None:
            return posts.selectExpr(
                "*", f"{NO_THEME} AS theme", "double(NULL) AS confidence"
            )
        confidence = get(vector_to_array("probability"), col("prediction").cast("int"))
        return self._mixture.transform(self._with_features(posts)).select(
            *posts.columns,
            expr(f"if(known, int(prediction), {NO_THEME}) AS theme"),
            when(col("known"), confidence).alias("confidence"),
        )


def _slots(vector_col: str) -> Column:
    """Return the indices of a sparse count vector, each repeated according to its count."""
    indices, counts = (unwrap_udt(vector_col)[field] for field in ("indices", "values"))
    repeated = flatten(zip_with(indices, counts.cast("array<int>"), array_repeat))
    return when(array_max(counts) > 1, repeated).otherwise(indices)


def _assign_initial_themes(titles: DataFrame, themes: int) -> DataFrame:
    """Assign channels to themes round-robin, largest first, splitting them by hash if too few."""
    channel_sizes = materialize(titles.groupBy("subreddit").count())
    size_order = Ordering([], "subreddit", block=-col("count"))
    channels = Saved(size_order.sum_before(channel_sizes, lit(1), "place"))
    bucket = f"pmod(xxhash64(id), {max(1, themes // max(1, channels.count))})"
    label = f"int((place + {channels.count} * {bucket}) % {themes}) AS label"
    return titles.join(channels.for_join(), "subreddit").selectExpr("slots", label)


def extract_theme_keywords(labelled_posts: DataFrame) -> DataFrame:
    """Return ``keywords`` for each ``theme``: terms that are both frequent and distinctive."""
    theme_terms = labelled_posts.filter(col("theme") != NO_THEME).selectExpr(
        "theme", "explode(terms) AS term"
    )
    theme_sizes = broadcast_if_small(
        theme_terms.groupBy("theme").agg(expr("count(*) AS size"))
    )
    term_weights = (
        theme_terms.groupBy("theme", "term")
        .count()
        .join(theme_sizes, "theme")
        .selectExpr("theme", "term", "count / size AS usage")
        .selectExpr(
            "*", "pow(usage, 3) / pow(sum(usage) OVER (PARTITION BY term), 2) AS weight"
        )
    )
    return (
        top_n_per_key(
            term_weights, ["theme"], [desc("weight"), "term"], KEYWORDS_PER_THEME
        )
        .groupBy("theme")
        .agg(expr("listagg(term, ' ') WITHIN GROUP (ORDER BY place) AS keywords"))
    )


def compute_weekly_shares(labels: DataFrame) -> DataFrame:
    """Compute each theme's weekly share of posts and its change from the last non-empty week."""
    weekly_shares = (
        labels.groupBy("week_start", "theme")
        .agg(expr("count(*) AS week_posts"))
        .selectExpr(
            "*",
            "week_posts / sum(week_posts) OVER (PARTITION BY week_start) AS week_share",
            "dense_rank() OVER (ORDER BY week_start) AS week_no",
        )
    )
    previous_week = Window.partitionBy("theme").orderBy("week_no").rangeBetween(-1, -1)
    change = col("week_share") - coalesce(
        F.max("week_share").over(previous_week), lit(0.0)
    )
    return weekly_shares.withColumn(
        "share_change", when(col("week_no") > 1, change)
    ).drop("week_no")


def discover_title_themes(
    spark: SparkSession, data_dir: str, themes: int = 16
) -> DataFrame:
    """Fit a theme model and label each post with its theme, keywords and weekly theme trend."""
    folder = run_folder(spark, "themes")
    posts = earliest_posts(
        read_table(spark, data_dir, "stored_posts"), "title", "subreddit"
    )
    posts = posts.withColumns(
        {"week_start": utc_week_start("stamp"), "terms": distinct_terms("title")}
    )
    posts = materialize(posts.drop("stamp", "title"))
    model = ThemeModel(posts, themes)
    labelled_posts = write_table(
        model.label(posts).drop("subreddit"), folder / "labels"
    )
    labels = labelled_posts.drop("terms")
    theme_stats = compute_weekly_shares(labels).join(
        extract_theme_keywords(labelled_posts), "theme", "left"
    )
    trends = write_table(theme_stats, folder / "trends")
    return labels.join(broadcast_if_small(trends), ["week_start", "theme"]).select(
        *labels.columns, "keywords", "week_posts", "week_share", "share_change"
    )
