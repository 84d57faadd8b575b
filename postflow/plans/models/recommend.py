"""Recommend new channels to authors based on posting history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from postflow.functions.clock import as_utc
from postflow.operators.graphs import add_reverse_edges
from postflow.operators.ordering import Ordering
from postflow.operators.picking import top_n_per_key
from postflow.operators.posts import with_stored_timestamp
from postflow.operators.pulls import score_top_candidates
from postflow.plans.models.common import TRAINING_END, publish
from postflow.plans.networks.channels import get_channel_audiences, build_channel_edges
from postflow.sources.tables import read_table
from postflow.storage import Saved, materialize, run_folder


class ChannelRecommender:
    """Item-to-item collaborative filtering over the graph of channels that share authors.

    Each edge contributes the square of its share of the source channel's total edge weight, which
    downweights weak edges. A small popularity term ranks channels that no edge contributes to.
    """

    POPULARITY_WEIGHT = 0.000001

    def __init__(self, audience: DataFrame, count: int = 5):
        """Train on distinct pairs of ``author`` and ``subreddit``."""
        self._audience = materialize(audience)
        self._count = count
        audience_sizes = self._audience.groupBy("subreddit").agg(
            expr("count(*) AS authors")
        )
        popularity_order = Ordering([], "subreddit", block=-col("authors"))
        self._channels = Saved(
            popularity_order.sum_before(audience_sizes, lit(1), "standing").select(
                "subreddit", "standing"
            )
        )

    def most_popular(self) -> DataFrame:
        """Return the most popular channels that each author has not posted in.

        For an author with ``k`` channels, only the top ``k + count`` need to be considered.
        """
        num_candidates = f"least(count + {self._count}, {self._channels.count})"
        candidates = (
            self._audience.groupBy("author")
            .count()
            .selectExpr(
                "author", f"explode(sequence(0L, {num_candidates} - 1)) AS standing"
            )
            .join(self._channels.for_join(), "standing")
            .join(self._audience, ["author", "subreddit"], "left_anti")
        )
        top_channels = top_n_per_key(candidates, ["author"], ["standing"], self._count)
        return top_channels.select("author", "subreddit")

    def suggest(self, most_popular: DataFrame) -> DataFrame:
        """Return each author's top new channels, with rank (``place``) and score (``affinity``).

        A channel with no edge from the author's channels is scored on popularity alone, so ranking
        the top neighbours together with :meth:`most_popular` is equivalent to ranking all channels.
        """
        channels = self._channels.for_join()
        popularity = f"{self.POPULARITY_WEIGHT}D / (1 + standing)"
        share = "weight / sum(weight) OVER (PARTITION BY src)"
        edges = (
            add_reverse_edges(build_channel_edges(self._audience))
            .selectExpr("src", "dst AS subreddit", f"pow({share}, 2) AS pull")
            .join(self._channels.renamed("src", "source").for_join(), "src")
            .join(channels, "subreddit")
            .selectExpr(
                "source AS src", "standing AS dst", "pull", f"{popularity} AS bonus"
            )
        )
        interactions = self._audience.join(channels, "subreddit").selectExpr(
            "author AS member", "standing AS node"
        )
        popular_candidates = most_popular.join(channels, "subreddit")
        scores = (
            score_top_candidates(interactions, edges, self._count)
            .toDF("author", "standing", "affinity")
            .union(popular_candidates.selectExpr("author", "standing", popularity))
            .repartition("author")
            .groupBy("author", "standing")
            .agg(expr("max(affinity) AS affinity"))
        )
        top_channels = top_n_per_key(
            scores, ["author"], [desc("affinity"), "standing"], self._count
        )
        return top_channels.join(channels, "standing").select(
            "author", "place", "subreddit", "affinity"
        )


def recommend_channels(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Recommend five new channels per author and count the hits against their later posts."""
    documents = with_stored_timestamp(read_table(spark, data_dir, "stored_posts"))
    is_training = col("stamp") < as_utc(training_end)
    join_keys = ["author", "subreddit"]
    model = ChannelRecommender(get_channel_audiences(documents.filter(is_training)))
    holdout = get_channel_audiences(documents.filter(~is_training)).withColumn(
        "hit", lit(True)
    )
    baseline = materialize(model.most_popular())
    recommendations = model.suggest(baseline)
    return publish(
        recommendations.join(holdout, join_keys, "left"),
        run_folder(spark, "recommender"),
        hits=F.count("hit"),
        baseline_hits=lit(baseline.join(holdout, join_keys).count()),
    ).select(*recommendations.columns)
