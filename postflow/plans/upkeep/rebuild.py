"""Rebuild one consolidated record per post by merging all sources."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from postflow.operators.codec import decode, flatten
from postflow.operators.moderation import apply_moderation
from postflow.operators.posts import with_stored_timestamp
from postflow.plans.ingest.feed_files import validate_lines
from postflow.schemas import POST_FIELDS
from postflow.sources.tables import read_table
from postflow.storage import run_folder, write_table


def merge_posts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Merge the named sources by id, taking each field's latest non-null value by ``seen_at``.

    Null timestamps count as oldest, and ties are broken by the greatest value. This needs a single
    shuffle, after partial aggregation has reduced each task's rows to one per post.
    """
    tagged_sources = (
        df.select(*POST_FIELDS, "seen_at", lit(name).alias("source"))
        for name, df in sources.items()
    )
    latest_value_exprs = (
        expr(
            f"(max((seen_at, {name})) FILTER (WHERE {name} IS NOT NULL)).{name} AS {name}"
        )
        for name in POST_FIELDS[1:]
    )
    return (
        reduce(DataFrame.union, tagged_sources)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            *latest_value_exprs,
            expr("array_join(sort_array(collect_set(source)), ',') AS sources"),
            expr("max(seen_at) AS last_seen"),
        )
    )


def rebuild_posts_from_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the collection from the feed, exports, topics and stored posts, applying removals."""
    table_names = (
        "feed_posts",
        "feed_lines",
        "topic_records",
        "stored_posts",
        "removals",
    )
    observations, lines, records, documents, notices = (
        read_table(spark, data_dir, n) for n in table_names
    )
    valid_exports = validate_lines(lines).filter("status = 'ok'")
    posts = merge_posts(
        {
            "feed": flatten(observations).withColumnRenamed("fetched_at", "seen_at"),
            "export": valid_exports.selectExpr("*", "timestamp(NULL) AS seen_at"),
            "topic": decode(records).withColumnRenamed("msg_timestamp", "seen_at"),
            "collection": with_stored_timestamp(documents).withColumnRenamed(
                "stamp", "seen_at"
            ),
        }
    )
    moderated = (
        apply_moderation(posts, notices).filter("NOT removed").select(*posts.columns)
    )
    return write_table(moderated, run_folder(spark, "rebuild") / "collection")
