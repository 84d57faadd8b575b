"""Apply the site's removal notices to posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from postflow.operators.joins import balanced_join


def apply_moderation(posts: DataFrame, notices: DataFrame) -> DataFrame:
    """Null out the authors of closed accounts, and add ``removed`` and ``erased`` flags.

    Names and ids must match exactly, and null matches nothing. No row is added or dropped.
    """
    removed_posts = (
        notices.selectExpr("post_id AS id", "true AS removed").dropna().distinct()
    )
    closed_accounts = notices.selectExpr("author", "true AS erased").dropna().distinct()
    return (
        balanced_join(posts, closed_accounts, "author", "left")
        .transform(balanced_join, removed_posts, "id", "left")
        .fillna(False, ["removed", "erased"])
        .withColumn("author", expr("if(erased, NULL, author)"))
        .select(*posts.columns, "removed", "erased")
    )
