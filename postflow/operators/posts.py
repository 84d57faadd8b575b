"""Deduplicated views of a collection, which can contain many documents per post."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from postflow.operators.picking import (
    greatest_row,
    greatest_row_in_ranges,
    min_row_per_key,
)


def with_stored_timestamp(documents: DataFrame) -> DataFrame:
    """Add ``stamp``, the storage timestamp, from whichever column the consumer wrote it to."""
    return documents.withColumn("stamp", coalesce("processing_time", "time_stamp"))


def get_latest_posts(
    documents: DataFrame, *columns: str, in_ranges: bool = False
) -> DataFrame:
    """Return ``id``, ``stamp`` and ``columns`` from the latest document for each id.

    Null timestamps sort as oldest. With ``in_ranges``, the result is range-partitioned by id.
    """
    df = with_stored_timestamp(documents).filter("id IS NOT NULL")
    df = df.select("id", "stamp", "object_id", *columns)
    deduplicate = greatest_row_in_ranges if in_ranges else greatest_row
    return deduplicate(df, ["id"], ["stamp", "object_id"]).drop("object_id")


def earliest_posts(documents: DataFrame, *columns: str) -> DataFrame:
    """Return ``id``, ``stamp`` and ``columns`` from each id's earliest timestamped document."""
    df = with_stored_timestamp(documents).filter("id IS NOT NULL AND stamp IS NOT NULL")
    df = df.select("id", "stamp", "object_id", *columns)
    return min_row_per_key(df, ["id"], ["stamp", "object_id"]).drop("object_id")
