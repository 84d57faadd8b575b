"""The post feed: a landing folder where a poller writes observations as Parquet or JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from postflow.schemas import OBSERVATION_SCHEMA
from postflow.storage import BATCH_BYTES, Folder


def stream_feed(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream existing and new post observations from a folder, using the site's nested schema."""
    return Folder(spark, path).stream(
        OBSERVATION_SCHEMA, BATCH_BYTES, files_per_batch, file_format
    )
