"""Readers for stored tables, each a ``NAME.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from postflow.schemas import TABLE_SCHEMAS
from postflow.storage import BROADCAST_BYTES, Folder


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid the cost of schema inference."""
    reader = spark.read.schema(TABLE_SCHEMAS[table_name])
    return reader.parquet(table_path(data_dir, table_name), recursiveFileLookup=True)


def read_topic(spark: SparkSession, data_dir: str, topic: str | None) -> DataFrame:
    """Read a topic's records from the retained log, or all records if ``topic`` is ``None``."""
    records_df = read_table(spark, data_dir, "topic_records")
    return records_df if topic is None else records_df.filter(col("topic") == topic)


def read_channel_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the channel lookup table, with a broadcast hint if its files are small enough."""
    channels_df = read_table(spark, data_dir, "channels")
    can_broadcast = (
        Folder(spark, table_path(data_dir, "channels")).size() <= BROADCAST_BYTES
    )
    return broadcast(channels_df) if can_broadcast else channels_df
