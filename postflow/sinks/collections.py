"""A common interface for document collections backed by MongoDB or a folder."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructType

from postflow.schemas import POSITION_COLUMNS
from postflow.storage import Folder, commit_once, empty_frame, unique_name

MONGO_SCHEMES = ("mongodb://", "mongodb+srv://")
TIMEOUT_MS = 30_000

# By default, Spark's JSON writer truncates timestamps to milliseconds and omits null fields.
LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "ignoreNullFields": "false",
}

# Connection string options for the server selection, connect and socket timeouts.
_MONGO_TIMEOUTS = ("serverSelectionTimeoutMS", "connectTimeoutMS", "socketTimeoutMS")


class FolderCollection:
    """A collection stored as Parquet or JSON files. Each append commits a subfolder atomically."""

    def __init__(
        self,
        folder: Folder,
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ):
        options = dict(options or {})
        self.folder = folder
        self.partition_by = partition_by
        self.format = options.pop("format", "parquet")
        self.options = (
            {**LOSSLESS_JSON, **options} if self.format == "json" else options
        )

    def append(self, documents_df: DataFrame, token: str | None = None) -> None:
        """Append documents in a single pass. Reusing an idempotency token appends nothing."""
        if self.partition_by:
            # Rebalance to avoid small files while still splitting large partitions.
            documents_df = documents_df.hint("rebalance", *self.partition_by)
        commit_name = f"commit={token or 'at-' + unique_name()}"
        commit_once(
            documents_df,
            self.folder,
            commit_name,
            self.partition_by,
            self.format,
            self.options,
        )

    def read(self, schema: StructType) -> DataFrame:
        """Read all documents. Fields missing from older documents are null."""
        if not self.folder.names():
            return empty_frame(self.folder.spark, schema)
        reader = self.folder.spark.read.format(self.format).options(**self.options)
        return reader.schema(schema).load(self.folder.path).select(*schema.names)


@dataclass(frozen=True)
class MongoCollection:
    """A MongoDB collection accessed via the Spark connector. The address may contain a password."""

    spark: SparkSession
    address: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict)
    timeout_ms: int = TIMEOUT_MS

    def connector_options(self) -> dict[str, str]:
        """Build the connector options, preserving any timeouts already set in the URI."""
        uri_parts = urlsplit(self.address)
        existing_keys = {name.lower() for name in parse_qs(uri_parts.query)}
        timeout_params = [
            f"{key}={self.timeout_ms}"
            for key in _MONGO_TIMEOUTS
            if key.lower() not in existing_keys
        ]
        query = "&".join(filter(None, [uri_parts.query, *timeout_params]))
        uri = uri_parts._replace(path=uri_parts.path or "/", query=query).geturl()
        return {"connection.uri": uri, **self.options}

    def append(self, documents_df: DataFrame, token: str | None = None) -> None:
        """Append documents. With a token, upsert by topic, partition and offset for safe replay."""
        if token:
            documents_df = documents_df.withColumn(
                "_id", concat_ws(":", *POSITION_COLUMNS)
            )
        writer = documents_df.write.format("mongodb").options(
            **self.connector_options()
        )
        writer.save(mode="append")

    def read(self, schema: StructType) -> DataFrame:
        return self.spark.read.load(
            format="mongodb", schema=schema, **self.connector_options()
        )


Collection = FolderCollection | MongoCollection


def open_collection(
    spark: SparkSession,
    address: str,
    options: Mapping[str, str] | None = None,
    timeout_ms: int = TIMEOUT_MS,
) -> Collection:
    """Open a MongoDB collection for a MongoDB URI, or a folder collection for any other address."""
    if address.startswith(MONGO_SCHEMES):
        return MongoCollection(spark, address, options or {}, timeout_ms)
    return FolderCollection(Folder(spark, address), options)
