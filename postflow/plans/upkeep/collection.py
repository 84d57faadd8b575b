"""Compact, moderate and export the append-only collection."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit
from pyspark.sql.types import StructType

from postflow.functions.clock import utc_day
from postflow.operators.moderation import apply_moderation
from postflow.operators.posts import with_stored_timestamp
from postflow.schemas import DOCUMENT_SCHEMA, POST_FIELDS
from postflow.sinks.collections import FolderCollection
from postflow.sinks.versioned import KeyedTable
from postflow.sources.tables import read_table
from postflow.storage import Folder, Saved, observe_metrics, run_folder, write_table

logger = logging.getLogger(__name__)

MODERATED_SCHEMA = StructType([*DOCUMENT_SCHEMA]).add("author_erased", "boolean")
EXPORT_SCHEMA = StructType([*DOCUMENT_SCHEMA]).add("export_day", "string")


def compact(documents: DataFrame) -> DataFrame:
    """Drop empty documents and deduplicate by post content and timestamp, counting ``copies``."""
    return (
        with_stored_timestamp(documents)
        .dropna("all", subset=POST_FIELDS)
        .groupBy(*POST_FIELDS, "stamp")
        .agg(expr("min(object_id) AS object_id"), expr("count(*) AS copies"))
        .selectExpr("object_id", *POST_FIELDS, "stamp AS processing_time", "copies")
    )


def compact_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the collection with one timestamp column, dropping empty and duplicate documents."""
    documents = read_table(spark, data_dir, "stored_posts")
    compacted, metrics = observe_metrics(
        compact(documents), sources=expr("coalesce(sum(copies), 0)")
    )
    written = write_table(compacted, run_folder(spark, "compact") / "collection")
    n_read = documents.count()
    n_written = metrics.get["rows"]
    n_valid = metrics.get["sources"]
    logger.info(
        "read %d documents: dropped %d, folded %d",
        n_read,
        n_read - n_valid,
        n_valid - n_written,
    )
    return written


def create_moderated_copy(documents: DataFrame, folder: Folder) -> KeyedTable:
    """Copy a collection into a keyed table that supports updates and deletes."""
    table = KeyedTable(folder, MODERATED_SCHEMA, keys=["object_id"])
    table.replace(0, documents.withColumn("author_erased", lit(False)))
    return table


def apply_removal_notices(table: KeyedTable, notices: DataFrame) -> tuple[int, int]:
    """Delete removed posts and redact closed accounts' names. Return (deleted, updated) counts.

    Only affected rows are written. Older commits still contain the original data: to purge it from
    disk, write the current snapshot to a new table and delete the old folder.
    """
    flagged = apply_moderation(table.read(), notices).filter("removed OR erased")
    changes = Saved(
        flagged.withColumn("author_erased", col("erased")), deleted=count_if("removed")
    )
    n_deleted = changes.measures["deleted"]
    n_updated = changes.count - changes.measures["deleted"]
    if changes.count:
        table.upsert(table.next_version(), changes.rows, delete_where="removed")
    logger.info(
        "removal notices: deleted %d documents, changed %d", n_deleted, n_updated
    )
    return n_deleted, n_updated


def apply_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the site's removal notices to a copy of the collection, and return that copy."""
    documents = read_table(spark, data_dir, "stored_posts")
    table = create_moderated_copy(
        documents, run_folder(spark, "removals") / "collection"
    )
    apply_removal_notices(table, read_table(spark, data_dir, "removals"))
    return table.read()


def export_json(documents: DataFrame, folder: Folder) -> DataFrame:
    """Export documents to a new folder as JSON Lines partitioned by day, and read them back."""
    day = coalesce(utc_day("stamp").cast("string"), lit("unknown"))
    export = FolderCollection(folder, {"format": "json"}, partition_by=["export_day"])
    export.append(
        with_stored_timestamp(documents).select(
            *DOCUMENT_SCHEMA.names, day.alias("export_day")
        )
    )
    restored = export.read(EXPORT_SCHEMA)
    # A corrupt line is parsed as an all-null row, so count non-null keys rather than rows.
    n_expected = documents.count()
    n_restored = restored.agg(count("object_id")).first()[0]
    if n_restored != n_expected:
        raise OSError(
            f"{folder} restores {n_restored} of {n_expected} exported documents"
        )
    logger.info("exported %d documents to %s", n_expected, folder)
    return restored


def export_collection_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collection as date-partitioned JSON Lines, and verify the round-trip row count."""
    return export_json(
        read_table(spark, data_dir, "stored_posts"), run_folder(spark, "export")
    )
