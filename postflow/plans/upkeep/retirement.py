"""Keep the live collection small by moving inactive posts to a date-partitioned archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from postflow.functions.clock import as_utc, utc_day
from postflow.operators.joins import balanced_join
from postflow.operators.posts import with_stored_timestamp
from postflow.schemas import DOCUMENT_SCHEMA
from postflow.sinks.collections import FolderCollection
from postflow.sinks.versioned import KeyedTable
from postflow.sources.tables import read_table
from postflow.storage import Folder, run_folder

CUT_OFFS = tuple(datetime(2025, 3, day, tzinfo=UTC) for day in (17, 24))

RETIRED_SCHEMA = (
    StructType([*DOCUMENT_SCHEMA])
    .add("last_seen", "timestamp")
    .add("moved_in_run", "integer")
)


def with_last_seen(documents: DataFrame) -> DataFrame:
    """Add each post's latest timestamp as ``last_seen``. Documents with a null id use their own."""
    timestamped = with_stored_timestamp(documents)
    last_seen = (
        timestamped.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(expr("max(stamp) AS last_seen"))
    )
    return balanced_join(timestamped, last_seen, "id", "left").selectExpr(
        *documents.columns, "coalesce(last_seen, stamp) AS last_seen"
    )


class TieredCollection:
    """A ``live`` table and an ``archive`` partitioned by day. A post's documents share one tier."""

    def __init__(self, folder: Folder):
        self.live = KeyedTable(folder / "live", DOCUMENT_SCHEMA, keys=["object_id"])
        self.archive = FolderCollection(folder / "archive", partition_by=["day"])

    def seed(self, documents: DataFrame) -> None:
        self.live.append(0, documents)

    def retire(self, run_no: int, cut_off: datetime) -> None:
        """Archive posts last seen before ``cut_off``. Runs are numbered from 1 and are idempotent.

        Only rows that can be read back from the archive are deleted from the live table.
        """
        if run_no < self.live.next_version():
            return
        inactive = with_last_seen(self.live.read()).filter(
            col("last_seen") < as_utc(cut_off)
        )
        batch = inactive.withColumns(
            {"moved_in_run": lit(run_no), "day": utc_day("last_seen")}
        )
        self.archive.append(batch, token=f"run-{run_no}")
        archived = self.archive.read(RETIRED_SCHEMA).filter(
            col("moved_in_run") == run_no
        )
        self.live.upsert(
            run_no,
            archived.select("object_id").to(DOCUMENT_SCHEMA),
            delete_where="true",
        )

    def read(self) -> DataFrame:
        """Return the union of both tiers, with ``last_seen``, ``tier`` and ``moved_in_run``."""
        live = with_last_seen(self.live.read()).withColumn("tier", lit("live"))
        archived = self.archive.read(RETIRED_SCHEMA).withColumn("tier", lit("archive"))
        return live.unionByName(archived, allowMissingColumns=True)


def retire_inactive_posts(
    spark: SparkSession, data_dir: str, cut_offs: tuple[datetime, ...] = CUT_OFFS
) -> DataFrame:
    """Archive inactive posts from a copy of the collection, with one run per cut-off."""
    collection = TieredCollection(run_folder(spark, "retirement"))
    collection.seed(read_table(spark, data_dir, "stored_posts"))
    for run_no, cut_off in enumerate(cut_offs, start=1):
        collection.retire(run_no, cut_off)
    return collection.read()
