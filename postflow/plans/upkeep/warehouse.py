"""A star schema of the collection: one fact per document, with author and channel dimensions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from postflow.functions.clock import as_utc, utc_day
from postflow.operators.joins import balanced_join
from postflow.operators.ordering import number_rows
from postflow.operators.posts import with_stored_timestamp
from postflow.sinks.versioned import VersionedTable
from postflow.sources.tables import read_table
from postflow.storage import Folder, run_folder

SECOND_LOAD_START = datetime(2025, 4, 14, tzinfo=UTC)


class Dimension:
    """A dimension table with stable, increasing surrogate keys. Null names map to key 0."""

    def __init__(self, folder: Folder, schema: str):
        """``schema`` lists the surrogate key, the natural key (name) and then any attributes."""
        self.table = VersionedTable(folder, schema)
        self._key, self._name = self.table.schema.names[:2]

    def extend(self, load_no: int, members: DataFrame) -> None:
        """Insert members not yet in the dimension. ``members`` must have one row per name."""
        existing = self.table.read()
        max_key = existing.agg(F.max(self._key)).first()[0]
        new_members = members.dropna(subset=self._name).join(
            existing, self._name, "left_anti"
        )
        inserts = number_rows(
            new_members, [], self._key, order=[self._name]
        ).withColumn(self._key, col(self._key) + (max_key or 0) + 1)
        if max_key is None:
            unknown_member = members.sparkSession.range(1, numPartitions=1).toDF(
                self._key
            )
            inserts = inserts.unionByName(unknown_member, allowMissingColumns=True)
        self.table.append(load_no, inserts.to(self.table.schema))

    def keyed(self, load_no: int, df: DataFrame) -> DataFrame:
        """Replace natural keys with surrogate keys, inserting any new dimension members first."""
        names = df.select(self._name).distinct()
        self.extend(load_no, names)
        lookup = self.table.read().join(names, self._name).select(self._name, self._key)
        return (
            balanced_join(df, lookup, self._name, "left")
            .fillna(0, self._key)
            .drop(self._name)
        )


class PostWarehouse:
    """Append-only fact and dimension tables."""

    def __init__(self, folder: Folder):
        self.authors = Dimension(folder / "authors", "author_key long, author string")
        self.channels = Dimension(
            folder / "channels",
            "channel_key long, subreddit string, category string, listed boolean",
        )
        self.facts = VersionedTable(
            folder / "facts",
            "object_id string, id string, load_no int, day date, author_key long,"
            " channel_key long, score int, num_comments int",
        )

    def seed(self, directory: DataFrame) -> None:
        """Seed the channel dimension from the channel directory. Call before the first load."""
        members = directory.selectExpr(
            "display_name AS subreddit", "category", "true AS listed"
        )
        self.channels.extend(0, members)

    def load(self, load_no: int, documents: DataFrame) -> None:
        """Load documents with a non-null id. Loads are numbered from 1 and are idempotent.

        Facts are written last to preserve referential integrity.
        """
        if load_no < self.facts.next_version():
            return
        posts = with_stored_timestamp(documents).filter("id IS NOT NULL")
        keyed_posts = self.authors.keyed(load_no, self.channels.keyed(load_no, posts))
        facts = keyed_posts.withColumns(
            {"load_no": lit(load_no), "day": utc_day("stamp")}
        )
        self.facts.append(load_no, facts)

    def read(self) -> DataFrame:
        """Return the fact table joined to both dimensions."""
        enriched = balanced_join(
            self.facts.read(), self.channels.table.read(), "channel_key"
        )
        return balanced_join(
            enriched, self.authors.table.read(), "author_key"
        ).selectExpr(
            *(
                "object_id",
                "id",
                "load_no",
                "day",
                "author_key",
                "author",
                "channel_key",
            ),
            *(
                "subreddit",
                "category",
                "listed IS TRUE AS listed",
                "score",
                "num_comments",
            ),
        )


def load_post_warehouse(
    spark: SparkSession, data_dir: str, second_load_start: datetime = SECOND_LOAD_START
) -> DataFrame:
    """Load the collection in two increments into a star schema with stable surrogate keys."""
    documents = with_stored_timestamp(read_table(spark, data_dir, "stored_posts"))
    warehouse = PostWarehouse(run_folder(spark, "warehouse"))
    warehouse.seed(read_table(spark, data_dir, "channels"))
    load_no_expr = when(col("stamp") < as_utc(second_load_start), 1).otherwise(2)
    for load_no in (1, 2):
        warehouse.load(load_no, documents.filter(load_no_expr == load_no))
    return warehouse.read()
