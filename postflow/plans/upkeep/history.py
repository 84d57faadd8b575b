"""SCD Type 2 history of each post's score and comment count, with validity intervals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr

from postflow.functions.clock import MINUTE, time_bucket
from postflow.operators.joins import balanced_join
from postflow.operators.ordering import Ordering, number_runs
from postflow.operators.picking import greatest_row
from postflow.operators.posts import with_stored_timestamp
from postflow.sinks.versioned import KeyedTable, VersionedTable
from postflow.sources.tables import read_table
from postflow.storage import Folder, Saved, materialize, run_folder

BUSY_OBSERVATIONS = 2_000
_TRACKED_COLUMNS = ("score", "num_comments")


def versions(observations: DataFrame) -> DataFrame:
    """Return one row per run of unchanged metrics, breaking timestamp ties by highest object id.

    A typical post is processed in one task after a single shuffle. Hot keys are split into time
    buckets to limit skew.
    """
    hot_keys = Saved(
        observations.groupBy("id").count().filter(col("count") > BUSY_OBSERVATIONS)
    )
    regular_rows = balanced_join(observations, hot_keys, "id", "left_anti").repartition(
        "id"
    )
    window = Window.partitionBy("id").orderBy("stamp")
    history = _collapse_runs_to_versions(
        number_runs(
            _deduplicate_observations(regular_rows), window, _TRACKED_COLUMNS, "run"
        )
    )
    if not hot_keys.count:
        return history
    ordering = Ordering(["id"], "stamp", time_bucket("stamp", 10 * MINUTE))
    skewed_rows = _deduplicate_observations(
        balanced_join(observations, hot_keys, "id", "left_semi")
    )
    return history.unionByName(
        _collapse_runs_to_versions(
            ordering.number_runs(skewed_rows, _TRACKED_COLUMNS, "run")
        )
    )


def _deduplicate_observations(observations: DataFrame) -> DataFrame:
    return greatest_row(observations, ["id", "stamp"], ["object_id"]).drop("object_id")


def _collapse_runs_to_versions(numbered_runs: DataFrame) -> DataFrame:
    # Also assign each observation to the previous version, to derive that version's valid_until.
    return (
        numbered_runs.selectExpr(
            "*", "explode(array(int(run), int(run - 1))) AS version_no"
        )
        .filter("version_no > 0")
        .groupBy("id", "version_no")
        .agg(
            expr("max(score) FILTER (WHERE run = version_no) AS score"),
            expr("max(num_comments) FILTER (WHERE run = version_no) AS num_comments"),
            expr("min(stamp) AS valid_from"),
            expr("min(stamp) FILTER (WHERE run > version_no) AS valid_until"),
            expr("count_if(run = version_no) AS observations"),
        )
    )


class PostHistory:
    """An SCD Type 2 history table that supports out-of-order loads.

    A late-arriving observation can split a version in two, so the raw observations are also
    stored. Each load rebuilds only the posts it contains.
    """

    def __init__(self, folder: Folder):
        self._observations = VersionedTable(
            folder / "observations",
            "id string, stamp timestamp, object_id string, score int, num_comments int",
        )
        self.table = KeyedTable(
            folder / "history",
            "id string, version_no int, score int, num_comments int, valid_from timestamp,"
            " valid_until timestamp, observations long",
            keys=["id", "version_no"],
        )

    def merge(self, documents: DataFrame) -> None:
        """Idempotently merge a batch of stored documents into the history."""
        valid_rows = with_stored_timestamp(documents).filter(
            "id IS NOT NULL AND stamp IS NOT NULL"
        )
        self._observations.append(self._observations.next_version(), valid_rows)
        # Multiple loads are pending only if an earlier merge was interrupted.
        for load_no in range(
            self.table.next_version(), self._observations.next_version()
        ):
            self._apply(load_no)

    def _apply(self, load_no: int) -> None:
        observations = self._observations.read(before=load_no + 1)
        if load_no == 0:
            self.table.replace(load_no, versions(observations))
            return
        affected_ids = Saved(
            self._observations.changes(load_no).select("id").distinct()
        )
        rebuilt = materialize(
            versions(balanced_join(observations, affected_ids, "id", "left_semi"))
        )
        outdated = balanced_join(self.table.read(), affected_ids, "id", "left_semi")
        self.table.exchange(
            load_no, rebuilt, outdated.join(rebuilt, self.table.keys, "left_anti")
        )


def merge_post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each post's history from one consumer's documents, then merge in the other's."""
    documents = read_table(spark, data_dir, "stored_posts")
    history = PostHistory(run_folder(spark, "history"))
    history.merge(documents.filter("processing_time IS NOT NULL"))
    history.merge(documents.filter("processing_time IS NULL"))
    return history.table.read()
