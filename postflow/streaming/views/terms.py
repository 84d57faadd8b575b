"""Approximate frequent title terms (heavy hitters) in the message stream, in bounded memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, explode, expr

from postflow.functions.text import terms
from postflow.operators.codec import decode
from postflow.schemas import POST_SCHEMA, select_fields
from postflow.sinks.versioned import VersionedTable
from postflow.storage import Folder, Saved
from postflow.streaming.views.base import LiveView


class FrequentTerms(LiveView):
    """A mergeable Misra-Gries summary (Agarwal et al., 2012) of all title terms.

    Exact counts for each micro-batch are merged into the summary, then the largest evicted count
    is subtracted from all counts. For ``n`` total terms, an estimate never overcounts and
    undercounts by less than ``n / COUNTERS``, so every term with at least twice that count is
    reported.
    """

    COUNTERS = 2_000

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.table = VersionedTable(
            folder / "summary", "term string, estimated_count long, total_terms long"
        )

    def plan(self, records_df: DataFrame) -> DataFrame:
        return decode(records_df, select_fields(POST_SCHEMA, "title")).select("title")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        terms_df = batch_df.select(explode(terms("title")).alias("term"))
        counts = Saved(
            terms_df.unionByName(
                self.table.read(before=batch_id), allowMissingColumns=True
            )
            .groupBy("term")
            .agg(
                expr("count_if(estimated_count IS NULL) AS arrived"),
                expr("sum(coalesce(estimated_count, 1)) AS merged"),
                expr("max(total_terms) AS total_before"),
            ),
            total=expr("coalesce(max(total_before), 0) + coalesce(sum(arrived), 0)"),
        )
        decrement_expr = (
            f"if(count(*) OVER () > {self.COUNTERS}, min(merged) OVER (), 0)"
        )
        summary_df = (
            counts.rows.orderBy(desc("merged"), "term")
            .limit(self.COUNTERS + 1)
            .selectExpr(
                "term",
                f"merged - {decrement_expr} AS estimated_count",
                f"{counts.measures['total']}L AS total_terms",
            )
        )
        self.table.replace(batch_id, summary_df)

    def read(self) -> DataFrame:
        return self.table.read().filter(
            f"estimated_count * {self.COUNTERS} >= total_terms"
        )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts covering every title term with a frequency of at least 0.1%."""
    return FrequentTerms.create(spark).replay(data_dir)
