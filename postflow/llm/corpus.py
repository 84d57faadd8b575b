"""Read documents and filter them by keep/drop verdicts.

Operators select only the columns they need, so extra input columns never collide with their own.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from postflow.llm.arrays import ROW_BYTES
from postflow.operators.joins import balanced_join
from postflow.sources.tables import table_path
from postflow.storage import Saved

# Spark's default batch sizes are tuned for short rows. With whole documents, every task would hold
# several copies of tens of megabytes, mostly off-heap.
LONG_ROW_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def configure_for_long_rows(df: DataFrame) -> DataFrame:
    """Apply ``LONG_ROW_SETTINGS`` to the DataFrame's session without overriding user settings."""
    conf = df.sparkSession.conf
    for key, value in LONG_ROW_SETTINGS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return df


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``.

    Executors do not need access to the file.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def coerce_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with empty text and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    columns = col("doc_id").cast("long"), coerce_text().alias("text")
    return configure_for_long_rows(documents).select(*columns)


def select_hashed_texts(documents: DataFrame) -> DataFrame:
    """Like :func:`select_texts`, plus a ``text_hash`` to disambiguate duplicate or null ids."""
    return select_texts(documents).withColumn("text_hash", xxhash64("text"))


def estimate_partition_count(documents: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions are needed for each to hold at most ``partition_bytes``."""
    total_bytes = documents.agg(F.sum(octet_length(coerce_text()) + ROW_BYTES)).first()[
        0
    ]
    return (total_bytes or 0) // partition_bytes + 1


def filter_by_verdicts(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop the documents rejected by ``verdicts`` (``doc_id``, ``text_hash``, ``kept``).

    All columns are preserved. Rows with the same id and text are deduplicated, keeping the one
    whose JSON sorts first. Only rejected or duplicated keys are joined, so texts are not shuffled
    unless those keys are too large to broadcast.
    """
    flagged_keys = Saved(
        verdicts.groupBy(struct("doc_id", "text_hash").alias("identity"))
        .agg(expr("bool_or(kept) AS kept"), expr("count(*) AS repeats"))
        .filter("NOT kept OR repeats > 1"),
        repeated=count_if("kept"),
    )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(coerce_text()).alias("text_hash"),
    )
    keyed_df = documents.select(struct("*").alias("row"), join_key.alias("identity"))
    joined_df = balanced_join(
        keyed_df, flagged_keys, "identity", "left", counted_in="repeats"
    )
    result_df = joined_df.filter("kept IS NULL").select("row")
    if flagged_keys.measures["repeated"]:
        first = expr("min_by(row, to_json(row)) AS row")
        result_df = result_df.union(
            joined_df.filter("kept").groupBy("identity").agg(first).select("row")
        )
    return result_df.select("row.*")
