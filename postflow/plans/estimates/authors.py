"""Distinct authors per channel, from HyperLogLog sketches that can be merged over any period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg, xxhash64

from postflow.functions.clock import utc_day
from postflow.operators.posts import with_stored_timestamp
from postflow.sources.tables import read_table
from postflow.storage import run_folder, write_table

# 2 ** 13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13


def build_daily_sketches(documents: DataFrame) -> DataFrame:
    """Build an HLL sketch of authors and an exact row count per channel and day."""
    # Hash author names first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("author"), SKETCH_BITS)
    return (
        with_stored_timestamp(documents)
        .dropna(subset=["author", "subreddit", "stamp"])
        .groupBy("subreddit", utc_day("stamp").alias("day"))
        .agg(expr("count(*) AS row_count"), sketch.alias("sketch"))
    )


def estimate_rolling_authors(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct authors for each day that has a sketch."""
    week_window = "PARTITION BY subreddit ORDER BY unix_date(day) RANGE 6 PRECEDING"
    return sketches.selectExpr(
        "subreddit",
        "day",
        "row_count",
        "hll_sketch_estimate(sketch) AS authors_day",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({week_window})) AS authors_week",
    )


def approx_rolling_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per channel and day, then estimate daily and weekly distinct authors."""
    sketches = build_daily_sketches(read_table(spark, data_dir, "stored_posts"))
    return estimate_rolling_authors(
        write_table(sketches, run_folder(spark, "authors") / "sketches")
    )
