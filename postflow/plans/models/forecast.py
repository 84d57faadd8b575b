"""Forecast next week's message volume per topic partition."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, timestamp_micros, unix_micros

from postflow.functions.clock import HOUR, MICROS_PER_SECOND, as_utc, time_bucket
from postflow.plans.models.common import publish
from postflow.schemas import PARTITION
from postflow.sources.tables import read_table
from postflow.storage import broadcast_if_small, materialize, run_folder

FORECAST_START = datetime(2025, 4, 28, tzinfo=UTC)
WEEK_HOURS = 168
BASELINE_HOURS = 3 * WEEK_HOURS

# Exponential decay factor: the weight of each week of history relative to the following week.
WEEKLY_DECAY = 0.5


def count_hourly_messages(records: DataFrame, start: datetime) -> DataFrame:
    """Count ``messages`` per partition and ``hour``, where hour 0 begins at ``start``."""
    elapsed = timestamp_micros(unix_micros("msg_timestamp") - unix_micros(lit(start)))
    return records.groupBy(*PARTITION, time_bucket(elapsed, HOUR).alias("hour")).agg(
        expr("count(*) AS messages")
    )


def compute_weekly_seasonality(history: DataFrame) -> DataFrame:
    """Compute a seasonal ``factor`` per ``hour`` of the week: day-of-week times hour-of-day effect.

    Seasonality is pooled across partitions because a single partition is too noisy. Add-one
    smoothing keeps the factors close to uniform when there is little history.
    """
    pseudo_counts = history.sparkSession.range(WEEK_HOURS).selectExpr(
        "id AS hour", "1D AS messages"
    )
    day_factor = (
        "7 * sum(messages) OVER (PARTITION BY hour div 24) / sum(messages) OVER ()"
    )
    hour_factor = (
        "24 * sum(messages) OVER (PARTITION BY pmod(hour, 24)) / sum(messages) OVER ()"
    )
    return (
        history.selectExpr(f"pmod(hour, {WEEK_HOURS}) AS hour", "messages")
        .unionByName(pseudo_counts)
        .groupBy("hour")
        .agg(expr("sum(messages) AS messages"))
        .selectExpr("hour", f"{day_factor} * {hour_factor} AS factor")
    )


def forecast_week(history: DataFrame) -> DataFrame:
    """Forecast each partition's volume as its exponentially weighted mean times the seasonality.

    The ``baseline`` column is the unweighted mean of the last three weeks.
    """
    weighted = history.selectExpr(
        "*", f"pow({WEEKLY_DECAY}D, (-1 - hour) div {WEEK_HOURS}) AS weight"
    )
    # Total weight of all hours since the partition's first week, including hours with no messages.
    total_weight = (
        f"{WEEK_HOURS} * (1 - {WEEKLY_DECAY}D * min(weight)) / (1 - {WEEKLY_DECAY}D)"
    )
    recent_total = f"sum(if(hour >= -{BASELINE_HOURS}, messages, 0))"
    seasonality = compute_weekly_seasonality(
        weighted.selectExpr("hour", "weight * messages AS messages")
    )
    return (
        weighted.groupBy(*PARTITION)
        .agg(
            expr(f"sum(weight * messages) / ({total_weight}) AS level"),
            expr(f"{recent_total} / {BASELINE_HOURS} AS baseline"),
        )
        .selectExpr("*", f"explode(sequence(0L, {WEEK_HOURS - 1})) AS hour")
        .join(broadcast_if_small(seasonality), "hour")
        .selectExpr(*PARTITION, "hour", "level * factor AS forecast", "baseline")
    )


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast a week of hourly message counts per partition and compare them with actuals."""
    start = as_utc(start)
    counts = materialize(
        count_hourly_messages(read_table(spark, data_dir, "topic_records"), start)
    )
    forecast_with_actuals = (
        forecast_week(counts.filter("hour < 0"))
        .join(counts, [*PARTITION, "hour"], "left")
        .select(
            *PARTITION,
            timestamp_micros(
                unix_micros(lit(start)) + col("hour") * (HOUR * MICROS_PER_SECOND)
            ).alias("hour_start"),
            expr("coalesce(messages, 0) AS actual"),
            "forecast",
            "baseline",
        )
    )
    return publish(
        forecast_with_actuals,
        run_folder(spark, "forecast"),
        absolute_error=expr("sum(abs(actual - forecast))"),
        baseline_error=expr("sum(abs(actual - baseline))"),
    ).drop("baseline")
