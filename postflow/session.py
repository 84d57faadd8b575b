"""SparkSession setup for the CLI. The master is always set by ``spark-submit``."""

import signal
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyspark
from pyspark.sql import SparkSession

from postflow.sinks.collections import MONGO_SCHEMES
from postflow.sources.topics import KAFKA_SCHEME

# Connector Maven coordinates, keyed by the URI schemes that require them.
_CONNECTORS = {
    (
        KAFKA_SCHEME,
    ): f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}",
    MONGO_SCHEMES: "org.mongodb.spark:mongo-spark-connector_2.13:11.0.0",
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default (INT96), this type has file statistics, so time filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column makes each batch several times slower to plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_connector_packages(*addresses: str) -> list[str]:
    """Return the connector packages required by the given broker and collection addresses."""
    return [
        package
        for schemes, package in _CONNECTORS.items()
        if any(address.startswith(schemes) for address in addresses)
    ]


@contextmanager
def open_session(
    name: str, *addresses: str, settings: Mapping[str, str] | None = None
) -> Iterator[SparkSession]:
    """Yield the active session, or create a new one that is always stopped on exit."""
    if active_session := SparkSession.getActiveSession():
        yield active_session
        return
    spark_conf = dict(SESSION_SETTINGS)
    if packages := get_connector_packages(*addresses):
        spark_conf["spark.jars.packages"] = ",".join(packages)
    spark_conf.update(settings or {})
    with SparkSession.builder.appName(name).config(
        map=spark_conf
    ).getOrCreate() as spark:
        spark.sparkContext.setLogLevel("WARN")
        # Raise KeyboardInterrupt on either signal so streams and the session shut down in order.
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, signal.default_int_handler)
        yield spark
