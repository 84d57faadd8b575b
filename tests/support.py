"""Helpers for building test tables and comparing results."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout, suppress
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postflow.definitions import load_sql
from postflow.schemas import TABLE_SCHEMAS
from postflow.sources.tables import read_table
from postflow.storage import unique_name

MONDAY = datetime(2025, 4, 14, tzinfo=UTC)
BACKGROUND_EXECUTOR = ThreadPoolExecutor(6)


def at(**delta_kwargs):
    return MONDAY + timedelta(**delta_kwargs)


def post(post_id, **overrides):
    defaults = {
        "title": "Title",
        "author": "ann",
        "subreddit": "news",
        "score": 1,
        "num_comments": 0,
    }
    return {"id": post_id, **defaults, **overrides}


def record(offset, payload, partition=0, topic="posts", sent=MONDAY):
    if isinstance(payload, dict):
        payload = json.dumps(payload, indent=4)
    return {
        "topic": topic,
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
        "msg_timestamp": sent,
        "msg_timestamp_type": 0,
    }


def make_observation(post_id, created_at=MONDAY, fetched_at=MONDAY, **overrides):
    flat = post(post_id, **overrides)
    nested = {
        "author": {"name": flat["author"]},
        "subreddit": {"display_name": flat["subreddit"]},
    }
    return {**flat, **nested, "created_at": created_at, "fetched_at": fetched_at}


def _to_arrow_table(schema, content):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in content
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, content):
    """Create a DataFrame from tuples or dicts. ``schema`` is a table name or a DDL string."""
    schema = (
        TABLE_SCHEMAS[schema] if schema in TABLE_SCHEMAS else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(_to_arrow_table(schema, content), schema)


def write_parquet_file(path, table, content):
    """Write rows to a single Parquet file using the named table's schema."""
    path = Path(str(path))
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(_to_arrow_table(TABLE_SCHEMAS[table], content), temp_path)
    temp_path.rename(path)


def write_tables(path, **content):
    for table in TABLE_SCHEMAS:
        write_parquet_file(path / f"{table}.parquet", table, content.get(table, []))
    return path


def rows(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(rows(df.select(*columns) if columns else df))


def sort_rows(content):
    tuples = [tuple(row.values()) for row in content]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert multiset equality on the expected columns, rounding floats to 10 significant digits."""
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []

    def round_float(value):
        return float(f"{value:.10g}") if isinstance(value, float) else value

    def multiset(content):
        return Counter(
            tuple((name, round_float(row[name])) for name in columns) for row in content
        )

    extra = multiset(actual) - multiset(expected)
    missing = multiset(expected) - multiset(actual)
    assert not extra, f"found {list(extra)[:3]} instead of {list(missing)[:3]}"


def crash_before_commit(job):
    """Return a copy of the streaming job that fails between processing and committing a batch."""

    def handle(batch, batch_id):
        job.handle(batch, batch_id)
        raise OSError("crashed before the commit")

    return replace(job, handle=handle)


def physical_plan(df):
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


class Tables:
    """A directory of Parquet tables accessible to both Spark jobs and DuckDB queries."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, str(path)
        self._database = duckdb.connect()
        self._started = {}
        self.columns = {}
        for table in TABLE_SCHEMAS:
            self._database.sql(f"CREATE VIEW {table} AS FROM '{path}/{table}.parquet'")

    def start(self, *jobs):
        """Start upcoming jobs in the background, since one small job leaves most cores idle."""
        for job in jobs:
            self._started[job] = BACKGROUND_EXECUTOR.submit(self._run, job)

    def run(self, job, **options):
        if job in self._started and not options:
            return self._started.pop(job).result()
        return self._run(job, **options)

    def _run(self, job, **options):
        result_df = job(self.spark, self.path, **options)
        self.columns[job] = ", ".join(map(" ".join, result_df.dtypes))
        return rows(result_df)

    def read(self, table):
        return read_table(self.spark, self.path, table)

    def sql(self, statement):
        return self._database.cursor().sql(statement).to_arrow_table().to_pylist()

    def defined(self, name):
        return self.sql(load_sql(name))


def count_rows_per_task(df):
    """Return the output row count of each non-empty task in the final stage."""
    tasks_df = df.selectExpr("spark_partition_id() AS task")
    return [
        row_count for _, row_count in collect_tuples(tasks_df.groupBy("task").count())
    ]


@contextmanager
def measured(spark):
    """Yield metrics for this thread's jobs, set on exit: rows ``read`` and bytes ``shuffled``."""
    sc = spark.sparkContext
    tag = unique_name()
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # The lookup can fail because Spark evicts skipped stages from the status store first.
        with suppress(Py4JJavaError):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteBytes()
            )
