"""Shared storage utilities: run directories, materialized DataFrames and atomic writes.

Everything that a job needs later is written under ``spark.checkpoint.dir``, so it survives
executor loss. Like Spark's own checkpoints, commits rely on an atomic directory rename.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from copy import copy
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, expr, struct
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# A join side is broadcast only if it was measured to be within all three thresholds: row count,
# size on disk, and uncompressed size of its string, binary and array values.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 16 << 20
BROADCAST_CONTENT_BYTES = 32 << 20

# Micro-batch size for streaming a file backlog, so a failure reprocesses at most one such batch.
BATCH_BYTES = 512 << 30


class Folder:
    """A path on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_mounted(self) -> bool:
        """Return True for a local disk or network mount, as opposed to HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def create(self) -> "Folder":
        if not self.exists():
            self._files.mkdirs(self._handle)
        return self

    def names(self) -> list[str]:
        """List the entries visible to Spark: those not starting with a dot or an underscore."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def size(self) -> int:
        return self._files.getContentSummary(self._handle).getLength()

    def move_to(self, target: "Folder") -> None:
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self} to {target}")

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self / f"_draft-{unique_name()}"
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read Parquet files recursively, or return an empty DataFrame if the path is missing."""
        if not self.exists():
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def stream(
        self,
        schema: StructType | str,
        batch_bytes: int | None = None,
        files_per_batch: int | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Stream existing and new files. ``files_per_batch`` overrides ``batch_bytes``."""
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        elif batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # By default Spark ignores files that are a week older than the newest it has seen.
        return reader.option("maxFileAge", "36500d").load(self.path, file_format)


class ScratchFolder(Folder):
    """A temporary directory whose unique name makes it safe to delete."""

    def __init__(self, parent: Folder, prefix: str = "scratch"):
        super().__init__(parent.spark, f"{parent}/{prefix}-{unique_name()}")

    def remove(self) -> None:
        self._files.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._handle)


def unique_name() -> str:
    return uuid.uuid4().hex


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from the plan."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).limit(0).drop("id").to(struct_type.toNullable())


def get_checkpoint_root(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_root()
    return Folder(spark, root) / "postflow"


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="postflow-")


def run_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique directory for one run's tables and checkpoints. It outlives the session."""
    return get_checkpoint_root(spark) / f"{label}-{unique_name()}"


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects a ``rows`` count and ``metrics`` on the next action."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, expr("count(*) AS rows"), *metric_cols),
        observation,
    )


_scope: ContextVar[ExitStack | None] = ContextVar("scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the intermediate results that this thread materialized in the block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def _content_size_exprs(column: str, dtype: DataType) -> Iterator[str]:
    """Yield SQL expressions for the byte size of each variable-length part of a column."""
    if isinstance(dtype, StringType | BinaryType):
        yield f"coalesce(octet_length({column}), 0L)"
    elif isinstance(dtype, StructType):
        for field in dtype:
            name = "`" + field.name.replace("`", "``") + "`"
            yield from _content_size_exprs(
                f"{column}.{name}" if column else name, field.dataType
            )
    elif isinstance(dtype, ArrayType):
        yield f"8L * coalesce(array_size({column}), 0)"
        for size_expr in _content_size_exprs("item", dtype.elementType):
            yield f"coalesce(aggregate({column}, 0L, (total, item) -> total + {size_expr}), 0L)"


class Saved:
    """A DataFrame materialized to Parquet, with metrics collected during the write.

    ``rows`` reads it back with truncated lineage. The files are deleted when the enclosing
    :func:`scratch_scope` exits, or at application exit if there is none.
    """

    def __init__(
        self, rows: DataFrame, compression: str | None = None, **metrics: Column
    ):
        spark = rows.sparkSession
        self._folder = ScratchFolder(get_checkpoint_root(spark))
        content_bytes = expr(
            f"sum({' + '.join(_content_size_exprs('', rows.schema)) or '0L'})"
        )
        observed_df, observation = observe_metrics(
            rows, content_bytes=content_bytes, **metrics
        )
        observed_df.write.parquet(self._folder.path, compression=compression)
        if cleanup_stack := _scope.get():
            cleanup_stack.callback(self._folder.remove)
        else:
            self._folder.remove_at_exit()
        self.measures = observation.get
        self.count: int = self.measures["rows"]
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    @cached_property
    def is_small(self) -> bool:
        return (
            self.count <= BROADCAST_ROWS
            and (self.measures["content_bytes"] or 0) <= BROADCAST_CONTENT_BYTES
            and self._folder.size() <= BROADCAST_BYTES
        )

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.is_small else self.rows

    def renamed(self, *columns: str) -> "Saved":
        """Return a view of the same files with renamed columns."""
        return self._seen_as(self.rows.toDF(*columns))

    def nested(self, name: str, **keys: str) -> "Saved":
        """Return a view of the same files with each row as a struct, plus join key columns."""
        key_cols = (col(column).alias(key) for key, column in keys.items())
        return self._seen_as(self.rows.select(struct("*").alias(name), *key_cols))

    def _seen_as(self, rows: DataFrame) -> "Saved":
        clone = copy(self)
        clone.rows = rows
        return clone

    def discard(self) -> None:
        """Delete the files early, for loops that materialize one result per iteration."""
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary storage so it can be reused without recomputation."""
    return Saved(rows).rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a join side expected to be small, and broadcast it if within the thresholds."""
    return Saved(rows).for_join()


def drain_batch(batch_df: DataFrame) -> None:
    """Write a batch to the noop sink, since a stream commits state only if the batch is read."""
    batch_df.write.format("noop").mode("append").save()


def write_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write a job's result to a directory that must not exist yet, and read it back."""
    rows.write.parquet(folder.path)
    return folder.read(rows.schema)


def commit_once(
    rows: DataFrame,
    root: Folder,
    name: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Idempotently write rows to ``root/<partition dirs>/name``, skipping existing directories.

    Rows are written to a hidden staging directory and then renamed into place. Each rename is
    atomic, so a retry after a crash commits only the directories that are still missing.
    """
    staging_dir = ScratchFolder(root, "_draft")
    try:
        writer = rows.write.format(file_format).options(**(options or {}))
        writer.partitionBy(*partition_by).save(staging_dir.path)
        _move_missing(staging_dir, root, name, depth=len(partition_by))
    finally:
        staging_dir.remove()


class CommitManager:
    """Manages commits under one directory. An instance can delete only the commits it created."""

    def __init__(self, root: Folder):
        self._root = root
        self._made: set[str] = set()

    def commit(self, rows: DataFrame, name: str) -> None:
        if not (self._root / name).exists():
            commit_once(rows, self._root, name)
            self._made.add(name)

    def remove(self, names: Iterable[str]) -> None:
        for name in self._made.intersection(names):
            self._root._files.delete((self._root / name)._handle, True)
            self._made.remove(name)


def _move_missing(source: Folder, target: Folder, name: str, depth: int) -> None:
    if depth:
        for child in source.names():
            _move_missing(source / child, target / child, name, depth - 1)
    elif not (target / name).exists():
        source.move_to(target.create() / name)
