"""Test that retrying partially completed tasks does not change a stage's output."""

import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import SparkSession

import corpus_pipeline
from postflow.llm.corpus import read_corpus
from postflow.storage import materialize
from tests.conftest import SHORT_RUN_JVM_OPTIONS
from tests.support import collect_tuples


def fail_first_attempt(df, marker_path):
    """Pass rows through unchanged, but fail each task partway through its first attempt."""

    def inject_failure(batches):
        for batch in batches:
            yield batch[: batch.num_rows // 2]
            if TaskContext.get().attemptNumber() == 0:
                marker_path.touch()
                raise OSError("a failure made up for the test")
            yield batch[batch.num_rows // 2 :]

    return df.mapInArrow(inject_failure, df.schema)


def compare_stages(data_dir, marker_dir):
    spark = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JVM_OPTIONS)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    documents_df = materialize(read_corpus(spark, data_dir).repartition(3))
    for name, stage in corpus_pipeline.STAGES:
        retried_df = stage(
            spark, fail_first_attempt(documents_df, Path(marker_dir, name)), data_dir
        )
        assert collect_tuples(retried_df) == collect_tuples(
            stage(spark, documents_df, data_dir)
        ), name


def test_task_retries_do_not_change_stage_output(data_root, tmp_path):
    """Run in a subprocess because the shared SparkSession does not allow task retries."""
    command = [sys.executable, "-m", __name__, data_root / "sf0.01", tmp_path]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=600)
    assert {marker.name for marker in tmp_path.iterdir()} == dict(
        corpus_pipeline.STAGES
    ).keys()


if __name__ == "__main__":
    compare_stages(*sys.argv[1:])
