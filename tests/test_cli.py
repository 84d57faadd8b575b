"""Test the CLI in-process, using the shared test SparkSession."""

import pytest

from postflow.catalog import jobs, discover_live_views
from postflow.cli import main
from tests.support import write_parquet_file, make_observation, collect_tuples


def run(command):
    main(command.split())


def test_produce_consume_and_relay_load_feed_into_collection(folder, monkeypatch):
    feed = [make_observation("a"), make_observation("b", subreddit="art")]
    write_parquet_file(folder / "feed/first.parquet", "feed_posts", feed)
    monkeypatch.setenv("POSTFLOW_BROKER", f"{folder}/topics")
    run(
        f"produce --feed {folder}/feed --channel art --checkpoint {folder}/sent --keyed"
    )
    run(
        f"consume --collection {folder}/posts --checkpoint {folder}/read --stamp-column stored_at"
    )
    stored_df = (folder / "posts").read("id string, stored_at timestamp")
    assert collect_tuples(stored_df.dropna(), "id") == [("b",)]

    run(
        f"relay --feed {folder}/feed --topic all --collection {folder}/all --checkpoint {folder}"
    )
    assert collect_tuples((folder / "all").read("id string")) == [("a",), ("b",)]


def test_run_accepts_job_parameters_and_writes_output(awkward, folder):
    run(
        f"run top_posts_per_channel --data {awkward.path} --set count=2 --output {folder}/top"
    )
    assert set(collect_tuples((folder / "top").read("place int"))) == {(1,), (2,)}


def test_view_reads_source_in_place(folder, capsys):
    write_parquet_file(
        folder / "feed/first.parquet",
        "feed_posts",
        [make_observation("a", author="night_owl")],
    )
    run(f"view AuthorSessions --feed {folder}/feed --folder {folder}/sessions")
    assert "night_owl" in capsys.readouterr().out


def test_import_loads_exported_files(tmp_path, folder):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "export.jsonl").write_text('{"id": "a"}')
    run(f"import --landing {folder}/landing --output {folder}/imported")
    assert collect_tuples((folder / "imported").read("id string")) == [("a",)]


def test_list_prints_all_jobs_and_views(capsys):
    run("list")
    assert {*jobs(), *discover_live_views()} <= set(capsys.readouterr().out.split())


def test_docs_cover_all_jobs_and_views(pytestconfig):
    guide = (pytestconfig.rootpath / "docs" / "jobs.md").read_text()
    assert {*jobs(), *discover_live_views()} <= set(guide.split("`"))


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("consume --broker topics --collection posts", "checkpoint is not set"),
        ("view FloodAlerts --folder alerts", "needs --feed"),
        ("run trending_terms --data tables --set days=3", "takes"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(command, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(command)
