"""Test each stage on edge cases and the full pipeline on sample data. Addresses are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from postflow.llm.corpus import read_corpus
from postflow.llm.personal_data import find_plain_spans
from tests.llm.support import sort_rows, table
from tests.llm.test_near_copies import components, words
from tests.support import rows, collect_tuples

STORED_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)
ROWS = {
    "null": (1, None, "en", "a", 7),
    "empty": (2, "", None, None, None),
    "digits": (3, "12 34", "en", "a", 5),
    "upper": (4, "SAME TEXT", "en", "a", 9),
    "lower": (5, "same text", None, "a", 9),
    "unnamed copy": (None, "Same text", "en", "a", 9),
    "unnamed": (None, "on its own", "en", "a", 10),
    "repeat": (6, "twice over", "en", "a", 10),
    "repeat again": (6, "twice over", "en", "b", 10),
    "same id": (6, "write to ann [at] example.org", "en", "a", 29),
    "long": (7, words(0, 50_000), "xx", "a", 0),
    "nearly": (8, words(1, 50_000), "xx", "a", 0),
}


def documents(spark, data):
    return table(spark, data, STORED_SCHEMA).selectExpr("*", "map(1, 2) AS `odd.name`")


def after(spark, stage):
    input_df = documents(spark, list(ROWS.values()))
    output_df = STAGES[stage](spark, input_df, "")
    assert output_df.dtypes == input_df.dtypes
    return collect_tuples(output_df, *input_df.columns[:5])


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        ("language_id", {"null", "empty", "digits"}),
        ("exact_dedup", {"null", "upper", "unnamed copy", "repeat again"}),
        ("near_dedup", {"lower", "unnamed copy", "repeat again", "nearly"}),
    ],
)
def test_filter_stage_drops_only_expected_rows(spark, stage, gone):
    assert after(spark, stage) == sort_rows(
        row for name, row in ROWS.items() if name not in gone
    )


def test_redaction_keeps_every_row(spark):
    expected = ROWS | {"same id": (6, "write to [EMAIL]", "en", "a", 16)}
    assert after(spark, "pii") == sort_rows(expected.values())


def test_packing_emits_one_initial_piece_per_document(spark):
    pieces_df = STAGES["packing"](spark, documents(spark, list(ROWS.values())), "")
    assert collect_tuples(pieces_df.filter("start = 0"), "doc_id") == sort_rows(
        row[:1] for row in ROWS.values()
    )


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_empty_input(spark, stage):
    assert rows(STAGES[stage](spark, documents(spark, []), "")) == []


@pytest.fixture
def numbered(spark, folder):
    """Return a data directory whose documents table holds only the IDs 0 to 9."""
    spark.range(10).toDF("doc_id").write.parquet((folder / "documents.parquet").path)
    return folder.path


def make_filter_stage(condition):
    return lambda spark, docs, sf_dir: docs.filter(condition)


def test_rerun_resumes_from_failed_stage(spark, numbered, monkeypatch):
    def run_pipeline(first, second):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("first", first), ("second", second)]
        )
        return collect_tuples(corpus_pipeline.run(spark, numbered, f"{numbered}/work"))

    failing_stage = make_filter_stage("doc_id < 8 OR raise_error('made-up failure')")
    with pytest.raises(Exception, match="made-up failure"):
        run_pipeline(make_filter_stage("doc_id % 2 = 0"), failing_stage)
    assert run_pipeline(failing_stage, make_filter_stage("doc_id > 4")) == [(6,), (8,)]


def test_keeps_only_final_output_without_work_dir(spark, folder, numbered, monkeypatch):
    stages = [
        ("first", make_filter_stage("doc_id < 0")),
        ("second", make_filter_stage("true")),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    monkeypatch.setattr(corpus_pipeline, "run_folder", lambda *_: folder / "run")
    assert collect_tuples(corpus_pipeline.run(spark, numbered), "doc_id") == []
    assert (folder / "run").names() == ["second"]


def test_pipeline_outputs_one_redacted_document_per_cluster(
    sample, corpus, byte_tokenizer
):
    data = sorted((row["doc_id"], row["text"]) for row in corpus("documents"))
    known_language_df = STAGES["language_id"](
        sample.spark, read_corpus(sample.spark, sample.path), ""
    )
    rejected = set(data) - set(collect_tuples(known_language_df, "doc_id", "text"))
    assert all(len(text.split()) == 1 for _, text in rejected)
    data = [row for row in data if row not in rejected]
    deduplicated = list(
        {text.encode().lower(): (doc_id, text) for doc_id, text in data}.values()
    )
    expected_doc_ids = {component_id for *_, component_id in components(deduplicated)}

    tokens_by_doc_id = {}
    tokenizer = Tokenizer.from_file(str(byte_tokenizer))
    pieces_df = corpus_pipeline.run(sample.spark, sample.path)
    for doc_id, _, ids in collect_tuples(pieces_df, "doc_id", "start", "ids"):
        tokens_by_doc_id.setdefault(doc_id, []).extend(
            np.frombuffer(ids, "<u4").tolist()
        )
    assert tokens_by_doc_id.keys() == expected_doc_ids
    for doc_id, source_text in data:
        if doc_id in tokens_by_doc_id:
            text = tokenizer.decode(tokens_by_doc_id[doc_id][:-1])
            assert not list(find_plain_spans(text))
            assert text == source_text or any(map(str.isdigit, source_text))
