import zlib

import numpy as np
import pytest

from postflow.llm import reports
from postflow.llm.language import (
    Trigrams,
    identify_languages,
    filter_by_language,
    fit_language_profiles,
)
from tests.llm.support import (
    generate_random_strings,
    make_edge_case_documents,
    sort_rows,
    table,
)
from tests.support import rows, collect_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (1, "the quick brown fox jumps over the lazy dog and then sleeps", "en"),
    (2, "der schnelle braune Fuchs springt über den faulen Hund", "de"),
    (3, "words without a label", None),
    (4, None, "fr"),
    (5, "12 34", "es"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(table(spark, TRAINING_ROWS, LABELLED_SCHEMA))


def bundles(*texts):
    return Trigrams(list(texts)).bundles(np.arange(len(texts)), 2048)


def test_binding_is_order_sensitive_and_bundling_is_additive():
    a, b, combined, forwards, backwards, uppercase = bundles(
        "a", "b", "a, b", "abc", "cba", "ABC!"
    )
    assert (
        set(a) == {-1, 1}
        and (a + b == combined).all()
        and (forwards == uppercase).all()
    )
    assert abs(forwards @ backwards) < 0.1 * (forwards @ forwards)


def test_bundle_is_independent_of_other_texts_in_batch():
    cjk_text = "".join(map(chr, range(0x4E00, 0x5E00)))
    assert (bundles("some text")[0] == bundles(cjk_text, "", "some text", "x")[2]).all()


def test_training_ignores_rows_without_labels_or_letters(profiles):
    assert profiles.languages == ["de", "en"]


def test_returns_prediction_for_every_edge_case_row(spark, profiles):
    data = make_edge_case_documents()
    predictions = rows(identify_languages(table(spark, data), profiles))
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in data
    ]
    assert sort_rows(
        (row["doc_id"], row["lang_pred"] == "und") for row in predictions
    ) == sort_rows(expected)
    assert all(0 <= row["score"] <= (row["lang_pred"] != "und") for row in predictions)


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    documents_df = table(spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_SCHEMA)
    predictions_df = identify_languages(
        documents_df, fit_language_profiles(documents_df)
    )
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("a", 1.0)] * 2
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_profiles(documents_df, max_languages=1)


def test_empty_profiles_predict_undetermined_and_keep_alphabetic_text(spark):
    empty_profiles = fit_language_profiles(table(spark, [], LABELLED_SCHEMA))
    documents_df = table(
        spark, [(1, TRAINING_ROWS[0][1] + TRAINING_ROWS[1][1] * 2), (2, "1")]
    )
    assert (
        collect_tuples(
            identify_languages(documents_df, empty_profiles), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert collect_tuples(
        filter_by_language(documents_df, empty_profiles), "doc_id"
    ) == [(1,)]
    assert rows(identify_languages(table(spark, []), empty_profiles)) == []


def test_filter_drops_documents_matching_no_language(spark, profiles):
    cyrillic_text = " ".join(generate_random_strings(200, "абвгдежзиклмн", 8))
    data = [
        (1, "the lazy fox"),
        (2, "den Hund"),
        (3, cyrillic_text),
        (4, "--"),
        (5, None),
    ]
    documents_df = table(spark, data)
    filtered_df = filter_by_language(documents_df, profiles)
    assert filtered_df.columns == documents_df.columns and collect_tuples(
        filtered_df, "doc_id"
    ) == [(1,), (2,)]
    assert collect_tuples(
        filter_by_language(documents_df, profiles, ["de"]), "doc_id"
    ) == [(2,)]


def test_held_out_accuracy_meets_threshold(sample, corpus):
    labels = {row["doc_id"]: row["lang"] for row in corpus("documents")}
    predictions = sample.run(reports.language_report)
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2) for r in predictions
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(labels) and np.mean(is_correct) >= 0.98
