"""Test that the mixture model matches naive Bayes refitted on all titles, with one scan per pass."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors

from postflow.operators.mixture import fit_mixture
from postflow.plans.models.themes import ThemeModel
from postflow.storage import materialize
from tests.support import make_df, measured

RARITY = np.linspace(0, 3, 40)


@pytest.fixture
def texts():
    """Return random feature indices, some repeated, with initial labels that leave one class empty."""
    rng = random.Random(7)
    documents = [rng.choices(range(1, 40), k=rng.randint(1, 6)) for _ in range(200)]
    return [([0, *indices], rng.choice([0, 1, 3])) for indices in documents]


def test_mixture_matches_naive_bayes_refitted_to_convergence(spark, texts):
    vectors = [
        Vectors.dense(np.bincount(indices, minlength=40) * RARITY)
        for indices, _ in texts
    ]
    estimator = NaiveBayes(
        smoothing=sum(vector.values.sum() for vector in vectors) / (4 * 40)
    )
    labels = [float(label) for _, label in texts]
    changed_fraction = 1
    while changed_fraction > 0.02:
        training_df = spark.createDataFrame(zip(vectors, labels), ["features", "label"])
        expected = estimator.fit(training_df)
        expected.setThresholds(np.exp(expected.pi.toArray()).tolist())
        previous_labels = labels
        labels = [row.prediction for row in expected.transform(training_df).collect()]
        changed_fraction = np.not_equal(previous_labels, labels).mean()
    df = make_df(spark, "slots array<int>, label int", texts).repartition(3)
    actual = fit_mixture(df, 4, RARITY, settled=0.02, passes=100)
    assert np.allclose(
        actual.theta.toArray(), expected.theta.toArray(), rtol=1e-12, atol=0
    )
    assert np.allclose(
        actual.getThresholds(), expected.getThresholds(), rtol=1e-12, atol=0
    )


def test_raises_when_labels_do_not_converge(spark, texts):
    df = make_df(spark, "slots array<int>, label int", texts)
    with pytest.raises(ArithmeticError, match="not settled"):
        fit_mixture(df, 4, RARITY, settled=0.02, passes=1)


def test_each_additional_pass_scans_titles_once(spark, monkeypatch):
    terms_expr = "array(concat('word', id % 50)) AS terms"
    posts_df = materialize(
        spark.range(1_000).selectExpr("id", "string(id % 2) AS subreddit", terms_expr)
    )
    monkeypatch.setattr(ThemeModel, "SETTLED", -1)

    def count_rows_read(passes):
        monkeypatch.setattr("postflow.plans.models.themes.RUNAWAY_ITERATIONS", passes)
        with measured(spark) as metrics, pytest.raises(ArithmeticError):
            ThemeModel(posts_df, themes=2)
        return metrics["read"]

    assert count_rows_read(passes=2) - count_rows_read(passes=1) == 1_000
