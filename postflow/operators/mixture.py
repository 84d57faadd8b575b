"""Fit a multinomial mixture model by classification EM, scanning the documents once per iteration.

Naive Bayes needs only document and term counts per label. Each iteration relabels every document
and emits only the count deltas of reassigned documents, so later iterations shuffle very little.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

# The count matrix has one row per label and one column per feature. Two extra columns count each
# label's documents and its newly assigned documents.
_TEXTS, _ARRIVALS = -2, -1


def fit_mixture(
    documents: DataFrame,
    num_labels: int,
    term_weights: np.ndarray,
    settled: float,
    passes: int,
) -> NaiveBayesModel:
    """Fit a model to documents with an initial ``label`` and one or more term indices in ``slots``.

    Terms are weighted by ``term_weights``. The fit converges once an iteration reassigns at most
    the fraction ``settled`` of the documents, and fails if that takes over ``passes`` iterations.
    """
    spark = documents.sparkSession
    shape = (num_labels, len(term_weights) + 2)
    counts = _compute_count_deltas(documents, shape, [])
    # Smoothing supplies half of an average label's mass. Otherwise rare terms would keep
    # documents from changing labels.
    smoothing = float((counts[:, :_TEXTS] * term_weights).mean())
    models = []
    try:
        for _ in range(passes):
            models.append(
                spark.sparkContext.broadcast(
                    _compute_log_likelihoods(counts, term_weights, smoothing)
                )
            )
            deltas = _compute_count_deltas(documents, shape, models)
            if deltas[:, _ARRIVALS].sum() / counts[:, _TEXTS].sum() <= settled:
                return _build_naive_bayes_model(spark, counts, term_weights, smoothing)
            counts += deltas
            if len(models) > 1:
                models.pop(0).destroy()
    finally:
        for model in models:
            model.destroy()
    raise ArithmeticError(f"the labels have not settled in {passes} passes")


def _compute_log_likelihoods(
    counts: np.ndarray, term_weights: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return weighted log-likelihoods, with a row per feature and a column per non-empty label."""
    smoothed = counts[counts[:, _TEXTS] > 0, :_TEXTS] * term_weights + smoothing
    log_totals = np.log(smoothed.sum(axis=1, keepdims=True))
    return np.ascontiguousarray(
        ((np.log(smoothed, out=smoothed) - log_totals) * term_weights).T
    )


def _compute_count_deltas(
    documents: DataFrame, shape: tuple[int, int], models: list[Broadcast]
) -> np.ndarray:
    """Return the change in the count matrix between the last two label assignments.

    Documents go from unassigned, to their initial labels, to each model's predictions. The
    previous assignment is recomputed, which is cheaper than persisting it.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def predict_labels(
        log_likelihoods: np.ndarray, term_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        starts = np.cumsum(lengths) - lengths
        labels = np.empty(len(lengths), np.intp)
        for length in np.unique(lengths):
            doc_indices = np.flatnonzero(lengths == length)
            terms = term_ids[np.add.outer(np.arange(length), starts[doc_indices])]
            labels[doc_indices] = (
                log_likelihoods.take(terms, axis=0).sum(axis=0).argmax(axis=1)
            )
        return labels

    def compute_partition_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_deltas = np.zeros(shape, np.int64)
        flat_deltas = partition_deltas.reshape(-1)
        for batch in batches:
            term_ids = batch["slots"].flatten().to_numpy().astype(np.intp)
            lengths = batch["slots"].value_lengths().to_numpy()
            assignments = [
                np.full(len(lengths), -1),
                batch["label"].to_numpy().astype(np.intp),
            ]
            assignments += [
                predict_labels(model.value, term_ids, lengths) for model in models
            ]
            old_labels, new_labels = assignments[-2:]
            changed = old_labels != new_labels
            for labels, mask, sign in (
                (new_labels, changed, 1),
                (old_labels, changed & (old_labels >= 0), -1),
            ):
                row_starts = np.repeat(labels[mask] * shape[1], lengths[mask])
                np.add.at(
                    flat_deltas, row_starts + term_ids[np.repeat(mask, lengths)], sign
                )
                np.add.at(partition_deltas[:, _TEXTS], labels[mask], sign)
            np.add.at(partition_deltas[:, _ARRIVALS], new_labels[changed], 1)
        nonzero_indices = np.flatnonzero(flat_deltas)
        yield pa.record_batch(
            {"cell": nonzero_indices, "change": flat_deltas[nonzero_indices]}
        )

    partial_deltas = documents.select("slots", "label").mapInArrow(
        compute_partition_deltas, "cell long, change long"
    )
    summed = partial_deltas.groupBy("cell").agg(expr("sum(change) AS change")).toArrow()
    deltas = np.zeros(shape, np.int64)
    deltas.put(summed["cell"].to_numpy(), summed["change"].to_numpy())
    return deltas


def _build_naive_bayes_model(
    spark: SparkSession, counts: np.ndarray, term_weights: np.ndarray, smoothing: float
) -> NaiveBayesModel:
    """Fit on label centroids weighted by document count, which equals a fit on all documents."""
    centroids = []
    for label in np.flatnonzero(counts[:, _TEXTS]):
        num_docs = float(counts[label, _TEXTS])
        weighted_counts = counts[label, :_TEXTS] * term_weights
        indices = np.flatnonzero(weighted_counts)
        centroids.append(
            (
                float(label),
                num_docs,
                SparseVector(
                    len(term_weights), indices, weighted_counts[indices] / num_docs
                ),
            )
        )
    training_df = spark.createDataFrame(centroids, ["label", "size", "features"])
    model = NaiveBayes(smoothing=smoothing, weightCol="size").fit(training_df)
    # Setting the thresholds to the priors cancels them, so large clusters do not absorb small ones.
    return model.setThresholds(np.exp(model.pi.toArray()).tolist())
