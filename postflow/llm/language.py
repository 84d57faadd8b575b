"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. A trigram is encoded by binding (multiplying)
its letter vectors, each rotated by its position. Trigram vectors are bundled (summed) into a text
vector, and training text vectors into a language prototype. The predicted language is the one
whose prototype has the highest cosine similarity to the text.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, exists, expr, posexplode
from pyspark.sql.pandas.types import from_arrow_type

from postflow.llm.arrays import iter_bounded_slices, find_runs
from postflow.llm.corpus import configure_for_long_rows, select_texts, coerce_text

UNDETERMINED = "und"

# Batch sizes for encoding: bytes of text per slice and trigram vectors per matrix multiplication.
SLICE_BYTES = 512 << 10
TRIGRAMS_PER_PANEL = 512

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "n_trigrams": pa.int64()}
)


@dataclass(frozen=True)
class LanguageProfiles:
    """The trained languages in alphabetical order, each with a unit-length prototype vector."""

    languages: Sequence[str]
    prototypes: np.ndarray

    def guess(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``n_trigrams`` (distinct count)."""

        @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def guess_language(texts: pa.Array) -> pa.Array:
            chunks = [
                self._guess(texts[rows])
                for rows in iter_bounded_slices(texts, SLICE_BYTES)
            ]
            return pa.chunked_array(chunks, _PREDICTION_TYPE).combine_chunks()

        return guess_language(text)

    def _guess(self, texts: pa.Array) -> pa.StructArray:
        trigrams = Trigrams(texts.to_pylist())
        counts = np.bincount(trigrams.text, minlength=len(texts))
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = counts > 0
            bundles = trigrams.bundles(np.arange(len(texts)), self.prototypes.shape[1])
            cosines = _l2_normalise(bundles[has_letters]) @ self.prototypes.T
            labels[has_letters] = np.array(self.languages, object)[
                cosines.round(12).argmax(axis=1)
            ]
            scores[has_letters] = cosines.max(axis=1).round(9).clip(0, 1)
        return pa.StructArray.from_arrays(
            [labels, scores, counts], type=_PREDICTION_TYPE
        )


def fit_language_profiles(
    documents: DataFrame, dimensions: int = 2048, max_languages: int = 1000
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from the full ``text`` of its documents.

    Rows with a null ``lang`` or no letters are ignored; duplicate rows count each time. Each task
    emits one partial sum per language. To bound the model size, more than ``max_languages`` labels
    raise ``ValueError``. ``dimensions`` must be a multiple of 8.
    """
    bundle_partition = partial(_bundle_by_language, dimensions, max_languages)
    profile_rows = (
        configure_for_long_rows(documents)
        .where("lang IS NOT NULL")
        .select(col("lang").cast("string"), coerce_text().alias("text"))
        .mapInArrow(bundle_partition, "lang string, sum array<long>")
        .select("lang", posexplode("sum"))
        .groupBy("lang", "pos")
        .agg(expr("sum(col) AS total"))
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(pos, total))).total AS bundle"))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profile_rows) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    bundles = np.array([row.bundle for row in profile_rows], np.float64).reshape(
        -1, dimensions
    )
    return LanguageProfiles([row.lang for row in profile_rows], _l2_normalise(bundles))


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each document's language from its text alone, without a shuffle.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``n_trigrams`` for every input row, including
    rows with null or duplicate ids. The score is the cosine similarity to the nearest prototype,
    floored at 0. Ties go to the first language. Null text, text without letters and empty profiles
    all yield ``und`` with score 0. Long texts are not truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    predictions = select_texts(documents).select(
        "doc_id", profiles.guess(col("text")).alias("guess")
    )
    return predictions.select("doc_id", "guess.*")


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    allowed_languages: Sequence[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Keep rows whose text is in a trained language, optionally limited to ``allowed_languages``.

    Rows are returned unchanged. Null texts and texts without letters are dropped, as are texts
    scoring below ``min_score``, which may be noise: unrelated vectors have cosine similarity within
    a few multiples of ``1 / sqrt(dimensions)``. This affects unseen scripts and some single-word
    texts. The threshold is ignored if ``profiles`` is empty.
    """

    def is_accepted(prediction: Column) -> Column:
        meets_threshold = prediction.score >= (min_score if profiles.languages else 0)
        accepted = meets_threshold & (prediction.n_trigrams > 0)
        return (
            accepted
            if allowed_languages is None
            else accepted & prediction.lang_pred.isin(list(allowed_languages))
        )

    # Wrap the prediction in an array so the UDF runs once, however often the predicate uses it.
    predictions = array(profiles.guess(coerce_text()))
    return configure_for_long_rows(documents).where(exists(predictions, is_accepted))


class Trigrams:
    """The distinct lowercase trigrams in a batch of texts, with non-letters treated as spaces.

    Each trigram is weighted by the bit length of its count, which dampens repetition.
    """

    def __init__(self, content: list[str]):
        codes = np.frombuffer(f" {' '.join(content)} ".encode("utf-32-le"), np.uint32)
        unique_codes = np.flatnonzero(np.bincount(codes))
        folded = [
            chr(code).lower()[0] if chr(code).isalpha() else " "
            for code in unique_codes
        ]
        self.alphabet, letter_ids = np.unique(folded, return_inverse=True)
        radix, n_texts = len(self.alphabet), len(content)
        lookup = np.zeros(
            unique_codes[-1] + 1, np.int32 if radix**3 * n_texts < 1 << 31 else np.int64
        )
        lookup[unique_codes] = letter_ids
        letters = lookup.take(codes)

        trigrams = (letters[:-2] * radix + letters[1:-1]) * radix + letters[2:]
        lengths = np.fromiter(map(len, content), np.int64) + 1
        text_ids = np.repeat(np.arange(n_texts, dtype=lookup.dtype), lengths)[:-1]
        # Space has id 0. Keep only trigrams whose middle character is a letter.
        keys = np.sort(np.compress(letters[1:-1] > 0, trigrams * n_texts + text_ids))
        starts, counts = find_runs(keys)
        self._trigram, self.text = np.divmod(keys[starts], n_texts)
        self._weight = np.frexp(counts)[1]

    def bundles(self, groups: np.ndarray, dimensions: int) -> np.ndarray:
        """Sum the weighted trigram vectors by group, given each text's group index."""
        radix = len(self.alphabet)
        n_groups = int(groups.max()) + 1
        first, second, third = (
            self._letter_bits(dimensions, shift) for shift in (2, 1, 0)
        )
        starts, counts = find_runs(self._trigram)
        negative_sums = np.zeros((n_groups, dimensions))
        for offset in range(0, len(starts), TRIGRAMS_PER_PANEL):
            doc_freqs = counts[offset : offset + TRIGRAMS_PER_PANEL]
            codes = self._trigram[starts[offset : offset + TRIGRAMS_PER_PANEL]]
            # A set bit encodes -1, so multiplication reduces to XOR.
            packed = (
                first[codes // radix**2]
                ^ second[codes // radix % radix]
                ^ third[codes % radix]
            )
            entries = slice(starts[offset], starts[offset] + doc_freqs.sum())
            flat_indices = groups[self.text[entries]] * len(doc_freqs) + np.repeat(
                np.arange(len(doc_freqs)), doc_freqs
            )
            weights = np.bincount(
                flat_indices, self._weight[entries], n_groups * len(doc_freqs)
            )
            bits = np.unpackbits(packed, axis=1).astype(np.float32)
            negative_sums += weights.reshape(n_groups, -1).astype(np.float32) @ bits
        return (
            np.bincount(groups[self.text], self._weight, n_groups)[:, None]
            - 2 * negative_sums
        )

    def _letter_bits(self, dimensions: int, shift: int) -> np.ndarray:
        """Hash each letter to a packed bit vector and rotate it by ``shift`` bytes."""
        digests = [
            hashlib.shake_128(char.encode()).digest(dimensions // 8)
            for char in self.alphabet
        ]
        bits = np.frombuffer(b"".join(digests), np.uint8).reshape(len(digests), -1)
        return np.roll(bits, shift, axis=1)


def _bundle_by_language(
    dimensions: int, max_languages: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows in iter_bounded_slices(batch["text"]):
            labels = batch["lang"][rows].dictionary_encode()
            trigrams = Trigrams(batch["text"][rows].to_pylist())
            bundles = trigrams.bundles(labels.indices.to_numpy(), dimensions).astype(
                np.int64
            )
            for language, bundle in zip(labels.dictionary.to_pylist(), bundles):
                if bundle.any():
                    sums[language] = sums.get(language, 0) + bundle
        # Stop early, since the driver will reject a model with too many languages.
        if len(sums) > max_languages:
            break
    if sums:
        yield pa.record_batch({"lang": list(sums), "sum": list(sums.values())})


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
