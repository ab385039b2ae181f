"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded
sample by follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al., "Ad Click
Prediction: a View from the Trenches", 2013), which leaves most of them at exactly zero. A held-out
split of the sample is then used to calibrate the softmax temperature.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    element_at,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from dinemart.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    row_sums,
    offsets_to_row_indices,
)
from dinemart.llm.batches import with_kernel_columns, flat_map_batches
from dinemart.llm.frames import sanitize_text
from dinemart.llm.texts import Texts
from dinemart.llm.training import collect_sample

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
# N-grams are hashed to this many bits; the remaining bits of a 32-bit key hold the row index within the batch.
FEATURE_BITS = 18

MAX_DOCUMENTS = 4_000
MAX_LANGUAGES = 300
EPOCHS = 2
LEARNING_RATE = 2.0
L1_PENALTY = 0.02
L2_PENALTY = 0.01
# Every Nth sampled document of each language is held out for temperature calibration.
CALIBRATION_EVERY = 5

_NUM_FEATURES = 1 << FEATURE_BITS
_LETTER = r"\p{L}"
# Byte lookup table that maps ASCII digits, punctuation and whitespace to a space.
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format: row offsets (``bounds``), feature indices (``features``) and ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    Attributes:
        languages: Sorted class labels.
        idf: Inverse document frequency of each feature.
        rows: Row index into ``weights`` for each feature. Most features map to row 0, which is all zeros.
        weights: Weight matrix with one column per language.
        temperature: Softmax temperature that the logits are divided by.
    """

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, vectors: SparseVectors) -> np.ndarray:
        """Return temperature-scaled logits with one row per vector and one column per language."""
        weight_rows = self.rows[vectors.features]
        class_logits = [
            row_sums(weights[weight_rows] * vectors.values, vectors.bounds)
            for weights in self.weights.T
        ]
        return np.column_stack(class_logits) / self.temperature


def fit_language_model(
    docs_df: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a classifier on the rows that have a language label and contain at least one letter.

    The weights are fitted on at most ``max_documents`` distinct texts, roughly balanced across
    languages. If no rows qualify, the model predicts ``und`` for every text.
    """
    labelled_df = docs_df.select(
        sanitize_text(text).alias("text"), col(lang).cast("string").alias("lang")
    )
    labelled_df = labelled_df.where(isnotnull("lang") & col("text").rlike(_LETTER))
    lang_counts = labelled_df.groupBy("lang").agg(
        F.count("*"), approx_count_distinct("text")
    )
    lang_counts = sorted(lang_counts.limit(MAX_LANGUAGES + 1).collect())
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"column {lang} has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return LanguageModel(
            [],
            np.ones(_NUM_FEATURES),
            np.zeros(_NUM_FEATURES, np.int32),
            np.zeros((1, 0)),
        )
    languages, doc_counts, distinct_counts = map(list, zip(*lang_counts))
    idf = _compute_idf(labelled_df, sum(doc_counts))

    lang_pos = array_position(lit(languages), col("lang")).cast("int")
    fractions = lit(
        [max_documents / len(languages) / max(count, 1) for count in distinct_counts]
    )
    sampled_df = labelled_df.where(
        pmod(xxhash64("text"), lit(1 << 50)) / (1 << 50)
        < element_at(fractions, lang_pos)
    )
    sampled_df = sampled_df.select("text", (lang_pos - 1).alias("target")).distinct()
    schema = "features array<int>, values array<float>, target int"
    sample = collect_sample(
        flat_map_batches(sampled_df, partial(_build_examples, idf), schema),
        max_documents,
    )

    # The first examples of each language always go to the training split, so rare languages are still learned.
    targets = sample["target"].to_pandas()
    holdout_mask = (
        targets.groupby(targets).cumcount() % CALIBRATION_EVERY == CALIBRATION_EVERY - 1
    ).to_numpy()
    weight_rows, weights = fit_ftrl(
        *_unpack_examples(sample.filter(~holdout_mask)), len(languages)
    )
    vectors, targets = _unpack_examples(sample.filter(holdout_mask))
    logits = LanguageModel(languages, idf, weight_rows, weights).logits(vectors)
    return LanguageModel(
        languages, idf, weight_rows, weights, fit_temperature(logits, targets)
    )


def identify_language(
    docs_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` with a score of 0. Ties go to the language
    that sorts first. The prediction for a row depends only on its text.
    """
    return with_kernel_columns(
        docs_df,
        partial(_identify_batch, model),
        "lang_pred string, score double",
        sanitize_text(text),
    )


def fit_ftrl(
    vectors: SparseVectors, targets: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a model's ``rows`` and ``weights`` with one FTRL-Proximal update per example per epoch."""
    seen_mask = np.bincount(vectors.features, minlength=_NUM_FEATURES) > 0
    feature_to_index = np.cumsum(seen_mask) - 1
    # Per-weight accumulators: the gradient sum minus the proximal corrections, and the L2 norm of the gradients.
    grad_sums, grad_norms = np.zeros((2, seen_mask.sum(), num_classes), np.float32)

    def compute_weights(grad_sum: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (grad_sum.clip(-L1_PENALTY, L1_PENALTY) - grad_sum) / (
            (0.1 + grad_norm) / LEARNING_RATE + L2_PENALTY
        )

    for start, end, target in (
        list(zip(vectors.bounds, vectors.bounds[1:], targets)) * EPOCHS
    ):
        indices = feature_to_index[vectors.features[start:end]]
        values = vectors.values[start:end]
        grad_sum, grad_norm = grad_sums.take(indices, axis=0), grad_norms.take(
            indices, axis=0
        )
        weights = compute_weights(grad_sum, grad_norm)
        error = np.exp(_log_softmax(values @ weights))
        error[target] -= 1
        gradient = np.outer(values, error)
        grad_norms[indices] = updated_norm = np.sqrt(grad_norm**2 + gradient**2)
        grad_sums[indices] = (
            grad_sum + gradient - (updated_norm - grad_norm) / LEARNING_RATE * weights
        )

    weights = compute_weights(grad_sums, grad_norms)
    nonzero_mask = weights.any(axis=1)
    weight_rows = np.zeros(_NUM_FEATURES, np.int32)
    weight_rows[np.flatnonzero(seen_mask)[nonzero_mask]] = np.arange(
        1, nonzero_mask.sum() + 1
    )
    return weight_rows, np.pad(weights[nonzero_mask], ((1, 0), (0, 0)))


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy, or 1 if there are no examples.

    Applies label smoothing equivalent to one pseudo-count, as in Platt scaling; otherwise a
    perfectly classified sample would drive the temperature to zero.
    """
    if not len(targets):
        return 1.0
    smoothing = 1 / (len(targets) + 2)
    soft_targets = (
        np.eye(logits.shape[1])[targets] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    return float(
        min(
            np.geomspace(0.05, 20, 241),
            key=lambda t: -(soft_targets * _log_softmax(logits / t)).sum(),
        )
    )


def _compute_idf(labelled_df: DataFrame, documents: int) -> np.ndarray:
    def count_doc_frequencies(strings: pa.Array) -> tuple:
        return np.unique(_count_ngrams(strings).features, return_counts=True)

    counts = flat_map_batches(
        labelled_df.select("text"), count_doc_frequencies, "feature int, texts long"
    )
    counts = counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    doc_frequencies = np.bincount(
        counts["feature"].to_numpy(), counts["texts"].to_numpy(), _NUM_FEATURES
    )
    return (1 + np.log((1 + documents) / (1 + doc_frequencies))).astype(np.float32)


def _count_ngrams(strings: pa.Array) -> SparseVectors:
    """Count the hashed n-grams in each text. Texts are padded with spaces so that no n-gram spans two of them."""
    texts = Texts.of(pc.utf8_lower(strings))
    pad_offsets = np.repeat(texts.bounds, MAX_NGRAM_LENGTH - 1)
    code_points = Texts(
        np.insert(_LETTERS_ONLY[texts.data], pad_offsets, ord(" ")), texts.bounds
    ).code_points()
    lengths = row_sums(texts.leading_bytes(), texts.bounds) + MAX_NGRAM_LENGTH - 1
    row_start_keys = np.arange(len(strings) + 1, dtype=np.uint32) << FEATURE_BITS
    row_prefixes = np.repeat(row_start_keys[:-1], lengths)

    keys = np.empty((MAX_NGRAM_LENGTH, len(row_prefixes)), np.uint32)
    hashes = np.ones(len(row_prefixes), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15) + code_points[offset : offset + len(row_prefixes)]
        ) * np.uint32(0x9E3779B1)
        keys[offset] = row_prefixes | hashes >> (32 - FEATURE_BITS)
    keys, counts = np.unique(keys, return_counts=True)
    return SparseVectors(
        np.searchsorted(keys, row_start_keys),
        (keys % _NUM_FEATURES).astype(np.int32),
        counts,
    )


def _tf_idf(idf: np.ndarray, strings: pa.Array) -> SparseVectors:
    """Return L2-normalised TF-IDF vectors with log-scaled term frequencies."""
    offsets, features, counts = _count_ngrams(strings)
    values = (1 + np.log(counts)) * idf[features]
    return SparseVectors(
        offsets,
        features,
        values / np.sqrt(row_sums(values**2, offsets))[offsets_to_row_indices(offsets)],
    )


def _build_examples(idf: np.ndarray, strings: pa.Array, targets: pa.Array) -> tuple:
    offsets, features, values = _tf_idf(idf, strings)
    return (
        to_list_array(features, offsets),
        to_list_array(values.astype(np.float32), offsets),
        targets,
    )


def _unpack_examples(examples: pa.Table) -> tuple[SparseVectors, np.ndarray]:
    features, values, targets = (column.combine_chunks() for column in examples.columns)
    offsets = sizes_to_offsets(features.value_lengths())
    return (
        SparseVectors(
            offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
        ),
        targets.to_numpy(),
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _identify_batch(model: LanguageModel, strings: pa.Array) -> tuple:
    if not model.languages:
        return [UNDETERMINED] * len(strings), np.zeros(len(strings))
    probabilities = np.exp(_log_softmax(model.logits(_tf_idf(model.idf, strings))))
    has_letter = pc.match_substring_regex(strings, _LETTER)
    predictions = pa.array(model.languages).take(probabilities.argmax(axis=1))
    return pc.if_else(has_letter, predictions, UNDETERMINED), np.where(
        has_letter, probabilities.max(axis=1), 0.0
    )
