"""Toxic span detection and document scoring with a word-level linear-chain conditional random field (CRF).

The tagger is trained on labelled tokens. When only document-level labels are available,
:func:`label_tokens` derives weak token labels: a word in a toxic document is tagged as toxic if it, or
its stem, is significantly overrepresented in toxic documents. The forward-backward marginals of a
document's words give its toxic spans, and are pooled into a score calibrated on labelled documents.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, log, size, zeroifnull

from dinemart.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    to_list_array,
    mix64,
    expand_ranges,
    row_sums,
    offsets_to_row_indices,
)
from dinemart.llm.batches import with_kernel_columns, flat_map_batches
from dinemart.llm.crf import Crf, fit_crf, sequence_starts
from dinemart.llm.frames import sanitize_text
from dinemart.llm.texts import Texts, Words, hash_strings
from dinemart.llm.training import collect_sample, sample_labelled_documents
from dinemart.sources.scratch import materialize_with_metric

MAX_DOCUMENTS = 12_000
MAX_SEQUENCES = 16_000
SEQUENCE_WORDS = 8
STEM_LENGTHS = (3, 4, 5, 6, 7)

# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a feature to count as toxic.
MIN_LIFT = 6.0
MIN_EVIDENCE = 10.0


@dataclass(frozen=True)
class Tagger:
    """A CRF token tagger with one weight per hashed word or stem in ``features``."""

    features: pd.Index
    crf: Crf

    def marginals(self, words: Words) -> np.ndarray:
        """Return the probability that each word is toxic. Features unseen in training have zero weight."""
        features = _hash_features(words.distinct)
        weights = np.append(self.crf.weights, 0.0)[
            self.features.get_indexer(features.ravel())
        ]
        return self.crf.marginals(
            weights.reshape(features.shape).sum(axis=1)[words.ids],
            sequence_starts(words.bounds),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A tagger and a logistic regression (a length-one CRF) that maps its pooled marginals to a score."""

    tagger: Tagger
    calibration: Crf


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_sequences: int = MAX_SEQUENCES,
) -> ToxicityModel:
    """Fit on at most ``max_documents`` documents that have a ``toxic`` label of 0 or 1, joined on ``doc_id``.

    Without toxic examples, the model scores every text below 0.5 and finds no spans.
    """
    sample = sample_labelled_documents(docs, labels, "toxic", max_documents)
    return calibrate(
        fit_tagger(label_tokens(sample), max_sequences), sample, max_documents
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1 and the ``toxic_spans`` of each text.

    A span holds the start and end offsets, in code points, of consecutive words that each have a
    toxicity probability above 0.5. Texts without words, including null and empty ones, get no spans
    and the baseline score for clean text. The result depends only on the text.
    """
    schema = "score double, toxic_spans array<struct<start long, end long>>"
    return with_kernel_columns(
        docs, partial(_score_batch, model), schema, sanitize_text(text_col)
    )


def label_tokens(sample: DataFrame) -> DataFrame:
    """Derive short sequences of ``tokens`` and ``tags`` from a bounded sample of ``text`` and boolean ``label``.

    Emits the first token window of every document and every window that contains a toxic feature,
    including those in clean documents.
    """
    counts = flat_map_batches(
        sample, _count_features, "feature long, toxic long, clean long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    counts, totals = materialize_with_metric(
        counts, array(F.sum("toxic"), F.sum("clean"))
    )
    toxic_total, clean_total = (max(total or 0, 1) for total in totals)

    toxic, clean = col("toxic"), col("clean")
    rate = (toxic + clean) / (toxic_total + clean_total)
    llr = toxic * log(toxic / toxic_total / rate) + zeroifnull(
        clean * log(clean / clean_total / rate)
    )
    toxic_features = counts.where(
        (toxic / toxic_total >= MIN_LIFT * clean / clean_total) & (llr >= MIN_EVIDENCE)
    )
    kernel = partial(
        _build_tagged_sequences,
        toxic_features.select("feature").toArrow()["feature"].to_numpy(),
    )
    return flat_map_batches(sample, kernel, "tokens array<string>, tags array<boolean>")


def fit_tagger(sequences: DataFrame, max_sequences: int = MAX_SEQUENCES) -> Tagger:
    """Fit on at most ``max_sequences`` rows of ``tokens`` and boolean ``tags``, skipping length mismatches."""
    sample = collect_sample(
        sequences.select("tokens", "tags").where(size("tokens") == size("tags")),
        max_sequences,
    )
    tokens = sample["tokens"].combine_chunks()
    tags = sample["tags"].combine_chunks()
    features = _hash_features(
        pc.utf8_lower(tokens.flatten().fill_null("")).cast(pa.large_binary())
    )
    vocab, feature_ids = np.unique(features, return_inverse=True)
    is_start = sequence_starts(sizes_to_offsets(tokens.value_lengths().fill_null(0)))
    labels = tags.flatten().fill_null(False).to_numpy(zero_copy_only=False)
    return Tagger(
        pd.Index(vocab),
        fit_crf(
            feature_ids.reshape(features.shape), 1.0, labels, is_start, penalty=0.5
        ),
    )


def calibrate(
    tagger: Tagger, sample: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> ToxicityModel:
    """Fit the mapping from marginals to scores on at most ``max_documents`` rows of ``text`` and boolean ``label``."""

    def pool_batch(strings: pa.Array, labels: pa.Array) -> tuple:
        _, words = _words(strings)
        return *_pool_marginals(tagger.marginals(words), words.bounds).T, labels

    schema = "peak double, amount double, density double, label boolean"
    table = collect_sample(
        flat_map_batches(
            sample.select(sanitize_text("text"), "label"), pool_batch, schema
        ),
        max_documents,
    )
    # Always include the empty text as a negative example.
    *features, labels = (
        np.append(column.to_numpy(), False) for column in table.columns
    )
    is_start = np.ones(len(labels), bool)
    return ToxicityModel(
        tagger,
        fit_crf(
            np.arange(len(features)), np.column_stack(features), labels, is_start, 0.1
        ),
    )


def _words(strings: pa.Array) -> tuple[Texts, Words]:
    """Tokenize into lowercase runs of Unicode letters and digits. Lowercasing preserves character offsets."""
    texts = Texts.of(pc.utf8_lower(strings))
    is_alnum = np.strings.isalnum(texts.code_points().view("U1"))
    return texts, texts.runs(is_alnum[np.cumsum(texts.leading_bytes()) - 1])


def _hash_features(words: pa.Array) -> np.ndarray:
    """Return a row of feature hashes per word: one for the whole word and one for each prefix stem."""
    texts = Texts.of(words)
    code_points = np.pad(texts.code_points(), (0, 1))
    offsets = sizes_to_offsets(row_sums(texts.leading_bytes(), texts.bounds))
    features = [hash_strings(words)]
    stem_hash = np.zeros(len(words), np.uint64)
    for length in range(1, max(STEM_LENGTHS) + 1):
        char_idx = offsets[:-1] + length - 1
        stem_hash = mix64(
            stem_hash
            + GOLDEN_GAMMA
            + code_points[np.where(char_idx < offsets[1:], char_idx, -1)]
        )
        if length in STEM_LENGTHS:
            features.append(stem_hash)
    return np.column_stack(features).view(np.int64)


def _count_features(strings: pa.Array, labels: pa.Array) -> tuple:
    """Return each feature in a batch with its toxic and clean document frequencies."""
    _, words = _words(strings)
    features = _hash_features(words.distinct)
    vocab, feature_ids = np.unique(features, return_inverse=True)
    pairs = (
        feature_ids.reshape(features.shape)[words.ids] * len(strings)
        + offsets_to_row_indices(words.bounds)[:, None]
    )
    feature_idx, row_idx = np.divmod(pd.unique(pairs.ravel()), len(strings))
    is_toxic = labels.to_numpy(zero_copy_only=False)[row_idx]
    return vocab, *(
        np.bincount(feature_idx[mask], minlength=len(vocab))
        for mask in (is_toxic, ~is_toxic)
    )


def _build_tagged_sequences(
    toxic_features: np.ndarray, strings: pa.Array, labels: pa.Array
) -> tuple:
    _, words = _words(strings)
    row_idx = offsets_to_row_indices(words.bounds)
    has_toxic_feature = np.isin(_hash_features(words.distinct), toxic_features).any(
        axis=1
    )[words.ids]
    position = np.arange(len(row_idx)) - words.bounds[row_idx]
    offsets = np.append(np.flatnonzero(position % SEQUENCE_WORDS == 0), len(row_idx))
    is_selected = row_sums(has_toxic_feature | (position == 0), offsets) > 0
    sizes = np.diff(offsets)[is_selected]
    _, token_idx = expand_ranges(offsets[:-1][is_selected], sizes)
    tags = (
        has_toxic_feature[token_idx]
        & labels.to_numpy(zero_copy_only=False)[row_idx[token_idx]]
    )
    return to_list_array(
        words.distinct.take(words.ids[token_idx]), sizes_to_offsets(sizes)
    ), to_list_array(tags, sizes_to_offsets(sizes))


def _pool_marginals(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's maximum marginal, saturating soft count of toxic words, and toxic word density.

    Marginals are squared so that many low probabilities do not add up to a high score in long texts.
    """
    max_marginal = np.zeros(len(offsets) - 1)
    np.maximum.at(max_marginal, offsets_to_row_indices(offsets), marginals)
    soft_count = row_sums(marginals**2, offsets)
    density = np.minimum(10 * np.sqrt(soft_count / (np.diff(offsets) + 50)), 2)
    return np.column_stack([max_marginal, soft_count / (soft_count + 2), density])


def _score_batch(model: ToxicityModel, strings: pa.Array) -> tuple:
    texts, words = _words(strings)
    marginals = model.tagger.marginals(words)
    logits = (_pool_marginals(marginals, words.bounds) * model.calibration.weights).sum(
        axis=1
    )

    is_toxic = marginals > 0.5
    continues_span = is_toxic & np.roll(is_toxic, 1) & ~sequence_starts(words.bounds)
    spans = texts.character_spans(
        words.starts[is_toxic & ~continues_span],
        words.ends[is_toxic & ~np.roll(continues_span, -1)],
    )
    # Round off floating-point error, which depends on the text's position in the batch.
    return (
        model.calibration.marginals(logits, np.ones(len(strings), bool)).round(9),
        spans,
    )
