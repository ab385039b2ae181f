"""Document quality filtering for training data.

Two heuristic rules reject texts that are very short or highly repetitive. For the rest, a conditional
random field (CRF) labels each line as content or boilerplate (menus, all-caps text, symbol noise,
duplicate lines), and documents are filtered on the fraction of their words in content lines.
"""

import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from dinemart.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    factorize,
    row_sums,
    offsets_to_row_indices,
)
from dinemart.llm.batches import with_kernel_columns, flat_map_batches
from dinemart.llm.crf import Crf, fit_crf, sequence_starts
from dinemart.llm.frames import sanitize_text
from dinemart.llm.texts import ALPHANUMERIC, NOT_SPACE, Texts, Words, byte_class
from dinemart.llm.training import collect_sample, sample_labelled_documents

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5

MAX_DOCUMENTS = 4_000
MAX_PASSAGES = 8_000
PASSAGE_LINES = 4

_SYMBOLS = byte_class(b"#*$%&|<>")
_UPPERCASE = byte_class(string.ascii_uppercase.encode())
_DIGITS = byte_class(string.digits.encode())
_EXCLAMATIONS = byte_class(b"!?")
_SENTENCE_ENDS = byte_class(b".!?\"'")
_NOT_NEWLINE = ~byte_class(b"\n")

FEATURES = (
    "words",
    "word_length",
    "symbols",
    "capitals",
    "digits",
    "exclamations",
    "signs_as_words",
    "repeated_words",
    "repeated_line",
    "ends_sentence",
)
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    content_share double, boilerplate array<struct<start long, end long>>"""


class _Lines(NamedTuple):
    """Metrics and features for a batch's non-blank lines. ``bounds`` holds each text's line offsets."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    characters: np.ndarray
    symbols: np.ndarray
    repeated: np.ndarray
    repeated_words: np.ndarray
    features: np.ndarray


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_passages: int = MAX_PASSAGES,
) -> Crf:
    """Fit a CRF that tags boilerplate lines, using ``labels`` with ``doc_id`` and ``quality`` (1 is good).

    All lines of bad documents and the duplicate lines of good ones are labelled as boilerplate.
    A model trained on whole documents would learn never to switch labels within one, so documents
    are split into passages of a few lines and concatenated in random order. Training uses at
    most ``max_passages`` passages from at most ``max_documents`` documents. If there are no labels,
    the returned model classifies every line as content.
    """
    sample = sample_labelled_documents(docs, labels, "quality", max_documents)
    passages = collect_sample(
        flat_map_batches(
            sample,
            _build_training_passages,
            "features array<double>, tags array<boolean>",
        ),
        max_passages,
    )
    features = (
        passages["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    tags = passages["tags"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return fit_crf(
        np.arange(len(FEATURES)), features, tags, np.arange(len(tags)) == 0, penalty=1.0
    )


def assess_quality(
    docs: DataFrame,
    model: Crf,
    min_content_share: float = MIN_CONTENT_SHARE,
    text_col: str = "text",
) -> DataFrame:
    """Add per-document quality metrics and a ``kept`` flag. Words are split on ASCII whitespace.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words in any trigram that occurs more than once in the text.
    * ``boilerplate``: start and end code point offsets of lines tagged as boilerplate by Viterbi decoding.
    * ``content_share``: fraction of words in non-boilerplate lines.
    * ``base_failed``: the text has too few words or too many repeated words.
    * ``kept``: ``base_failed`` is false and ``content_share`` is at least ``min_content_share``.

    Null or empty texts get zero for all metrics and are not kept. Rows are evaluated independently.
    """
    metrics_df = with_kernel_columns(
        docs, partial(_compute_metrics, model), _METRICS_SCHEMA, sanitize_text(text_col)
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    has_enough_content = col("content_share") >= min_content_share
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & has_enough_content}
    )


def drop_low_quality(
    docs: DataFrame,
    model: Crf,
    min_content_share: float = MIN_CONTENT_SHARE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving the input schema."""
    nested_df = docs.select(struct("*").alias("row"))
    return (
        assess_quality(nested_df, model, min_content_share, f"row.{text_col}")
        .filter("kept")
        .select("row.*")
    )


def _compute_metrics(model: Crf, strings: pa.Array) -> tuple:
    texts = Texts.of(strings)
    lines = _extract_lines(texts)
    is_boilerplate = model.viterbi(
        (lines.features * model.weights).sum(axis=1), sequence_starts(lines.bounds)
    )
    counts = (
        lines.words,
        lines.characters,
        lines.symbols,
        lines.repeated,
        lines.repeated_words,
    )
    totals = [row_sums(count, lines.bounds) for count in counts]
    content_share = row_sums(lines.words * ~is_boilerplate, lines.bounds) / np.maximum(
        totals[0], 1
    )
    return (
        *totals,
        content_share,
        texts.character_spans(lines.starts[is_boilerplate], lines.ends[is_boilerplate]),
    )


def _build_training_passages(strings: pa.Array, good: pa.Array) -> tuple:
    lines = _extract_lines(Texts.of(strings))
    doc_indices = offsets_to_row_indices(lines.bounds)
    tags = lines.repeated | ~good.to_numpy(zero_copy_only=False)[doc_indices]
    line_numbers = np.arange(len(doc_indices)) - lines.bounds[doc_indices]
    passage_offsets = np.append(
        np.flatnonzero(line_numbers % PASSAGE_LINES == 0), len(doc_indices)
    )
    return to_list_array(
        lines.features.ravel(), passage_offsets * len(FEATURES)
    ), to_list_array(tags, passage_offsets)


def _extract_lines(texts: Texts) -> _Lines:
    non_space_mask = NOT_SPACE[texts.data]
    words = texts.runs(non_space_mask)
    lines = texts.words(_NOT_NEWLINE)
    word_counts = np.diff(
        np.searchsorted(words.starts, lines.starts), append=len(words.starts)
    )
    has_words = word_counts > 0
    starts = lines.starts[has_words]
    ends = lines.ends[has_words]
    word_counts = word_counts[has_words]
    line_offsets = np.searchsorted(starts, texts.bounds)
    word_offsets = sizes_to_offsets(word_counts)

    def count_per_line(byte_mask: np.ndarray) -> np.ndarray:
        return row_sums(byte_mask, np.append(starts, len(texts.data)))

    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[
        np.unique(
            factorize(offsets_to_row_indices(line_offsets), lines.ids[has_words]),
            return_index=True,
        )[1]
    ] = False
    char_counts = count_per_line(non_space_mask & texts.leading_bytes())
    symbol_counts = count_per_line(_SYMBOLS[texts.data])
    repeated_word_counts = row_sums(_repeated_trigram_mask(words), word_offsets)
    is_symbol_word = (
        ~ALPHANUMERIC[texts.data[words.starts]]
        & ~ALPHANUMERIC[texts.data[words.ends - 1]]
    )
    # Ratios are noisy for short lines, so smooth the denominators to shrink the ratios towards zero.
    smoothed_char_counts = char_counts + 10
    smoothed_word_counts = word_counts + 2
    features = {
        "words": np.log(np.minimum(word_counts, 50)) / 4,
        "word_length": np.minimum(char_counts / word_counts, 10) / 10,
        "symbols": 4 * symbol_counts / smoothed_char_counts,
        "capitals": 4 * count_per_line(_UPPERCASE[texts.data]) / smoothed_char_counts,
        "digits": count_per_line(_DIGITS[texts.data]) / smoothed_char_counts,
        "exclamations": 4
        * count_per_line(_EXCLAMATIONS[texts.data])
        / smoothed_char_counts,
        "signs_as_words": 4
        * row_sums(is_symbol_word, word_offsets)
        / smoothed_word_counts,
        "repeated_words": repeated_word_counts / smoothed_word_counts,
        "repeated_line": is_duplicate,
        "ends_sentence": _SENTENCE_ENDS[
            texts.data[words.ends[word_offsets[1:] - 1] - 1]
        ],
    }
    feature_matrix = np.column_stack([features[name] for name in FEATURES])
    return _Lines(
        line_offsets,
        starts,
        ends,
        word_counts,
        char_counts,
        symbol_counts,
        is_duplicate,
        repeated_word_counts,
        feature_matrix,
    )


def _repeated_trigram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    starts = np.flatnonzero(words.remaining() >= 3)
    trigram_ids = factorize(
        offsets_to_row_indices(words.bounds)[starts],
        *(words.ids[starts + offset] for offset in range(3)),
    )
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return is_repeated
