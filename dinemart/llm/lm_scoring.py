"""Score documents by their log-likelihood under a language model.

The model is a unigram model over the pieces of a published subword vocabulary. The probability of
a text is marginalized over all segmentations (see :mod:`dinemart.llm.lattice`). Pieces never cross
word boundaries, so the probability factorizes over words and each distinct word in the corpus is
scored only once. A word-level unigram model provides a baseline.

The word table grows with the corpus and stays distributed. A bounded number of the most frequent
words, which are the hot keys and cover most tokens, use a map-side lookup. All other words are
joined, so the scores do not depend on the frequency cutoff.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from dinemart.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    row_sums,
    offsets_to_row_indices,
)
from dinemart.llm.batches import with_kernel_columns, flat_map_batches
from dinemart.llm.frames import sanitize_text
from dinemart.llm.lattice import END_OF_TEXT, Lattice, PieceModel
from dinemart.llm.texts import NOT_SPACE, Texts
from dinemart.operators.joins import lookup_join
from dinemart.sources.scratch import materialize, materialize_with_metric

MAX_FREQUENT_WORDS = 1 << 18
# Prior strength: the total pseudo-count given to the vocabulary's original scores when adapting to a corpus.
PRIOR_PIECES = 10_000

# Per-token values that are summed for each document.
_SCORE_COLUMNS = ("n_known", "base_score", "score")


def score_likelihood(
    docs: DataFrame,
    piece_model: PieceModel,
    is_train: Column,
    adaptation_steps: int = 1,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
    text: str = "text",
) -> DataFrame:
    """Replace the text column with likelihood scores, training on all rows where ``is_train`` is true.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token.

    * ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (the training token count N).
    * ``base_score``: the sum of log10((c + 1) / (N + V + 1)) over tokens, where c is the token's
      training count and V is the training vocabulary size.
    * ``score``: the log10 probability of the tokens under the subword model. The vocabulary is fixed,
      but each of the ``adaptation_steps`` moves the piece weights towards their expected
      training counts; with zero steps, the original weights are used.

    A null or empty text has only the end-of-text token. Duplicate rows each count in training. Without
    training rows, the base score is zero and the piece weights are unchanged. The text column is
    dropped to avoid storing or shuffling it.
    """
    texts = docs.select(sanitize_text(text), coalesce(is_train, lit(False)))
    counts = flat_map_batches(
        texts, _count_tokens, "word binary, count long, uses long"
    )
    counts = counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )
    is_known = col("count") > 0
    counts, (train_tokens, vocab_size) = materialize_with_metric(
        counts, array(zeroifnull(F.sum("count")), count_if(is_known))
    )

    model = adapt_piece_model(
        piece_model, counts.where(is_known).select("word", "count"), adaptation_steps
    )
    words = with_kernel_columns(
        counts, partial(_score_words, model), "score double", col("word")
    )
    base_score = log10((col("count") + 1) / (train_tokens + vocab_size + 1))
    words = materialize(
        words.withColumns(
            {"n_known": is_known.cast("double"), "base_score": base_score}
        ).drop("count")
    )

    frequent_words = (
        _select_frequent_words(words, max_frequent_words)
        .select("word", *_SCORE_COLUMNS)
        .toArrow()
    )
    schema = "n_tokens long, n_known double, base_score double, score double, rare array<binary>"
    # Pack the input columns into a struct to avoid name collisions with intermediate columns.
    packed = docs.withColumn("n_tokens", lit(0)).select(struct("*").alias("row"))
    partial_sums = with_kernel_columns(
        packed,
        _FrequentWordScorer(frequent_words).sum_up,
        schema,
        sanitize_text(f"row.{text}"),
    )
    stored_columns = {
        "row": col("row").dropFields(text),
        "number": monotonically_increasing_id(),
    }
    partial_sums = materialize(partial_sums.withColumns(stored_columns))

    rare_scores = lookup_join(
        partial_sums.select("number", explode("rare").alias("word")), words, "word"
    )
    rare_sums = rare_scores.groupBy("number").agg(
        *(F.sum(column).alias(f"rare_{column}") for column in _SCORE_COLUMNS)
    )
    n_known, doc_base_score, doc_score = (
        col(column) + zeroifnull(f"rare_{column}") for column in _SCORE_COLUMNS
    )
    results = {
        "n_tokens": col("n_tokens"),
        "n_known": n_known.cast("long"),
        "train_tokens": lit(train_tokens).cast("long"),
        "base_score": doc_base_score,
        "score": doc_score,
    }
    row = col("row")
    for name, expr in results.items():
        row = row.withField(name, expr)
    return (
        partial_sums.join(rare_sums, "number", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def adapt_piece_model(
    piece_model: PieceModel, word_counts: DataFrame, steps: int
) -> PieceModel:
    """Re-estimate piece weights by expectation-maximisation (EM) over all ``word`` and ``count`` rows."""
    model = piece_model
    prior = PRIOR_PIECES * np.exp(piece_model.log_probabilities)
    for _ in range(steps):
        counts = flat_map_batches(
            word_counts,
            partial(_expected_piece_counts, model),
            "piece long, uses double",
        )
        counts = counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        model = model.weighted(
            prior
            + np.bincount(
                counts["piece"].to_numpy(), counts["uses"].to_numpy(), len(prior)
            )
        )
    return model


def _select_frequent_words(words: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short words, using a histogram to avoid a global sort."""
    short_words = words.where(length("word") <= 64).withColumn(
        "level", floor(8 * log2("uses"))
    )
    bins = sorted(short_words.groupBy("level").count().collect(), reverse=True)
    over_limit = [
        level
        for (level, _), total in zip(bins, np.cumsum([count for _, count in bins]))
        if total > limit
    ]
    return short_words.where(col("level") > max(over_limit, default=-1))


def _tokens(strings: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize a batch and return its vocabulary, the token IDs and the offsets of each text."""
    words = Texts.of(strings).lower().words(NOT_SPACE)
    vocab = pa.concat_arrays(
        [words.distinct, pa.array([END_OF_TEXT], words.distinct.type)]
    )
    ids = np.insert(words.ids, words.bounds[1:], len(words.distinct))
    return vocab, ids, words.bounds + np.arange(len(words.bounds))


def _count_tokens(strings: pa.Array, is_train: pa.Array) -> tuple:
    vocab, ids, offsets = _tokens(strings)
    train_mask = is_train.to_numpy(zero_copy_only=False)[
        offsets_to_row_indices(offsets)
    ]
    return vocab, np.bincount(ids[train_mask], minlength=len(vocab)), np.bincount(ids)


def _expected_piece_counts(
    model: PieceModel, words: pa.Array, word_counts: pa.Array
) -> tuple:
    piece_counts = Lattice(model, words).expected_counts(word_counts.to_numpy())
    return np.flatnonzero(piece_counts), piece_counts[piece_counts != 0]


def _score_words(model: PieceModel, words: pa.Array) -> tuple:
    return (Lattice(model, words).log_probabilities() / math.log(10),)


class _FrequentWordScorer:
    """Sums frequent-word scores from an in-memory lookup table and returns the remaining words for a join."""

    def __init__(self, table: pa.Table) -> None:
        self._words = pd.Index(table["word"].to_numpy(), dtype=object)
        self._terms = [
            np.append(table[column].to_numpy(), 0.0) for column in _SCORE_COLUMNS
        ]

    def sum_up(self, strings: pa.Array) -> tuple:
        vocab, ids, offsets = _tokens(strings)
        indices = self._words.get_indexer(vocab.to_numpy(zero_copy_only=False))[ids]
        rare_words = to_list_array(
            vocab.take(ids[indices < 0]),
            sizes_to_offsets(row_sums(indices < 0, offsets)),
        )
        return (
            np.diff(offsets),
            *(row_sums(scores[indices], offsets) for scores in self._terms),
            rare_words,
        )
