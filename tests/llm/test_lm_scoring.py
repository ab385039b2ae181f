"""Test the lattice against exhaustive segmentation, and likelihood scores against brute-force word counts."""

import math
import random
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from dinemart.llm.lattice import END_OF_TEXT, Lattice, PieceModel
from dinemart.llm.lm_scoring import score_likelihood
from tests.llm import brute_force
from tests.llm.corpus import documents, collect_sorted_by_id, prose
from tests.support import assert_rows

TOKEN_PROBABILITIES = {
    END_OF_TEXT: 0.05,
    b" ": 0.1,
    b"a": 0.2,
    b"b": 0.15,
    b" a": 0.2,
    b"ab": 0.1,
    b"aa": 0.1,
    b"bab": 0.06,
    b" bba": 0.04,
}


def enumerate_segmentations(remaining: bytes) -> Iterator[list[bytes]]:
    if not remaining:
        yield []
    for piece in filter(None, TOKEN_PROBABILITIES):
        if remaining.startswith(piece):
            yield from (
                [piece, *tail]
                for tail in enumerate_segmentations(remaining[len(piece) :])
            )


def probability(word: str) -> float:
    return sum(
        math.prod(map(TOKEN_PROBABILITIES.get, pieces))
        for pieces in enumerate_segmentations(f" {word}".encode())
    )


def test_lattice_sums_over_all_segmentations():
    words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("ab", repeat=length)
    ]
    lattice = Lattice(PieceModel.of(TOKEN_PROBABILITIES), pa.array([*words, ""]))
    assert np.exp(lattice.log_probabilities()) == pytest.approx(
        [*map(probability, words), TOKEN_PROBABILITIES[END_OF_TEXT]]
    )

    expected_counts = Counter({END_OF_TEXT: 3})
    for word in words:
        for pieces in enumerate_segmentations(f" {word}".encode()):
            for piece in pieces:
                expected_counts[piece] += (
                    3
                    * math.prod(map(TOKEN_PROBABILITIES.get, pieces))
                    / probability(word)
                )
    counts = lattice.expected_counts(np.full(len(words) + 1, 3))
    assert counts[counts > 0] == pytest.approx(
        [expected_counts[piece] for piece in sorted(expected_counts)]
    )


def test_long_word_does_not_underflow():
    [log_probability] = Lattice(
        PieceModel.of(TOKEN_PROBABILITIES), pa.array(["b" * 70_000])
    ).log_probabilities()
    assert log_probability == pytest.approx(math.log(0.1) + 70_000 * math.log(0.15))


@pytest.mark.parametrize("frequent_words", [0, 5, 1_000])
def test_scores_match_brute_force_for_any_frequent_word_cutoff(spark, frequent_words):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aabA \n", k=rng.randrange(40))) for _ in range(60)
    ] + [None, "b b", "b b"]
    expected = brute_force.compute_unigram_scores(
        texts, [i % 3 > 0 for i in range(len(texts))]
    )
    word_lists = [
        brute_force.split_on_whitespace(brute_force.lower(text)) for text in texts
    ]
    scores = [
        sum(
            map(
                math.log10, [*map(probability, words), TOKEN_PROBABILITIES[END_OF_TEXT]]
            )
        )
        for words in word_lists
    ]

    is_train = when(col("doc_id") % 3 > 0, True)
    scored_df = score_likelihood(
        documents(spark, texts),
        PieceModel.of(TOKEN_PROBABILITIES),
        is_train,
        0,
        frequent_words,
    )
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert_rows(
        scored_df.select(*columns),
        [(i, *expected[i], scores[i]) for i in range(len(texts))],
    )


def test_pretrained_piece_model_is_normalized_and_covers_any_input(pieces):
    assert np.exp(pieces.log_probabilities).sum() == pytest.approx(1)
    common, gibberish, byte_fallback = Lattice(
        pieces, pa.array(["people", "pzqxle", "\0\U0010ffff😀"])
    ).log_probabilities()
    assert 0 > common > gibberish > byte_fallback > -math.inf


def test_adaptation_improves_held_out_likelihood_without_leakage(spark, pieces):
    rng = random.Random(1)
    texts = [prose(rng, 300) for _ in range(30)]

    def score_first_document(steps: int, *extra_held_out: str) -> float:
        docs = documents(spark, [*texts, *extra_held_out])
        is_train = col("doc_id").between(1, 29)
        return collect_sorted_by_id(score_likelihood(docs, pieces, is_train, steps))[
            0
        ].score

    adapted_score = score_first_document(1)
    assert adapted_score > 0.8 * score_first_document(0)
    assert score_first_document(1, texts[0] * 20) == pytest.approx(adapted_score)
