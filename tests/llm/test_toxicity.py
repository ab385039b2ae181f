"""Tests for toxicity scoring on held-out texts. The toxic terms are synthetic nonsense words."""

import random
import re

import pytest

from dinemart.llm.toxicity import (
    ToxicityModel,
    calibrate,
    fit_tagger,
    fit_toxicity_model,
    score_toxicity,
)
from dinemart.llm.training import sample_labelled_documents
from tests.llm.corpus import LABELS_SCHEMA, documents, collect_sorted_by_id, prose
from tests.support import make_df

INSULTS = ["blorp", "grumkin", *(f"zöxqu{suffix}" for suffix in "abcdefghijklmnop")]


def insulting(rng: random.Random, words: int) -> str:
    tokens = prose(rng, words).split(" ")
    for _ in range(2 + words // 50):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS[:2] * 8 + INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(0)
    texts = [
        (prose if doc_id % 5 else insulting)(rng, rng.randint(20, 200))
        for doc_id in range(400)
    ]
    # Add many near-duplicates of one toxic text, each containing the same rare, non-toxic word.
    near_duplicates = [f"{texts[0]} lighthouse {i}" for i in range(60)]
    labels = [
        (doc_id, 1, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(460)
    ]
    return fit_toxicity_model(
        documents(spark, texts + near_duplicates), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_classifies_held_out_texts_of_varying_length(spark, model):
    rng = random.Random(1)
    lengths = [10, 30, 100, 300, 1_000, 20_000] * 3
    texts = [
        generate_text(rng, word_count)
        for generate_text in (prose, insulting)
        for word_count in lengths
    ]
    actual = collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    assert [row.score >= 0.5 for row in actual] == [False] * len(lengths) + [
        True
    ] * len(lengths)
    for row in actual:
        flagged_words = [
            word
            for start, end in row.toxic_spans
            for word in row.text[start:end].split()
        ]
        assert flagged_words == re.findall("|".join(INSULTS), row.text)


def test_spans_use_code_point_offsets_and_cover_unseen_stem_variants(spark, model):
    texts = ["İẞ😀 ther “BLORP”, onan zöxquzz hein.", "lighthouse " * 5, None, "", "?!"]
    actual = collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    assert [texts[0][start:end] for start, end in actual[0].toxic_spans] == [
        "BLORP",
        "zöxquzz",
    ]
    assert all(0 < row.score < 0.5 and not row.toxic_spans for row in actual[1:])


def test_tagger_learns_multiword_spans_from_labelled_tokens(spark):
    tagged_rows = [
        (["you", "Rotten", "turnip", "there"], [False, True, True, False]),
        (["you", "there"], [False] * 2),
    ] * 30
    invalid_rows = [(None, None), (["a"], []), ([None], [None])]
    tagger = fit_tagger(
        make_df(
            spark,
            "tokens array<string>, tags array<boolean>",
            tagged_rows + invalid_rows,
        )
    )
    calibration_df = make_df(
        spark,
        "text string, label boolean",
        [("you rotten turnip", True), ("you there", False)] * 5,
    )
    [row] = score_toxicity(
        documents(spark, ["You rotten turnip there"]), calibrate(tagger, calibration_df)
    ).collect()
    assert row.score > 0.5 and [tuple(span) for span in row.toxic_spans] == [(4, 17)]


@pytest.mark.parametrize("labels", [[], [(0, 1, 0), (1, 1, None)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    docs = documents(spark, ["blorp grumkin blorp", "other words", None])
    actual = score_toxicity(
        docs, fit_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    ).collect()
    assert all(row.score < 0.5 and not row.toxic_spans for row in actual)


def test_training_sample_is_capped_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    docs = documents(spark, [prose(rng, 30) for _ in range(50)])
    labels = [(doc_id, 1, doc_id % 2) for doc_id in range(500)]
    samples = [
        sample_labelled_documents(
            df, make_df(spark, LABELS_SCHEMA, labels), "toxic", 20
        )
        for df in (docs, docs.repartition(3))
    ]
    assert samples[0].count() == 20 and sorted(samples[0].collect()) == sorted(
        samples[1].collect()
    )
