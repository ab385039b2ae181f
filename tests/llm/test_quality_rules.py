"""Test quality metrics against a brute-force reference, and the line model on held-out texts."""

import random

import pytest

from dinemart.llm.crf import Crf
from dinemart.llm.quality_rules import assess_quality, drop_low_quality, fit_line_model
from tests.llm import brute_force
from tests.llm.corpus import LABELS_SCHEMA, documents, collect_sorted_by_id, junk, prose
from tests.support import make_df

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def model(spark) -> Crf:
    rng = random.Random(0)
    texts = [prose(rng, 100) if i % 4 else junk(rng, 100) for i in range(160)]
    return fit_line_model(
        documents(spark, texts),
        make_df(spark, LABELS_SCHEMA, [(i, min(i % 4, 1)) for i in range(160)]),
    )


def test_metrics_match_brute_force(spark, model):
    rng = random.Random(1)
    fragments = [
        "a",
        "b ",
        "é ",
        "A ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "#",
        "<b>",
        "\xa0",
        "😀 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(500)]
    # Add boundary cases at and just past the length and repetition thresholds.
    distinct = [f"w{i}" for i in range(50)]
    texts += [
        " ".join(words)
        for words in (
            distinct,
            distinct[1:],
            distinct + ["x"] * 50,
            distinct + ["x"] * 51,
        )
    ]
    rows = collect_sorted_by_id(assess_quality(documents(spark, texts), model))
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows] == list(
        map(brute_force.quality_measures, texts)
    )
    assert [row.base_failed for row in rows[-4:]] == [False, True, False, True]
    assert not any(row.kept for row in rows if row.base_failed)


def test_keeps_held_out_prose_in_any_language_and_drops_junk(spark, model):
    rng = random.Random(2)
    clean = [prose(rng, rng.randint(50, 300), lang) for lang in ["en", "de", "ru"] * 20]
    low_quality = [junk(rng, rng.randint(50, 300)) for _ in range(60)]
    assert [
        row.text
        for row in collect_sorted_by_id(
            drop_low_quality(documents(spark, clean + low_quality), model)
        )
    ] == clean


def test_classifies_each_line_and_filters_by_content_share(spark, model):
    rng = random.Random(3)
    boilerplate = "Home | News | Sport | Weather | Contact | About us\nBUY!! NOW!! CHEAP!! DEALS!!"
    texts = [
        f"{prose(rng, 60, 'de')}\n{boilerplate}\n{prose(rng, 40)}",
        f"{prose(rng, 20)}\n{junk(rng, 90)}",
    ]
    mostly_prose, mostly_junk = collect_sorted_by_id(
        assess_quality(documents(spark, texts), model)
    )
    assert [
        texts[0][start:end] for start, end in mostly_prose.boilerplate
    ] == boilerplate.split("\n")
    assert mostly_prose.kept and mostly_prose.content_share == pytest.approx(100 / 116)
    assert (
        not mostly_junk.kept
        and not mostly_junk.base_failed
        and mostly_junk.content_share > 0
    )


def test_falls_back_to_base_rules_without_usable_labels(spark):
    docs = documents(spark, [junk(random.Random(4), 80), "short", None])
    model = fit_line_model(
        docs,
        make_df(spark, LABELS_SCHEMA, [(0, 0), (0, 1), (1, None), (None, 0), (99, 0)]),
    )
    assert [row.kept for row in collect_sorted_by_id(assess_quality(docs, model))] == [
        True,
        False,
        False,
    ]
