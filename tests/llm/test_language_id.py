"""Test language identification on held-out texts."""

import random

import numpy as np
import pytest

from dinemart.llm import language_id
from dinemart.llm.language_id import (
    LanguageModel,
    fit_temperature,
    fit_language_model,
    identify_language,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    documents,
    collect_sorted_by_id,
    prose,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    """Fit a model on skewed data: a 100:1 class imbalance, with one duplicated text making up a third of the rows."""
    rng = random.Random(0)
    langs = ["en"] * 1_000 + ["de"] * 200 + ["ru"] * 10
    rows = [(0, prose(rng, rng.randint(2, 60), lang), lang) for lang in langs]
    rows += [rows[0]] * 600 + [
        (1, "no language", None),
        (2, None, "xx"),
        (3, "123", "yy"),
    ]
    return fit_language_model(make_df(spark, DOCUMENTS_SCHEMA, rows), max_documents=150)


def test_identifies_language_of_held_out_texts_case_insensitively(spark, model):
    rng = random.Random(1)
    langs = list(SYLLABLES) * 40
    texts = [prose(rng, rng.choice([8, 50, 2_000]), lang) for lang in langs]
    rows = collect_sorted_by_id(
        identify_language(
            documents(spark, texts[:60] + [text.upper() for text in texts[60:]]), model
        )
    )
    assert model.languages == sorted(SYLLABLES)
    assert [row.lang_pred for row in rows] == langs and np.mean(
        [row.score for row in rows]
    ) > 0.85


def test_regularization_produces_sparse_weights(model):
    assert np.count_nonzero(model.weights) < 0.7 * np.count_nonzero(
        model.idf < model.idf.max()
    ) * len(model.languages)


def test_text_without_letters_is_undetermined(spark, model):
    rows = collect_sorted_by_id(
        identify_language(documents(spark, [None, "", "12 ½ ٣ -- 😀", "中"]), model)
    )
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0.0)] * 3
    assert rows[3].lang_pred in SYLLABLES and 0 < rows[3].score < 1


def test_prediction_is_independent_of_adjacent_rows(spark, model):
    rows = collect_sorted_by_id(
        identify_language(
            documents(spark, ["ther", "приве", "ther", "", "ther"]).coalesce(1), model
        )
    )
    assert len({row.score for row in rows[::2]}) == 1


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([(0, "only one", "en")], ("en", 1.0))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert (
        identify_language(documents(spark, ["words"]), model)
        .select("lang_pred", "score")
        .first()
        == expected
    )


def test_rejects_high_cardinality_language_column(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="doc_id"):
        fit_language_model(documents(spark, "abc"), lang="doc_id")
