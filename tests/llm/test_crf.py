"""Test the conditional random field (CRF) against exhaustive enumeration of tag sequences."""

from itertools import product

import numpy as np
import pytest

from dinemart.llm.crf import Crf, fit_crf


def enumerate_paths(
    crf: Crf, emissions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    paths = np.array(list(product([0, 1], repeat=len(emissions))))
    weights = np.exp(
        paths @ (emissions + crf.bias)
        + crf.transitions[paths[:, :-1], paths[:, 1:]] @ ~is_start[1:]
    )
    return paths, weights / weights.sum()


@pytest.mark.parametrize("length", range(1, 12))
def test_marginals_and_viterbi_match_enumeration(length):
    rng = np.random.default_rng(length)
    for _ in range(10):
        crf = Crf(np.empty(0), rng.normal(), 2 * rng.normal(size=(2, 2)))
        emissions = 2 * rng.normal(size=length)
        is_start = (rng.random(length) < 0.3) | (np.arange(length) == 0)
        paths, probabilities = enumerate_paths(crf, emissions, is_start)
        assert crf.marginals(emissions, is_start) == pytest.approx(
            probabilities @ paths
        )
        assert (
            crf.viterbi(emissions, is_start).tolist()
            == paths[probabilities.argmax()].tolist()
        )


def test_long_sequence_with_extreme_emissions_is_numerically_stable():
    emissions = np.random.default_rng(0).choice([-1e4, 1e4], 200_000)
    crf = Crf(np.empty(0), 0.0, 5 * np.eye(2))
    is_start = np.arange(len(emissions)) == 0
    assert np.allclose(crf.marginals(emissions, is_start), emissions > 0)
    assert np.array_equal(crf.viterbi(emissions, is_start), emissions > 0)


def test_fit_recovers_true_model_parameters():
    rng = np.random.default_rng(1)
    true_crf = Crf(np.array([1.5, -1.0]), 0.0, np.array([[1.0, 0.0], [0.0, 1.0]]))
    features = rng.normal(size=(1_500, 5, 2))
    is_start = np.arange(5) == 0
    tags = []
    for sequence in features:
        paths, probabilities = enumerate_paths(
            true_crf, sequence @ true_crf.weights, is_start
        )
        tags.append(rng.choice(paths, p=probabilities))
    fitted = fit_crf(
        np.arange(2),
        features.reshape(-1, 2),
        np.concatenate(tags) == 1,
        np.tile(is_start, len(features)),
        0.1,
    )
    assert fitted.weights == pytest.approx(true_crf.weights, abs=0.15)
    assert 2 * fitted.transitions.trace() - fitted.transitions.sum() == pytest.approx(
        2, abs=0.25
    )


def test_empty_training_set_predicts_all_tags_false():
    empty = np.empty(0, bool)
    crf = fit_crf(np.arange(2), np.empty((0, 2)), empty, empty, 1.0)
    assert (
        not crf.weights.any() and not crf.viterbi(np.zeros(3), np.arange(3) == 0).any()
    )
    assert (
        len(crf.marginals(np.empty(0), empty))
        == len(crf.viterbi(np.empty(0), empty))
        == 0
    )
