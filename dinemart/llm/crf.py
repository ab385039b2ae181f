"""A linear-chain conditional random field (CRF) with boolean tags.

All sequences in a batch are concatenated into one chain, where ``is_start`` marks the positions with no
predecessor. The recursions use a parallel prefix scan that multiplies adjacent potentials pairwise, so
a batch takes a logarithmic number of array operations however long its sequences are.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Logits beyond this magnitude (in nats) are effectively certain and would underflow.
_MAX_LOGIT = 60.0


@dataclass(frozen=True)
class Crf:
    """A binary CRF whose *emission score* for the true tag at a position is the weighted sum of its features.

    Attributes:
        weights: One weight per feature.
        bias: Added to every emission score.
        transitions: The transition scores, indexed by previous tag (row) and current tag (column).
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, emissions: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the probability of the true tag at each position, using the forward-backward algorithm."""
        potentials = self.steps(emissions, is_start)
        joint = _forward(potentials, np.add) * _backward(potentials)
        return joint[1] / (joint[0] + joint[1])

    def viterbi(self, emissions: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the most likely tag path for each sequence. Ties resolve to false."""
        potentials = self.steps(emissions, is_start)
        best_scores = _forward(potentials, np.maximum)
        next_scores = best_scores[:, None] * np.concatenate(
            [potentials[..., 1:], np.ones_like(potentials[..., :1])], axis=2
        )
        tag, tags = False, []
        for backpointers in (next_scores[1] > next_scores[0]).T[::-1].tolist():
            tags.append(tag := backpointers[tag])
        return np.array(tags[::-1], bool)

    def steps(self, emissions: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the potentials, indexed by previous tag, current tag and position."""
        potentials = np.where(
            is_start,
            1.0,
            np.exp(self.transitions.clip(-_MAX_LOGIT, _MAX_LOGIT))[:, :, None],
        )
        potentials[:, 1] *= np.exp(
            np.clip(emissions + self.bias, -_MAX_LOGIT, _MAX_LOGIT)
        )
        return potentials


def sequence_starts(offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first position of each sequence."""
    is_start = np.zeros(offsets[-1] + 1, bool)
    is_start[offsets] = True
    return is_start[:-1]


def fit_crf(
    feature_ids: np.ndarray,
    values: np.ndarray | float,
    tags: np.ndarray,
    is_start: np.ndarray,
    penalty: float,
) -> Crf:
    """Maximise the conditional log-likelihood of ``tags``, minus ``penalty`` times half the squared L2 norm.

    ``feature_ids`` holds the feature indices of each position and ``values`` their values; the two are
    broadcast to one row per position. For empty input, all parameters are zero.
    """
    num_features = int(feature_ids.max(initial=-1)) + 1
    feature_ids, values = map(
        np.ascontiguousarray, np.broadcast_arrays(feature_ids, values)
    )
    transition_idx = np.flatnonzero(~is_start)
    transition_counts = np.bincount(
        2 * tags[transition_idx - 1] + tags[transition_idx], minlength=4
    )

    def build_model(params: np.ndarray) -> Crf:
        return Crf(
            params[:num_features],
            params[num_features],
            params[num_features + 1 :].reshape(2, 2),
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = build_model(params).steps(
            np.einsum("pf,pf->p", params[feature_ids], values), is_start
        )
        forward_scores = (
            np.roll(_forward(potentials, np.add), 1, axis=1)[:, None] * potentials
        )
        gold_potentials = potentials[
            np.roll(tags, 1).astype(int), tags.astype(int), np.arange(len(tags))
        ]
        pair_marginals = forward_scores * _backward(potentials)
        pair_marginals /= pair_marginals.sum(axis=(0, 1))
        residuals = pair_marginals[0, 1] + pair_marginals[1, 1] - tags
        weight_grad = np.bincount(
            feature_ids.ravel(), (values * residuals[:, None]).ravel(), num_features
        )
        gradient = np.concatenate(
            [
                weight_grad,
                [residuals.sum()],
                (pair_marginals * ~is_start).sum(axis=2).ravel() - transition_counts,
            ]
        )
        neg_log_likelihood = np.log(
            forward_scores.sum(axis=(0, 1)) / gold_potentials
        ).sum()
        return (
            neg_log_likelihood + penalty * _dot(params, params) / 2,
            gradient + penalty * params,
        )

    return build_model(_minimise_lbfgs(loss_and_gradient, np.zeros(num_features + 5)))


def _forward(potentials: np.ndarray, combine: np.ufunc) -> np.ndarray:
    """Return the forward scores: the scaled sum or maximum over all paths to each tag and position."""

    def scaled_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        result = combine(left[:, :1] * right[0], left[:, 1:] * right[1])
        return result / result.sum(axis=(0, 1))

    num_positions = potentials.shape[2]
    alpha = np.empty((1, 2, num_positions))
    alpha[..., :1] = scaled_product(np.ones((1, 2, 1)), potentials[..., :1])
    if num_positions > 1:
        alpha[..., 1::2] = _forward(
            scaled_product(potentials[..., :-1:2], potentials[..., 1::2]), combine
        )
        alpha[..., 2::2] = scaled_product(alpha[..., 1:-1:2], potentials[..., 2::2])
    return alpha[0]


def _backward(potentials: np.ndarray) -> np.ndarray:
    """Return the backward scores: the scaled sum over all paths from each tag and position."""
    beta = np.ones(potentials.shape[1:])
    beta[:, :-1] = _forward(potentials.transpose(1, 0, 2)[..., :0:-1], np.add)[:, ::-1]
    return beta


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    return float(np.einsum("i,i", left, right))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple], params: np.ndarray, max_iter: int = 100
) -> np.ndarray:
    """Minimise a strictly convex function using limited-memory BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=8)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_delta, curvature in reversed(history):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_delta
        _, grad_delta, curvature = (
            history[-1]
            if history
            else (None, gradient, _dot(gradient, gradient) ** 0.5)
        )
        direction *= curvature / max(_dot(grad_delta, grad_delta), 1e-300)
        for step, grad_delta, curvature in history:
            direction += (alphas.pop() - _dot(grad_delta, direction) / curvature) * step

        while (trial := objective(params + direction))[0] > loss + 1e-4 * _dot(
            gradient, direction
        ) + 1e-9:
            direction /= 2
        params = params + direction
        improvement = loss - trial[0]
        if improvement <= 1e-4 * loss + 1e-9:
            break
        history.append(
            (direction, trial[1] - gradient, _dot(direction, trial[1] - gradient))
        )
        loss, gradient = trial
    return params
