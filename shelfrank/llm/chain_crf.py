"""A linear-chain conditional random field with two labels: bad (0) and good (1).

A label sequence's score is the sum of the unary scores of its good items, plus ``agreement`` for
each adjacent pair with the same label. An item's unary score is linear in its own features and
those of the previous and next items.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from shelfrank.plans.shipping import runs_on_executors

NUM_ITERATIONS = 120
L2_PENALTY = 2.0
MIN_SCALE = 0.05


@runs_on_executors
@dataclass(frozen=True)
class ChainCrf:
    """A fitted CRF. Features are standardised by ``centre`` and ``scale`` before weighting."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    agreement: float

    def marginals(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each item in one chain is good, using forward-backward."""
        has_previous = np.arange(len(features)) > 0
        unary_scores = (
            add_neighbour_features((features - self.centre) / self.scale, has_previous)
            @ self.weights
        )
        return forward_backward(unary_scores, self.agreement, has_previous)[0]


def fit_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    has_previous: np.ndarray,
    penalty: float = L2_PENALTY,
) -> ChainCrf:
    """Fit a CRF by maximising the L2-penalised conditional likelihood of concatenated chains.

    ``has_previous`` flags items in the same chain as the preceding item. With empty input, all
    weights are 0 and every probability is 0.5.
    """
    samples = features if len(features) else np.zeros((1, features.shape[1]))
    centre = samples.mean(axis=0)
    scale = np.maximum(samples.std(axis=0), MIN_SCALE)
    inputs = add_neighbour_features((features - centre) / scale, has_previous)
    agreements = np.sum((labels[1:] == labels[:-1]) & has_previous[1:])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        p_good, p_same = forward_backward(
            inputs @ params[:-1], params[-1], has_previous
        )
        return (
            np.append((labels - p_good) @ inputs, agreements - p_same.sum())
            - penalty * params
        )

    params = _maximize_with_rprop(compute_gradient, np.zeros(inputs.shape[1] + 1))
    return ChainCrf(centre, scale, params[:-1], float(params[-1]))


def add_neighbour_features(
    features: np.ndarray, has_previous: np.ndarray
) -> np.ndarray:
    """Concatenate each item's features and bias term with both neighbours' (zeros if absent)."""
    with_bias = np.column_stack([features, np.ones(len(features))])
    inputs = np.zeros((len(with_bias), 3, with_bias.shape[1]))
    inputs[:, 0] = with_bias
    inputs[1:, 1] = with_bias[:-1] * has_previous[1:, None]
    inputs[:-1, 2] = with_bias[1:] * has_previous[1:, None]
    return inputs.reshape(len(with_bias), 3 * with_bias.shape[1])


def forward_backward(
    unary_scores: np.ndarray, agreement: float, has_previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities that each item is good and each adjacent pair shares a label."""
    couplings = math.tanh(agreement / 2) * has_previous[1:]
    forward = _forward_log_odds(unary_scores, couplings)
    backward = _forward_log_odds(unary_scores[::-1], couplings[::-1])[::-1]
    p_good = (1 + np.tanh((forward + backward - unary_scores) / 2)) / 2
    belief_product = np.tanh(forward[:-1] / 2) * np.tanh(backward[1:] / 2)
    p_same = (
        (1 + belief_product) * (1 + couplings) / (2 + 2 * belief_product * couplings)
    )
    return p_good, p_same[has_previous[1:]]


def _forward_log_odds(unary_scores: np.ndarray, couplings: np.ndarray) -> np.ndarray:
    """Return each item's log-odds given its own score and those of all preceding items."""
    log_odds = unary_scores.tolist()
    for index, coupling in enumerate(couplings.tolist()):
        log_odds[index + 1] += 2 * math.atanh(coupling * math.tanh(log_odds[index] / 2))
    return np.array(log_odds)


def _maximize_with_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray], params: np.ndarray
) -> np.ndarray:
    """Maximise with Rprop: a step grows while its gradient keeps its sign and halves on a flip."""
    step_sizes = np.full_like(params, 0.05)
    prev_direction = np.zeros_like(params)
    for _ in range(NUM_ITERATIONS):
        direction = np.sign(gradient_fn(params))
        sign_product = direction * prev_direction
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            0.25,
        )
        prev_direction = np.where(sign_product < 0, 0, direction)
        params = params + prev_direction * step_sizes
    return params
