"""A two-layer neural network for binary classification, calibrated with temperature scaling.

Temperature scaling follows Guo et al., "On Calibration of Modern Neural Networks" (2017).
"""

from typing import NamedTuple

import numpy as np

HIDDEN_UNITS = 48
STEPS = 4000
BATCH_SIZE = 128
LEARNING_RATE = 5e-3
WEIGHT_DECAY = 1e-3
# Hold out every Nth example of each class to fit the temperature.
CALIBRATION_EVERY = 5

_TEMPERATURES = np.geomspace(0.5, 8, 161)


class Network(NamedTuple):
    """A network with one ReLU hidden layer and a single temperature-scaled output logit."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer activations for each row of features."""
        return np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row of features."""
        return (
            self.hidden(features) @ self.output_weights + self.output_bias
        ) / self.temperature

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of features."""
        return np.exp(-np.logaddexp(0, -self.logits(features)))


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    target_std: np.ndarray | float = 1.0,
    seed: int = 0,
) -> Network:
    """Fit a calibrated network to 0/1 labels. Training is deterministic for a given seed.

    Each feature is scaled to its ``target_std``. If only one class is present, the network always
    predicts that class. With no examples, it always predicts 1.
    """
    if labels.all() or not labels.any():
        constant_logit = np.array(np.inf if labels.all() else -np.inf)
        return Network(
            np.zeros((features.shape[1], 0)), np.zeros(0), np.zeros(0), constant_logit
        )

    rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(1 - labels))
    is_holdout = rank_in_class % CALIBRATION_EVERY == 0
    mean = features.mean(axis=0)
    scale = (features.std(axis=0) + 1e-3) / target_std
    network = _train_with_adam(
        (features[~is_holdout] - mean) / scale, labels[~is_holdout], seed
    )
    weights = network.hidden_weights / scale[:, None]
    network = network._replace(
        hidden_weights=weights, hidden_bias=network.hidden_bias - mean @ weights
    )
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return network._replace(temperature=temperature)


def _train_with_adam(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Minimize cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    network = Network(
        rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        rng.normal(0, HIDDEN_UNITS**-0.5, HIDDEN_UNITS),
        np.zeros(()),
    )
    adam_state = [
        (param, np.zeros_like(param), np.zeros_like(param)) for param in network[:4]
    ]
    for step in range(1, STEPS + 1):
        indices = rng.integers(len(labels), size=BATCH_SIZE)
        batch = features[indices]
        hidden = network.hidden(batch)
        error = (network.probabilities(batch) - labels[indices]) / BATCH_SIZE
        hidden_error = np.outer(error, network.output_weights) * (hidden > 0)
        gradients = (
            batch.T @ hidden_error + WEIGHT_DECAY * network.hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + WEIGHT_DECAY * network.output_weights,
            error.sum(),
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for (param, first_moment, second_moment), gradient in zip(
            adam_state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the maximum-likelihood temperature, or return 1 if either class is missing."""
    if labels.all() or not labels.any():
        return 1.0
    neg_margins = np.where(labels, -logits, logits)
    losses = [
        np.logaddexp(0, neg_margins / temperature).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
