"""Logistic regression on small matrices sampled or aggregated by Spark."""

import numpy as np


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def logit(prob: np.ndarray) -> np.ndarray:
    return np.log(prob / (1 - prob))


def fit_ridge(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit weights by damped Newton steps with an L2 penalty towards ``prior``. Empty input returns the prior."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        log_loss = sample_weights @ (np.logaddexp(0, margins) - labels * margins)
        return log_loss + penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + penalty * (
            weights - prior
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_lasso(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    max_iter: int = 200,
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean logistic loss plus an L1 ``penalty`` on the weights.

    Features must be binary. Coordinate descent with soft thresholding leaves uninformative features with a weight of
    exactly zero. Steps are clipped to [-1, 1] to keep Newton's method stable where the loss is nearly flat.
    """
    norm_sample_weights = sample_weights / sample_weights.sum()
    rows_by_feature = [np.arange(len(labels)), *map(np.flatnonzero, features.T)]
    weights = np.zeros(len(rows_by_feature))
    margins = np.zeros(len(labels))
    for _ in range(max_iter):
        previous_weights = weights.copy()
        for feature, rows in enumerate(rows_by_feature):
            probs = sigmoid(margins[rows])
            hessian = norm_sample_weights[rows] @ (probs * (1 - probs)) + 1e-6
            unpenalised = (
                weights[feature]
                - norm_sample_weights[rows] @ (probs - labels[rows]) / hessian
            )
            thresholded = np.sign(unpenalised) * max(
                abs(unpenalised) - (penalty / hessian if feature else 0), 0
            )
            step = np.clip(thresholded - weights[feature], -1, 1)
            weights[feature] += step
            margins[rows] += step
        if np.abs(weights - previous_weights).max() < 1e-3:
            break
    return float(weights[0]), weights[1:]
