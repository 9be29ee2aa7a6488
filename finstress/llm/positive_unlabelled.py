"""Linear positive-unlabelled (PU) classifier using the non-negative risk estimator of Kiryo et al. (2017).

The unlabelled examples are a mixture in which a fraction ``prior`` is positive. The loss from treating them all as
negative, minus the contribution of those positives, is an unbiased estimate of the loss on true negatives.
Overfitting drives this estimate below zero, which is impossible for a true loss, so it is kept non-negative.

Negatives use the paper's sigmoid loss (the predicted probability), which is bounded and therefore robust to small
errors in the prior. Positives use the logistic loss, so the gradient does not vanish on misclassified trusted examples.
"""

from __future__ import annotations

import numpy as np

_N_ITERATIONS = 200
_LEARNING_RATE = 0.3
_PRIOR_REFINEMENTS = 2


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, penalties: np.ndarray
) -> np.ndarray:
    """Fit weights that minimise the non-negative risk with per-feature L2 penalties, using deterministic full-batch Adam."""
    weights, first_moment, second_moment = np.zeros(
        (3, positives.shape[1]), positives.dtype
    )
    for step in range(1, _N_ITERATIONS + 1):
        pos_probs = sigmoid(positives @ weights)
        unl_probs = sigmoid(unlabelled @ weights)
        negative_risk = unl_probs.mean() - prior * pos_probs.mean()
        pos_grad = -prior * pos_probs * (1 - pos_probs)
        unl_grad = unl_probs * (1 - unl_probs)
        if negative_risk >= 0:
            pos_grad -= prior * (1 - pos_probs)
        else:
            pos_grad, unl_grad = -pos_grad, -unl_grad
        gradient = (
            pos_grad @ positives / len(pos_probs)
            + unl_grad @ unlabelled / len(unl_probs)
            + penalties * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = _LEARNING_RATE * min(1.0, 2 * (1 - step / _N_ITERATIONS))
        weights -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
    return weights


def estimate_prior(
    positives: np.ndarray, unlabelled: np.ndarray, penalties: np.ndarray
) -> float:
    """Estimate the fraction of positives in the unlabelled data using best-bin estimation (Garg et al., 2021).

    Scores are computed out of fold. Each estimate is used as the prior for training the next pair of models.
    """
    prior = 0.5
    for _ in range(_PRIOR_REFINEMENTS):
        models = [
            minimise_risk(positives[fold::2], unlabelled[fold::2], prior, penalties)
            for fold in (1, 0)
        ]
        pos_scores, unl_scores = (
            np.concatenate(
                [features[fold::2] @ model for fold, model in enumerate(models)]
            )
            for features in (positives, unlabelled)
        )
        prior = _estimate_best_bin_prior(np.sort(pos_scores), np.sort(unl_scores))
    return prior


def _estimate_best_bin_prior(pos_scores: np.ndarray, unl_scores: np.ndarray) -> float:
    """Estimate the prior from sorted scores as the ratio of the unlabelled and positive tail fractions.

    The ratio equals the prior at a threshold that excludes all negatives, and overestimates it elsewhere.
    """
    pos_tail = 1 - np.searchsorted(pos_scores, pos_scores) / len(pos_scores)
    unl_tail = 1 - np.searchsorted(unl_scores, pos_scores) / len(unl_scores)
    sampling_error = len(pos_scores) ** -0.5 + len(unl_scores) ** -0.5
    best_index = np.argmin((unl_tail + sampling_error) / pos_tail)
    return float(np.clip(unl_tail[best_index] / pos_tail[best_index], 0.01, 0.99))
