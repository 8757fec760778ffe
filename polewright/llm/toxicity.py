"""Toxicity classifier: logistic regression over character n-grams scaled by naive Bayes log-count ratios.

Character n-grams also detect slurs inside compounds, inflections and misspellings, in any script.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from polewright.llm.examples import AnyExamples
from polewright.llm.naive_bayes import LinearClassifier, fit_classifier, sigmoid
from polewright.llm.ngrams import DIGIT, Units, normalize_characters

TOXICITY_THRESHOLD = 0.7
LBFGS_HISTORY_SIZE = 8


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    orders: Sequence[int] = (4, 6, 8),
    penalty: float = 5.0,
    max_rows: int = 20_000,
) -> LinearClassifier:
    """Train a classifier on a sample of at most ``max_rows`` documents whose ``label`` is 1 (toxic) or 0.

    Null labels and extra columns are ignored, null text is treated as empty, and duplicates and near-duplicates
    count once. Without usable training data, every text scores the smoothed fraction of toxic labels.
    """
    extractor = partial(character_ngrams, orders=orders)
    solver = partial(logistic_regression, penalty=penalty)
    return fit_classifier(documents, labels, extractor, solver, max_rows)


def drop_toxic(
    documents: DataFrame, model: LinearClassifier, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, unchanged. Duplicates are all kept or all dropped."""
    return documents.where(model.score("text") < threshold)


def character_ngrams(texts: list[str], orders: Sequence[int]) -> Iterator[Units]:
    return normalize_characters(texts, DIGIT).ngrams(orders)


def logistic_regression(
    examples: AnyExamples, penalty: float, tolerance: float = 1e-6, max_steps: int = 400
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize class-balanced log loss plus ``penalty / 2 * ||weights||^2``.

    Uses L-BFGS, stopping once the gradient norm falls to ``tolerance`` times its initial value. Each iteration makes
    two passes over the examples, because the line search needs only the margins.
    """
    sample_weights = examples.balance()
    signs = 2.0 * examples.labels - 1
    penalties = np.append(np.full(examples.width, penalty), 0)

    def loss(model: np.ndarray, margins: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, -signs * margins)
            + penalties @ model**2 / 2
        )

    def gradient(model: np.ndarray, margins: np.ndarray) -> np.ndarray:
        errors = sample_weights * (sigmoid(margins) - examples.labels)
        return np.append(examples.column_sums(errors), errors.sum()) + penalties * model

    model, margins, history = (
        np.zeros(len(penalties)),
        np.zeros(len(signs)),
        deque(maxlen=LBFGS_HISTORY_SIZE),
    )
    grad = gradient(model, margins)
    grad_threshold = tolerance * np.linalg.norm(grad)
    for _ in range(max_steps):
        if np.linalg.norm(grad) <= grad_threshold:
            break
        step = -_apply_inverse_hessian(grad, history)
        margin_deltas = examples.times(step) + step[-1]
        current_loss = loss(model, margins)
        while (
            loss(model + step, margins + margin_deltas)
            > current_loss + grad @ step / 10_000
        ):
            step, margin_deltas = step / 2, margin_deltas / 2
        model, margins, prev_grad = model + step, margins + margin_deltas, grad
        grad = gradient(model, margins)
        if step @ (grad - prev_grad) <= 0:
            break
        history.append((step, grad - prev_grad))
    return model[:-1], float(model[-1])


def _apply_inverse_hessian(
    grad: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history`` (the L-BFGS two-loop recursion)."""
    if not history:
        return grad / np.linalg.norm(grad)
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ grad / (step @ grad_delta))
        grad = grad - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    grad = grad * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        grad = grad + step * (alphas.pop() - grad_delta @ grad / (step @ grad_delta))
    return grad
