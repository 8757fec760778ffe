"""Quality classifier: a support vector machine over n-gram indicators scaled by naive Bayes log-count ratios.

Features are n-grams of tokens and of token shapes. Shape features let the model detect navigation menus,
all-caps text, symbol noise and repeated words independently of vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from polewright.llm.examples import AnyExamples
from polewright.llm.naive_bayes import LinearClassifier, fit_classifier
from polewright.llm.ngrams import (
    DIGIT,
    SYMBOL,
    Units,
    extract_code_points,
    hash_runs,
    mix64,
)

# Scale so that a text scores 0.01 or 0.99 at the edge of the margin and 0.5 on the decision boundary.
LOG_ODDS_PER_MARGIN = float(np.log(99))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    cost: float = 0.05,
    max_rows: int = 20_000,
) -> LinearClassifier:
    """Train a quality classifier on a sample of up to ``max_rows`` documents whose ``label`` is 1 (good) or 0.

    Null labels are ignored, null text is treated as empty, duplicates and near duplicates count once, and other
    columns are not read. Without usable training data, every text scores the smoothed fraction of positive labels.
    """
    return fit_classifier(
        documents, labels, token_ngrams, partial(_fit_log_odds, cost=cost), max_rows
    )


def token_ngrams(texts: list[str]) -> Iterator[Units]:
    """Yield token unigrams and bigrams, then shape n-grams up to trigrams. A token is a word or a run of symbols.

    A word's shape encodes its length bucket, the classes of its first and last characters, and whether it
    repeats the previous token. A run of symbols uses its token hash as its shape.
    """
    code_points, classes = extract_code_points(texts)
    tokens, starts, lengths = hash_runs(code_points, np.minimum(classes, DIGIT))
    yield from tokens.ngrams((1, 2))

    is_repeat = np.zeros(len(starts), bool)
    is_repeat[1:] = (tokens.values[1:] == tokens.values[:-1]) & (
        tokens.owners[1:] == tokens.owners[:-1]
    )
    shape_features = (
        np.searchsorted((5, 20), lengths, "right"),
        classes[starts],
        classes[starts + lengths - 1],
        is_repeat,
    )
    shapes = mix64(np.ravel_multi_index(shape_features, (8, 8, 8, 8)).astype(np.uint64))
    yield from Units(
        np.where(classes[starts] == SYMBOL, tokens.values, shapes), tokens.owners
    ).ngrams((1, 2, 3))


def dual_coordinate_descent(
    examples: AnyExamples, cost: float, tolerance: float = 0.01, max_passes: int = 200
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing ``cost`` times the class-balanced hinge loss plus half their squared norm.

    Implements Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
    Each pass visits only the rows that violate the optimality (KKT) conditions by more than ``tolerance``.
    """
    num_examples = len(examples.labels)
    signs = 2.0 * examples.labels - 1
    upper_bounds = cost * examples.balance()
    squared_norms = examples.mapped(np.square).times(np.ones(examples.width)) + 1.0
    duals = np.zeros(num_examples)
    weights = np.zeros(examples.width)
    bias = 0.0
    rng = np.random.default_rng(0)

    for _ in range(max_passes):
        gradients = signs * (examples.times(weights) + bias) - 1
        violates_kkt = ((gradients < -tolerance) & (duals < upper_bounds)) | (
            (gradients > tolerance) & (duals > 0)
        )
        if not violates_kkt.any():
            break
        for row, columns, values in examples.visit(
            rng.permutation(np.flatnonzero(violates_kkt))
        ):
            gradient = signs[row] * (weights[columns] @ values + bias) - 1
            dual = min(
                max(duals[row] - gradient / squared_norms[row], 0.0), upper_bounds[row]
            )
            delta, duals[row] = (dual - duals[row]) * signs[row], dual
            weights[columns] += delta * values
            bias += delta
    return weights, float(bias)


def _fit_log_odds(examples: AnyExamples, cost: float) -> tuple[np.ndarray, float]:
    weights, bias = dual_coordinate_descent(examples, cost)
    return LOG_ODDS_PER_MARGIN * weights, LOG_ODDS_PER_MARGIN * bias
