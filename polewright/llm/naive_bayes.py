"""Linear text classifiers over n-gram indicators that are scaled by naive Bayes log-count ratios.

Implements the method of Wang and Manning, "Baselines and Bigrams" (2012). Spark counts the n-grams in a
bounded sample, selects all statistically significant ones and converts the sample to sparse rows. Only
those rows are passed to the solver, and the fitted model scores a corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.llm.batches import decode_texts, to_list_array, map_texts, slices
from polewright.llm.examples import AnyExamples, build_examples
from polewright.llm.ngrams import Units, buckets, run_starts
from polewright.llm.sampling import (
    sample_balanced_by_label,
    drop_near_duplicates_by_label,
)

BUCKET_BITS = 22
COUNT_SLICES = 64
# Critical value of the G-test at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83
PSEUDO_COUNT = 2.0

Extractor = Callable[[list[str]], Iterable[Units]]
Solver = Callable[[AnyExamples], tuple[np.ndarray, float]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))


class Vocabulary:
    """The n-gram hash buckets used as model features. Feature i corresponds to the i-th bucket."""

    def __init__(self, extractor: Extractor, selected_buckets: np.ndarray) -> None:
        self._extract = extractor
        self._buckets = selected_buckets
        self._features: np.ndarray | None = None

    def present(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, feature index) pairs found in ``texts``, sorted by text index."""
        if self._features is None:
            # Build the lookup table lazily so that only the small bucket list is serialized to tasks.
            self._features = np.zeros(
                1 << BUCKET_BITS, np.min_scalar_type(len(self._buckets))
            )
            self._features[self._buckets] = np.arange(1, len(self._buckets) + 1)
        pairs = []
        for ngrams in self._extract(texts):
            features = self._features[buckets(ngrams.values, BUCKET_BITS)]
            matched_indices = np.flatnonzero(features)
            pairs.append(
                (ngrams.owners[matched_indices], features[matched_indices] - 1)
            )
        return _deduplicate_pairs(pairs)

    def feature_lists(self, texts: list[str]) -> pa.ListArray:
        text_indices, features = self.present(texts)
        return to_list_array(
            features.astype(np.int32), np.bincount(text_indices, minlength=len(texts))
        )


@dataclass(frozen=True)
class LinearClassifier:
    """Binary classifier whose log odds of label 1 are ``bias`` plus the weights of the features present."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        text_indices, features = self.vocabulary.present(texts)
        return sigmoid(
            np.bincount(text_indices, self.weights[features], len(texts)) + self.bias
        )

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1. Null or empty text has no features, so only the bias applies."""
        return map_texts(text, self.probabilities, "double")


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    extractor: Extractor,
    solver: Solver,
    max_rows: int,
) -> LinearClassifier:
    """Fit a classifier on all significant n-grams in a sample of at most ``max_rows`` documents.

    Near-duplicates with the same label are counted once. ``labels`` has columns ``doc_id`` and ``label``.
    Labels other than 0 and 1, and labels with no matching document, are ignored. If either class has no
    examples, or no n-gram is significant, the model predicts the smoothed prior of label 1 for every text.
    """
    labels = labels.select("doc_id", F.col("label").cast("int")).where(
        F.col("label").isin(0, 1)
    )
    sample = sample_balanced_by_label(
        documents, drop_near_duplicates_by_label(documents, labels), max_rows
    )
    selected = (
        _select_significant_buckets(sample, extractor).toArrow().sort_by("bucket")
    )
    vocabulary = Vocabulary(extractor, selected["bucket"].to_numpy())
    ratios = selected["ratio"].to_numpy()

    features = map_texts("text", vocabulary.feature_lists, "array<int>").alias(
        "features"
    )
    examples = build_examples(
        sample.select(F.xxhash64("text", "label").alias("key"), "label", features),
        ratios,
    )
    if not len(ratios):
        negatives, positives = np.bincount(examples.labels, minlength=2) + 1
        return LinearClassifier(
            vocabulary, ratios, float(np.log(positives / negatives))
        )
    weights, bias = solver(examples)
    return LinearClassifier(vocabulary, weights * ratios, bias)


def _deduplicate_pairs(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys = [
        text_indices.astype(np.int64) << 32 | values for text_indices, values in pairs
    ]
    keys = np.sort(np.concatenate([np.empty(0, np.int64), *keys]))
    keys = keys[run_starts(keys)]
    return keys >> 32, keys & 0xFFFFFFFF


def _select_significant_buckets(sample: DataFrame, extractor: Extractor) -> DataFrame:
    """Return the buckets whose counts differ significantly between the classes, with their log-count ratios.

    Each task accumulates counts in one fixed-size array, and these partial counts are summed per slice.
    """

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << BUCKET_BITS, np.int32)
        for batch in batches:
            for rows in slices(batch["text"]):
                ngram_groups = extractor(decode_texts(batch["text"][rows]))
                text_indices, bucket_ids = _deduplicate_pairs(
                    (ngrams.owners, buckets(ngrams.values, BUCKET_BITS))
                    for ngrams in ngram_groups
                )
                np.add.at(
                    counts,
                    2 * bucket_ids + batch["label"][rows].to_numpy()[text_indices],
                    np.int32(1),
                )
        totals = [int(counts[label::2].sum()) for label in (0, 1)]
        for index, part in enumerate(np.split(counts, COUNT_SLICES)):
            yield pa.record_batch(
                {
                    "first": [index * len(part) // 2],
                    "counts": [part.tobytes()],
                    "totals": [totals],
                }
            )

    partial_counts = sample.mapInArrow(
        count_buckets, "first bigint, counts binary, totals array<bigint>"
    )
    return partial_counts.groupBy("first").applyInArrow(
        _compare_classes, "bucket bigint, ratio double"
    )


def _compare_classes(parts: pa.Table) -> pa.Table:
    counts = sum(
        np.frombuffer(part.as_buffer(), np.int32) for part in parts["counts"]
    ).reshape(-1, 2)
    totals = np.sum(parts["totals"].to_pylist(), axis=0)
    observed_offsets = np.flatnonzero((counts[:, 0] + counts[:, 1]) * totals.all())
    counts = counts[observed_offsets].T
    proportions = (totals / max(1, totals.sum()))[:, None]
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (counts.sum(axis=0) * proportions))
    ).sum(axis=0)
    # Pseudo-counts proportional to the class totals keep rare n-grams neutral regardless of class imbalance.
    log_rates = np.log(counts / proportions + PSEUDO_COUNT)
    table = pa.table(
        {
            "bucket": parts["first"][0].as_py() + observed_offsets,
            "ratio": log_rates[1] - log_rates[0],
        }
    )
    return table.filter(g_statistic >= SIGNIFICANCE_THRESHOLD)
