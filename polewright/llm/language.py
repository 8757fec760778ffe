"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. All filters share their hash functions and are stored
transposed, one bit per language in each cell, so a bitwise AND of a few cells gives a bitmask of the languages
that contain an n-gram. A text is assigned to the language with the most hits, after correcting for each
filter's false positive rate.

The filters are built in Spark, and only the cells are collected to the driver. The number of typical n-grams
inserted is not capped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polewright.llm.batches import decode_texts, to_list_array, map_texts, slices
from polewright.llm.ngrams import MARK, Units, buckets, normalize_characters
from polewright.llm.sampling import sample_balanced_by_label
from polewright.relational.joins import lookup
from polewright.runtime.scratch import materialize
from polewright.runtime.session import records_to_dataframe

UNDETERMINED = "und"
NUM_HASHES = 2
CELLS_PER_NGRAM = 8
# An n-gram is typical of a language if its relative frequency is at least this fraction of the highest in any language.
TYPICAL_SHARE = 0.25

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters. The filter for language i is stored in bit ``i % 8`` of ``cells[i // 8]``."""

    languages: Sequence[str]
    orders: Sequence[int]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(
        cls, profiles: DataFrame, orders: Sequence[int], max_bytes: int
    ) -> LanguageBloomFilters:
        """Build filters from distinct ``(label, ngram)`` rows, sized for the language with the most n-grams."""
        ngram_counts = dict(profiles.groupBy("label").count().collect())
        languages = sorted(ngram_counts)
        num_planes = (len(ngram_counts) + 7) // 8
        target_bits = (
            CELLS_PER_NGRAM * max(ngram_counts.values(), default=1)
        ).bit_length()
        bits = max(
            3, min(target_bits, (max_bytes // max(num_planes, 1)).bit_length() - 1)
        )

        words, (indices, values) = (
            np.zeros(num_planes << bits - 3, "<i8"),
            _build_nonzero_filter_words(profiles, languages, bits).columns,
        )
        words[indices.to_numpy()] = values.to_numpy()
        cells = words.view(np.uint8).reshape(num_planes, 1 << bits)
        set_bit_counts = [
            np.count_nonzero(cells[i // 8] & 1 << i % 8) for i in range(len(languages))
        ]
        return cls(
            languages,
            orders,
            cells,
            (np.array(set_bit_counts) / (1 << bits)) ** NUM_HASHES,
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``language`` and its ``score``.

        The score is the estimated fraction of the text's n-grams that are typical of the language. Ties are broken
        alphabetically. The result is ``und`` with score 0 if the text is null or has no letters, or if the model
        has no languages. Long texts are not truncated.
        """
        return map_texts(text, self.best_languages, "language string, score double")

    def best_languages(self, texts: list[str]) -> list[tuple[str, float]]:
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        return [
            (
                (self.languages[scores.argmax()], scores.max())
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, scores in zip(texts, self.shares(texts))
        ]

    def shares(self, texts: list[str]) -> np.ndarray:
        """Return the n-gram hit rate for each text and language, corrected for false positives."""
        bits = self.cells.shape[1].bit_length() - 1
        histograms = np.zeros((len(self.cells), len(texts), 256), np.int64)
        for ngrams in _letter_ngrams(texts, self.orders):
            probe_indices = [
                buckets(ngrams.values, bits, seed) for seed in range(NUM_HASHES)
            ]
            for cells, histogram in zip(self.cells, histograms):
                masks = np.bitwise_and.reduce(
                    [cells[indices] for indices in probe_indices]
                )
                histogram += np.bincount(
                    ngrams.owners << 8 | masks, minlength=histogram.size
                ).reshape(histogram.shape)
        hits = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])[
            :, : len(self.languages)
        ]
        hit_rates = hits / np.maximum(histograms[0].sum(axis=1, keepdims=True), 1)
        # Avoid dividing by zero for a saturated filter, which matches everything and carries no information.
        true_negative_rates = np.maximum(
            1 - self.false_positive_rates, np.finfo(float).eps
        )
        return np.clip(
            (hit_rates - self.false_positive_rates) / true_negative_rates, 0, 1
        )


def fit_languages(
    documents: DataFrame,
    *,
    orders: Sequence[int] = (3, 5),
    max_rows: int = 10_000,
    max_bytes: int = 64 << 20,
) -> LanguageBloomFilters:
    """Fit filters on ``text`` and ``lang`` from at most ``max_rows`` documents, with an equal quota per language.

    The filters use at most ``max_bytes`` and are held in memory by every task. A tight limit drops no n-grams, but
    raises the false positive rate to correct for. Rows with a null ``lang``, texts without letters and empty input
    contribute no n-grams. Duplicate rows count once, and other columns are not read.
    """
    sample = sample_balanced_by_label(
        documents, documents.select("doc_id", F.col("lang").alias("label")), max_rows
    )
    counts = materialize(_count_ngrams(sample, orders))
    totals = counts.groupBy("label").agg(F.sum("uses").alias("total"))
    rates = lookup(counts, totals, ["label"]).withColumn(
        "rate", F.col("uses") / F.col("total")
    )
    # Each window partition has at most one row per language.
    is_typical = F.col("rate") >= TYPICAL_SHARE * F.max("rate").over(
        Window.partitionBy("ngram")
    )
    profiles = (
        rates.withColumn("typical", is_typical)
        .where("typical")
        .select("label", "ngram")
    )
    return LanguageBloomFilters.of(materialize(profiles), orders, max_bytes)


def _build_nonzero_filter_words(
    profiles: DataFrame, languages: Sequence[str], bits: int
) -> pa.Table:
    """Return the index and value of each nonzero 64-bit word (eight cells) of the filters."""

    def hash_to_cells(ngrams: pa.Array) -> pa.Array:
        cells = np.column_stack(
            [
                buckets(ngrams.to_numpy().view(np.uint64), bits, seed)
                for seed in range(NUM_HASHES)
            ]
        )
        return to_list_array(cells.ravel(), np.full(len(ngrams), NUM_HASHES))

    # Safe to broadcast: the number of languages is bounded by the sample size.
    label_ids = ({"label": label, "number": i} for i, label in enumerate(languages))
    df = profiles.join(
        F.broadcast(
            records_to_dataframe(
                profiles.sparkSession, label_ids, "label string, number bigint"
            )
        ),
        "label",
    )
    df = df.select(
        "number",
        F.explode(F.arrow_udf(hash_to_cells, "array<bigint>")("ngram")).alias("cell"),
    )
    word_index = F.expr(f"int((number DIV 8 * {1 << bits} + cell) DIV 8) AS word")
    return (
        df.groupBy(word_index)
        .agg(F.bit_or(F.expr("shiftleft(1L, int(cell % 8 * 8 + number % 8))")))
        .toArrow()
    )


def _letter_ngrams(texts: list[str], orders: Sequence[int]) -> Iterator[Units]:
    return normalize_characters(texts, MARK).ngrams(orders)


def _group_by_label(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table | pa.RecordBatch]]:
    for label in pc.unique(table["label"]):
        yield label.as_py(), table.filter(pc.equal(table["label"], label))


def _count_ngrams(sample: DataFrame, orders: Sequence[int]) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, rows in (
            group for batch in batches for group in _group_by_label(batch)
        ):
            for chunk in slices(rows["text"], 1 << 20):
                for ngrams in _letter_ngrams(decode_texts(rows["text"][chunk]), orders):
                    hashes, counts = np.unique(
                        ngrams.values.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label, len(counts)),
                            "ngram": hashes,
                            "uses": counts,
                        }
                    )

    partial_counts = sample.mapInArrow(
        count_partition, "label string, ngram bigint, uses bigint"
    )
    return partial_counts.groupBy("label", "ngram").agg(F.sum("uses").alias("uses"))
