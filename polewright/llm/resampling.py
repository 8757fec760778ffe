"""Sample the documents most similar to a target dataset using importance resampling over hashed n-grams.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The first pass counts
corpus features per bucket, and the second weights each document by the target-to-corpus likelihood ratio of its
features. Adding Gumbel noise makes top-k selection equivalent to sampling without replacement. Logarithms are stored
as integer thousandths, so sums are exact and the sample is reproducible on any cluster. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.llm.batches import flatten_bytes, slices
from polewright.llm.crc import PositionTable
from polewright.llm.ngrams import Units
from polewright.llm.selection import filter_by_ids
from polewright.relational.ranking import with_ranks, with_row_numbers
from polewright.runtime.scratch import materialize

LOG_SCALE = 1_000
# The driver and every task hold one number per bucket in memory.
MAX_BUCKETS = 1 << 22

_SPACE = ord(" ")
# Byte lookup table that lowercases A-Z and maps non-alphanumeric ASCII to a space.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher for space-joined n-grams of 1 to ``longest`` words, using CRC-32 modulo ``buckets``.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    buckets: int = 10_000
    longest: int = 2
    table: PositionTable = field(
        default_factory=PositionTable, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not 0 < self.buckets <= MAX_BUCKETS or self.longest < 1:
            raise ValueError(
                f"Features need 1 to {MAX_BUCKETS} buckets and at least one word"
            )

    def of(self, texts: pa.Array) -> Iterator[Units]:
        """Yield the bucket and document index of every n-gram: unigrams first, then bigrams, and so on."""
        content, lengths = flatten_bytes(texts)
        content = np.insert(
            _BYTE_NORMALIZATION_TABLE[content], np.cumsum(lengths), _SPACE
        )
        in_word = content != _SPACE
        starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        doc_indices = np.searchsorted(np.cumsum(lengths + 1), starts, "right")

        # Keep exactly one space after each word so that every n-gram is a contiguous span of the buffer.
        in_word[stops] = True
        content = content[in_word]
        word_lengths = stops - starts
        stops = np.cumsum(word_lengths + 1) - 1
        starts = stops - word_lengths
        for offset in range(self.longest):
            first_words = np.flatnonzero(
                doc_indices[offset:] == doc_indices[: max(0, len(doc_indices) - offset)]
            )
            hashes = self.table.crc32(
                content, starts[first_words], stops[first_words + offset]
            )
            yield Units(hashes % np.uint32(self.buckets), doc_indices[first_words])

    def counts(self, documents: DataFrame) -> np.ndarray:
        """Count n-gram occurrences per bucket over the full text of all documents, including duplicates."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bucket_counts = np.zeros(self.buckets, np.int64)
            for texts in (
                batch["text"][rows]
                for batch in batches
                for rows in slices(batch["text"])
            ):
                for features in self.of(texts):
                    np.add.at(bucket_counts, features.values, 1)
            yield pa.record_batch(
                {
                    "bucket": np.flatnonzero(bucket_counts),
                    "uses": bucket_counts[bucket_counts > 0],
                }
            )

        partial_counts = documents.select("text").mapInArrow(
            count_partition, "bucket bigint, uses bigint"
        )
        buckets, totals = partial_counts.groupBy("bucket").sum("uses").toArrow().columns
        counts = np.zeros(self.buckets, np.int64)
        counts[buckets.to_numpy()] = totals.to_numpy()
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Importance weighting model. ``gains`` holds each bucket's smoothed target-to-corpus log-probability ratio."""

    features: HashedNgrams
    gains: np.ndarray

    def weigh(self, text: Column | str) -> Column:
        """Return a struct of ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio; 0 without features)."""

        def compute_weights(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._weights(texts[rows]) for rows in slices(texts)]
            )

        return F.arrow_udf(
            compute_weights, "n_words bigint, n_features bigint, weight bigint"
        )(text)

    def _weights(self, texts: pa.Array) -> pa.StructArray:
        counts = []
        totals = np.zeros(len(texts), np.int64)
        for features in self.features.of(texts):
            counts.append(np.bincount(features.owners, minlength=len(texts)))
            np.add.at(totals, features.owners, self.gains[features.values])
        columns = [counts[0], sum(counts), totals // np.maximum(sum(counts), 1)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_features", "weight"])


def fit_importance(
    documents: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit an importance model on all ``text`` in both tables. Uses add-one smoothing, so either may be empty."""
    corpus_counts, target_counts = (
        features.counts(df) + 1.0 for df in (documents, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        features, np.floor(LOG_SCALE * np.log(ratios)).astype(np.int64)
    )


def resample(
    documents: DataFrame,
    importance: ImportanceModel,
    percent: int,
    *,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (null unless sampled) per row.

    The score is the weight plus Gumbel noise derived from the SHA-256 of ``<seed>:<doc_id>``. Rows with at least
    ``min_words`` words are eligible. The top ``percent`` percent of them by score are sampled, rounding the count
    down and breaking ties by smaller id.

    Null or empty text has no features and weight 0, and long text is not truncated. Each row is a separate
    document, so duplicates get consecutive ranks. Rows with a null id have a null score and are not eligible.
    Other columns are not read, and empty input gives empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"0 to 100 percent can be drawn, not {percent}")
    scored = _scored(documents, importance, min_words, seed)
    return _with_sample_rank(
        scored, scored.where("takes_part").count() * percent // 100
    )


def resample_to_word_budget(
    documents: DataFrame,
    importance: ImportanceModel,
    word_budget: int,
    *,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample rows in the same order as ``resample`` while their total word count fits within ``word_budget``.

    Sampling stops before the first row that does not fit, so a larger budget yields a superset of a smaller one's
    sample, and short documents are not favoured. The running total is computed in parallel over range partitions.
    """
    if word_budget < 0:
        raise ValueError(f"A budget cannot be {word_budget} words")
    scored = _scored(documents, importance, min_words, seed)
    eligible = scored.where("takes_part").select(
        (-F.col("score")).alias("behind"), "doc_id", "row", "n_words"
    )
    running_totals = with_ranks(
        eligible, [], {"words": ["behind", "doc_id", "row"]}, weight="n_words"
    )
    return _with_sample_rank(
        scored,
        running_totals.where(
            F.col("words.before") + F.col("words.tied") <= word_budget
        ).count(),
    )


def select_sampled_documents(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the unmodified rows of ``documents`` whose id has a rank in ``sample``, the output of ``resample``."""
    return filter_by_ids(
        documents,
        materialize(sample.where(F.isnotnull("rank")).select("doc_id").distinct()),
    )


def _scored(
    documents: DataFrame, importance: ImportanceModel, min_words: int, seed: int
) -> DataFrame:
    weighted = documents.select(
        "doc_id", importance.weigh("text").alias("weighed")
    ).select("doc_id", "weighed.*")
    # A unique row id allows duplicate rows to be split across range partitions.
    extra_columns = {
        "score": F.col("weight") + _gumbel_noise(seed),
        "row": F.monotonically_increasing_id(),
    }
    is_eligible = F.isnotnull("score") & (F.col("n_words") >= min_words)
    return materialize(weighted.withColumns(extra_columns)).withColumn(
        "takes_part", is_eligible
    )


def _with_sample_rank(scored: DataFrame, sample_size: int) -> DataFrame:
    ranked = with_row_numbers(
        scored.where("takes_part"), [F.desc("score"), "doc_id", "row"], "rank"
    )
    ranked = ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return ranked.unionByName(
        scored.where("NOT takes_part"), allowMissingColumns=True
    ).drop("row", "takes_part")


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-LOG_SCALE * F.log(-F.log(uniform)))
