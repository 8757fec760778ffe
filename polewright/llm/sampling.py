"""Size-limited training samples and the train/holdout split."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.llm.bag_minhash import WeightedBags, compute_band_keys
from polewright.llm.batches import to_list_array, map_texts
from polewright.llm.selection import prefilter_by_key
from polewright.relational.joins import lookup
from polewright.runtime.scratch import checkpoint, materialize

MAX_SAMPLE_ROWS = 1_000_000
ROWS_PER_TASK = 1_500
# Two texts share at least one LSH band with 99% probability at a shingle similarity of 0.8, and 1% at 0.3.
SHINGLE_WORDS, BANDS, BAND_ROWS = 5, 16, 6


def in_fold(id_column: str, num_folds: int, fold: int) -> Column:
    """Return whether a row belongs to ``fold``, using the CRC-32 of its id as a string, modulo ``num_folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % num_folds == fold


def sample_balanced_by_label(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct ``text`` and ``label`` pairs, with roughly equal quotas per label.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. Documents are sampled by
    a hash of their id, so the sample is deterministic across clusters. Only the bounded set of sampled ids
    is broadcast, and no text outside the sample is shuffled.
    """
    if not 0 < max_rows <= MAX_SAMPLE_ROWS:
        raise ValueError(f"A sample holds 1 to {MAX_SAMPLE_ROWS} rows, not {max_rows}")
    labels = labels.select("doc_id", "label").dropna().distinct()
    label_counts = labels.groupBy("label").count()
    local_counts = label_counts.limit(max_rows + 1).toArrow()
    if local_counts.num_rows > max_rows:
        raise ValueError(f"A sample of {max_rows} rows cannot hold every label")
    quota = max_rows // max(1, local_counts.num_rows)
    sample_size = sum(min(count, quota) for count in local_counts["count"].to_pylist())

    # A uniform hash times the label's row count approximates a row's rank within its label, avoiding a window.
    approx_rank = (F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("count")
    with_counts = lookup(
        labels,
        labels.sparkSession.createDataFrame(local_counts, label_counts.schema),
        ["label"],
    )
    candidates = with_counts.withColumn("place", approx_rank).where(
        F.col("place") <= 2 * quota + 50
    )
    sampled_ids = (
        candidates.orderBy("place", "doc_id", "label")
        .limit(sample_size)
        .select("doc_id", "label")
    )

    sample = documents.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    sample = sample.select(F.coalesce("text", F.lit("")).alias("text"), "label")
    return checkpoint(sample.distinct().repartition(1 + sample_size // ROWS_PER_TASK))


def drop_near_duplicates_by_label(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents that share no MinHash band with a lower id of the same label.

    Near-duplicates are not independent observations. Counted separately, they would exhaust their label's sample
    quota and make every n-gram of their text look significant. Only band keys are shuffled, and only for aggregation.
    """

    def compute_bands(texts: list[str]) -> pa.ListArray:
        keys = compute_band_keys(
            WeightedBags.of_shingles(texts, SHINGLE_WORDS).signatures(
                BANDS * BAND_ROWS
            ),
            BANDS,
        )
        return to_list_array(keys.ravel(), np.full(len(texts), BANDS))

    labels = labels.select("doc_id", "label").distinct()
    texts = prefilter_by_key(documents.select("doc_id", "text"), labels, "doc_id")
    doc_bands = texts.select(
        "doc_id", map_texts("text", compute_bands, "array<bigint>").alias("bands")
    )
    exploded_bands = lookup(doc_bands, labels, ["doc_id"], "inner").withColumn(
        "band", F.explode_outer("bands")
    )
    min_id_per_band = exploded_bands.groupBy("label", "band").agg(
        F.min("doc_id").alias("doc_id")
    )
    return materialize(
        min_id_per_band.groupBy("doc_id", "label")
        .count()
        .where(F.col("count") >= BANDS)
        .drop("count")
    )
