"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Pieces are randomly assigned to partitions of bounded size, and each partition is packed with best-fit
decreasing. A partition whose sequence count equals its lower bound is provably optimal and is left as is. The
remaining partitions are paired, and the pieces in each pair's underfilled sequences are repacked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polewright.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from polewright.llm.ngrams import positions_in_runs
from polewright.llm.tokens import Encoding, ids_to_bytes
from polewright.relational.joins import union_by_name, lookup
from polewright.runtime.scratch import materialize

PLACEMENT_COLUMNS = ("sequence_id", "offset", "partition", "gap")
# Partitions are paired within blocks of this many consecutive ids, which bounds the size of the pairing window.
NEIGHBOURHOOD = 1_024


def chunk_documents(
    documents: DataFrame, encoding: Encoding, capacity: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (32-bit little-endian) per piece.
    The end-of-document token is appended to each document, so null or empty text yields only that token.
    Documents longer than ``capacity`` are split into full pieces plus a remainder. Every row is processed,
    including duplicates and rows with a null id. Other columns are not read.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding.encoder()
        for batch in batches:
            for rows, ids, token_counts in encode(batch["text"]):
                piece_counts = -(-token_counts // capacity)
                doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
                piece_indices = positions_in_runs(piece_counts)
                lengths = np.minimum(
                    token_counts[doc_indices] - piece_indices * capacity, capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": lengths,
                        "ids": ids_to_bytes(ids, lengths),
                    }
                )

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    partition_pieces: int = 25_000,
    exchanges: int = 3,
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    ``partition_pieces`` is the target number of pieces per partition, and ``exchanges`` caps the repacking rounds.

    ``gap`` is the number of sequences by which the row's ``partition`` exceeds its lower bound; 0 proves that
    the partition is packed optimally. Existing columns named in ``PLACEMENT_COLUMNS`` are overwritten. All other
    columns are shuffled with the row and used as tie-breakers, so keep them narrow. Duplicate rows are all packed,
    and empty input gives empty output. A ``length`` that is null or outside 1 to ``capacity`` raises an error.
    """
    pieces = materialize(pieces.drop(*PLACEMENT_COLUMNS))
    num_partitions = max(1, -(-pieces.count() // partition_pieces))
    partitioned = _assign_random_partitions(pieces, num_partitions)
    schema = pieces.withColumns(
        {name: F.lit(0).cast("bigint") for name in PLACEMENT_COLUMNS}
    ).schema.toNullable()

    def pack_partition(rows: pa.Table) -> pa.Table:
        partition = rows["partition"][0].as_py()
        rows = _sort_deterministically(rows.drop_columns("partition"))
        return _with_placement(
            rows,
            best_fit_decreasing(_get_piece_lengths(rows, capacity), capacity),
            partition,
            capacity,
        )

    def repack_pair(pair_rows: pa.Table) -> pa.Table:
        return _repack_partition_pair(
            _sort_deterministically(pa.Table.from_struct_array(pair_rows["row"])),
            capacity,
        )

    packed = materialize(
        partitioned.groupBy("partition").applyInArrow(pack_partition, schema)
    )
    optimal_dfs = []
    for round_index in range(exchanges if num_partitions > 1 else 0):
        repack_candidates = packed.where(F.col("gap") > 0)
        pairs = materialize(
            _pair_partitions(
                repack_candidates.select("partition").distinct(), round_index
            )
        )
        if pairs.count() < 2:
            break
        optimal_dfs.append(packed.where(F.col("gap") == 0))
        paired = lookup(
            repack_candidates.select("partition", F.struct("*").alias("row")),
            pairs,
            ["partition"],
        )
        packed = materialize(paired.groupBy("pair").applyInArrow(repack_pair, schema))
    return union_by_name(*optimal_dfs, packed)


def pack_sequences(
    documents: DataFrame, encoding: Encoding, capacity: int
) -> DataFrame:
    """Build training sequences with ``sequence_id``, concatenated ``ids``, and per-piece ``doc_ids`` and ``lengths``.

    Packing is planned from piece lengths only, and the token ids are joined back afterwards.
    """
    pieces = materialize(
        chunk_documents(documents, encoding, capacity).withColumn(
            "digest", F.xxhash64("ids")
        )
    )
    join_keys = ["doc_id", "piece", "digest"]
    packed = lookup(
        pack_pieces(pieces.drop("ids"), capacity),
        pieces.select(*join_keys, "ids").distinct(),
        join_keys,
    )
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _assign_random_partitions(
    pieces: DataFrame, num_partitions: int, batch_size: int = 1_024
) -> DataFrame:
    """Add a hash-based ``partition``. Duplicates are salted with an index, ``batch_size`` at a time, to avoid skew."""
    rows = (
        pieces.select(F.struct("*").alias("row"))
        .groupBy("row")
        .agg(F.count("*").alias("repeats"))
    )
    rows = rows.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "repeats", F.lit(batch_size)))
    )
    rows = rows.withColumn(
        "repeat",
        F.explode(
            F.sequence("first", F.least(F.col("first") + batch_size - 1, "repeats"))
        ),
    )
    return rows.select(
        "row.*",
        F.pmod(F.xxhash64("row", "repeat"), F.lit(num_partitions)).alias("partition"),
    )


def _pair_partitions(partitions: DataFrame, round_index: int) -> DataFrame:
    """Assign each ``partition`` a ``pair`` id, seeded by ``round_index`` so that pairings vary between rounds."""
    block_id = F.expr(f"partition DIV {NEIGHBOURHOOD}")
    position = (
        F.row_number().over(
            Window.partitionBy(block_id).orderBy(
                F.xxhash64("partition", F.lit(round_index))
            )
        )
        - 1
    )
    return partitions.withColumn(
        "pair", block_id * NEIGHBOURHOOD + F.shiftright(position, 1)
    )


def _sort_deterministically(rows: pa.Table) -> pa.Table:
    """Sort by all non-nested columns so that a retried task packs identically regardless of shuffle order."""
    return rows.sort_by(
        [
            (field.name, "ascending")
            for field in rows.schema
            if not pa.types.is_nested(field.type)
        ]
    )


def _get_piece_lengths(rows: pa.Table, capacity: int) -> np.ndarray:
    lengths = rows["length"].fill_null(0).to_numpy().astype(np.int64)
    if not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    return lengths


def _with_placement(
    rows: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Append the placement columns to one partition's rows. ``bins`` may use arbitrary labels."""
    lengths = _get_piece_lengths(rows, capacity)
    bins = np.unique(bins, return_inverse=True)[1]
    loads = np.bincount(bins, lengths).astype(np.int64)
    order = np.argsort(bins, kind="stable")
    offsets = np.empty_like(lengths)
    offsets[order] = (
        np.cumsum(lengths[order])
        - lengths[order]
        - (np.cumsum(loads) - loads)[bins[order]]
    )
    gap = len(loads) - bin_count_lower_bound(lengths, capacity)
    for name, values in zip(
        PLACEMENT_COLUMNS,
        np.broadcast_arrays(partition << 32 | bins, offsets, partition, gap),
    ):
        rows = rows.append_column(name, pa.array(values.copy()))
    return rows


def _repack_partition_pair(rows: pa.Table, capacity: int) -> pa.Table:
    """Repack two partitions' underfilled sequences together, then redistribute all sequences between the two.

    The repacking is discarded if it needs more sequences. One partition gets the fuller half, which is likely to
    meet its lower bound. The free capacity is concentrated in the other, where the next round may eliminate
    another sequence.
    """
    partitions = np.unique(rows["partition"].to_numpy()).tolist()
    if len(partitions) == 1:
        return rows
    lengths = _get_piece_lengths(rows, capacity)
    bins = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)[1]
    underfilled = np.bincount(bins, lengths)[bins] < capacity
    repacked = best_fit_decreasing(lengths[underfilled], capacity)
    if len(np.unique(repacked)) <= len(np.unique(bins[underfilled])):
        bins[underfilled] = bins.max() + 1 + repacked

    bins_by_load = np.argsort(-np.bincount(bins, lengths), kind="stable")
    in_fuller_half = np.isin(
        bins, bins_by_load[np.cumsum(np.bincount(bins)[bins_by_load]) <= len(bins) / 2]
    )
    partition_masks = [
        (partition, mask)
        for partition, mask in zip(partitions, (in_fuller_half, ~in_fuller_half))
        if mask.any()
    ]
    rows = rows.drop_columns(list(PLACEMENT_COLUMNS))
    return pa.concat_tables(
        _with_placement(rows.filter(mask), bins[mask], partition, capacity)
        for partition, mask in partition_masks
    )
