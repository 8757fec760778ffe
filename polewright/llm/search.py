"""Exact top-k inner product search, using the MaxScore algorithm of Turtle and Flood (1995).

A vector has an ``id`` and integer ``weights``, which may be negative. Sparse vectors also have ``terms``; without
that column, weight i belongs to term i. Vectors are packed into as few bytes as their values need. The corpus is
hash-partitioned into slices and the queries into blocks, both sized in bytes, and each task searches one slice for
one block. It indexes the slice one shard at a time, using each query's results so far as its pruning threshold in
the next shard. The per-slice results are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from polewright.llm.ngrams import positions_in_runs, run_starts
from polewright.llm.vectors import is_finite, pack_column, unpack, quantize_vector
from polewright.runtime.scratch import materialize
from polewright.runtime.session import get_shuffle_partitions

# Task memory per vector, excluding its packed values, and per top-k result of a query.
ROW_BYTES = 16

_ALL_ROWS = slice(None)
_NO_SCORE = np.iinfo(np.int64).min // 2


def quantize_to_term_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Quantize embeddings to vectors in which term i has weight ``floor(scale * x)``, where x is component i.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vectors = (
        embeddings.select(id_column, vector_column)
        .toDF("id", "vector")
        .where(is_finite("vector"))
    )
    return vectors.select("id", quantize_vector("vector", scale).alias("weights"))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    part_bytes: int = 64 << 20,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` top-scoring corpus rows per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Ties go to the smaller id. Every row is a candidate; one that shares no term with the query scores 0, as does
    an empty vector. Rows are dropped if their id is null or their terms or weights are null or contain a null.
    Duplicate rows count once, other columns are ignored, and the result is empty if either input is. A score that
    could overflow 64 bits raises an error.

    A task holds about ``part_bytes`` each of queries and corpus, and indexes ``shard_bytes`` at a time.
    The corpus is shuffled once per query block, and the queries once per corpus slice.
    """
    if k < 1:
        raise ValueError(f"At least one row must be asked for, not {k}")
    queries = _prepare_vectors(queries)
    corpus = _prepare_vectors(corpus)
    (query_count, query_bytes), (_, corpus_bytes) = _count_rows_and_bytes(
        queries
    ), _count_rows_and_bytes(corpus)
    # Use more partitions than memory requires, for parallelism. Shuffle volume is lowest when blocks and slices are
    # the same size, and a slice must stay large enough to amortize the fixed cost per query.
    num_tasks = get_shuffle_partitions(corpus.sparkSession)
    balanced_blocks = min(
        num_tasks, query_count, isqrt(num_tasks * query_bytes // max(corpus_bytes, 1))
    )
    num_blocks = max(
        1 + (query_bytes + query_count * k * ROW_BYTES) // part_bytes, balanced_blocks
    )
    num_slices = max(
        1 + corpus_bytes // part_bytes,
        min(num_tasks // num_blocks, 4 * corpus_bytes // shard_bytes),
    )

    def search_partition(query_block: pa.Table, corpus_slice: pa.Table) -> pa.Table:
        return _search(query_block, corpus_slice, k, skip_own_id, shard_bytes)

    def group_by_cell(
        rows: DataFrame, slice_id: Column, block_id: Column
    ) -> GroupedData:
        cells = rows.withColumn("slice", slice_id).withColumn("block", block_id)
        cells = cells.select(
            *rows.columns, (F.col("slice") * num_blocks + F.col("block")).alias("cell")
        )
        return cells.repartitionById(num_slices * num_blocks, "cell").groupBy("cell")

    query_groups = group_by_cell(
        queries, _explode_partition_ids(num_slices), _hash_partition_id(num_blocks)
    )
    cells = query_groups.cogroup(
        group_by_cell(
            corpus, _hash_partition_id(num_slices), _explode_partition_ids(num_blocks)
        )
    )
    candidates = cells.applyInArrow(
        search_partition, "query_id bigint, id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    array_cols = [name for name in ("terms", "weights") if name in rows.columns]
    no_nulls = " AND ".join(
        [
            "id IS NOT NULL",
            *(f"forall({name}, number -> number IS NOT NULL)" for name in array_cols),
        ]
    )
    columns = (
        F.col("id").cast("bigint"),
        *(pack_column(F.col(name)).alias(name) for name in array_cols),
    )
    return materialize(rows.where(no_nulls).select(*columns).distinct())


def _count_rows_and_bytes(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their total size in bytes."""
    sizes = (F.length(f"{name}.bytes") for name in vectors.columns[1:])
    return tuple(
        vectors.agg(
            F.count("*"), F.zeroifnull(F.sum(sum(sizes, F.lit(ROW_BYTES))))
        ).first()
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


class _Postings:
    """Posting list for one term in a shard. Stored as a dense array if it covers more than half of the rows."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, shard_size: int) -> None:
        self.least = min(0, int(weights.min()))
        self.most = max(0, int(weights.max()))
        self.rows, self.weights = rows, weights
        if 2 * len(rows) > shard_size:
            self.rows = _ALL_ROWS
            self.weights = np.zeros(shard_size, np.int64)
            self.weights[rows] = weights

    def bound(self, query_weight: int) -> int:
        """Return an upper bound on this term's score contribution for the given ``query_weight``."""
        return query_weight * (self.most if query_weight > 0 else self.least)

    def probe(self, rows: np.ndarray) -> np.ndarray:
        if self.rows is _ALL_ROWS:
            return self.weights[rows]
        indices = np.minimum(np.searchsorted(self.rows, rows), len(self.rows) - 1)
        return np.where(self.rows[indices] == rows, self.weights[indices], 0)


def _iter_shards(vectors: pa.Table, shard_bytes: int) -> Iterator[pa.Table]:
    end_offsets = np.cumsum(
        pc.binary_length(pc.struct_field(vectors["weights"], "bytes")).to_numpy() + 1
    )
    for start, stop in pairwise(
        [*run_starts(end_offsets // shard_bytes).tolist(), len(vectors)]
    ):
        yield vectors[start:stop]


def _entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened terms and weights of all vectors, and the length of each vector."""
    weights, lengths = unpack(vectors["weights"])
    if "terms" not in vectors.column_names:
        return positions_in_runs(lengths), weights, lengths
    terms, term_counts = unpack(vectors["terms"])
    if (term_counts != lengths).any():
        raise ValueError("A vector needs as many terms as weights")
    return terms, weights, lengths


def _iter_query_terms(
    query_block: pa.Table, shard_bytes: int
) -> Iterator[Iterator[tuple[int, int]]]:
    for shard in _iter_shards(query_block, shard_bytes):
        terms, weights, lengths = _entries(shard)
        for start, stop in pairwise([0, *np.cumsum(lengths).tolist()]):
            yield zip(terms[start:stop].tolist(), weights[start:stop].tolist())


def _build_inverted_index(shard: pa.Table) -> dict[int, _Postings]:
    terms, weights, lengths = _entries(shard)
    order = np.argsort(terms, kind="stable")
    terms, rows = terms[order], np.repeat(np.arange(len(shard)), lengths)[order]
    group_starts = run_starts(terms, rows)
    terms, rows, weights = (
        terms[group_starts],
        rows[group_starts],
        np.add.reduceat(weights[order], group_starts),
    )
    return {
        int(terms[start]): _Postings(rows[start:stop], weights[start:stop], len(shard))
        for start, stop in pairwise([*run_starts(terms), len(terms)])
    }


def _search(
    query_block: pa.Table, corpus: pa.Table, k: int, skip_own_id: bool, shard_bytes: int
) -> pa.Table:
    query_ids = query_block["id"].to_numpy()
    shape = (len(query_block), min(k, len(corpus)))
    best_ids = np.zeros(shape, np.int64)
    best_scores = np.full(shape, _NO_SCORE)
    for shard in _iter_shards(corpus.sort_by("id"), shard_bytes):
        ids, index = shard["id"].to_numpy(), _build_inverted_index(shard)
        for query, term_weights in enumerate(
            _iter_query_terms(query_block, shard_bytes)
        ):
            terms = [
                (index[term], weight)
                for term, weight in term_weights
                if weight and term in index
            ]
            # Later shards have larger ids and lose ties, so their rows must strictly exceed the current k-th score.
            rows, scores = _max_score_top_k(
                terms, len(ids), k + skip_own_id, int(best_scores[query, -1]) + 1
            )
            allowed = ids[rows] != query_ids[query] if skip_own_id else _ALL_ROWS
            scores = np.append(best_scores[query], scores[allowed])
            order = np.argsort(-scores, kind="stable")[: shape[1]]
            best_ids[query], best_scores[query] = (
                np.append(best_ids[query], ids[rows[allowed]])[order],
                scores[order],
            )
    hits = np.nonzero(best_scores > _NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "id": best_ids[hits],
            "score": best_scores[hits],
        }
    )


def _max_score_top_k(
    terms: list[tuple[_Postings, int]], shard_size: int, k: int, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of a shard's top ``k`` rows that score at least ``threshold``.

    Terms are processed in descending order of upper bound. They are essential, and their posting lists fully
    traversed, until the remaining bounds sum to less than a score that ``k`` rows are known to reach. The
    non-essential terms are only probed for rows that can still reach that score.
    """
    if (
        sum(
            abs(weight) * (postings.most - postings.least) for postings, weight in terms
        )
        >= 1 << 62
    ):
        raise OverflowError("The weights are too large for scores of 64 bits")
    terms = sorted(terms, key=lambda term: term[0].bound(term[1]), reverse=True)
    remaining_bound = sum(postings.bound(weight) for postings, weight in terms)
    scores, num_essential = np.zeros(shard_size, np.int64), 0
    next_update_bound = remaining_bound // 2

    while num_essential < len(terms) and remaining_bound >= threshold:
        postings, weight = terms[num_essential]
        scores[postings.rows] += weight * postings.weights
        remaining_bound, num_essential = (
            remaining_bound - postings.bound(weight),
            num_essential + 1,
        )
        if remaining_bound < next_update_bound and shard_size > k:
            # Each time the remaining bound halves, fully score the current top k rows to raise the threshold.
            top_rows = np.argpartition(scores, -k)[-k:]
            exact = scores[top_rows] + sum(
                weight * postings.probe(top_rows)
                for postings, weight in terms[num_essential:]
            )
            threshold = max(threshold, int(exact.min()))
            next_update_bound = remaining_bound // 2

    rows = np.flatnonzero(scores + remaining_bound >= threshold)
    scores = scores[rows]
    for postings, weight in terms[num_essential:]:
        scores += weight * postings.probe(rows)
        remaining_bound -= postings.bound(weight)
        competitive = np.flatnonzero(scores >= threshold - remaining_bound)
        rows = rows[competitive]
        scores = scores[competitive]
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return rows[top_indices], scores[top_indices]
