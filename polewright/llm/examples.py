"""Sparse training matrices, collected to the driver when small and kept in Spark otherwise.

Both implementations share an interface, so a solver runs the same steps and fits the same model on either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polewright.llm.batches import flatten_lists
from polewright.llm.ngrams import run_starts
from polewright.runtime.scratch import checkpoint

# Number of matrix entries to hold on the driver at a time. A solver needs about 32 bytes per entry.
DRIVER_ENTRIES = 1 << 23

Row = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Examples:
    """A sparse matrix in coordinate (COO) format, sorted by row, with a 0/1 label per row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    labels: np.ndarray
    width: int

    def balance(self) -> np.ndarray:
        """Return sample weights with mean 1 that give both classes the same total weight."""
        return _balanced_sample_weights(self.labels)

    def mapped(self, func: Callable[[np.ndarray], np.ndarray]) -> Examples:
        """Return the matrix with ``func`` applied to each stored entry."""
        return replace(self, values=func(self.values))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], len(self.labels)
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )

    def visit(self, row_indices: np.ndarray) -> Iterator[Row]:
        """Yield ``(row, columns, values)`` for each of ``row_indices``, in the given order."""
        offsets = np.searchsorted(
            self.rows, np.arange(len(self.labels) + 1, dtype=self.rows.dtype)
        )
        for row in row_indices:
            row_slice = slice(offsets[row], offsets[row + 1])
            yield row, self.columns[row_slice], self.values[row_slice]


@dataclass(frozen=True)
class DistributedExamples:
    """``Examples`` backed by the DataFrame ``table``. Row i corresponds to the i-th of the sorted ``keys``."""

    table: DataFrame
    keys: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray
    scales: np.ndarray

    @property
    def width(self) -> int:
        return len(self.scales)

    def balance(self) -> np.ndarray:
        return _balanced_sample_weights(self.labels)

    def mapped(self, func: Callable[[np.ndarray], np.ndarray]) -> DistributedExamples:
        return replace(self, scales=func(self.scales))

    def times(self, weights: np.ndarray) -> np.ndarray:
        scaled_weights = self.scales * weights[: self.width]
        return self._sums(
            lambda rows, columns: (rows, scaled_weights[columns]), len(self.keys)
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return self.scales * self._sums(
            lambda rows, columns: (columns, row_weights[rows]), self.width
        )

    def visit(self, row_indices: np.ndarray) -> Iterator[Row]:
        for chunk in np.split(
            row_indices,
            run_starts(np.cumsum(self.lengths[row_indices]) // DRIVER_ENTRIES)[1:],
        ):
            chunk_keys = self.table.sparkSession.createDataFrame(
                pa.table({"key": self.keys[chunk]})
            )
            yield from replace(
                self, table=self.table.join(F.broadcast(chunk_keys), "key")
            ).collected().visit(chunk)

    def collected(self) -> Examples:
        rows, columns = _entries(self.table.toArrow().sort_by("key"), self.keys)
        return Examples(rows, columns, self.scales[columns], self.labels, self.width)

    def _sums(
        self,
        term_fn: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
        size: int,
    ) -> np.ndarray:
        """Sum by index into a vector of length ``size``. ``term_fn`` maps each entry to an index and a value."""
        keys = self.keys

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size)
            for batch in batches:
                sums += np.bincount(*term_fn(*_entries(batch, keys)), size)
            indices = np.flatnonzero(sums)
            yield pa.record_batch({"place": indices, "amount": sums[indices]})

        partial_sums = self.table.mapInArrow(
            sum_partition, "place bigint, amount double"
        )
        totals = (
            partial_sums.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
        )
        return np.bincount(
            totals["place"].to_numpy(), totals["amount"].to_numpy(), size
        )


AnyExamples = Examples | DistributedExamples


def build_examples(df: DataFrame, scales: np.ndarray) -> AnyExamples:
    """Build a matrix with one row and ``label`` per unique ``key``. Each index j in ``features`` gets ``scales[j]``."""
    df = checkpoint(df)
    row_metadata = (
        df.select("key", F.size("features").alias("length"), "label")
        .toArrow()
        .sort_by("key")
    )
    examples = DistributedExamples(
        df, *(column.to_numpy() for column in row_metadata.columns), scales
    )
    return (
        examples.collected() if examples.lengths.sum() <= DRIVER_ENTRIES else examples
    )


def _balanced_sample_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (2 * np.bincount(labels)[labels])


def _entries(
    table: pa.Table | pa.RecordBatch, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    columns, lengths = flatten_lists(table["features"])
    return (
        np.repeat(
            np.searchsorted(keys, table["key"].to_numpy()).astype(np.int32), lengths
        ),
        columns,
    )
