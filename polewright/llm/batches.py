"""Applying NumPy code to a column of texts, a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from polewright.llm.ngrams import run_starts
from polewright.runtime.session import ARROW_BATCH_BYTES, RECOMMENDED_CONF

CHUNK_BYTES = 1 << 17
ROW_BYTES = 256


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Give a session that ``start_session`` did not make the recommended size of Arrow batches, unless it has its own.

    The ready-made jobs call this. No operator changes its session.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, RECOMMENDED_CONF[ARROW_BATCH_BYTES])


def slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole rows of about ``size`` bytes. Every row counts for something, so their number is bounded too."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES)
    for start, stop in pairwise([*run_starts(ends // size).tolist(), len(texts)]):
        yield slice(start, stop)


def decode_texts(texts: pa.Array) -> list[str]:
    """The texts as Python strings. Null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def map_texts(
    text: Column | str, function: Callable[[list[str]], Sequence], result_type: str
) -> Column:
    """A column of what ``function`` returns for each of the texts that it is given."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        parts = [
            pa.array(function(decode_texts(texts[rows])), arrow_type)
            for rows in slices(texts)
        ]
        return pa.chunked_array(parts, arrow_type).combine_chunks()

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, spark_type)(text)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """``values`` cut into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists end to end, and the length of each list. A null list is empty."""
    values = pc.list_flatten(lists)
    lengths = pc.list_value_length(lists).fill_null(0)
    return values.to_numpy(zero_copy_only=False), lengths.to_numpy(zero_copy_only=False)


def to_binary_array(content: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """The bytes ``content``, cut into consecutive values of the given lengths."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    )


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts or binary values end to end, and the length of each. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )
