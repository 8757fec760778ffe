"""Vectors of whole numbers: making them from embeddings, and packing them into few bytes for shuffles and tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from polewright.llm.batches import to_binary_array, flatten_lists, flatten_bytes

BYTE_WIDTHS = (1, 2, 4, 8)
PACKED_VECTOR_TYPE = "struct<width: tinyint, bytes: binary>"


def is_finite(vector: Column | str) -> Column:
    """Check that no component is null, NaN or infinite. Returns null for a null vector."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Compute ``floor(scale * x)`` for each component x, in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def pack_column(vector: Column) -> Column:
    """An array of whole numbers as ``PACKED``: each takes as many bytes as the largest of its own array needs."""

    def pack_lists(lists: pa.Array) -> pa.Array:
        return pack(*flatten_lists(lists))

    return F.arrow_udf(pack_lists, PACKED_VECTOR_TYPE)(vector.cast("array<bigint>"))


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.StructArray:
    """Split ``values`` into consecutive vectors of the given lengths and pack each one."""
    widths = np.ones(len(lengths), np.int8)
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    magnitudes = np.where(values < 0, ~values, values)
    for width in BYTE_WIDTHS[:-1]:
        widths[row_indices[magnitudes >> (8 * width - 1) > 0]] = 2 * width
    sizes = lengths * widths
    content = np.empty(sizes.sum(), np.uint8)
    for width in np.unique(widths):
        mask = widths == width
        content[np.repeat(mask, sizes)] = (
            values[mask[row_indices]].astype(f"<i{width}").view(np.uint8)
        )
    return pa.StructArray.from_arrays(
        [pa.array(widths), to_binary_array(content, sizes)], ["width", "bytes"]
    )


def unpack(vectors: pa.StructArray | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of the packed vectors and the length of each vector."""
    widths, content = vectors.flatten()
    widths, (content, sizes) = widths.to_numpy(), flatten_bytes(content)
    lengths = sizes // widths
    values = np.empty(lengths.sum(), np.int64)
    for width in np.unique(widths):
        mask = widths == width
        values[np.repeat(mask, lengths)] = content[np.repeat(mask, sizes)].view(
            f"<i{width}"
        )
    return values, lengths
