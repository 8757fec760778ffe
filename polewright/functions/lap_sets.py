"""Bitmap-based exact distinct counts of sequence numbers, without shuffling one row per number.

Sequence numbers within a session are dense, so each block of 64 is stored as a bitmap in one long.
Group by ``sequence_block``, aggregate with ``sequence_bitmap_agg``, then sum over the blocks with
``count_bits``. Setting a bit is idempotent, so duplicate rows and replayed batches do not affect
the count. Sessions of any size are distributed across one group per block.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from polewright.functions.values import as_column


def sequence_block(sequence: Column | str) -> Column:
    """Return the index of the 64-value block containing the sequence number."""
    return F.shiftright(sequence, 6)


def sequence_bitmap_agg(sequence: Column | str) -> Column:
    """Aggregate the sequence numbers in one block into a bitmap. Nulls are ignored."""
    bit_offset = as_column(sequence).bitwiseAND(63).cast("int")
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset))


def count_bits(bitmap: Column | str) -> Column:
    """Aggregate a group's bitmaps into a distinct count by counting their set bits."""
    return F.coalesce(F.sum(F.bit_count(bitmap)), F.lit(0))
