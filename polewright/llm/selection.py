"""Include or exclude documents by id, using a bitmap prefilter to avoid shuffling non-matching text.

The ids are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is broadcast. A document whose bit
is unset cannot match, so only the rest go through the exact join. The result is correct for any number of ids, but
beyond a few tens of millions the bitmap saturates and no longer reduces the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.relational.joins import anti_join, semi_join

# Maximum number of rows broadcast, each holding two 64-bit integers.
BITMAP_WORDS = 1 << 20


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is in the distinct ``ids``, which are read twice and should be materialized."""
    return semi_join(prefilter_by_key(documents, ids, "doc_id"), ids, ["doc_id"])


def exclude_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids``. Scans ``documents`` twice, which is far cheaper than shuffling it."""
    candidates = prefilter_by_key(documents, ids, "doc_id")
    return _join_bitmap(documents, ids, "doc_id", "left_anti").union(
        anti_join(candidates, ids, ["doc_id"])
    )


def prefilter_by_key(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return all rows whose integer ``key`` is in ``table``, plus some false positives, without shuffling ``rows``."""
    return _join_bitmap(rows, table, key, "left_semi")


def _bitmap_word_and_mask(key: str) -> tuple[Column, Column]:
    hash_expr = f"xxhash64(bigint({key}))"
    return F.expr(f"pmod({hash_expr} >> 6, {BITMAP_WORDS})"), F.expr(
        f"shiftleft(1L, int({hash_expr} & 63))"
    )


def _join_bitmap(rows: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    word_index, mask = _bitmap_word_and_mask(key)
    bitmap = table.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    return rows.join(
        F.broadcast(bitmap),
        (bitmap["word"] == word_index) & (bitmap["bits"].bitwiseAND(mask) != 0),
        how,
    )
