"""Vectorized CRC-32 over many spans of a single buffer, using a per-position lookup table.

A CRC is linear: it is the XOR of a length-dependent constant and one contribution per byte, which depends only on
the byte's value and its distance from the end. All spans can therefore be hashed with one table lookup per byte and
one ``reduceat``, with no sequential dependency between bytes. Spans longer than the table are split into blocks,
whose partial CRCs are shifted by their distance from the end and combined with XOR.
"""

from __future__ import annotations

import numpy as np

from polewright.llm.ngrams import positions_in_runs

# The reflected CRC-32 polynomial, and the value used for both register initialization and the final XOR.
POLYNOMIAL = np.uint32(0xEDB88320)
ALL_ONES = np.uint32(0xFFFFFFFF)

BLOCK_BYTES = 64
BLOCKS_PER_BATCH = 1 << 13


class PositionTable:
    """CRC-32 lookup tables.

    ``contributions[d, b]`` is the term for byte b followed by d bytes. ``constants[n]`` is the term for length n.
    """

    def __init__(self) -> None:
        byte_table = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            byte_table = (byte_table >> 1) ^ (POLYNOMIAL * (byte_table & 1))
        rows = [np.append(byte_table, ALL_ONES)]
        for _ in range(BLOCK_BYTES):
            rows.append((rows[-1] >> 8) ^ byte_table[rows[-1] & 0xFF])
        table = np.array(rows)
        self.contributions = table[:BLOCK_BYTES, :256].copy()
        self.constants = table[:, 256].copy()

    def crc32(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Compute the CRC-32 of ``data[start:stop]`` for each span. Spans may overlap but must be non-empty."""
        block_counts = (stops - starts + BLOCK_BYTES - 1) // BLOCK_BYTES
        # Blocks are aligned to the end of the span, so only the first block can be partial.
        head_stops = stops - (block_counts - 1) * BLOCK_BYTES
        crcs = (
            self._blocks(data, starts, head_stops) ^ self.constants[head_stops - starts]
        )

        long_idx = np.flatnonzero(block_counts > 1)
        if len(long_idx):
            tail_counts = block_counts[long_idx] - 1
            blocks_after = positions_in_runs(tail_counts)
            block_stops = (
                np.repeat(stops[long_idx], tail_counts) - blocks_after * BLOCK_BYTES
            )
            shifted = self._moved(
                self._blocks(data, block_stops - BLOCK_BYTES, block_stops), blocks_after
            )
            crcs[long_idx] = self._moved(
                crcs[long_idx], tail_counts
            ) ^ np.bitwise_xor.reduceat(shifted, np.cumsum(tail_counts) - tail_counts)
        return crcs ^ ALL_ONES

    def _blocks(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """XOR the byte contributions of each span. Spans must be at most one block long."""
        crcs = np.empty(len(starts), np.uint32)
        for batch_start in range(0, len(starts), BLOCKS_PER_BATCH):
            batch = slice(batch_start, batch_start + BLOCKS_PER_BATCH)
            lengths = stops[batch] - starts[batch]
            distances = positions_in_runs(lengths)
            table_idx = (
                distances << 8 | data[np.repeat(stops[batch] - 1, lengths) - distances]
            )
            crcs[batch] = np.bitwise_xor.reduceat(
                self.contributions.take(table_idx), np.cumsum(lengths) - lengths
            )
        return crcs

    def _moved(self, crcs: np.ndarray, blocks_after: np.ndarray) -> np.ndarray:
        """Shift each partial CRC by ``blocks_after`` blocks, using exponentiation by squaring."""
        shift_table = self.contributions[:-5:-1]
        for bit in range(int(blocks_after.max()).bit_length()):
            crcs = np.where(
                blocks_after >> bit & 1, _advance_registers(crcs, shift_table), crcs
            )
            shift_table = _advance_registers(shift_table, shift_table)
        return crcs


def _advance_registers(registers: np.ndarray, shift_table: np.ndarray) -> np.ndarray:
    """Advance each CRC register by treating it as four leading bytes whose contributions are in ``shift_table``."""
    return np.bitwise_xor.reduce(
        [
            shift_table[byte_idx][registers >> 8 * byte_idx & 0xFF]
            for byte_idx in range(4)
        ]
    )
