"""Find the records that start in a byte range of a WARC archive, where each record is a gzip member.

The range is scanned for the gzip magic bytes. A candidate is a valid record if it decompresses to a WARC header
followed by the declared number of bytes, and its checksum matches. Subsequent records are then read sequentially.

A crawled archive can be embedded verbatim in the stored blocks of a record's deflate stream, and its members would
pass the same checks. However, a stored block holds at most 65,535 bytes, so a record is confirmed once contiguous
members extend further than that from its start, or reach the end of the file.
"""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple

GZIP_MAGIC, GZIP_WBITS = b"\x1f\x8b\x08", 31
LONGEST_STORED_BLOCK = 65_535
BLANK_LINE = b"\r\n\r\n"
# An empty gzip member, which may pad a record: a header, an empty final block, checksum 0 and length 0.
EMPTY_MEMBER = GZIP_MAGIC + bytes(7) + b"\x03\x00" + bytes(8)

_VERSION, _LONGEST_HEADER = b"WARC/", 1 << 26
_FIRST_FEED, _LARGEST_FEED = 1 << 12, 1 << 20
# A compressed chunk can expand a thousandfold, so cap the output of each decompression call.
_MAX_STEP_BYTES = 1 << 20
_LENGTH = re.compile("[0-9]{1,18}")


class Member(NamedTuple):
    """A record spanning ``offset`` to ``end`` in its file, with header ``fields`` keyed by lowercase name.

    A member without fields marks an offset where a record was expected but no valid one was found.
    """

    offset: int
    end: int
    fields: dict[str, str] | None = None
    block: bytes = b""


def read_split_members(
    blocks: Iterator[bytes], start: int, stop: int, size: int
) -> Iterator[Member]:
    """Yield the records that start in the range ``[start, stop)`` of a file of ``size`` bytes.

    ``blocks`` supplies the file contents from ``start`` and is consumed lazily. Records just before corrupt data
    cannot be confirmed, so they and the corruption marker belong to the split of the last confirmed record.
    However a file is split, its splits together yield the same members, each exactly once.
    """
    buffer = _ForwardBuffer(blocks, start, size)
    position = buffer.find_magic(start, stop) if start else 0
    while position is not None:
        pending, confirmed = deque(), position == 0
        while member := buffer.member_at(position):
            pending.append(member)
            position = member.end
            while pending and (
                position == size or position - pending[0].offset > LONGEST_STORED_BLOCK
            ):
                if pending[0].offset >= stop:
                    return
                confirmed = True
                yield pending.popleft()
        if confirmed and position < size:
            yield from pending
            yield Member(position, position)
        position = buffer.find_magic(position + 1, stop)


def read_member_at(blocks: Iterator[bytes], offset: int, size: int) -> Member:
    """Read the record at an ``offset`` reported by an earlier scan. ``blocks`` must start at that offset."""
    return _ForwardBuffer(blocks, offset, size).member_at(offset) or Member(
        offset, offset
    )


class _ForwardBuffer:
    """A forward-only file buffer that discards the bytes before the last requested position."""

    def __init__(self, blocks: Iterator[bytes], start: int, size: int) -> None:
        self._blocks = blocks
        self._start = start
        self._size = size
        self._bytes = bytearray()

    def find_magic(self, position: int, stop: int) -> int | None:
        """Return the first offset in ``[position, stop)`` where the gzip magic bytes start, or None."""
        while position < stop:
            self._forget_before(position)
            step = min(_FIRST_FEED, stop - position)
            index = self._read(position, step + len(GZIP_MAGIC) - 1).find(GZIP_MAGIC)
            if index >= 0:
                return position + index
            position += step
        return None

    def member_at(self, offset: int) -> Member | None:
        """Return the record at ``offset``, or None. Decompression stops early if the data contradicts its header."""
        self._forget_before(offset)
        inflater = _Inflater(self._read, offset)
        if not inflater.fill(len(_VERSION)).startswith(_VERSION):
            return None
        while (header_length := inflater.content.find(BLANK_LINE)) < 0:
            inflated_bytes = len(inflater.content)
            if (
                inflated_bytes > _LONGEST_HEADER
                or len(inflater.fill(2 * inflated_bytes)) == inflated_bytes
            ):
                return None
        fields = parse_header_fields(inflater.content[:header_length])
        block_start = header_length + len(BLANK_LINE)
        if "warc-type" not in fields or not _LENGTH.fullmatch(
            fields.get("content-length", "")
        ):
            return None

        block_end = block_start + int(fields["content-length"])
        if (
            inflater.fill(block_end + len(BLANK_LINE) + 1)[block_end:] != BLANK_LINE
            or inflater.end is None
        ):
            return None
        padded = self._read(inflater.end, len(EMPTY_MEMBER)) == EMPTY_MEMBER
        return Member(
            offset,
            inflater.end + padded * len(EMPTY_MEMBER),
            fields,
            inflater.content[block_start:block_end],
        )

    def _read(self, position: int, count: int) -> bytearray:
        stop = min(position + count, self._size) - self._start
        while (
            len(self._bytes) < stop and (block := next(self._blocks, None)) is not None
        ):
            self._bytes += memoryview(block)
        return self._bytes[position - self._start : stop]

    def _forget_before(self, position: int) -> None:
        del self._bytes[: position - self._start]
        self._start = position


class _Inflater:
    """Incrementally decompresses a gzip member into ``content``. ``end`` is known once the checksum is verified."""

    def __init__(self, read: Callable[[int, int], bytes], offset: int) -> None:
        self._read = read
        self._position = offset
        self._feed = _FIRST_FEED
        self._stream = zlib.decompressobj(GZIP_WBITS)
        self.content = bytearray()

    @property
    def end(self) -> int | None:
        return (
            self._position - len(self._stream.unused_data) if self._stream.eof else None
        )

    def fill(self, length: int) -> bytearray:
        """Decompress until ``length`` bytes are available, or the member ends or proves truncated or corrupt."""
        with suppress(zlib.error):
            while len(self.content) < length and not self._stream.eof:
                if not (
                    compressed := self._stream.unconsumed_tail or self._next_feed()
                ):
                    break
                self.content += self._stream.decompress(compressed, _MAX_STEP_BYTES)
        return self.content

    def _next_feed(self) -> bytes:
        compressed = self._read(self._position, self._feed)
        self._position, self._feed = self._position + len(compressed), min(
            2 * self._feed, _LARGEST_FEED
        )
        return compressed


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line, keyed by lowercase name. Repeated fields are joined with commas."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
