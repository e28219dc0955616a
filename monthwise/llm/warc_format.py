"""Encode WARC 1.1 records as gzip members, and read the members that start in a byte range."""

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
SIGNATURE = b"WARC/"
BLANK_LINE = b"\r\n\r\n"
# Deflate stores incompressible data, such as an archive nested in a payload, verbatim in blocks of
# at most this size. A longer chain of valid members therefore cannot be nested in another member.
MAX_STORED_BLOCK = 65_535
READ_AHEAD = 1 << 20
DECOMPRESS_CHUNK_BYTES = 1 << 13


class Member(NamedTuple):
    """A WARC record and its byte range in the file. Header field names are lowercased."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the block with any HTTP headers stripped. Transfer encodings are not decoded."""
        if self.fields.get("content-type", "").lower().startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


def encode_member(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, BLANK_LINE, block, BLANK_LINE]), level, GZIP_WINDOW
    )


class ArchiveReader:
    """Reads a compressed archive from any offset, holding one member in memory at a time."""

    def __init__(self, file: pa.NativeFile, name: str) -> None:
        self.file = file
        self.name = name
        self.size = file.size()
        self.buffer_start, self.buffer = 0, b""

    def members(self, start: int, stop: int, skip_corrupt: bool) -> Iterator[Member]:
        """Yield the members that start in ``[start, stop)``, even if they end past ``stop``."""
        lookahead = 0 if skip_corrupt else MAX_STORED_BLOCK
        offset = self._first_member(start, stop, lookahead) if start else 0
        if offset >= stop:
            return
        while offset < stop:
            if member := self._decode(offset):
                yield member
                offset = member.end
            elif skip_corrupt:
                offset = self._first_member(offset + 1, stop, lookahead)
            else:
                break
        # The next split silently skips a chain that breaks within the lookahead, so raise here.
        if not skip_corrupt and not self._chain_holds(offset, lookahead):
            raise ValueError(f"{self.name} is damaged at or soon after byte {offset}")

    def _first_member(self, start: int, stop: int, lookahead: int) -> int:
        """Return the first offset in the range that starts a valid member chain, or ``stop``."""
        while start < stop:
            index = self._read(
                start, DECOMPRESS_CHUNK_BYTES + len(GZIP_MAGIC) - 1
            ).find(GZIP_MAGIC)
            if index < 0:
                start += DECOMPRESS_CHUNK_BYTES
            elif start + index < stop and self._chain_holds(start + index, lookahead):
                return start + index
            else:
                start += index + 1
        return stop

    def _chain_holds(self, start: int, lookahead: int) -> bool:
        """Check whether consecutive valid members span over ``lookahead`` bytes or reach EOF."""
        offset = start
        while offset < self.size and offset - start <= lookahead:
            member = self._decode(offset)
            if member is None:
                return False
            offset = member.end
        return True

    def _decode(self, start: int) -> Member | None:
        """Decode the member at ``start``; return None on an invalid checksum, header or length."""
        decompressor = zlib.decompressobj(GZIP_WINDOW)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            compressed = self._read(offset, DECOMPRESS_CHUNK_BYTES)
            offset += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not SIGNATURE.startswith(content[: len(SIGNATURE)]):
                return None
        header, _, body = bytes(content).partition(BLANK_LINE)
        fields = _parse_fields(header.decode(errors="replace"))
        length = fields.get("content-length", "")
        if (
            not length.isdecimal()
            or int(length) > len(body)
            or body[int(length) :].strip()
        ):
            return None
        return Member(
            start, offset - len(decompressor.unused_data), fields, body[: int(length)]
        )

    def _read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self.size)
        if offset < self.buffer_start or end > self.buffer_start + len(self.buffer):
            self.buffer_start = offset
            self.buffer = self.file.read_at(min(READ_AHEAD, self.size - offset), offset)
        return self.buffer[offset - self.buffer_start : end - self.buffer_start]


def _parse_fields(header: str) -> dict[str, str]:
    unfolded = header.replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}
