"""Encode and parse WARC 1.1 records (ISO 28500), uncompressed or one gzip member per record."""

import re
import zlib
from dataclasses import dataclass

import pyarrow as pa

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 2**20
_READ_BYTES = 2**13
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)


@dataclass(frozen=True)
class Record:
    """A record's header fields, keyed by lower-cased name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def encode_record(fields: dict[str, str], block: bytes, compressed: bool) -> bytes:
    """Serialise one WARC record. The values of ``fields`` must not contain line breaks."""
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    if not compressed:
        return record
    compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


class ArchiveSplit:
    """The byte range ``start`` to ``stop`` of an archive. Records may extend past ``stop``."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self.file = file
        self.start = start
        self.stop = stop
        self.file_size = file.size()
        self.compressed = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self.data = file.read_at(stop - start + len(_PLAIN_MAGIC), start)

    def candidates(self) -> list[tuple[int, int]]:
        """Return the start and end offsets of complete candidate records starting in this split.

        This includes records nested in another record's payload, which can only be ruled out by
        following the record chain.
        """
        magic = re.compile(re.escape(_GZIP_MAGIC if self.compressed else _PLAIN_MAGIC))
        offsets = (self.start + match.start() for match in magic.finditer(self.data))
        spans = (
            (offset, self._end_of(offset)) for offset in offsets if offset < self.stop
        )
        return [(offset, end) for offset, end in spans if end]

    def record_at(self, offset: int) -> tuple[Record, int] | None:
        """Return the record at ``offset`` and its successor's offset, or None if there is none."""
        if self.compressed:
            data, end = self._inflate(offset)
        else:
            end = self._end_of(offset)
            data = end and self._read(offset, end - offset)
        if not end:
            return None
        header, _, body = data.partition(_BLANK_LINE)
        lines = (
            line.partition(":")
            for line in header.decode(errors="replace").split("\r\n")[1:]
        )
        fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
        return Record(fields, body.removesuffix(_BLANK_LINE)), end

    def _end_of(self, offset: int) -> int | None:
        if self.compressed:
            return self._inflate(offset)[1]
        read_size = 2**10
        while _BLANK_LINE not in (head := self._read(offset, read_size)):
            if len(head) < read_size or read_size >= _MAX_HEADER_BYTES:
                return None
            read_size *= 4
        block_start = head.index(_BLANK_LINE) + len(_BLANK_LINE)
        length_match = _CONTENT_LENGTH_PATTERN.search(head, 0, block_start)
        if not length_match or not head.startswith(_PLAIN_MAGIC):
            return None
        block_end = offset + block_start + int(length_match[1])
        is_terminated = self._read(block_end, len(_BLANK_LINE)) == _BLANK_LINE
        return block_end + len(_BLANK_LINE) if is_terminated else None

    def _inflate(self, offset: int) -> tuple[bytes, int | None]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        try:
            while not decompressor.eof and (chunk := self._read(offset, _READ_BYTES)):
                parts.append(decompressor.decompress(chunk))
                offset += len(chunk)
        except zlib.error:
            return b"", None
        data = b"".join(parts)
        is_record = decompressor.eof and data.startswith(_PLAIN_MAGIC)
        return data, offset - len(decompressor.unused_data) if is_record else None

    def _read(self, offset: int, size: int) -> bytes:
        if offset + size <= self.start + len(self.data):
            return self.data[offset - self.start : offset - self.start + size]
        return self.file.read_at(size, offset) if offset < self.file_size else b""
