"""Parse plain or gzip-compressed WARC records (ISO 28500) starting at any byte offset in a file."""

import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa

MAX_HEADER_BYTES = 2**20
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
_MAGIC_PATTERNS = (re.compile(rb"WARC/[01]\.\d\d?\r\n"), re.compile(GZIP_MAGIC))
_MAX_MAGIC_BYTES = 11
_HEADER_PATTERN = re.compile(
    rb"WARC/[01]\.\d\d?\r\n((?:(?:[^\s:]++:|[ \t])[^\r\n]*+\r\n)+)\r\n"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_INFLATE_BYTES = 2**14

Reader = Callable[[int, int], memoryview]


class Record(NamedTuple):
    """A parsed WARC record: headers keyed by lowercase name, the HTTP header block (if any), and the payload."""

    headers: dict[str, str]
    http_head: str | None
    payload: bytes


class _Frame(NamedTuple):
    fields: bytes
    block_start: int
    block_bytes: int

    @property
    def end(self) -> int:
        return self.block_start + self.block_bytes + len(BLANK_LINE)


class Split:
    """A byte range of an archive, fetched in one request. Records extending past the buffer trigger extra reads."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self._file, self._size = file, file.size()
        self.start, self.stop = start, min(stop, self._size)
        self._data = memoryview(
            file.read_at(min(stop + MAX_HEADER_BYTES, self._size) - start, start)
        )

    def candidates(self) -> list[tuple[int, int]]:
        """Return the (start, end) offsets of candidate records. May include false positives inside payloads."""
        scan_end = self.stop - self.start + _MAX_MAGIC_BYTES
        offsets = sorted(
            self.start + match.start()
            for magic in _MAGIC_PATTERNS
            for match in magic.finditer(self._data, 0, scan_end)
        )
        spans = (
            (offset, self._successor(offset))
            for offset in offsets
            if offset < self.stop
        )
        return [(offset, next_offset) for offset, next_offset in spans if next_offset]

    def records(self) -> Iterator[tuple[int, Record | None]]:
        """Yield (offset, record) for consecutive records that begin in this split, starting at its first byte.

        A malformed record yields None and ends the scan of the split or of the gzip member that contains it.
        """
        offset = self.start
        while offset < self.stop:
            if self._is_compressed(offset):
                chunks: list[bytes] = []
                next_offset = self._inflate(offset, chunks.append)
                records = (
                    _iter_records(memoryview(b"".join(chunks)))
                    if next_offset
                    else [None]
                )
            else:
                frame = _read_frame(self._read, offset)
                next_offset, records = (
                    (frame.end, [_parse_record(self._read, frame)])
                    if frame
                    else (None, [None])
                )
            yield from ((offset, record) for record in records)
            offset = next_offset or self.stop

    def _read(self, offset: int, num_bytes: int) -> memoryview:
        num_bytes = max(min(num_bytes, self._size - offset), 0)
        buffered = self._data[offset - self.start :][:num_bytes]
        return (
            buffered
            if len(buffered) == num_bytes
            else memoryview(self._file.read_at(num_bytes, offset))
        )

    def _is_compressed(self, offset: int) -> bool:
        return self._read(offset, len(GZIP_MAGIC)) == GZIP_MAGIC

    def _successor(self, offset: int) -> int | None:
        if self._is_compressed(offset):
            return self._inflate(offset, lambda chunk: None)
        frame = _read_frame(self._read, offset)
        return frame and frame.end

    def _inflate(self, offset: int, on_chunk: Callable[[bytes], None]) -> int | None:
        """Decompress a gzip member, passing each chunk to `on_chunk`. Return its end offset, or None if corrupt."""
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        while not decompressor.eof and (
            compressed := self._read(offset, _INFLATE_BYTES)
        ):
            try:
                on_chunk(decompressor.decompress(compressed))
            except zlib.error:
                return None
            offset += len(compressed)
        return offset - len(decompressor.unused_data) if decompressor.eof else None


def _read_frame(read: Reader, offset: int) -> _Frame | None:
    """Read the record frame at `offset`. Return None if its header, Content-Length or terminator is invalid."""
    header_match = _HEADER_PATTERN.match(read(offset, MAX_HEADER_BYTES))
    length_match = header_match and _CONTENT_LENGTH_PATTERN.search(header_match[1])
    if not length_match:
        return None
    frame = _Frame(header_match[1], offset + header_match.end(), int(length_match[1]))
    return (
        frame
        if read(frame.end - len(BLANK_LINE), len(BLANK_LINE)) == BLANK_LINE
        else None
    )


def _parse_record(read: Reader, frame: _Frame) -> Record:
    lines = _LINE_FOLD_PATTERN.sub(" ", frame.fields.decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    block = bytes(read(frame.block_start, frame.block_bytes))
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return Record(headers, None, block)
    http_head, _, payload = block.partition(BLANK_LINE)
    return Record(headers, http_head.decode("latin-1"), payload)


def _iter_records(content: memoryview) -> Iterator[Record | None]:
    def read(offset: int, num_bytes: int) -> memoryview:
        return content[offset : offset + num_bytes]

    offset = 0
    while offset < len(content):
        frame = _read_frame(read, offset)
        yield frame and _parse_record(read, frame)
        offset = frame.end if frame else len(content)
