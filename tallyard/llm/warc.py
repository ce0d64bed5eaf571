"""Utilities for WARC records (ISO 28500) and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

RECORD_END = "\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_VERSION_LINE = re.compile(rb"WARC/[0-9]+\.[0-9]+\r?\n")
_STATUS_LINE = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})\b")
_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHARSET_SCAN_BYTES = 1024


class Headers(list):
    """An ordered list of ``(name, value)`` header pairs that preserves duplicates."""

    @classmethod
    def parse(cls, header_text: str) -> "Headers":
        unfolded = re.sub(r"\r?\n[ \t]+", " ", header_text).split("\n")
        fields = (line.partition(":") for line in unfolded)
        return cls(
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        )

    def by_name(self) -> dict[str, str]:
        """Map each lowercased header name to its first value."""
        return {name.lower(): value for name, value in reversed(self)}


class Record(NamedTuple):
    """A WARC record at ``offset`` in the decompressed archive. ``problem`` is set if malformed."""

    offset: int
    headers: Headers
    block: bytes = b""
    problem: str | None = None


class Response(NamedTuple):
    """An HTTP response. ``payload`` is the body after dechunking but before decompression."""

    status: int | None
    headers: Headers
    payload: bytes
    as_sent: bytes


class _ChunkedStream(io.RawIOBase):
    """A readable stream over an iterable of byte chunks. Only the current chunk is buffered."""

    def __init__(self, pieces):
        self._pieces = filter(None, pieces)
        self._rest = b""
        self._position = 0

    def readable(self):
        return True

    def tell(self):
        return self._position

    def readinto(self, buffer):
        chunk = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        self._position += size
        return size


def parse_records(archive: bytes | Iterable[bytes]) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, given as bytes or as byte chunks.

    Parsing resumes after a malformed record.
    """
    stream = io.BufferedReader(
        _ChunkedStream([archive] if isinstance(archive, bytes) else archive)
    )
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    offset, resyncing = 0, False
    try:
        while line := stream.readline():
            if _VERSION_LINE.fullmatch(line):
                record = _read_record(stream, offset)
                resyncing = record.problem is not None
                yield record
            elif line.strip() and not resyncing:
                resyncing = True
                yield Record(offset, Headers(), problem="not a record")
            offset = stream.tell()
    except (EOFError, OSError, zlib.error):
        yield Record(offset, Headers(), problem="broken gzip")


def _read_record(stream, offset):
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    headers = Headers.parse(b"".join(lines).decode(errors="replace"))
    length = headers.by_name().get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        return Record(offset, headers, problem="no length")
    # Read in chunks so that a corrupt Content-Length cannot trigger a huge allocation.
    chunks, remaining = [], int(length)
    while remaining and (chunk := stream.read(min(remaining, 1 << 24))):
        chunks.append(chunk)
        remaining -= len(chunk)
    return Record(offset, headers, b"".join(chunks), "cut off" if remaining else None)


def format_header(fields: Mapping[str, object]) -> str:
    """Format a WARC header: the version line, all non-None fields and a trailing blank line."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{''.join(lines)}\r\n"


def compute_digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def verify_digest(labelled_digest: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a Base32 or hex digest. Return None if missing or unsupported."""
    algorithm, _, value = (labelled_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    digest = hashlib.new(algorithm, data).digest()
    value = value.upper().rstrip("=")
    return value == digest.hex().upper() or value == base64.b32encode(
        digest
    ).decode().rstrip("=")


def parse_response(block: bytes) -> Response:
    """Parse a response record's block. A non-HTTP block becomes the payload, with no status."""
    separator = _HEADER_END.search(block)
    first_line, _, header_text = (
        block[: separator.start()].decode("latin-1").partition("\n")
    )
    status = _STATUS_LINE.match(first_line)
    if not status:
        return Response(None, Headers(), block, block)
    headers = Headers.parse(header_text)
    body = block[separator.end() :]
    is_chunked = "chunked" in headers.by_name().get("transfer-encoding", "").lower()
    return Response(
        int(status[1]), headers, _decode_chunked(body) if is_chunked else body, body
    )


def _decode_chunked(body):
    chunks, position = [], 0
    while (size_line := _CHUNK_SIZE.match(body, position)) and (
        size := int(size_line[1], 16)
    ):
        position = size_line.end() + size
        chunks.append(body[size_line.end() : position])
    # Some crawlers store the body already dechunked but keep the Transfer-Encoding header.
    return b"".join(chunks) if chunks or size_line else body


def decode_text(response: Response) -> str | None:
    """Decode the payload to text, or return None if decompression fails.

    Use the charset from the Content-Type header, falling back to the one declared in the page and
    then to UTF-8. Invalid bytes are replaced with U+FFFD.
    """
    headers = response.headers.by_name()
    body = response.payload
    if headers.get("content-encoding", "").lower() not in ("", "identity"):
        if (body := _decompress(body)) is None:
            return None
    scan_text = f"{headers.get('content-type', '')} {body[:_CHARSET_SCAN_BYTES].decode('latin-1')}"
    charset = _CHARSET.search(scan_text)
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    # Strip any byte order mark and replace the lone surrogates that some codecs allow.
    return text.encode(errors="replace").decode("utf-8-sig")


def _decompress(body):
    for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        try:
            return zlib.decompress(body, window_bits)
        except zlib.error:
            continue
    return None
