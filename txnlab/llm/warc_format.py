"""Encode and parse WARC 1.1 files with one gzip member per record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

READ_BYTES = 16 * 1024

_LINE_END = b"\r\n"
_RECORD_END = b"\r\n\r\n"
_MAX_LINE_BYTES = 1 << 24
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class WarcError(ValueError):
    """Raised when an archive is truncated, is malformed or fails digest verification."""


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record with lowercase header names and the byte offset of its gzip member."""

    offset: int
    headers: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. A non-HTTP block is treated entirely as payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.block
        message = io.BytesIO(self.block)
        message.readline()
        return _read_headers(message), message.read()


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(digest: str) -> tuple[str, bytes]:
    """Parse a Base32 or hexadecimal digest header into its algorithm and raw bytes."""
    algorithm, _, value = digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise WarcError(f"unreadable digest {digest!r}") from error


def digest_matches(digest: str | None, content: bytes) -> bool:
    """Return whether ``content`` matches ``digest``. A missing digest counts as a match."""
    if digest is None:
        return True
    algorithm, value = parse_digest(digest)
    return hashlib.new(algorithm, content).digest() == value


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member. Omits null headers and adds the block digest and length."""
    block_headers = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    fields = {**headers, **block_headers}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    record = _LINE_END.join([b"WARC/1.1", *lines, b"", block]) + _RECORD_END
    return gzip.compress(record, compresslevel=6, mtime=0)


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a file in order, holding one in memory at a time."""
    offset, buffered = 0, b""
    while buffered := buffered or file.read(READ_BYTES):
        member = _GzipMember(file, buffered)
        try:
            headers, block = _read_headers_and_block(io.BufferedReader(member))
        except (WarcError, zlib.error) as error:
            raise WarcError(f"record at byte {offset}: {error}") from error
        yield WarcRecord(offset, headers, block)
        buffered = member.inflater.unused_data
        offset += member.bytes_taken - len(buffered)


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses the next gzip member of a file."""

    def __init__(self, file: BinaryIO, unread: bytes) -> None:
        self.inflater = zlib.decompressobj(_GZIP_WBITS)
        self.bytes_taken = len(unread)
        self._file, self._unread = file, unread

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.inflater.eof:
            content = self.inflater.decompress(self._unread, len(buffer))
            self._unread = self.inflater.unconsumed_tail
            if content or self.inflater.eof:
                buffer[: len(content)] = content
                return len(content)
            self._unread = self._file.read(READ_BYTES)
            self.bytes_taken += len(self._unread)
            if not self._unread:
                raise WarcError("the file ends inside a gzip member")
        return 0


def _read_headers_and_block(member: BinaryIO) -> tuple[dict[str, str], bytes]:
    if not member.readline(_MAX_LINE_BYTES).startswith(b"WARC/"):
        raise WarcError("no WARC version line")
    headers = _read_headers(member)
    if not headers.get("content-length", "").isdecimal():
        raise WarcError("no valid Content-Length")
    # Content-Length is untrusted, so read in chunks instead of preallocating the block.
    chunks = []
    remaining = int(headers["content-length"])
    while chunk := member.read(min(remaining, 64 * READ_BYTES)):
        chunks.append(chunk)
        remaining -= len(chunk)
    if member.read(len(_RECORD_END) + 1) != _RECORD_END:
        raise WarcError("the record does not end where its Content-Length says")
    return headers, b"".join(chunks)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(_LINE_END)
        .decode(errors="replace")
    ):
        if name is not None and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.strip().lower()
            headers[name] = value.strip(" \t")
    return headers
