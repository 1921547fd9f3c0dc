"""Sequential serialisation and parsing of WARC 1.1 (ISO 28500) records, one gzip member each."""

import base64
import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

CHUNK_BYTES = 32 * 2**10
COMPRESSION_LEVEL = 6
MAX_RECORD_BYTES = 2**30

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_LINE_END = b"\r\n"
_BLANK_LINE = b"\r\n\r\n"
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")

# A record's fields, payload and problem.
_ParsedRecord = tuple[dict[str, str], bytes | None, str | None]


class Record(NamedTuple):
    """A WARC record and the location of its gzip member; ``problem`` is None if it is valid.

    Field names are lowercased. ``n_bytes`` is None if more records follow in the same member.
    """

    offset: int
    n_bytes: int | None
    fields: dict[str, str]
    payload: bytes | None
    problem: str | None


class _GzipMemberReader(io.RawIOBase):
    """Reader that lazily decompresses the gzip member beginning with ``chunk``."""

    def __init__(self, chunk: bytes, stream: BinaryIO):
        self._chunk, self._stream = chunk, stream
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def beyond_end(self) -> bytes:
        """Bytes read from the stream past the end of this gzip member."""
        return self._inflater.unused_data

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not (decompressed or self._inflater.eof):
            if not (chunk := self._chunk or self._stream.read(CHUNK_BYTES)):
                raise EOFError("the file ends inside it")
            decompressed = self._inflater.decompress(chunk, len(buffer))
            self._chunk = self._inflater.unconsumed_tail
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def compute_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC format (``sha1:<base32>``)."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def build_compressed_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a gzip member, omitting null fields and escaping control characters."""
    block_fields = {
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {_CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in {**fields, **block_fields}.items()
        if value is not None
    ]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return zlib.compress(record, COMPRESSION_LEVEL, _GZIP_WBITS)


def read_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Yield records from a seekable stream, decompressing incrementally to keep only one in memory.

    Records are framed by Content-Length, so files compressed as a single gzip member also work.
    Data that fails to decompress is reported as a record with ``problem`` set, and reading resumes
    at the next gzip magic number. A record with invalid framing, or whose header or block exceeds
    ``max_record_bytes``, is reported without being held in memory.
    """
    offset, pending = 0, b""
    while pending := pending or stream.read(CHUNK_BYTES):
        member = io.BufferedReader(_GzipMemberReader(pending, stream))
        try:
            parsed = _read_record(member, max_record_bytes)
            while member.peek(1):
                yield Record(offset, None, *parsed)
                parsed = _read_record(member, max_record_bytes)
        except (zlib.error, EOFError) as error:
            end, pending = _seek_next_member(stream, offset + 1), b""
            parsed = {}, None, f"damaged gzip member: {error}"
        else:
            pending = member.raw.beyond_end
            end = stream.tell() - len(pending)
        yield Record(offset, end - offset, *parsed)
        offset = end


def _seek_next_member(stream: BinaryIO, start: int) -> int:
    while True:
        stream.seek(start)
        chunk = stream.read(CHUNK_BYTES + len(_GZIP_MAGIC))
        if (magic_offset := chunk.find(_GZIP_MAGIC)) >= 0:
            return stream.seek(start + magic_offset)
        if len(chunk) <= CHUNK_BYTES:
            return start + len(chunk)
        start += CHUNK_BYTES


def _read_record(member: BinaryIO, max_bytes: int) -> _ParsedRecord:
    """Parse the next record, skipping the rest of the member if the record boundary is unknown."""
    if (fields := _read_fields(member, max_bytes)) is None:
        _skip_bytes(member)
        return {}, None, "not a WARC record"

    if re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        length = int(fields["content-length"])
        if length <= max_bytes:
            parsed = _verify_record(fields, member.read(length))
        else:
            _skip_bytes(member, length)
            parsed = fields, None, f"the block has over {max_bytes} bytes"
        if member.read(len(_BLANK_LINE)) == _BLANK_LINE:
            return parsed
    _skip_bytes(member)
    return fields, None, "the block does not end at its content length"


def _read_fields(member: BinaryIO, max_bytes: int) -> dict[str, str] | None:
    """Parse fields up to the blank line; return None if the WARC header is missing or incomplete."""
    if member.read(len(b"WARC/")) != b"WARC/":
        return None
    header = bytearray()
    while (line := member.readline(max_bytes - len(header))) != _LINE_END:
        if not line:
            return None
        header += line
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:-1
    ]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def _skip_bytes(member: BinaryIO, n_bytes: float = math.inf) -> None:
    while chunk := member.read(min(n_bytes, CHUNK_BYTES)):
        n_bytes -= len(chunk)


def _verify_record(fields: dict[str, str], block: bytes) -> _ParsedRecord:
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]

    if not _digest_matches(fields.get("warc-block-digest"), block):
        return fields, payload, "wrong block digest"
    # A revisit record's payload digest refers to a payload stored in another record.
    if fields.get("warc-type") == "revisit":
        return fields, None, None
    is_valid = _digest_matches(fields.get("warc-payload-digest"), payload)
    return fields, payload, None if is_valid else "wrong payload digest"


def _digest_matches(expected: str | None, content: bytes) -> bool:
    """Return True if ``expected`` is None or matches the content's base32 or hex digest."""
    if expected is None:
        return True
    algorithm, _, value = expected.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (base32_digest.rstrip("="), digest.hex())
