"""Build and parse individual WARC 1.1 (ISO 28500) records as bytes."""

import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_MAX_HEADER_BYTES = 1 << 24
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Punctuation allowed in a URI without percent-encoding.
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


class CorruptArchiveError(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


class WarcRecord(NamedTuple):
    """A WARC record with its raw header, `fields` keyed by lowercase name, and content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def as_bytes(self) -> bytes:
        return self.header + self.block + _BLANK_LINE

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record if `original_id` identifies a page with the same payload."""
    digest = hashlib.sha256(payload).hexdigest()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block += _BLANK_LINE + (payload if original_id is None else b"")
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _derive_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if original_id is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _derive_record_id(original_id, digest),
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _derive_record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Lazily parse records from an uncompressed stream. Blocks are delimited by Content-Length, never by content."""
    while version_line := stream.readline(_MAX_HEADER_BYTES):
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a record, found {version_line[:40]!r}")
        header = bytearray(version_line)
        while (line := stream.readline(_MAX_HEADER_BYTES - len(header))).strip(
            _LINE_END
        ):
            header += line
        fields = _fields(header[len(version_line) :].decode(errors="replace"))
        content_length = fields.get("content-length", "")
        if not line or not content_length.isdecimal():
            raise CorruptArchiveError("a header is cut off or has no Content-Length")
        block = stream.read(int(content_length))
        if len(block) < int(content_length):
            raise CorruptArchiveError("a block is cut off")
        yield WarcRecord(bytes(header + line), fields, block)


def _fields(text: str) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines that start with whitespace."""
    unfolded = text.replace("\r\n", "\n").replace("\n ", " ").replace("\n\t", " ")
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in unfolded.split("\n"))
    }
