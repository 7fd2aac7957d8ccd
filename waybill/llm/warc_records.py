"""Serialize and parse individual WARC (Web ARChive) 1.1 records."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

from waybill.errors import CheckFailed

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields and content block. A capture's block is an HTTP response."""

    fields: Mapping[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return b"".join([header.encode(), _BLANK_LINE, self.block, _BLANK_LINE])

    @classmethod
    def from_bytes(cls, content: bytes) -> Record:
        header, _, rest = content.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields.pop("Content-Length", 0))
        if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
            raise CheckFailed("the bytes read are not one whole WARC record")
        return cls(fields, rest[:length])

    def payload(self, expected_digest: str) -> bytes:
        """Return the HTTP response body, verifying it against the given ``WARC-Payload-Digest``."""
        body = self.block.partition(_BLANK_LINE)[2]
        if expected_digest != f"sha256:{hashlib.sha256(body).hexdigest()}":
            raise CheckFailed(
                f"{self.fields['WARC-Record-ID']} doesn't hold the payload {expected_digest}"
            )
        return body


def build_http_headers(content_length: int) -> bytes:
    """Build the HTTP status line and headers stored with a page."""
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {content_length}"]).encode()
        + _BLANK_LINE
    )


def escape_field_value(text: str) -> str:
    """Percent-encode spaces and control characters so a URL or ID stays a single header field."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), text)
