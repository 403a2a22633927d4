"""Encode and decode WARC 1.1 records, each compressed as a separate gzip member."""

import zlib
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


class Record(NamedTuple):
    """An archived page. A revisit omits the payload but records its size and digest."""

    page_id: int | None
    url: str | None
    record_id: str
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None
    payload: bytes | None


def encode(record: Record, warc_date: str, compression_level: int) -> bytes:
    """Serialize a record as a gzip member.

    The URL is percent-encoded as needed; a null URL becomes about:blank.
    """
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%b"
        % (record.payload_bytes, record.payload or b"")
    )
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(record.url or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{record.payload_digest}",
        "WARC-Profile": _REVISIT_PROFILE if record.record_type == REVISIT else None,
        "WARC-Refers-To": record.refers_to_record,
        "Page-ID": record.page_id,
        "Refers-To-Page-ID": record.refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    parts = b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE
    return zlib.compress(b"".join(parts), compression_level, _GZIP_WBITS)


def decode(member: bytes | memoryview) -> Record:
    """Parse a gzip member written by `encode`. Corrupt input raises zlib.error or ValueError."""
    header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    fields = _fields(header)
    length = int(fields.get("Content-Length", -1))
    if not header.startswith(b"WARC/1.") or body[length:] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")
    http_header, _, payload = body[:length].partition(_BLANK_LINE)
    is_revisit = fields["WARC-Type"] == REVISIT
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return Record(
        page_id=page_id and int(page_id),
        url=fields["WARC-Target-URI"],
        record_id=fields["WARC-Record-ID"],
        record_type=fields["WARC-Type"],
        payload_bytes=(
            int(_fields(http_header)["Content-Length"]) if is_revisit else len(payload)
        ),
        payload_digest=fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        refers_to=refers_to and int(refers_to),
        refers_to_record=fields.get("WARC-Refers-To"),
        payload=None if is_revisit else payload,
    )


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
