"""Derived WARC records: link metadata and plain text for each stored response.

A response record holds an HTTP answer as it was fetched. For each one, two records are made:

* ``metadata``: what was derived, as ``name: value`` fields (payload size and digest, title, number of
  text characters and every outgoing link), and the response's own WARC and HTTP headers, whose names
  begin with ``source-`` and ``http-``;
* ``conversion``: the page's visible text.

Both name the response in WARC-Refers-To, keep its target address and date, carry digests of their own
block and repeat the source's digests under names of their own, so a reader can check either side.
Record ids follow from the response's id, so a repeated run makes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallyline.llm.html_blocks import page_blocks

VERSION = "WARC/1.1"
LINK = re.compile(r"""<a\s(?:[^>]*?\s)?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.I | re.S)
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)
CHUNK = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
#: Source headers that both derived records carry in their own headers.
CARRIED = {"warc-record-id", "warc-target-uri", "warc-date", "warc-warcinfo-id", "warc-payload-digest", "warc-block-digest"}
SCHEMA = (
    "record_id string, refers_to string, warc_type string, target_uri string, warc_date string, "
    "source_payload_digest string, block_digest string, content_length long, record binary"
)


def digest(block: bytes) -> str:
    """A SHA-1 digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def header_fields(head: bytes, charset: str = "utf-8") -> list[tuple[str, str]]:
    """Names and values of the fields below a head's first line, in order, with folded lines joined."""
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).split(b"\r\n")[1:]
    fields = (line.decode(charset, "replace").partition(":") for line in lines)
    return [(name.strip(), value.strip()) for name, _, value in fields if name]


def split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and block of one uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = {name.lower(): value for name, value in header_fields(head)}
    length = headers.get("content-length", "")
    return headers, rest[: int(length)] if length.isdigit() else rest


def make_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One uncompressed record, ended by two empty lines."""
    fields = [*headers, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    lines = [VERSION, *(f"{name}: {' '.join(value.split())}" for name, value in fields)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The content of a chunked body; from where no chunk can be read, the rest as it stands."""
    parts, at = [], 0
    while chunk := CHUNK.match(body, at):
        start, size = chunk.end(), int(chunk[1], 16)
        if size == 0:
            return b"".join(parts)
        if body[start + size : start + size + 2] not in (b"\r\n", b"\r", b""):
            break
        parts.append(body[start : start + size])
        at = start + size + 2
    return b"".join([*parts, body[at:]])


def inflated(body: bytes, window: int) -> bytes:
    """What the deflate streams of a body hold, as far as they can be read."""
    parts = []
    while body:
        stream = zlib.decompressobj(window)
        try:
            for start in range(0, len(body), 1 << 14):
                parts.append(stream.decompress(body[start : start + (1 << 14)]))
        except zlib.error:
            break
        body = stream.unused_data
    return b"".join(parts)


def without_coding(body: bytes, coding: str) -> bytes:
    """The body before an HTTP coding was applied.

    Some crawlers store decoded bodies under the original headers, so a body that is not in the named
    coding stays as it stands. One in a coding that cannot be read here has no text and becomes empty.
    """
    if coding == "chunked":
        return unchunked(body)
    if coding in ("gzip", "x-gzip"):
        return inflated(body, 31) if body[:2] == b"\x1f\x8b" else body
    if coding == "deflate":
        has_header = len(body) > 1 and body[0] & 15 == 8 and int.from_bytes(body[:2]) % 31 == 0
        return inflated(body, 15 if has_header else -15) or body
    if coding == "zstd" and body[:4] == b"\x28\xb5\x2f\xfd":
        stream, parts = zstandard.ZstdDecompressor().stream_reader(body, read_across_frames=True), []
        try:
            while part := stream.read(1 << 16):
                parts.append(part)
        except zstandard.ZstdError:
            pass  # a damaged body gives what comes before the damage
        return b"".join(parts)
    if coding in ("", "identity", "zstd"):
        return body
    try:
        body.decode()
    except UnicodeDecodeError:
        return b""
    return body


def derive(record: bytes | None) -> list[dict]:
    """The metadata and conversion records of one response; none for other or missing records."""
    if not record:
        return []
    source, block = split_record(record)
    if source.get("warc-type") != "response" or "warc-record-id" not in source:
        return []
    http, _, payload = block.partition(b"\r\n\r\n")
    answered = header_fields(http, "latin-1")
    codings = {
        kind: [x.strip().lower() for name, value in answered if name.lower() == kind for x in value.split(",")]
        for kind in ("transfer-encoding", "content-encoding")
    }
    for coding in reversed(codings["transfer-encoding"]):
        payload = without_coding(payload, coding)
    body = payload
    for coding in reversed(codings["content-encoding"]):
        body = without_coding(body, coding)
    charset = CHARSET.search(http.decode("latin-1")) or CHARSET.search(body[:1024].decode("latin-1"))
    try:
        html = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        html = body.decode("utf-8", "replace")
    text = "\n".join(b.text for b in page_blocks(html))
    address = source.get("warc-target-uri", "")
    payload_digest = source.get("warc-payload-digest") or digest(payload)
    title = TITLE.search(html)
    facts = [("payload-digest", payload_digest), ("payload-length", str(len(payload))), ("text-length", str(len(text)))]
    if title:
        facts.append(("title", " ".join(unescape(title[1]).split())))
    for found in LINK.finditer(html):
        link = unescape(found[1] or found[2] or found[3] or "").strip()
        try:
            facts.append(("outlink", urljoin(address, link)))
        except ValueError:
            facts.append(("outlink", link))  # an address that cannot be resolved stays as written
    own = header_fields(record[: record.find(b"\r\n\r\n")])
    facts += [(f"source-{name}", value) for name, value in own if name.lower() not in CARRIED]
    facts.append(("http-status-line", http.partition(b"\r\n")[0].decode("latin-1")))
    facts += [(f"http-{name}", " ".join(value.split())) for name, value in answered]
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in facts).encode()),
        "conversion": ("text/plain; charset=utf-8", text.encode()),
    }
    made = []
    for kind, (content_type, derived) in blocks.items():
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['warc-record-id'] + kind)}>"
        headers = [
            ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source["warc-record-id"]),
            *[(name, source[name.lower()]) for name in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID") if name.lower() in source],
            ("X-Source-Payload-Digest", payload_digest), ("X-Source-Block-Digest", source.get("warc-block-digest") or digest(block)),
            ("Content-Type", content_type),
        ]
        made.append({
            "record_id": record_id, "refers_to": source["warc-record-id"], "warc_type": kind, "target_uri": address or None,
            "warc_date": source.get("warc-date"), "source_payload_digest": payload_digest, "block_digest": digest(derived),
            "content_length": len(derived), "record": make_record(headers, derived),
        })
    return made


def derived_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of all response records in the binary column ``record``.

    Null and empty values, records of other types and responses without an id give no rows. A
    repeated response gives its derived records again. Other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f, pa.int64() if f == "content_length" else pa.binary() if f == "record" else pa.string()) for f in (
            "record_id", "refers_to", "warc_type", "target_uri", "warc_date", "source_payload_digest", "block_digest",
            "content_length", "record",
        )])
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = [row for record in batch.column("record").slice(start, 500) for row in derive(record.as_py())]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return responses.select("record").mapInArrow(build, SCHEMA)
