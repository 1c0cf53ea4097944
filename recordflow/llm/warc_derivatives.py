"""Derive metadata (WAT) and plain-text (WET) records from the responses in a web archive.

Each derived record references its response in ``WARC-Refers-To``, and the metadata record
references the text record in ``WARC-Concurrent-To``. No shuffle is needed. Record IDs are derived
from the response's ID, so they are deterministic across task retries.
"""

from __future__ import annotations

import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from recordflow.llm.html_lines import BLOCK_TAGS, truncate_char_refs
from recordflow.llm.text import to_udf_input
from recordflow.llm.warc import Message, digest, digest_matches

_DERIVED_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.string(),
        "block_digest": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "source_intact": pa.bool_(),
        "record": pa.binary(),
        "error": pa.string(),
    }
)

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
# Matches a comment, a script or style element, or a single tag. Terminators are optional, so
# unclosed markup is never rescanned.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|<[/!?]?([a-z][^\s/>]*)(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*>?""",
    re.IGNORECASE | re.DOTALL,
)


def derive_records(
    records: DataFrame, max_unpacked_bytes: int = 256 << 20
) -> DataFrame:
    """Build a ``metadata`` record per response in ``record``, plus a ``conversion`` if it is text.

    The metadata is JSON containing the response's WARC and HTTP headers in order, its digests, and
    the page title and links. The conversion contains all visible text in UTF-8, one line per block
    element. Each output row holds the serialized ``record``, its main fields, the source digests
    and ``source_intact``: whether the digests match the content, or null if none are declared.

    Other record types are skipped. A null or malformed record produces a single ``error`` row. A
    body that cannot be decompressed within ``max_unpacked_bytes`` produces metadata with an
    ``error`` and no conversion. An empty page produces an empty conversion. Duplicate responses
    produce identical rows, extra columns are ignored, and empty input returns no rows.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for data in (value.as_py() for batch in batches for value in batch["record"]):
            for row in build_derived_rows(data, max_unpacked_bytes):
                rows.append(row)
                batch_bytes += len(row.get("record", b"")) + 512
            if batch_bytes > 4 << 20:
                yield pa.RecordBatch.from_pylist(rows, _DERIVED_SCHEMA)
                rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _DERIVED_SCHEMA)

    sources = records.select(to_udf_input("record").alias("record"))
    return sources.mapInArrow(derive_batches, from_arrow_schema(_DERIVED_SCHEMA))


def build_derived_rows(data: bytes, max_unpacked_bytes: int) -> list[dict]:
    """Build the :func:`derive_records` output rows for a single record."""
    source = Message.parse(data)
    if validation_error := _get_validation_error(source):
        return [{"refers_to": source.get("WARC-Record-ID"), "error": validation_error}]
    if source.get("WARC-Type") != "response":
        return []
    block = source.body[: source.content_length()]
    is_http = block.startswith(b"HTTP/")
    response = Message.parse(block) if is_http else Message("", source.headers, block)
    provenance = _provenance(source, block, response.body)
    metadata = {
        "warc_version": source.first_line,
        "warc_headers": source.headers,
        "http_status_line": response.first_line or None,
        "http_headers": response.headers if is_http else [],
        "block_digest": provenance["source_block_digest"],
        "payload_digest": provenance["source_payload_digest"],
        "payload_length": len(response.body),
        "intact": provenance["source_intact"],
    }
    text_rows, error = [], None
    media_type = (response.get("Content-Type") or "").partition(";")[0].strip().lower()
    if media_type in _HTML_TYPES or media_type == "text/plain":
        try:
            text = _decode(_decompress(response, max_unpacked_bytes), response)
        except (ValueError, zlib.error) as exc:
            error = f"cannot unpack the body: {exc}"
        else:
            if media_type in _HTML_TYPES:
                text, metadata["title"], metadata["links"] = _parse_page(text)
            text_rows.append(
                _build_derived_row(
                    provenance, "conversion", "text/plain; charset=utf-8", text
                )
            )
    extra_headers = [("WARC-Concurrent-To", row["record_id"]) for row in text_rows]
    metadata_json = json.dumps(metadata, ensure_ascii=False, separators=(",", ":"))
    metadata_row = _build_derived_row(
        provenance, "metadata", "application/json", metadata_json, *extra_headers
    )
    return [{**metadata_row, "error": error}, *text_rows]


def _get_validation_error(record: Message) -> str | None:
    if not record.first_line.startswith("WARC/"):
        return "not a WARC record"
    length = record.content_length()
    if (
        length is None
        or not record.get("WARC-Record-ID")
        or not record.get("WARC-Type")
    ):
        return "a mandatory header is missing"
    return "the block is cut off" if len(record.body) < length else None


def _provenance(source: Message, block: bytes, payload: bytes) -> dict:
    """Return the source fields copied to every derived row, preserving any declared digests."""
    block_digest = source.get("WARC-Block-Digest")
    payload_digest = source.get("WARC-Payload-Digest")
    # Crawlers differ on whether the payload digest includes the chunk sizes of a chunked body.
    payload_matches = digest_matches(payload_digest, payload) or digest_matches(
        payload_digest, _dechunk(payload)
    )
    checks = {digest_matches(block_digest, block), payload_matches} - {None}
    return {
        "refers_to": source.get("WARC-Record-ID"),
        "target_uri": source.get("WARC-Target-URI"),
        "warc_date": source.get("WARC-Date"),
        "source_block_digest": block_digest or digest(block),
        "source_payload_digest": payload_digest or digest(payload),
        "source_intact": all(checks) if checks else None,
    }


def _build_derived_row(
    provenance: dict,
    record_type: str,
    content_type: str,
    text: str,
    *extra_headers: tuple[str, str],
) -> dict:
    block = text.encode(errors="replace")
    record_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, provenance['refers_to'] + record_type).urn}>"
    )
    block_digest = digest(block)
    headers = [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", provenance["warc_date"]),
        ("WARC-Target-URI", provenance["target_uri"]),
        ("WARC-Refers-To", provenance["refers_to"]),
        *extra_headers,
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", content_type),
        ("Content-Length", str(len(block))),
    ]
    record = Message(
        "WARC/1.1", [header for header in headers if header[1] is not None], block
    )
    record_fields = {
        "record_type": record_type,
        "record_id": record_id,
        "block_digest": block_digest,
    }
    return {**provenance, **record_fields, "record": bytes(record)}


def _dechunk(body: bytes) -> bytes:
    """Decode chunked transfer encoding. A body the crawler already decoded is left unchanged."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        position = size_line.end() + int(size_line[1], 16)
        chunks.append(body[size_line.end() : position])
    return b"".join(chunks) if chunks else body


def _decompress(response: Message, max_bytes: int) -> bytes:
    is_chunked = "chunked" in (response.get("Transfer-Encoding") or "").lower()
    body = _dechunk(response.body) if is_chunked else response.body
    encoding = (response.get("Content-Encoding") or "identity").lower()
    if encoding == "identity":
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"the encoding {encoding} is unknown")
    decompressed = zlib.decompressobj(zlib.MAX_WBITS + 32).decompress(
        body, max_bytes + 1
    )
    if len(decompressed) > max_bytes:
        raise ValueError(f"over {max_bytes} bytes")
    return decompressed


def _decode(body: bytes, response: Message) -> str:
    """Decode with the charset declared in the header or early in the body, defaulting to UTF-8."""
    charset_match = _CHARSET.search(
        response.get("Content-Type").encode() + b"\n" + body[:1024]
    )
    try:
        return body.decode(
            charset_match[1].decode() if charset_match else "utf-8", errors="replace"
        )
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")


def _parse_page(page: str) -> tuple[str, str | None, list[str]]:
    """Extract the visible text, title and link targets from an HTML page."""
    links: list[str] = []
    title_tags: list[re.Match[str]] = []

    def replace_markup(markup: re.Match[str]) -> str:
        tag = (markup[2] or "").lower()
        if tag == "a" and (href := _HREF.search(markup[0])):
            links.append(_unescape(href[href.lastindex]))
        elif tag == "title":
            title_tags.append(markup)
        return "\0" if tag in BLOCK_TAGS or tag == "title" else ""

    blocks = _unescape(_MARKUP.sub(replace_markup, page)).split("\0")
    lines = filter(None, (" ".join(block.split()) for block in blocks))
    title = (
        page[title_tags[0].end() : title_tags[1].start()]
        if len(title_tags) > 1
        else None
    )
    return "\n".join(lines), title and " ".join(_unescape(title).split()), links


def _unescape(text: str) -> str:
    return html.unescape(truncate_char_refs(text))
