"""Test WARC round trips and the lineage from derived records to their source responses.

All responses, including the malformed ones, are synthetic.
"""

import base64
import gzip
import hashlib
import json

import pytest

from recordflow.llm.jobs import archive_derivatives
from recordflow.llm.warc import Message, read_warc, write_warc
from recordflow.llm.warc_derivatives import build_derived_rows, derive_records
from tests.support import collect_dicts, make_dataframe, sort_rows, collect_sorted_rows

PAGE = (
    "<!DOCTYPE html><title>Caf&eacute; menu</title><script>var x = '</p>';</script>"
    "<!-- <p>hidden</p> --><p title='a > b'>Crème   <b>br</b>ûlée<br>1 < 2"
    '<li><a class=x href="/more?a=1&amp;b=2">More</a>'
)
TEXT = "Café menu\nCrème brûlée\n1 < 2\nMore"
HTML_CONTENT_TYPE = "Content-Type: text/html"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(body, *http_headers, name="a", kind="response"):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{name}>\r\n"
        f"WARC-Date: 2025-03-03T00:00:00Z\r\nwarc-target-uri: http://example.org/{name}\r\n"
        f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(body)}\r\n"
        f"X-Note: folded\r\n  line\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block


def test_derived_records_preserve_source_id_headers_and_digests():
    source = response(
        PAGE.encode(), HTML_CONTENT_TYPE, "Set-Cookie: a=1", "Set-Cookie: b=2"
    )
    rows = build_derived_rows(source, 1000)
    metadata, conversion = (Message.parse(row["record"]) for row in rows)
    assert conversion.body.decode() == TEXT
    assert metadata.get("WARC-Concurrent-To") == conversion.get("WARC-Record-ID")
    for row, record in zip(rows, (metadata, conversion)):
        assert record.get("WARC-Type") == row["record_type"]
        assert record.get("WARC-Refers-To") == row["refers_to"] == "<urn:x:a>"
        assert record.get("WARC-Target-URI") == "http://example.org/a"
        assert (
            record.get("WARC-Block-Digest") == row["block_digest"] == sha1(record.body)
        )
        assert record.content_length() == len(record.body)
    fields = json.loads(metadata.body)
    assert fields["http_headers"][1:] == [["Set-Cookie", "a=1"], ["Set-Cookie", "b=2"]]
    assert ["X-Note", "folded line"] in fields["warc_headers"]
    assert (fields["payload_digest"], fields["intact"]) == (sha1(PAGE.encode()), True)
    assert (fields["title"], fields["links"]) == ("Café menu", ["/more?a=1&b=2"])


def chunked(data):
    chunks = [data[n : n + 17] for n in range(0, len(data), 17)]
    return b"".join(b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


@pytest.mark.parametrize(
    "body, headers",
    [
        (PAGE.encode("latin-1"), [HTML_CONTENT_TYPE + "; charset=ISO-8859-1"]),
        (b"<meta charset=cp1252>" + PAGE.encode("cp1252"), [HTML_CONTENT_TYPE]),
        (PAGE.encode(), [HTML_CONTENT_TYPE + "; charset=unheard-of"]),
        (TEXT.encode(), ["Content-Type: text/plain"]),
        (
            chunked(gzip.compress(PAGE.encode())),
            [HTML_CONTENT_TYPE, "Transfer-Encoding: chunked", "Content-Encoding: gzip"],
        ),
    ],
    ids=["header charset", "page charset", "unknown charset", "plain", "chunked gzip"],
)
def test_decodes_response_body(body, headers):
    _, conversion = build_derived_rows(response(body, *headers), 1000)
    assert Message.parse(conversion["record"]).body.decode() == TEXT


def test_derive_records_handles_edge_cases(spark):
    valid_record = response(b"<p>word " * 100_000, HTML_CONTENT_TYPE, name="long")
    records = [
        valid_record,
        valid_record,
        None,
        b"",
        response(b"", HTML_CONTENT_TYPE, name="empty"),
        response(b"\x89PNG", "Content-Type: image/png", name="image"),
        response(b"x", HTML_CONTENT_TYPE, name="request", kind="request"),
        response(b"some text", HTML_CONTENT_TYPE, name="cut")[:-3],
        response(b"some text", HTML_CONTENT_TYPE, name="changed").replace(
            b"some", b"same"
        ),
        response(
            gzip.compress(bytes(2000)),
            HTML_CONTENT_TYPE,
            "Content-Encoding: gzip",
            name="bomb",
        ),
    ]
    schema = "record binary, error string, record_id string"
    derived_df = derive_records(
        make_dataframe(spark, schema, [(r, "extra", "extra") for r in records]), 1000
    )
    record_types = ("conversion", "metadata")
    assert collect_sorted_rows(
        derived_df, "refers_to", "record_type", "source_intact", "error"
    ) == sort_rows(
        [
            *[(None, None, None, "not a WARC record")] * 2,
            *[("<urn:x:long>", kind, True, None) for kind in record_types * 2],
            *[("<urn:x:empty>", kind, True, None) for kind in record_types],
            *[("<urn:x:changed>", kind, False, None) for kind in record_types],
            ("<urn:x:image>", "metadata", True, None),
            ("<urn:x:cut>", None, None, "the block is cut off"),
            (
                "<urn:x:bomb>",
                "metadata",
                True,
                "cannot unpack the body: over 1000 bytes",
            ),
        ]
    )
    assert derived_df.select("record_id").dropna().distinct().count() == 8
    assert derive_records(make_dataframe(spark, schema, [])).collect() == []


@pytest.mark.parametrize("whole_bytes", [0, 1 << 20], ids=["streamed", "whole"])
@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archive_round_trip_preserves_bytes(spark, tmp_path, compression, whole_bytes):
    nested_body = b"\xff\r\n\r\n" + response(b"inner") + b"\r\n\r\n"
    records = [
        (response(body, name=str(n)),)
        for n, body in enumerate([nested_body, b"", b"\n" * 9])
    ]
    path = str(tmp_path / "an archive é")
    write_warc(
        make_dataframe(spark, "record binary", [*records, (None,)]).repartition(2),
        path,
        compression,
    )
    assert collect_sorted_rows(
        read_warc(spark, path, whole_bytes), "record"
    ) == sort_rows(records)


def test_large_archive_is_read_incrementally(spark, tmp_path, configure):
    configure("spark.sql.sources.binaryFile.maxLength", 1 << 20)
    record = response(b"text")
    invalid_bytes = b"x" * (20 << 20) + b"\n"
    (tmp_path / "small.warc").write_bytes(record)
    (tmp_path / "large.warc").write_bytes(invalid_bytes + record)
    records_df = read_warc(spark, str(tmp_path), whole_file_bytes=1 << 20)
    *record_sizes, chunk1_size, chunk2_size, chunk3_size = (
        size for size, in collect_sorted_rows(records_df.selectExpr("length(record)"))
    )
    assert (record_sizes, chunk1_size + chunk2_size + chunk3_size) == (
        [len(record)] * 2,
        len(invalid_bytes),
    )


def test_corrupt_archive_reports_errors_and_keeps_valid_records(spark, tmp_path):
    first, second, third = (
        response(b"text", HTML_CONTENT_TYPE, name=name) + b"\r\n\r\n" for name in "abc"
    )
    gzip_members = [
        gzip.compress(part) for part in (first, b"stray bytes\r\n", second, third)
    ]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "one.warc.gz").write_bytes(b"".join(gzip_members)[:-40])
    rows = collect_dicts(archive_derivatives(spark, str(tmp_path)))
    assert {row["refers_to"] for row in rows if not row["error"]} == {
        "<urn:x:a>",
        "<urn:x:b>",
    }
    assert sum(bool(row["error"]) for row in rows) == 2
