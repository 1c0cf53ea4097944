"""Read and write web archives in the WARC format (ISO 28500).

The binary ``record`` column holds a record's header lines, an empty line and its content block.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordflow.llm.text import to_udf_input

_RECORD_END = "\r\n\r\n"
_EMPTY_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_BATCH_BYTES = 8 << 20
_GZIP_MAGIC = b"\x1f\x8b"


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response. Header order and duplicate headers are preserved."""

    first_line: str
    headers: Sequence[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Parse headers and body, split at the first empty line. Without one, the body is empty."""
        head, *body = _EMPTY_LINE.split(data, maxsplit=1)
        first_line, *lines = _HEADER_CONTINUATION.sub(
            " ", head.decode(errors="backslashreplace")
        ).split("\n")
        fields = (line.partition(":") for line in lines)
        headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        return cls(first_line.strip(), headers, b"".join(body))

    def get(self, name: str) -> str | None:
        """Return the first value of a header, matching its name case-insensitively."""
        name = name.lower()
        return next((value for key, value in self.headers if key.lower() == name), None)

    def content_length(self) -> int | None:
        """Return the ``Content-Length`` value, or None if it is missing or invalid."""
        length = self.get("Content-Length") or ""
        return int(length) if length.isdecimal() and len(length) < 19 else None

    def __bytes__(self) -> bytes:
        lines = [
            self.first_line,
            *(f"{name}: {value}" for name, value in self.headers),
            "",
            "",
        ]
        return "\r\n".join(lines).encode() + self.body


def digest(data: bytes) -> str:
    """Compute a WARC digest in the conventional format, Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared_digest: str | None, data: bytes) -> bool | None:
    """Verify a Base32 or hex digest. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, expected = (declared_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return expected.rstrip("=") in (actual.hex(), actual_base32.rstrip("="))


def read_warc(
    spark: SparkSession, path: str, whole_file_bytes: int = 64 << 20
) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into ``file`` and ``record`` columns.

    Spark loads files of up to ``whole_file_bytes`` fully into memory. Tasks stream larger files
    through Arrow's file systems (local, HDFS, S3, GCS, Azure), holding only a few records at a
    time regardless of file size. For storage that only Spark can access, raise the threshold;
    Spark's own limit is 2 GB.

    Non-WARC bytes and the remainder of a truncated file are emitted as separate records so that
    downstream parsers can report them. I/O errors fail the task.
    """

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                with io.BufferedReader(_open(file, content)) as stream:
                    for records in _batch_records(_records(stream)):
                        yield pa.record_batch(
                            {"file": [file] * len(records), "record": records}
                        )

    files = spark.read.format("binaryFile").load(path)
    is_small = col("length") <= whole_file_bytes
    small_files = files.filter(is_small).select(
        "path", to_udf_input("content").alias("content")
    )
    all_files = small_files.unionByName(
        files.filter(~is_small).select("path"), allowMissingColumns=True
    )
    return all_files.mapInArrow(split_archives, "file string, record binary")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null ``record`` values to a new directory, one archive per partition.

    Compression is per file, so archives support sequential reads but not seeking to a record.
    """
    non_null_records = records.select(col("record").cast("string")).dropna()
    non_null_records.write.text(path, compression=compression, lineSep=_RECORD_END)


def _open(file: str, content: pa.BinaryScalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    uri = quote(re.sub("^s3a:", "s3:", file), safe=":/@")
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    )


def _records(raw_stream: io.BufferedReader) -> Iterator[bytes]:
    stream = (
        gzip.open(raw_stream)
        if raw_stream.peek(2).startswith(_GZIP_MAGIC)
        else raw_stream
    )
    head = bytearray()
    try:
        while line := stream.readline(_BATCH_BYTES):
            if head and (line.startswith(b"WARC/") or len(head) >= _BATCH_BYTES):
                yield bytes(head)
                head.clear()
            if head or line.strip():
                head += line
            if head.startswith(b"WARC/") and not line.strip():
                yield bytes(head) + _read_in_chunks(
                    stream, Message.parse(head).content_length() or 0
                )
                head.clear()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield bytes(head)
    else:
        if head:
            yield bytes(head)


def _read_in_chunks(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks to avoid over-allocating if the length is corrupt."""
    chunks = []
    while chunk := stream.read(min(length, _BATCH_BYTES)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _batch_records(records: Iterator[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
