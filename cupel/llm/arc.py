"""Reader for ARC files, the web archive format that preceded WARC (Burner and Kahle, 1996).

A file starts with a ``filedesc://`` record that declares its version. Each record is a header line with
version-specific fields, followed by the number of bytes declared in that header. There is no other record delimiter.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cupel.llm.arrays import Columns, map_partitions
from cupel.sources.versions import resolve_read_path

Record = dict[str, Any]

GZIP_WBITS = 16 + zlib.MAX_WBITS

# Header patterns for each ARC version. They allow spaces in URLs and content types, which old crawlers left in.
_COMMON_FIELDS = r"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<archive_date>\d{8,14}) (?P<content_type>.*?)"
_LENGTH = r"(?P<length>\d{1,9})"
_HEADER_LINES = {
    1: re.compile(f"{_COMMON_FIELDS} {_LENGTH}"),
    2: re.compile(
        rf"{_COMMON_FIELDS} (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ {_LENGTH}"
    ),
}
_HEADER_FIELDS = (
    "url",
    "ip_address",
    "archive_date",
    "content_type",
    "status",
    "checksum",
    "location",
)
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")
_MAX_HEADER_BYTES = 1 << 16
_RECORDS_PER_BATCH = 128
_DECOMPRESS_CHUNK_BYTES = 1 << 13

ARC_DDL = (
    f"path string, position long, version int, {', '.join(f'{name} string' for name in _HEADER_FIELDS)}, "
    "http_head binary, payload binary, problem string"
)


def scan_archives(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return the ``path`` and ``content`` of each file in ``folder`` whose name matches the glob ``pattern``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    return reader.load(resolve_read_path(spark, folder)).select("path", "content")


def read_arc(archives_df: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC files from ``path, content`` rows into records with the ``ARC_DDL`` schema.

    ``position`` is the record's byte offset in the uncompressed file. HTTP responses are split into ``http_head`` and
    ``payload``; other records are all payload. Corrupt data yields a row with ``problem`` set instead of raising, and
    parsing resumes at the next header line, if any. Null or empty content yields no records.
    """
    return parse_archives(archives_df, ARC_DDL, arc_records)


def parse_archives(
    archives_df: DataFrame, ddl: str, parse: Callable[[bytes], Iterator[Record]]
) -> DataFrame:
    """Apply ``parse`` to each archive's content and return one row per record, tagged with the archive's ``path``."""

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records = parse(content.as_py() or b"")
                while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                    fields = {
                        name: [record.get(name) for record in chunk]
                        for name in set().union(*chunk)
                    }
                    yield {"path": [path] * len(chunk), **fields}

    return map_partitions(archives_df.select("path", "content"), ddl, parse_partition)


def open_decompressed(content: bytes) -> BinaryIO:
    return (
        io.BufferedReader(_MultiMemberGzipReader(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )


class _MultiMemberGzipReader(io.RawIOBase):
    """Reader for concatenated gzip members. ``gzip.GzipFile`` takes twice as long on many small members."""

    def __init__(self, content: bytes) -> None:
        self._rest = memoryview(content)
        self._member = None
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and (self._rest or self._member):
            decompressor = self._member or zlib.decompressobj(GZIP_WBITS)
            chunk = self._rest[:_DECOMPRESS_CHUNK_BYTES]
            data = decompressor.decompress(chunk, len(buffer))
            if not (data or chunk or decompressor.eof):
                raise EOFError
            self._rest = self._rest[
                len(chunk)
                - len(
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                ) :
            ]
            self._member = None if decompressor.eof else decompressor
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (status line, headers and trailing blank line) and its body."""
    separator = _END_OF_HTTP_HEAD.search(block) if block.startswith(b"HTTP/") else None
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (b"", block)
    )


def arc_records(content: bytes) -> Iterator[Record]:
    stream = open_decompressed(content)
    version = 1
    position = 0
    is_resyncing = False
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            text = line.decode(errors="replace").strip()
            # Headers of both versions end with the record length, so the version 1 pattern matches either.
            if header := _HEADER_LINES[1].fullmatch(text):
                block = stream.read(int(header["length"]))
                if text.startswith("filedesc:"):
                    version = 2 if block.startswith(b"2 ") else 1
                yield {
                    "position": position,
                    "version": version,
                    **_parse_arc_record(text, block, version),
                }
            elif text and not is_resyncing:
                yield {"position": position, "problem": "no header line"}
            is_resyncing, position = (
                is_resyncing if not text else not header
            ), stream.tell()
    except (EOFError, zlib.error):
        yield {"position": position, "problem": "broken compression"}


def _parse_arc_record(header_line: str, block: bytes, version: int) -> Record:
    if not (header := _HEADER_LINES[version].fullmatch(header_line)):
        return {"problem": f"no header line of version {version}"}
    fields = {
        name: value
        for name, value in header.groupdict().items()
        if name in _HEADER_FIELDS and value != "-"
    }
    http_head, payload = split_http(block)
    error = "shorter than declared" if len(block) < int(header["length"]) else None
    return {**fields, "http_head": http_head, "payload": payload, "problem": error}
