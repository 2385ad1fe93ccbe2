"""Convert legacy ARC files to WARC 1.1 (ISO 28500), and read WARC files.

ARC has no record IDs, types or digests. They are derived from each record's path, position and content, so the
conversion is deterministic. Each ARC file becomes one WARC file. Only headers are shuffled to find duplicate
payloads; each task then combines the headers of one file with its content blocks.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.arc import (
    GZIP_WBITS,
    Record,
    arc_records,
    parse_archives,
    read_arc,
    split_http,
    open_decompressed,
)
from cupel.llm.arrays import Columns, lengths_to_offsets, map_partitions
from cupel.llm.corpus import corpus_workspace
from cupel.operators.joins import skew_safe_join
from cupel.runtime import materialize
from cupel.sources.storage import StoragePath
from cupel.sources.versions import new_version

# Defined by the WARC standard: the identical-payload revisit profile, and the media types of two kinds of block.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http;msgtype=response"
_WARC_FIELDS = "application/warc-fields"

# Maps ``read_warc`` output columns to WARC header fields.
_READ_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "block_digest": "warc-block-digest",
    "refers_to": "warc-refers-to",
}
WARC_DDL = (
    f"path string, position long, {', '.join(f'{name} string' for name in _READ_FIELDS)}, "
    "http_head binary, payload binary, problem string"
)


def base32_sha1(data: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32 (RFC 4648), the encoding used by web archives."""

    def to_base32hex(digest: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(digest.substr(start, 10), 16, 32), 8, "0")
                for start in (1, 11, 21, 31)
            )
        )

    encoded = F.transform(F.array(F.sha1(data)), to_base32hex)[0]
    return F.translate(
        encoded, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def convert_to_warc(
    archives: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert ARC files (``path, content``) to WARC in a new version of ``folder``, with one gzip member per record.

    Returns ``path, position, record_type, record_id, warc_file, warc_offset, problem`` for each ARC record. A
    ``filedesc`` becomes ``warcinfo``, an HTTP capture ``response`` and anything else ``resource``. Responses with
    identical payloads of at least ``min_revisit_bytes`` are deduplicated: all but the original become ``revisit``
    records. The original has the smallest ``precedence``, an expression over the columns of ``read_arc`` that defaults
    to the capture time. Nulls sort last, and ties are broken by path and position.

    Corrupt records and those with an invalid date are reported with their ``problem`` and not written. Rows with a
    null path are ignored. Rows with the same path must be exact duplicates, and are converted once.
    """
    spark = archives.sparkSession
    archives = archives.filter("path IS NOT NULL").select("path", "content")
    with corpus_workspace(spark) as workspace, new_version(spark, folder) as version:
        records = workspace.store(
            _build_warc_metadata(read_arc(archives), precedence).distinct()
        )
        valid_records = _mark_revisits(
            records.filter("problem IS NULL"), min_revisit_bytes
        )
        plan = F.struct(
            "position",
            "record_type",
            "record_id",
            _build_warc_header().alias("header"),
            "new_block",
        )
        plans = valid_records.groupBy("path").agg(
            F.sort_array(F.collect_list(plan)).alias("records")
        )

        target = StoragePath(spark, version)
        target.make_folder()
        stem = F.regexp_replace(
            F.regexp_extract("path", r"([^/]*?)(\.arc)?(\.gz)?$", 1),
            r"^[._]|[^\w.-]",
            "-",
        )
        filename = F.concat(
            stem, F.lit("-"), F.sha1("path").substr(1, 12), F.lit(".warc.gz")
        )
        written = map_partitions(
            archives.join(plans.withColumn("warc_file", filename), "path"),
            "path string, position long, record_type string, record_id string, warc_file string, warc_offset long",
            partial(_write_files, folder=target.uri()),
        )
        invalid_records = records.filter("problem IS NOT NULL").select(
            "path", "position", "problem"
        )
        return materialize(
            written.distinct().unionByName(invalid_records, allowMissingColumns=True)
        )


def read_warc(archives: DataFrame) -> DataFrame:
    """Parse plain or gzipped WARC files, given as ``path, content`` rows, into records with schema ``WARC_DDL``.

    A revisit has an empty payload, and its ``refers_to`` holds the original's ``record_id``. Corrupt data produces a
    row with a ``problem`` and stops parsing of that file. Null or empty content produces no records.
    """
    return parse_archives(archives, WARC_DDL, _iter_warc_records)


def _build_warc_metadata(records: DataFrame, precedence: Column | None) -> DataFrame:
    """Derive the WARC metadata for each ARC record, dropping its content."""
    timestamp = F.try_make_timestamp_ntz(
        *(
            F.rpad("archive_date", 14, "0").substr(start, 4 if start == 1 else 2)
            for start in (1, 5, 7, 9, 11, 13)
        )
    )
    is_info = F.col("url").startswith("filedesc:")
    is_http = F.length("http_head") > 0
    info = F.format_string(
        "format: WARC File Format 1.1\r\nconvertedFrom: %s\r\narcVersion: %d\r\n",
        "url",
        "version",
    )
    new_block = F.when(is_info, info.cast("binary"))
    block = F.coalesce(new_block, F.concat("http_head", "payload"))
    rank = timestamp if precedence is None else precedence
    return records.select(
        "path",
        "position",
        F.when(~is_info, F.regexp_replace("url", r"[\x00-\x20]", "%20")).alias("url"),
        F.when(
            ~is_info & (F.col("ip_address") != "0.0.0.0"), F.col("ip_address")
        ).alias("ip_address"),
        F.when(is_info, "warcinfo")
        .when(is_http, "response")
        .otherwise("resource")
        .alias("record_type"),
        _record_id(F.concat_ws("#", "path", "position")).alias("record_id"),
        F.concat(F.translate(timestamp.cast("string"), " ", "T"), F.lit("Z")).alias(
            "date"
        ),
        F.coalesce(
            F.when(is_info, _WARC_FIELDS).when(is_http, _HTTP_RESPONSE), "content_type"
        ).alias("media_type"),
        _size_and_digest(block).alias("block"),
        _size_and_digest(F.col("http_head")).alias("head"),
        _size_and_digest(F.col("payload")).alias("payload"),
        new_block.alias("new_block"),
        F.struct(
            rank.isNull().alias("unranked"), rank.alias("rank"), "path", "position"
        ).alias("turn"),
        F.coalesce("problem", F.when(timestamp.isNull(), "impossible date")).alias(
            "problem"
        ),
    )


def _size_and_digest(data: Column) -> Column:
    return F.struct(
        F.length(data).alias("size"),
        F.concat(F.lit("sha1:"), base32_sha1(data)).alias("digest"),
    )


def _record_id(name: Column) -> Column:
    """Build a record ID from the version 5 UUID (RFC 4122) of ``name`` in the URL namespace."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    parts = [
        digest.substr(start, length)
        for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    ]
    return F.format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
    )


def _mark_revisits(records: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Convert duplicate responses to revisits, which keep only their HTTP headers and reference the ``original``."""
    is_eligible = (F.col("record_type") == "response") & (
        F.col("payload.size") >= min_revisit_bytes
    )
    keyed = records.withColumn(
        "content_key", F.when(is_eligible, F.col("payload.digest"))
    )
    originals = keyed.groupBy("content_key").agg(
        F.min(F.struct("turn", "record_id", "url", "date")).alias("original"),
        F.count("*").alias("n"),
    )
    is_revisit = F.col("original.record_id") != F.col("record_id")
    return skew_safe_join(
        keyed, originals.filter("n > 1"), ["content_key"]
    ).withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise(
                F.col("record_type")
            ),
            "block": F.when(is_revisit, F.col("head")).otherwise(F.col("block")),
            "original": F.when(is_revisit, F.col("original")),
        }
    )


def _build_warc_header() -> Column:
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.col("ip_address"),
        "WARC-Profile": F.when(F.col("original").isNotNull(), _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "WARC-Payload-Digest": F.when(
            F.col("record_type") != "warcinfo", F.col("payload.digest")
        ),
        "WARC-Block-Digest": F.col("block.digest"),
        "Content-Type": F.col("media_type"),
        "Content-Length": F.col("block.size"),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)


def _write_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    """Write each file to a temporary path and rename it, so failed or repeated tasks never expose partial files."""
    filesystem, root = FileSystem.from_uri(folder)
    for archive in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        path, content, filename = (
            archive[column][0].as_py() for column in ("path", "content", "warc_file")
        )
        plans = archive["records"].flatten()
        members = _build_gzip_members(content, plans)
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as output:
            output.write(b"".join(members))
        filesystem.move(temp_path, f"{root}/{filename}")
        yield {
            **{
                column: plans.field(column)
                for column in ("position", "record_type", "record_id")
            },
            "path": pa.repeat(path, len(plans)),
            "warc_file": pa.repeat(filename, len(plans)),
            "warc_offset": lengths_to_offsets(list(map(len, members)))[:-1],
        }


def _build_gzip_members(content: bytes, plans: pa.StructArray) -> list[bytes]:
    """Build one gzipped WARC record per entry in ``plans``, in ARC file order."""
    fields = (
        plans.field(name).to_pylist()
        for name in ("position", "record_type", "header", "new_block")
    )
    plans_by_position = {position: rest for position, *rest in zip(*fields)}
    members = []
    for record in arc_records(content):
        if record["position"] in plans_by_position:
            record_type, header, new_block = plans_by_position[record["position"]]
            block = new_block or record["http_head"] + (
                b"" if record_type == "revisit" else record["payload"]
            )
            members.append(
                zlib.compress(
                    b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block), wbits=GZIP_WBITS
                )
            )
    return members


def _iter_warc_records(content: bytes) -> Iterator[Record]:
    stream, position = open_decompressed(content), 0
    try:
        while line := stream.readline():
            if line.strip():
                yield {"position": position, **_parse_warc_record(line, stream)}
            position = stream.tell()
    except (EOFError, zlib.error):
        yield {"position": position, "problem": "broken compression"}
    except ValueError as error:
        yield {"position": position, "problem": str(error)}


def _parse_warc_record(first_line: bytes, stream: BinaryIO) -> Record:
    fields = {}
    while first_line.startswith(b"WARC/") and (line := stream.readline().strip()):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no record header")
    block = stream.read(int(fields["content-length"]))
    if len(block) < int(fields["content-length"]):
        raise ValueError("shorter than declared")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, payload = split_http(block) if is_http else (b"", block)
    metadata = {name: fields.get(field) for name, field in _READ_FIELDS.items()}
    return {**metadata, "http_head": http_head, "payload": payload}
