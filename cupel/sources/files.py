"""CSV and NDJSON readers and writers that preserve raw values.

A path may be a file, a folder or a glob pattern. If ``file_column`` is set, readers add each row's source file name.
Parsing a record depends only on its own bytes, never on the file size or on other records.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cupel.functions.json_lines import (
    CORRUPT_RECORD,
    as_variant,
    is_single_object,
    is_blank,
    parse_object,
    to_string_schema,
    disambiguate_field_names,
)
from cupel.functions.sql import identifier
from cupel.operators.conversion import cast_columns, infer_types
from cupel.operators.joins import skew_safe_join
from cupel.runtime import materialize, run_concurrently, union_all
from cupel.sources.storage import StoragePath
from cupel.sources.versions import resolve_read_path, write_version

# RFC 4180: a header row, double-quoted fields, and quotes escaped by doubling. There is no other escape character.
CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_FIRST_LINE_ENDING = re.compile(rb'(?:"[^"]*+"|[^\r\n])*+(\r\n|\r|\n)')
_MAX_HEADER_BYTES = 64 * 1024
_UNCLOSED_FIELD = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'

# Multi-line CSV is not splittable, so cap output files at a size that one task can read.
MAX_ROWS_PER_CSV_FILE = 1_000_000
TARGET_PART_BYTES = 64 * 1024**2


def scan_csv_raw(
    spark: SparkSession,
    path: str,
    expected: Sequence[str] = (),
    file_column: str | None = None,
    multi_line: bool = True,
    line_ending: str | None = None,
    **options: object,
) -> DataFrame:
    """Read CSV as string columns, taking names from the header, or from ``expected`` if there are no files.

    Each file's first line determines its line ending. Quoted fields may contain commas, line breaks and doubled quotes.
    Empty fields become null, short records are padded and extra fields are dropped. A blank column name becomes ``_c``
    plus its zero-based index, and a duplicate name gets its index appended. A header mismatch between files fails
    the read instead of misaligning columns. Additional ``options`` are passed to Spark's reader.

    Each file is read by a single task, because a quoted line break cannot be distinguished from a record delimiter
    without reading from the start. If no field spans lines, disable ``multi_line`` to make large files splittable;
    any multi-line field then fails the read. Both modes otherwise return the same rows, except that Spark may treat
    a U+FEFF at the very start of a record as a byte order mark.

    With ``multi_line`` enabled, every file is opened up front to detect its line ending, unless ``line_ending``
    declares LF or CRLF for all files. A file whose header has a different line ending then fails the read.
    """
    location = resolve_read_path(spark, path)
    paths_by_ending = (
        _group_files_by_line_ending(spark, location, line_ending)
        if multi_line
        else {None: [location]}
    )

    def read(schema: StructType | None, **overrides: object) -> Iterator[DataFrame]:
        for ending, paths in paths_by_ending.items():
            line_options = {"multiLine": True, "lineSep": ending} if ending else {}
            read_options = {
                **CSV_DIALECT,
                **line_options,
                "recursiveFileLookup": True,
                **options,
                **overrides,
            }
            yield spark.read.load(paths, "csv", schema, **read_options)

    try:
        schema = next(
            filter(None, (df.schema for df in read(None))),
            _build_string_schema(expected),
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = _build_string_schema(expected)
    # Spark validates each file's header against the schema, but cannot do so once it has renamed a column.
    if has_generated_names := _has_generated_column_names(schema.names):
        _validate_headers_match(read(schema, header=False), path)
    records = union_all(
        _with_file_column(df, file_column)
        for df in read(schema, enforceSchema=has_generated_names)
    )
    if multi_line or not schema:
        return records
    lines = spark.read.text(location, recursiveFileLookup=True)
    return records.union(_find_whitespace_records(lines, len(schema), file_column))


def _group_files_by_line_ending(
    spark: SparkSession, location: str, line_ending: str | None
) -> dict[str, list[str]]:
    """Group input paths by line ending, detected from the first bytes of each file.

    When Spark's parser auto-detects the line ending, it also rewrites it inside quoted fields. An explicit
    ``line_ending`` is validated on one file only, since the read tasks compare all other headers with that file's.
    """

    def detect_line_ending(file: str) -> str:
        match = _FIRST_LINE_ENDING.match(
            StoragePath(spark, file).head(_MAX_HEADER_BYTES)
        )
        return match[1].decode() if match else line_ending or "\n"

    files = sorted(
        map(unquote, spark.read.text(location, recursiveFileLookup=True).inputFiles())
    )
    if line_ending:
        # A bare CR cannot be enforced, because it also terminates the header of a CRLF file.
        if line_ending not in ("\n", "\r\n"):
            raise ValueError("only LF or CRLF can be declared as the line ending")
        sample_file = next(
            (file for file in files if StoragePath(spark, file).head(1)), None
        )
        if sample_file and detect_line_ending(sample_file) != line_ending:
            raise ValueError(
                f"the header of {sample_file} does not end in {line_ending!r}"
            )
        return {line_ending: [location]}
    paths_by_ending = defaultdict(list)
    for file, ending in zip(files, run_concurrently(spark, detect_line_ending, files)):
        paths_by_ending[ending].append(re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", file))
    return (
        paths_by_ending
        if len(paths_by_ending) > 1
        else {next(iter(paths_by_ending), "\n"): [location]}
    )


def _has_generated_column_names(names: Sequence[str]) -> bool:
    prefix_counts = Counter(
        name.lower().removesuffix(str(i))
        for i, name in enumerate(names)
        if name.endswith(str(i))
    )
    return "_c" in prefix_counts or any(count > 1 for count in prefix_counts.values())


def _validate_headers_match(dfs: Iterator[DataFrame], path: str) -> None:
    indexed_df = union_all(
        df.select(
            df.metadataColumn("_metadata")["file_path"],
            F.struct("*"),
            F.monotonically_increasing_id(),
        ).toDF("file", "row", "n")
        for df in dfs
    )
    headers = (
        indexed_df.groupBy("file")
        .agg(F.min_by("row", "n").alias("header"))
        .select("header")
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise ValueError(
            f"the files of {path} differ in their header: {[tuple(row.header) for row in headers]}"
        )


def _find_whitespace_records(
    lines: DataFrame, n_fields: int, file_column: str | None
) -> DataFrame:
    """Recover the whitespace-only records Spark's single-line parser skips, and fail on fields it would split."""
    line = F.col("value")
    error = F.raise_error(
        F.concat(
            F.lit("a field spans lines, so multi_line must be on for "), source_file()
        )
    )
    is_skipped = F.when(
        line.contains('"') & line.rlike(_UNCLOSED_FIELD), error
    ).otherwise(line.rlike(r"\A[\x00- ]++\z"))
    padding = [F.lit(None)] * (n_fields - 1)
    return lines.filter(is_skipped).select(
        line, *padding, *([source_file()] if file_column else [])
    )


def scan_csv_inferred(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read CSV with a header, inferring the narrowest type that fits all values of each column."""
    raw_df = scan_csv_raw(spark, path, **options)
    return cast_columns(raw_df, infer_types(raw_df))


def scan_ndjson_raw(
    spark: SparkSession,
    path: str,
    expected: Sequence[str] = (),
    file_column: str | None = None,
) -> DataFrame:
    """Read NDJSON, inferring the fields from all lines and keeping primitives as strings.

    The ``expected`` fields come first, even if absent from the data. Nested structure is preserved. Field names are
    case-sensitive, and one that differs from an earlier name only in case gets an underscore suffix. Lines that are not
    exactly one complete object are kept verbatim in ``_corrupt_record``, which is included only if expected or needed.
    """
    line = F.col("value")
    lines = scan_lines(spark, path, file_column)
    variant_df = lines.filter(~is_blank(line)).select(as_variant(line).alias("fields"))
    schema_ddl, has_corrupt = variant_df.agg(
        F.schema_of_variant_agg("fields"), F.some(F.isnull("fields"))
    ).first()
    expected_names = [name for name in expected if name != CORRUPT_RECORD]
    extra_fields = [
        field
        for field in to_string_schema(schema_ddl)
        if field.name not in expected_names
    ]
    parsed_df = parse_json_lines(
        lines, StructType([*_build_string_schema(expected_names), *extra_fields])
    )
    return (
        parsed_df
        if has_corrupt or CORRUPT_RECORD in expected
        else parsed_df.drop(CORRUPT_RECORD)
    )


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _with_file_column(df: DataFrame, name: str | None) -> DataFrame:
    if not name:
        return df
    with_path_df = df.withColumn(name, df.metadataColumn("_metadata")["file_path"])
    return with_path_df.withColumn(name, source_file(identifier(name)))


def scan_lines(
    spark: SparkSession, path: str, file_column: str | None = None
) -> DataFrame:
    """Read text files as one row per line, in the column ``value``. LF is the only line separator."""
    lines = spark.read.text(
        resolve_read_path(spark, path), lineSep="\n", recursiveFileLookup=True
    )
    return _with_file_column(lines, file_column)


def parse_json_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``value`` into the fields of ``schema`` and ``_corrupt_record``, skipping blank lines.

    Stricter than Spark's JSON reader: a line that is not exactly one complete object is kept verbatim as corrupt, with
    null fields. A field whose name collides with another column gets an underscore suffix. Supports streaming input.
    """
    line = F.col("value")
    passthrough_columns = lines.drop("value").columns
    parsed_df = lines.filter(~is_blank(line)).withColumn(
        "_object", parse_object(line, schema)
    )
    *field_refs, syntax_error = (
        f"_object.{identifier(name)}"
        for name in parsed_df.schema["_object"].dataType.names
    )
    flagged_df = parsed_df.withColumn(
        "_intact", is_single_object(line) & F.expr(syntax_error).isNull()
    )
    reserved = [CORRUPT_RECORD, *passthrough_columns]
    names = disambiguate_field_names(
        _build_string_schema([*reserved, *schema.names])
    ).names[len(reserved) :]
    fields = [
        f"if(_intact, {field}, NULL) AS {identifier(name)}"
        for field, name in zip(field_refs, names)
    ]
    return flagged_df.selectExpr(
        *fields,
        f"if(_intact, NULL, value) AS {CORRUPT_RECORD}",
        *map(identifier, passthrough_columns),
    )


def write_csv(df: DataFrame, path: str, **options: object) -> int:
    """Overwrite the CSV folder at ``path``, preserving whitespace, and return the row count."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    write_options = {
        **CSV_DIALECT,
        **whitespace_options,
        "maxRecordsPerFile": MAX_ROWS_PER_CSV_FILE,
        **options,
    }
    return write_version(df, path, "csv", **write_options)


def write_ndjson(df: DataFrame, path: str) -> int:
    """Overwrite the NDJSON folder at ``path``, writing null fields explicitly, and return the row count."""
    return write_version(df, path, "json", ignoreNullFields=False)


def csv_to_ndjson(spark: SparkSession, source: str, target: str) -> int:
    """Convert CSV to splittable NDJSON. Values remain strings, so ``010`` and ``NA`` are preserved."""
    return write_ndjson(scan_csv_raw(spark, source), target)


def unpack_files(
    records: DataFrame,
    folder: str,
    header: str | None = None,
    part_bytes: int = TARGET_PART_BYTES,
) -> None:
    """Reconstruct the source text files in a new folder from rows of ``file_name, position, text``.

    A file of any size is written in parallel, as parts of about ``part_bytes`` under ``file=<name>/``, each
    starting with ``header``. ``source_file`` recovers the original file name when the folder is read.
    """
    n_parts = F.ceil(F.sum(F.octet_length("text") + 1) / part_bytes)
    part_counts = materialize(
        records.groupBy("file_name").agg(n_parts.alias("n_parts"))
    )
    lines = skew_safe_join(records, part_counts, ["file_name"]).select(
        F.col("file_name").alias("file"),
        F.pmod(F.xxhash64("position"), "n_parts").alias("part"),
        "position",
        "text",
    )
    if header is not None:
        part_ids = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        lines = lines.union(
            part_counts.select("file_name", part_ids, F.lit(None), F.lit(header))
        )
    sorted_df = lines.repartition("file", "part").sortWithinPartitions(
        "file", "part", F.asc_nulls_first("position")
    )
    sorted_df.drop("position").write.partitionBy("file", "part").text(folder)


def source_file(path: str = "_metadata.file_path") -> Column:
    """Return each row's source file name, or the original file name for parts written by ``unpack_files``."""

    def unescape(expr: str) -> str:
        return f"if(contains({expr}, '%'), url_decode(replace({expr}, '+', '%2B')), {expr})"

    name, part_dir, file_dir = (
        f"substring_index(substring_index({path}, '/', -{depth}), '/', 1)"
        for depth in (1, 2, 3)
    )
    # Spark escapes the name twice: once for the partition folder and again when reporting the path as a URI.
    original_name = unescape(unescape(f"substr({file_dir}, {len('file=') + 1})"))
    return F.expr(
        f"if(startswith({part_dir}, 'part=') AND startswith({file_dir}, 'file='), {original_name}, {unescape(name)})"
    )
