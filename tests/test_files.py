"""Tests for CSV and NDJSON I/O against Python's standard parsers. Malformed records here are synthetic."""

import csv
import gzip
import io
import json
from collections import defaultdict
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from cupel.marketplace import ORDER_ITEMS, ORDER_REVIEWS
from cupel.sources import files
from cupel.sources.storage import StoragePath
from tests.made_up import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, get_final_plan, rows, read_extract_rows

REVIEW_FIELDS = list(ORDER_REVIEWS.columns)


def parse_json_object(line: str, **options) -> dict | None:
    try:
        value = json.loads(line, **options)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_string_fields(line: str) -> dict | None:
    if (fields := parse_json_object(line, parse_int=str, parse_float=str)) is not None:
        return {
            name: json.dumps(value) if isinstance(value, bool) else value
            for name, value in fields.items()
        }
    return None


def read_landing_lines(data_dir: str) -> list[tuple[str, str]]:
    lines = read_extract_rows(data_dir, "landing_json_lines", "file_name", "line_text")
    return [(file, line) for file, line in lines if line.strip(" ")]


def test_csv_round_trip_changes_only_empty_strings(spark, frame, tmp_path):
    records = [
        (a, b)
        for text in EDGE_CASE_TEXTS
        for a, b in [(text, "x"), ("x", text), (text, text)]
    ]
    assert files.write_csv(frame("a string, b string", records), str(tmp_path)) == len(
        records
    )
    assert_same_rows(
        files.scan_csv_raw(spark, str(tmp_path)),
        [(a or None, b or None) for a, b in records],
    )


def test_ndjson_round_trip_is_lossless(spark, frame, tmp_path):
    records = [(text, None) for text in EDGE_CASE_TEXTS]
    files.write_ndjson(frame("a string, always_null string", records), str(tmp_path))
    assert_same_rows(files.scan_ndjson_raw(spark, str(tmp_path)), records)


def test_ragged_csv_rows_are_padded_or_truncated(spark, tmp_path):
    (tmp_path / "a b.csv").write_bytes(
        b'k,v,z\r\n2,"",020\r\n3,,030\r\n\r\n4,x\r\n5,y,1,extra\r\n'
    )
    expected = [
        ("2", None, "020"),
        ("3", None, "030"),
        ("4", "x", None),
        ("5", "y", "1"),
    ]
    df = files.scan_csv_raw(spark, str(tmp_path / "a b.csv"), file_column="file")
    assert_same_rows(df, [(*row, "a b.csv") for row in expected])


@pytest.mark.parametrize(
    ("ending", "other"), [("\n", "\r\n"), ("\n", "\r"), ("\r\n", "\n"), ("\r\n", "\r")]
)
def test_explicit_line_ending_skips_per_file_detection_and_is_enforced(
    spark, tmp_path, monkeypatch, ending, other
):
    def write_file(name: str, line_ending: str) -> None:
        (tmp_path / name).write_bytes(
            f'k,v{line_ending}1,"x\r\ny"{line_ending}'.encode()
        )

    def spy_head(
        path: StoragePath, n_bytes: int, original_head=StoragePath.head
    ) -> bytes:
        opened_paths.add(str(path))
        return original_head(path, n_bytes)

    opened_paths = set()
    monkeypatch.setattr(StoragePath, "head", spy_head)
    for name in "abc":
        write_file(name, ending)
    assert (
        rows(files.scan_csv_raw(spark, str(tmp_path), line_ending=ending))
        == [("1", "x\r\ny")] * 3
    )
    assert sum(str(tmp_path) in path for path in opened_paths) == 1
    with pytest.raises(ValueError, match="only LF or CRLF"):
        files.scan_csv_raw(spark, str(tmp_path), line_ending="\r")
    write_file("d", other)
    with pytest.raises(ValueError, match="does not end in"):
        files.scan_csv_raw(spark, str(tmp_path / "d"), line_ending=ending)
    with pytest.raises(Exception, match="header"):
        files.scan_csv_raw(spark, str(tmp_path), line_ending=ending).collect()


def test_compressed_files_can_be_selected_by_glob(spark, tmp_path):
    for name in ("2024-01.csv.gz", "2024-02.csv.gz", "2025-01.csv.gz"):
        (tmp_path / name).write_bytes(
            gzip.compress(f'month,note\n{name[:7]},"a\nb"\n'.encode())
        )
    assert_same_rows(
        files.scan_csv_raw(spark, f"{tmp_path}/2024-*"),
        [("2024-01", "a\nb"), ("2024-02", "a\nb")],
    )


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("headers", [("k,v", "v,k"), (",v", "v,")])
def test_csv_files_with_different_headers_fail_instead_of_shifting_columns(
    spark, tmp_path, headers, multi_line
):
    for index, header in enumerate(headers):
        (tmp_path / f"{index}.csv").write_text(f"{header}\n1,x\n")
    with pytest.raises(Exception, match="header"):
        files.scan_csv_raw(spark, str(tmp_path), multi_line=multi_line).collect()


@pytest.mark.parametrize("multi_line", [True, False])
def test_single_line_records_parse_identically_with_and_without_file_splits(
    spark, tmp_path, multi_line
):
    texts = [
        text for text in EDGE_CASE_TEXTS[:-1] if not {"\r", "\n"} & set(text or "")
    ]
    records = [
        *product([text for text in texts if text != "\ufeffmark"], texts),
        ("a", "b"),
    ]
    for name, ending in {"lf.csv": "\n", "crlf.csv": "\r\n"}.items():
        csv.writer(buffer := io.StringIO(), lineterminator=ending).writerows(
            [(), ("a", "b"), *records, (), ("   ",)]
        )
        (tmp_path / name).write_bytes(f'{buffer.getvalue()}5" disk,x'.encode())
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "2000")

    df = files.scan_csv_raw(
        small_split_session, str(tmp_path), file_column="file", multi_line=multi_line
    )
    expected = [
        *((a or None, b or None) for a, b in records),
        ("   ", None),
        ('5" disk', "x"),
    ]
    assert_same_rows(
        df, [(*row, name) for row in expected for name in ("lf.csv", "crlf.csv")]
    )
    n_tasks = df.select(F.spark_partition_id()).distinct().count()
    assert n_tasks == 2 if multi_line else n_tasks > 8
    assert "Exchange" not in get_final_plan(df)


@pytest.mark.parametrize(
    ("ending", "inner"), list(product(["\n", "\r\n"], ["\n", "\r\n", "\r"]))
)
def test_quoted_line_breaks_require_multi_line_mode(spark, tmp_path, ending, inner):
    (tmp_path / "a.csv").write_bytes(
        f'{ending}a,b{ending}"x{inner}y","z{inner}"{ending}1,2{ending}'.encode()
    )
    assert_same_rows(
        files.scan_csv_raw(spark, str(tmp_path)),
        [(f"x{inner}y", f"z{inner}"), ("1", "2")],
    )
    with pytest.raises(Exception, match="spans lines"):
        files.scan_csv_raw(spark, str(tmp_path), multi_line=False).collect()


@pytest.mark.parametrize("multi_line", [True, False])
def test_blank_and_duplicate_column_names_get_index_suffix(spark, tmp_path, multi_line):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(",_metadata,note,Note\n0,1,2,3\n")
    df = files.scan_csv_raw(
        spark, str(tmp_path), file_column="file", multi_line=multi_line
    )
    assert df.columns == ["_c0", "_metadata", "note2", "Note3", "file"]
    assert_same_rows(df, [(*"0123", "a.csv"), (*"0123", "b.csv")])


def test_line_ending_is_detected_per_file(spark, tmp_path):
    endings = {"a 100%.csv": "\n", "b*.csv": "\r\n", "c [1].csv": "\r"}
    for name, ending in endings.items():
        (tmp_path / name).write_bytes(f'"a","b"{ending}"x\r\ny\nz",2{ending}'.encode())
    df = files.scan_csv_raw(spark, str(tmp_path), file_column="file")
    assert_same_rows(df, [("x\r\ny\nz", "2", name) for name in endings])


def test_schema_inference_picks_narrowest_lossless_type(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "zip,big,a.b,time,mixed,late,none\n01037,1,1,2024-01-02 03:04:05,1,1,\n7,4294967296,4.0,,2024-01-02,n/a,\n"
    )
    df = files.scan_csv_inferred(spark, str(tmp_path))
    assert [t for _, t in df.dtypes] == [
        "int",
        "bigint",
        "double",
        "timestamp_ntz",
        "string",
        "string",
        "string",
    ]
    assert (1037, 1, 1.0, datetime(2024, 1, 2, 3, 4, 5), "1", "1", None) in rows(df)


def test_schema_inference_keeps_integers_as_strings_if_double_loses_precision(
    spark, tmp_path
):
    records = [
        (str(10**22 + 1), str(2**53 + 1), str(2**53 + 1)),
        (str(10**22 + 2), "0.5", "1"),
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join(["id,mixed,whole", *map(",".join, records)])
    )
    assert_same_rows(
        files.scan_csv_inferred(spark, str(tmp_path)),
        [(a, b, int(c)) for a, b, c in records],
    )


def test_csv_to_ndjson_preserves_raw_strings_nulls_and_unicode(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b,c,d\n010,NA,,ação\n", encoding="utf-8")
    assert (
        files.csv_to_ndjson(spark, str(tmp_path / "in.csv"), str(tmp_path / "out")) == 1
    )
    output = "".join(
        file.read_text(encoding="utf-8") for file in tmp_path.glob("out/*/part-*")
    )
    assert output == '{"a":"010","b":"NA","c":null,"d":"ação"}\n'


def test_ndjson_preserves_nested_types_and_corrupt_records(spark, tmp_path):
    malformed = [
        '{"z":"cut',
        '{"z":"whole","a":',
        "not json",
        "42",
        '"text"',
        "null",
        "true",
        "{",
    ]
    (tmp_path / "a.json").write_text(
        "\n".join(['{"z":4.0,"a":true,"o":{"n":1},"t":[1,2]}', "", "  ", *malformed])
    )
    df = files.scan_ndjson_raw(spark, str(tmp_path), expected=["z", "absent"])
    assert df.columns[:2] == ["z", "absent"]
    assert_same_rows(
        df.select("z", "a", "o.n", "t", "_corrupt_record"),
        [
            ("4.0", "true", "1", ["1", "2"], None),
            *((None, None, None, None, line) for line in malformed),
        ],
    )


def test_fields_that_differ_only_in_case_are_preserved(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"ID":"a","id":"b","o":[{"N":1,"n":2}]}\n{"Id":"c"}\n'
    )
    df = files.scan_ndjson_raw(spark, str(tmp_path), expected=["id"])
    assert df.columns[:3] == ["id", "ID_", "Id__"]
    expected = [("b", "a", None, ["1"], ["2"]), (None, None, "c", None, None)]
    assert_same_rows(df.select("id", "ID_", "Id__", "o.N", "o.n_"), expected)


@pytest.mark.parametrize("others", [[], ['{"x":1,"X":2}']])
def test_json_lines_are_parsed_independently(spark, tmp_path, others):
    malformed = ['{"id":"a"}{"id":"b"}', "\t", "[]"]
    (tmp_path / "a.json").write_text("\n".join([*malformed, '{"id":"c"}', *others]))
    df = files.scan_ndjson_raw(spark, str(tmp_path)).select("id", "_corrupt_record")
    assert_same_rows(
        df,
        [
            *((None, line) for line in malformed),
            ("c", None),
            *[(None, None)] * len(others),
        ],
    )


@pytest.mark.parametrize(
    "broken", ["{'a':'1'}", '{"a":"raw\ttab"}', '{"a":01}', '{"a":NaN}']
)
def test_non_standard_json_is_kept_as_corrupt_record(spark, tmp_path, broken):
    (tmp_path / "a.json").write_text(f'{{"a":"1"}}\n{broken}')
    assert_same_rows(
        files.scan_ndjson_raw(spark, str(tmp_path)), [("1", None), (None, broken)]
    )


def test_fields_with_special_or_reserved_names_are_preserved(spark, tmp_path):
    names = [
        "",
        "OBJECT<`a`.b",
        "_corrupt_record",
        "_metadata",
        "file",
        "userId",
        "userid",
        "value",
    ]
    lines = [
        *(json.dumps({name: name}) for name in names),
        '{"twice":"twice","twice":"twice"}',
    ]
    (tmp_path / "a.json").write_text("\n".join(lines))
    df = files.scan_ndjson_raw(spark, str(tmp_path), file_column="file")
    actual = {
        value: name
        for row in df.collect()
        for name, value in row.asDict().items()
        if value is not None
    }
    renamed = {
        "_corrupt_record": "_corrupt_record_",
        "file": "file_",
        "userid": "userid_",
        "a.json": "file",
    }
    assert actual == {name: name for name in [*names, "twice"]} | renamed


def test_json_line_must_be_exactly_one_object(frame):
    malformed = [
        '{"a":"1"} x',
        '{"a":"1"}{"a":"2"}',
        '{"a":"1"},{"a":"2"}',
        '[{"a":"1"}]',
        "{'a':'1'}",
        "null",
        "\t",
    ]
    lines_df = frame("value string", zip([*malformed, ' {"a":1} ', "", "  "]))
    parsed_df = files.parse_json_lines(lines_df, frame("a string", []).schema)
    assert_same_rows(parsed_df, [("1", None), *((None, line) for line in malformed)])


@pytest.mark.parametrize(
    ("write", "scan"),
    [
        (files.write_csv, files.scan_csv_raw),
        (files.write_ndjson, files.scan_ndjson_raw),
    ],
)
def test_scan_rejects_unversioned_file_in_versioned_directory(
    spark, frame, tmp_path, write, scan
):
    write(frame("a string", [("written",)]), str(tmp_path))
    (tmp_path / "_notes").write_text("hidden from every reader")
    assert rows(scan(spark, str(tmp_path))) == [("written",)]
    (tmp_path / "late delivery").write_text("a\ndelivered\n")
    with pytest.raises(ValueError, match="late delivery"):
        scan(spark, str(tmp_path))


def test_large_file_is_unpacked_in_parts_and_keeps_source_name(spark, frame, tmp_path):
    records_df = frame(
        "file_name string, position long, text string",
        [("a/b 1%.csv", n, str(n)) for n in range(200)],
    )
    files.unpack_files(records_df, str(tmp_path / "out"), header="n", part_bytes=200)
    assert len(list(tmp_path.glob("out/*/part=*"))) == 4
    result_df = files.scan_csv_raw(spark, str(tmp_path / "out"), file_column="file")
    assert_same_rows(result_df, [(str(n), "a/b 1%.csv") for n in range(200)])


@pytest.mark.query("csv_raw_read")
def test_monthly_csv_files(answer, data_dir):
    expected = []
    for file, text in read_extract_rows(
        data_dir, "landing_csv_records", "file_name", "record_text"
    ):
        for fields in filter(None, csv.reader(io.StringIO(text, newline=""))):
            expected.append((*[field or None for field in fields + [""] * 7][:7], file))
    assert_same_rows(answer.rows, expected)


@pytest.mark.query("items_with_inferred_types")
def test_inferred_types_preserve_order_item_values(answer, data_dir):
    converters = {
        "int": int,
        "double": float,
        "timestamp_ntz": datetime.fromisoformat,
        "string": str,
    }
    casts = [converters[answer.types[name]] for name in ORDER_ITEMS.columns]
    items = read_extract_rows(data_dir, "raw_order_items")
    assert_same_rows(
        answer.rows,
        [
            [cast(text) if text else None for cast, text in zip(casts, row)]
            for row in items
        ],
    )


@pytest.mark.query("ndjson_raw_read")
def test_monthly_ndjson_files(answer, data_dir):
    expected = []
    for file, line in read_landing_lines(data_dir):
        fields = parse_string_fields(line)
        values = map((fields or {}).get, [*REVIEW_FIELDS, "verified", "helpful_votes"])
        expected.append((*values, line if fields is None else None, file))
    assert_same_rows(answer.rows, expected)


@pytest.mark.query("ndjson_field_drift")
def test_field_drift(answer, data_dir):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    field_files = defaultdict(list)
    for file, line in read_landing_lines(data_dir):
        for name, value in (parse_json_object(line) or {}).items():
            field_files[name, json_types.get(type(value), "null")].append(file)
    expected = [
        (*field, len(names), len(set(names)), min(names), max(names))
        for field, names in field_files.items()
    ]
    assert_same_rows(answer.rows, expected)


@pytest.mark.query("stream_bronze_ingest")
def test_streamed_records_are_stored_or_quarantined_exactly_once(answer, data_dir):
    records_by_file = defaultdict(list)
    for file, line in read_landing_lines(data_dir):
        records_by_file[file].append(parse_string_fields(line))
    expected = []
    for file, records in records_by_file.items():
        valid_records = [fields for fields in records if fields is not None]
        review_ids = {fields.get("review_id") for fields in valid_records} - {None}
        n_chars = sum(
            len(fields.get("review_comment_message") or "") for fields in valid_records
        )
        expected.append(
            (
                file,
                len(valid_records),
                len(records) - len(valid_records),
                len(review_ids),
                n_chars,
            )
        )
    assert_same_rows(answer.rows, expected)


@pytest.mark.query("silver_reviews_rejected_reload")
def test_review_reload_is_accepted_only_with_unique_keys(answer, data_dir):
    initial_keys = read_extract_rows(
        data_dir, "raw_order_reviews", "review_id", "order_id"
    )
    landed = [
        fields
        for _, line in read_landing_lines(data_dir)
        if (fields := parse_string_fields(line)) is not None
    ]
    reload_keys = initial_keys + [
        (fields.get("review_id"), fields.get("order_id")) for fields in landed
    ]
    expected, n_stored = [], 0
    for load_no, keys in enumerate([initial_keys, reload_keys], start=1):
        accepted = len(keys) == len(set(keys))
        n_stored = len(keys) if accepted else n_stored
        expected.append((load_no, len(keys), len(set(keys)), accepted, n_stored))
    assert_same_rows(answer.rows, expected)
