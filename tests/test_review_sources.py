"""Tests for consolidating reviews from three sources into one table. The malformed line is synthetic test data."""

import csv
import io
import re
from collections import defaultdict
from contextlib import suppress
from datetime import datetime

import pytest

from cupel.marketplace import ORDER_REVIEWS
from cupel.operators.audit_columns import add_lineage_columns
from cupel.plans.review_sources import (
    SourceReport,
    consolidate_reviews,
    ingest_review_files,
)
from cupel.sources.tables import BRONZE, QUARANTINE, SILVER
from tests.shop import RUN_TIME
from tests.support import assert_same_rows, read_extract_rows
from tests.test_files import REVIEW_FIELDS, read_landing_lines, parse_string_fields


def typed(text: str | None, data_type: str):
    if text is None or data_type == "string":
        return text
    text = text.strip(" \t\r\n")
    if data_type == "int":
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
            else None
        )
    with suppress(ValueError):
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(r"[\d-]{10}([ T][\d:]{8}(\.\d+)?)?", text)
            else None
        )
    return None


@pytest.mark.query("review_sources_consolidation")
def test_keeps_latest_revision_per_review_and_order(answer, data_dir):
    source_rows = [
        (row, "extract") for row in read_extract_rows(data_dir, "raw_order_reviews")
    ]
    for (text,) in read_extract_rows(data_dir, "landing_csv_records", "record_text"):
        records = filter(None, csv.reader(io.StringIO(text, newline="")))
        source_rows += [
            ([field or None for field in fields + [""] * 7], "csv")
            for fields in records
        ]
    json_records = filter(
        None, (parse_string_fields(line) for _, line in read_landing_lines(data_dir))
    )
    source_rows += [(map(fields.get, REVIEW_FIELDS), "json") for fields in json_records]

    revisions = defaultdict(list)
    for raw_values, source in source_rows:
        row = (*map(typed, raw_values, ORDER_REVIEWS.columns.values()), source)
        revisions[row[:2]].append(row)
    expected = []
    for candidates in (rows for key, rows in revisions.items() if None not in key):
        best_rows = candidates
        for column_index, aggregate in [
            (6, max),
            (2, max),
            (3, min),
            (4, min),
            (5, min),
            (7, min),
        ]:
            best_value = aggregate(
                (
                    row[column_index]
                    for row in best_rows
                    if row[column_index] is not None
                ),
                default=None,
            )
            best_rows = [row for row in best_rows if row[column_index] == best_value]
        expected.append((*best_rows[0], len(candidates)))
    assert_same_rows(answer.rows, expected)


def test_every_input_row_is_kept_superseded_or_quarantined(
    frame, lake, tmp_path, caplog
):
    extract_rows = [
        ("r1", order_id, "2", None, None, None, "2025-01-02")
        for order_id in ("o1", "o2")
    ]
    bronze_df = add_lineage_columns(
        frame(ORDER_REVIEWS.text_schema.toDDL(), extract_rows),
        "reviews.json",
        "json",
        RUN_TIME,
    )
    lake.replace(BRONZE, ORDER_REVIEWS.name, bronze_df)
    (tmp_path / "a.csv").write_text(
        f"{','.join(REVIEW_FIELDS)}\nr1,o1,4,,,,2025-01-02\nr1,o2,five\nr2\n"
    )
    (tmp_path / "a.json").write_text(
        '{"review_id":"","order_id":"o1","review_score":3}\n{"order_id":"o1"}\n{"cut\n'
    )
    ingest_review_files(
        lake, str(tmp_path / "a.csv"), str(tmp_path / "a.json"), RUN_TIME
    )

    assert consolidate_reviews(lake, RUN_TIME) == [
        SourceReport("extract", read=2, kept=1, superseded=1, quarantined=0),
        SourceReport("csv", read=3, kept=1, superseded=1, quarantined=1),
        SourceReport("json", read=3, kept=1, superseded=0, quarantined=2),
    ]
    assert "order_reviews.review_score: 1 values are unreadable" in caplog.text
    assert_same_rows(
        lake.read(SILVER, "order_reviews").select(
            *REVIEW_FIELDS[:3], "source", "n_rows"
        ),
        [
            ("r1", "o1", 4, "csv", 2),
            ("r1", "o2", 2, "extract", 2),
            ("", "o1", 3, "json", 1),
        ],
    )
    assert_same_rows(
        lake.read(QUARANTINE, "order_reviews").select(
            "_source_file", "reason", "_corrupt_record"
        ),
        [
            ("a.csv", "no_order_id", None),
            ("a.json", "no_review_id", None),
            ("a.json", "broken_line", '{"cut'),
        ],
    )
