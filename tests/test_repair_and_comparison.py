"""Tests that repairs change only unambiguous values and that comparisons detect every difference."""

from datetime import datetime

import pytest
import xxhash

from cupel.marketplace import MARKETPLACE, FORMAT_REPAIRS
from cupel.operators.comparison import compute_checksums
from cupel.operators.repair import propose_repairs, repair_foreign_keys
from cupel.plans.bronze import compare_with_source, ingest_sources
from cupel.plans.investigation import changes_since
from cupel.plans.quarantine import repair_rows
from cupel.sources.tables import SILVER
from cupel.sources.text_tables import TextTables
from tests.shop import RUN_TIME, SHOP, write_files
from tests.support import assert_same_rows, rows, read_extract_rows


@pytest.mark.parametrize(
    ("column", "data_type", "expected"),
    [
        (
            "price",
            "double",
            {
                "12,50": "12.50",
                "$ 5.00": "5.00",
                "1,250": None,
                "$ 1.2.3": None,
                "n/a": None,
            },
        ),
        (
            "product_weight_g",
            "int",
            {"350 g": "350", "4.0": "4", "4.5": None, "2 kg": None, "13cm": None},
        ),
        (
            "order_approved_at",
            "timestamp",
            {"31/12/2023 10:15": "2023-12-31 10:15:00", "12/31/2023 10:15": None},
        ),
    ],
)
def test_only_unambiguous_formats_are_repaired(frame, column, data_type, expected):
    proposals_df = propose_repairs(
        frame(f"{column} string", zip(expected)), {column: data_type}, FORMAT_REPAIRS
    )
    assert dict(rows(proposals_df.select("raw_value", "repaired_value"))) == expected


def test_column_is_marked_repaired_only_if_cast_succeeds(spark, frame):
    items = [
        ("12/31/2023 10:15", "$ 1.2.3", "1,50"),
        ("31/02/2023 10:15", "2", ""),
        ("31/12/2023 10:15", "$ 3", None),
    ]

    def read_table(spec):
        return frame(
            spec.text_schema.toDDL(),
            [(*[None] * 4, *item) for item in items if spec.name == "order_items"],
        )

    repaired_df = repair_rows(TextTables(spark, MARKETPLACE, read_table), "order_items")
    expected = [
        (None, None, 1.5, "freight_value"),
        (None, 2.0, None, None),
        (datetime(2023, 12, 31, 10, 15), 3.0, None, "shipping_limit_date,price"),
    ]
    assert_same_rows(repaired_df.select(repaired_df.columns[4:]), expected)


def test_ambiguous_foreign_key_is_not_repaired(frame):
    parent_df = frame("id string", zip(["a", "a", "b", "B", None]))
    child_df = frame("k string", zip([" A ", "a", " b", "B", "c ", None]))
    assert_same_rows(
        repair_foreign_keys(child_df, "k", parent_df, "id"),
        zip(["a", "a", " b", "B", "c ", None]),
    )


def test_checksums_ignore_only_row_and_column_order(frame):
    base = [("a", "b"), (None, "c")]
    variants = {
        "base": base,
        "reordered": base[::-1],
        "tripled": [*base, base[0], base[0]],
        "shifted": [("ab", ""), (None, "c")],
        "emptied": [("a", "b"), ("", "c")],
        "swapped": [("a", "c"), (None, "b")],
    }
    tables = {
        name: frame("x string, y string", records) for name, records in variants.items()
    }
    checksums = dict(
        rows(
            compute_checksums(
                {**tables, "reordered": tables["reordered"].select("y", "x")}
            ).drop("n_rows")
        )
    )
    assert (
        checksums["base"] == checksums["reordered"]
        and len(set(checksums.values())) == len(variants) - 1
    )


@pytest.mark.query("bronze_checksums")
def test_bronze_checksums_match_source_checksums_computed_without_spark(
    answer, data_dir
):
    def hash_row(row: list[str | None]) -> int:
        seed = 42
        for value in row:
            seed = xxhash.xxh64_intdigest((value is None).to_bytes(4, "little"), seed)
            seed = (
                seed if value is None else xxhash.xxh64_intdigest(value.encode(), seed)
            )
        return seed - 2**64 if seed >= 2**63 else seed

    expected = []
    for spec in MARKETPLACE.tables:
        source_rows = read_extract_rows(
            data_dir, f"raw_{spec.name}", *sorted(spec.columns)
        )
        if spec.landing_format == "csv":
            source_rows = [[value or None for value in row] for row in source_rows]
        expected.append(
            (spec.name, len(source_rows), str(sum(map(hash_row, source_rows))), True)
        )
    assert_same_rows(answer.rows, expected)


def test_reports_bronze_table_that_differs_from_source(spark, lake, tmp_path):
    ingest_sources(
        lake,
        SHOP.tables,
        write_files(tmp_path / "landed", sightings="zip,lat,town\n1,1,a\n"),
        RUN_TIME,
    )
    source = TextTables.from_csv(
        spark, write_files(tmp_path / "sent", sightings="zip,lat,town\n01,1,a\n"), SHOP
    )
    assert rows(
        compare_with_source(lake, source)
        .filter("NOT matches_source")
        .select("table_name")
    ) == [("sightings",)]


def test_version_diff_counts_duplicates_and_ignores_metadata_columns(frame, lake):
    lake.replace(
        SILVER,
        "t",
        frame("v string, _stamp int", [("same", 1), ("gone", 1), (None, 1), (None, 1)]),
    )
    lake.replace(
        SILVER, "t", frame("v string, _stamp int", [("same", 2), ("new", 2), (None, 2)])
    )
    assert_same_rows(
        changes_since(lake, SILVER, "t", 1),
        [("gone", 1, 0), ("new", 0, 1), (None, 2, 1)],
    )
    with pytest.raises(FileNotFoundError, match="no finished version 3"):
        changes_since(lake, SILVER, "t", 3)
