"""Generate a small test extract of mostly edge-case rows. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cupel.marketplace import MARKETPLACE, ORDER_REVIEWS, ORDERS
from cupel.specs import TableSpec

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  padded ",
        "\ttab\t",
        "NA",
        "null",
        "010",
        "a||b",
        "<<NULL>>",
        "# no comment",
        "${HOME}",
    ),
    *(
        "a,b",
        '"',
        '""',
        '"quoted"',
        'say "hi", twice',
        ' "late quote',
        "it's",
        "back\\slash",
        "end\\",
        '\\"',
    ),
    *("two\nlines", "two\r\nlines", "lone\rreturn", "\n", "end\r", "blank\n\nline"),
    *(
        "são",
        "sa\u0303o",
        "\ufeffmark",
        "\uff5e",
        "😀",
        "line\u2028separator",
        "long " * 6000,
    ),
]
_EDGE_CASE_VALUES = {
    "int": [
        None,
        "",
        " 2 ",
        "\t3\r\n",
        "+1",
        "01",
        "0",
        "-1",
        "4.0",
        "350 g",
        "n/a",
        "٣",
        "2147483647",
        "2147483648",
    ],
    "double": [
        None,
        "",
        " 7.5 ",
        "1e2",
        ".5",
        "5.",
        "0",
        "-3.25",
        "0.005",
        "1.005",
        "12,50",
        "$ 5.00",
        "n/a",
        "9900",
    ],
    "timestamp": [
        *(
            None,
            "",
            "n/a",
            "31/12/2023 10:15",
            "2023-02-30 10:00:00",
            "2024-01-01 24:00:00",
            "2024-06-30",
        ),
        *(
            " 2024-07-01T00:00:00 ",
            "2024-03-10 02:30:00",
            "2024-11-03 01:30:00.25",
            "2024-06-30 23:59:59.999999",
        ),
    ],
}
_LABELS = {
    "city": [
        "são paulo",
        "SÃO PAULO",
        "sa\u0303o  paulo ",
        "sao paolo",
        "rio",
        "ria",
        "",
        " ",
        "belo horizonte",
        None,
    ],
    "state": ["SP", "sp", " SP", "NA", "RJ", "", None],
    "category_name": [
        "casa",
        "CASA",
        " casa",
        "jogos",
        "livros",
        "moda",
        "unknown",
        "",
        None,
    ],
    "english": ["home", "games", "unknown", "", None],
    "status": ["delivered", "Delivered", " shipped", "shipped", "canceled", "", None],
    "type": ["card", "voucher", "", None],
    "title": EDGE_CASE_TEXTS[:-1],
    "message": EDGE_CASE_TEXTS,
}
_ID_COUNTS = {
    "order": 60,
    "customer": 50,
    "customer_unique": 20,
    "product": 25,
    "seller": 10,
    "review": 70,
}
_ROW_COUNTS = {
    "category_translation": 8,
    "sellers": 16,
    "products": 60,
    "order_items": 240,
    "geolocation": 400,
}
_FILE_NAMES = ["reviews_2024-01", "reviews 2024+02 (100%)", "_avaliações=3"]
_MALFORMED_JSON_LINES = [
    "",
    "   ",
    "not json",
    '{"review_id": "r1", "review_score": 4',
    "42",
    '"text"',
    "null",
    "{",
    "true",
]
_START = datetime(2024, 5, 1)


class _DataGenerator(random.Random):
    def value(self, column: str, data_type: str) -> str | None:
        if data_type != "string":
            return (
                self.choice(_EDGE_CASE_VALUES[data_type])
                if self.random() < 0.25
                else self._plain(column, data_type)
            )
        for suffix, labels in _LABELS.items():
            if column.endswith(suffix):
                return self.choice(labels)
        # Simulate key skew: about a third of the rows share one ID.
        key = f"{column[0]}{0 if self.random() < 1 / 3 else self.randrange(_ID_COUNTS[column.removesuffix('_id')])}"
        return (
            self.choice([None, "", key.upper(), f" {key} ", "o1"])
            if self.random() < 0.15
            else key
        )

    def _plain(self, column: str, data_type: str) -> str:
        if data_type == "timestamp":
            return str(_START + timedelta(seconds=self.randrange(100 * 86_400)))
        if column.endswith("prefix"):
            return self.choice(
                [
                    "01024",
                    "01024",
                    "1024",
                    "01030",
                    f"{self.randrange(1000, 4000, 53):05d}",
                ]
            )
        if column.endswith(("lat", "lng")):
            return f"{self.gauss(-20, 0.3):.6f}"
        return (
            str(self.randint(1, 6))
            if data_type == "int"
            else f"{self.uniform(10, 60):.2f}"
        )

    def rows(self, spec: TableSpec, count: int) -> list[tuple]:
        records = [
            tuple(self.value(*column) for column in spec.columns.items())
            for _ in range(count)
        ]
        return [
            *records,
            *self.choices(records, k=count // 8),
            (None,) * len(spec.columns),
            ("",) * len(spec.columns),
        ]

    def updates(self) -> list[tuple]:
        offsets = [0, 0, 1, 59, 60, 61, 3600, 86_399, 86_400, 200_000]
        events = [
            (_START + timedelta(seconds=self.choice(offsets)), *row)
            for row in self.rows(ORDERS, 150)
        ]
        events += self.choices(events, k=30)
        delays = [
            timedelta(0),
            timedelta(days=1),
            timedelta(days=1, microseconds=1),
            timedelta(days=9),
        ]
        return [
            (index, row[0] + self.choice(delays), *row)
            for index, row in enumerate(events)
        ]

    def csv_records(self) -> list[str]:
        records = ["", ",".join(ORDER_REVIEWS.columns), '"",""', "r1"]
        for row in self.rows(ORDER_REVIEWS, 80):
            fields = self.choice([row, row, row[:4], (*row, "extra")])
            csv.writer(
                buffer := io.StringIO(),
                quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            ).writerow(fields)
            records.append(buffer.getvalue().removesuffix("\r\n"))
        return records

    def json_lines(self) -> list[str]:
        extras = [
            *(
                {},
                {"verified": True},
                {"verified": False, "helpful_votes": 3},
                {"helpful_votes": "3"},
            ),
            *(
                {"review_score": 4.0},
                {"review_score": 5},
                {"device": {"os": 1}},
                {"tags": ["a", 2]},
                {"Tags": None},
            ),
            {"Review_ID": "other case"},
        ]
        lines = [
            *_MALFORMED_JSON_LINES,
            "{}",
            ' {"review_score": 1.50, "helpful_votes": 1e3} ',
        ]
        for row in self.rows(ORDER_REVIEWS, 80):
            fields = {
                name: value
                for name, value in zip(ORDER_REVIEWS.columns, row)
                if self.random() < 0.9
            }
            lines.append(
                json.dumps(
                    {**fields, **self.choice(extras)}, ensure_ascii=self.random() < 0.5
                )
            )
        return lines

    def filed(self, texts: list[str], extension: str) -> list[tuple]:
        return [
            (index, f"{self.choice(_FILE_NAMES)}.{extension}", text)
            for index, text in enumerate(texts)
        ]


def write_extract(folder: Path, empty: bool = False, seed: int = 1) -> str:
    """Write every extract table as Parquet with edge-case rows, or with no rows if ``empty`` is set."""
    generator = _DataGenerator(seed)

    def write_table(table: str, columns: dict[str, str], rows: list[tuple]) -> None:
        records = [] if empty else [dict(zip(columns, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{table}.parquet",
        )

    for spec in MARKETPLACE.tables:
        rows = generator.rows(spec, _ROW_COUNTS.get(spec.name, 120))
        write_table(f"raw_{spec.name}", dict.fromkeys(spec.columns, "string"), rows)
    metadata_columns = {
        "update_id": "int64",
        "received_at": "timestamp[us]",
        "extracted_at": "timestamp[us]",
    }
    write_table(
        "raw_order_updates",
        metadata_columns | dict.fromkeys(ORDERS.columns, "string"),
        generator.updates(),
    )
    records = generator.filed(generator.csv_records(), "csv")
    lines = generator.filed(generator.json_lines(), "json")
    write_table(
        "landing_csv_records",
        {"record_id": "int64", "file_name": "string", "record_text": "string"},
        records,
    )
    write_table(
        "landing_json_lines",
        {"line_id": "int64", "file_name": "string", "line_text": "string"},
        lines,
    )
    return str(folder)
