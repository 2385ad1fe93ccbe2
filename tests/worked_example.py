"""A synthetic extract small enough to verify by hand, with a tie, null or boundary value in nearly every row."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cupel.marketplace import MARKETPLACE
from tests.made_up import write_extract

# Fields are pipe-delimited. Empty or missing fields are null.
_TABLES = {
    "geolocation": """
        1|0|0|Alpha |AA
        1|0|0|alpha|aa
        1|0|0|beta|aa
        1|0|0|beta|aa
        1|91|0||aa
        1|n/a|0|beta
        02|0|2|gamma|bb
        2|0|2|gamma|bb
        2|0|5|gamma|bb
        3|0|10
        3|0|10.8
        4|90|180
        |200|0""",
    "customers": """
        c1|u1|1|ALPHA|AA
        c1|u1|1|ALPHA|AA
        c2|u1|2|delta|BB
        c2|u1|2|gamma|CC
        c3|u1|n/a|alpha|AA
        c4|u2|3|x|AA
        |u2|1||AA
        c5||1|alpha|AA""",
    "sellers": """
        s1|1|alpha|AA
        s2|9|x|ZZ""",
    "orders": """
        o1|c1|delivered|2024-01-31 12:00:00||2024-02-02|2024-02-03 12:00:00|2024-02-03
        o1|c1|shipped|2024-02-01||2024-02-05
        o2|c1|delivered|2024-01-10|||2024-01-10|2024-01-09 23:59:59
        o3|c2|delivered|2024-02-10||2024-02-11|2024-02-09
        o4|c3||2024-03-01|||2024-03-05
        o5|nobody|created|2024-01-01|||2024-01-02|2024-01-01
        o6|c4|created|n/a
        |c1|created|2023-01-01|||2023-01-02""",
    "products": """
        p1|casa
        p1|jogos
        p2|raro""",
    "category_translation": """
        casa|house
        casa|home
        jogos|games""",
    "order_items": """
        o1|1|p1|s1|2024-02-02|10|1
        o1|1|p1|s1|2024-02-02|10|1
        o1|01|p1|s1|2024-02-01 23:59:59|10|1
        o2|1|p2|s2||-5|0.005
        o3|1|p1|s1||40|n/a
        o3|2|p1|s2|2024-02-10|40.01|2
        lost|1|p1|s1||2.49|3
        |1|p1|||2.5""",
    "order_payments": """
        o1|1|card|1|12.00
        o1|1|card|1|12.00
        o1|1|card|1|10.01
        o2|1|card|1|n/a
        o3|1|card|1|81.99
        o4|1|card|1|7
        |1|card|1|1""",
    "order_reviews": """
        r1|o1|5||||2024-02-05
        r1|o1|5||||2024-02-05
        r2|o1|2||||2024-02-05
        r0|o1|9
        r3|o2|9
        r1|o3|||||2024-02-05
        r1|o3|3||||2024-02-05
        |o3|5||||2024-02-05
        r4||1
        r5|lost|1||||2024-01-01""",
}


def write_worked_example(folder: Path) -> str:
    write_extract(folder, empty=True)
    for name, text in _TABLES.items():
        schema = pa.schema(dict.fromkeys(MARKETPLACE[name].columns, "string"))
        lines = (line.strip().split("|") for line in text.strip().splitlines())
        records = [
            {column: field for column, field in zip(schema.names, fields) if field}
            for fields in lines
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"raw_{name}.parquet"
        )
    return str(folder)
