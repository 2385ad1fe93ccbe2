"""A synthetic dataset, separate from the marketplace dataset, with one table for each type of Silver job."""

from datetime import UTC, datetime
from pathlib import Path

from cupel.specs import (
    KeyAggregation,
    Dataset,
    DistributionCheck,
    Lookup,
    TimeOrderCheck,
    ForeignKey,
    TableSpec,
)

RUN_TIME = datetime(2025, 3, 9, 7, 30, tzinfo=UTC)

SHOP = Dataset(
    tables=[
        TableSpec(
            "sightings",
            {"zip": "int", "lat": "double", "town": "string"},
            collapse=KeyAggregation("zip", ["lat"], ["town"], used_by={"sales": "zip"}),
        ),
        TableSpec(
            "goods",
            {"id": "string", "kind": "string", "grams": "int"},
            lookup=Lookup("kinds", "kind", "label"),
        ),
        TableSpec(
            "kinds",
            {"kind": "string", "label": "string"},
            key=["kind"],
            landing_format="json",
        ),
        TableSpec(
            "sales",
            {"id": "string", "zip": "int", "sold": "timestamp", "sent": "timestamp"},
            key=["id"],
            grain=["id", "zip"],
            raw_file="sales_2025.csv",
        ),
    ],
    relations=[ForeignKey("goods", "kind", "kinds", "kind")],
    distributions=[DistributionCheck("kind", "goods", "kind")],
    orderings=[TimeOrderCheck("sent_before_sold", "sales", "sold", "sent")],
    time_ranges=["sales"],
)

_RAW_FILES = {
    "sightings.csv": "zip,lat,town\n01,1.0,b\n1,3.0,a\n2,n/a,c\n",
    "goods.csv": "id,kind,grams,colour\ng1,casa,350 g,red\ng2,jogos,20,\ng3,,,\n",
    "kinds.csv": "kind,label\ncasa,home\n",
    "sales_2025.csv": "id,zip,sold,sent\ns1,1,2025-01-02,2025-01-01 10:00:00.5\ns1,7,2025-01-03,\ns2,,,\n",
}


def write_files(folder: Path, **overrides: str) -> str:
    """Write the raw and landing files to one folder. ``overrides`` maps table names to replacement CSV content."""
    landing_files = {
        "kinds.json": '{"kind":"casa","label":"home"}\n',
        "sales.csv": _RAW_FILES["sales_2025.csv"],
    }
    folder.mkdir(exist_ok=True)
    for name, text in {
        **_RAW_FILES,
        **landing_files,
        **{f"{table}.csv": text for table, text in overrides.items()},
    }.items():
        (folder / name).write_text(text)
    return str(folder)
