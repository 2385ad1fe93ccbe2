"""Dataset specifications: tables, their keys, and how each table is transformed and profiled.

The ingestion, transformation and profiling jobs get all of their dataset metadata from these classes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql.types import StringType, StructField, StructType

LANDING_FORMATS = ("csv", "json")


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key: values of ``child.column`` should exist in ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Lookup:
    """Add ``column`` from another Silver table using the join key ``on``, then fill nulls in both with ``default``."""

    table: str
    on: str
    column: str
    default: str = "unknown"


@dataclass(frozen=True)
class KeyAggregation:
    """Aggregate a table to one row per ``key``: the mean of each ``means`` column and the most frequent ``modes`` tuple.

    ``used_by`` maps each table that references the key to its foreign key column, for the coverage report.
    """

    key: str
    means: Sequence[str]
    modes: Sequence[str]
    used_by: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class NormalizationRule:
    """A known alternative format for a value. Text that fully matches ``pattern`` is normalized to ``replacement``."""

    name: str
    pattern: str
    replacement: str = "$1"


@dataclass(frozen=True)
class TableSpec:
    """The specification of a source table.

    ``columns`` maps each column, in file order, to its Silver type. ``key`` is the declared key, which is
    only profiled; ``grain`` is a key that the Silver job enforces. ``raw_file`` and ``landing_file`` default
    to the table's name plus an extension. Disable ``multi_line`` if no field in the table's CSV files spans lines,
    so that large files can be split across tasks. If it stays enabled and there are very many files, set
    ``line_ending`` to avoid opening each file before the job starts.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    landing_format: str = "csv"
    raw_file: str = ""
    landing_file: str = ""
    multi_line: bool = True
    grain: Sequence[str] = ()
    lookup: Lookup | None = None
    collapse: KeyAggregation | None = None
    line_ending: str | None = None

    def __post_init__(self) -> None:
        if self.landing_format not in LANDING_FORMATS:
            raise ValueError(
                f"{self.name}: landing_format must be one of {LANDING_FORMATS}"
            )
        if sum(map(bool, (self.grain, self.lookup, self.collapse))) > 1:
            raise ValueError(
                f"{self.name}: give at most one of grain, lookup and collapse"
            )
        if undeclared := {*self.key, *self.grain} - set(self.columns):
            raise ValueError(
                f"{self.name}: undeclared key columns {sorted(undeclared)}"
            )
        object.__setattr__(self, "raw_file", self.raw_file or f"{self.name}.csv")
        object.__setattr__(
            self,
            "landing_file",
            self.landing_file or f"{self.name}.{self.landing_format}",
        )

    @property
    def types(self) -> dict[str, str]:
        """The columns that Silver casts from strings, with their target types."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if data_type != "string"
        }

    @property
    def text_schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def depends_on(self) -> list[str]:
        """The Silver tables that this table's Silver job reads."""
        if self.lookup:
            return [self.lookup.table]
        return list(self.collapse.used_by) if self.collapse else []

    @property
    def coverage_relations(self) -> list[ForeignKey]:
        """The foreign keys that reference this table's aggregation key."""
        used_by = self.collapse.used_by if self.collapse else {}
        return [
            ForeignKey(table, column, self.name, self.collapse.key)
            for table, column in used_by.items()
        ]

    def columns_of_type(self, *data_types: str) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type in data_types
        ]


@dataclass(frozen=True)
class DistributionCheck:
    """A profiling check that counts the rows per value of a column."""

    check_name: str
    table: str
    column: str


@dataclass(frozen=True)
class TimeOrderCheck:
    """A profiling check that counts the rows whose ``later`` timestamp precedes their ``earlier`` one."""

    check_name: str
    table: str
    earlier: str
    later: str


@dataclass(frozen=True)
class Dataset:
    """Related tables and their profiling checks. ``time_ranges`` lists the tables whose time range is reported."""

    tables: Sequence[TableSpec]
    relations: Sequence[ForeignKey] = ()
    distributions: Sequence[DistributionCheck] = ()
    orderings: Sequence[TimeOrderCheck] = ()
    time_ranges: Sequence[str] = ()

    def __post_init__(self) -> None:
        referenced_tables = {
            *(
                name
                for relation in self.relations
                for name in (relation.child, relation.parent)
            ),
            *(name for spec in self.tables for name in spec.depends_on),
            *(check.table for check in (*self.distributions, *self.orderings)),
            *self.time_ranges,
        }
        if undeclared := referenced_tables - set(self.names):
            raise ValueError(f"undeclared tables {sorted(undeclared)}")

    @property
    def names(self) -> list[str]:
        return [spec.name for spec in self.tables]

    def __getitem__(self, name: str) -> TableSpec:
        if name not in self.names:
            raise KeyError(f"no table {name!r}; there are {', '.join(self.names)}")
        return self.tables[self.names.index(name)]

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> Dataset:
        """Build a dataset from parsed JSON whose keys match the field names of these classes."""

        def parse_table_spec(fields: Mapping[str, Any]) -> TableSpec:
            nested_types = {"lookup": Lookup, "collapse": KeyAggregation}
            nested_specs = {
                name: spec_cls(**fields[name])
                for name, spec_cls in nested_types.items()
                if fields.get(name)
            }
            return TableSpec(**{**fields, **nested_specs})

        return cls(
            tables=[parse_table_spec(fields) for fields in config["tables"]],
            relations=[ForeignKey(**fields) for fields in config.get("relations", ())],
            distributions=[
                DistributionCheck(**fields)
                for fields in config.get("distributions", ())
            ],
            orderings=[
                TimeOrderCheck(**fields) for fields in config.get("orderings", ())
            ],
            time_ranges=config.get("time_ranges", ()),
        )
