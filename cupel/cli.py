"""Command-line interface: argument parsing, Spark session setup and report output."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cupel import commands
from cupel.marketplace import MARKETPLACE
from cupel.operators.gates import GateError
from cupel.queries import catalog
from cupel.runtime import SESSION_SETTINGS
from cupel.sources.tables import overwrite_table
from cupel.specs import Dataset

log = logging.getLogger(__name__)

# Distinct from exit codes 1 (crash) and 2 (usage error): a retry will not help until the data changes.
EXIT_REJECTED = 3


def _dataset_file(path: str) -> Dataset:
    return Dataset.from_dict(json.loads(Path(path).read_text()))


_ARGUMENTS = {
    "--raw": {"required": True, "help": "folder of raw CSV files"},
    "--landing": {"required": True, "help": "folder of landed CSV and NDJSON files"},
    "--root": {"required": True, "help": "root folder of the lakehouse"},
    "--inbox": {
        "required": True,
        "help": "folder with a subfolder for each arriving source",
    },
    "--updates": {"required": True, "help": "Parquet file or folder of order updates"},
    "--csv": {"required": True, "help": "folder of further CSV review files"},
    "--json": {"required": True, "help": "folder of further NDJSON review files"},
    "--load": {
        "nargs": 2,
        "metavar": ("NUMBER", "UPDATES"),
        "help": "a load's number, from 1, and its Parquet folder",
    },
    "--data": {
        "required": True,
        "help": "folder of an extract, or root of a lakehouse",
    },
    "--since": {"required": True, "type": int, "help": "number of the earlier version"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "ISO time to stamp rows with, in UTC unless it has a zone",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse a table if any of its values is unreadable",
    },
    "--key": {
        "action": "append",
        "type": lambda text: text.split(","),
        "help": "comma-separated columns; repeatable",
    },
    "--every": {
        "help": "keep running, and look for new files at this interval, such as '1 minute'"
    },
    "--dataset": {
        "type": _dataset_file,
        "default": MARKETPLACE,
        "help": "JSON file in the form that describe prints",
    },
    "--format": {
        "default": "parquet",
        "help": "format of stored tables: parquet (default), orc or delta",
    },
    "--database": {
        "help": "also expose each written table as a view in this database of the catalog"
    },
    "--output": {
        "help": "store the whole report as a table at this path instead of printing it"
    },
    "--rows": {
        "type": int,
        "default": 200,
        "help": "how many rows of the report to print (default: 200)",
    },
    "tables": {"nargs": "*", "help": "tables to work on (default: all)"},
    "table": {},
    "model": {"choices": commands.MODELS},
    "job": {"choices": commands.STREAM_SOURCES},
    "name": {
        "choices": catalog(),
        "metavar": "name",
        "help": "one of the names that list prints",
    },
}
_COMMON_ARGUMENTS = ["--dataset", "--format", "--database", "--output", "--rows"]
_COMMANDS = {
    commands.land: ["--raw", "--landing"],
    commands.ingest: ["--landing", "--root", "--run-time", "tables"],
    commands.refine: ["--root", "--run-time", "--strict", "tables"],
    commands.refresh: ["--landing", "--root", "--run-time", "--strict"],
    commands.profile: ["--raw"],
    commands.schema: ["--raw"],
    commands.inventory: ["--root", "tables"],
    commands.keys: ["--root", "--key", "table"],
    commands.duplicates: ["--root", "table"],
    commands.changes: ["--root", "--since", "table"],
    commands.learn_rules: ["--root"],
    commands.apply_rules: ["--root"],
    commands.validate: ["--root"],
    commands.repair: ["--root", "table"],
    commands.remove_orphans: ["--root"],
    commands.merge: ["--root", "--updates", "--run-time"],
    commands.gold: ["--root"],
    commands.star: ["--root"],
    commands.summarize: ["--root", "--load"],
    commands.consolidate: ["--root", "--csv", "--json", "--run-time"],
    commands.train: ["--root", "model"],
    commands.predict: ["--root", "model"],
    commands.stream: ["--root", "--inbox", "--every", "job"],
    commands.query: ["--data", "name"],
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cupel",
        description="Turn raw files into typed, checked tables and report on them.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for name in [*arguments, *_COMMON_ARGUMENTS]:
            subparser.add_argument(name, **_ARGUMENTS[name])
        subparser.set_defaults(
            run=handler, run_time=datetime.now(UTC).replace(microsecond=0)
        )
    subparsers.add_parser("list", help="List the ready-made queries.")
    subparsers.add_parser(
        "describe",
        help="Print the built-in data set as JSON, to edit and pass as --dataset.",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {query.__doc__}" for name, query in sorted(catalog().items())
            )
        )
        return 0
    if args.command == "describe":
        print(json.dumps(asdict(MARKETPLACE), indent=2))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"cupel {args.command}").config(
        map=SESSION_SETTINGS
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        _output_report(args.run(spark, args), args)
    except (GateError, commands.TablesRefused) as error:
        _output_report(getattr(error, "report", None), args)
        log.error("refused: %s", error)
        return EXIT_REJECTED
    return 0


def _output_report(report: DataFrame | None, args: Namespace) -> None:
    if report is None:
        return
    if args.output:
        log.info(
            "%s: wrote %d rows",
            args.output,
            overwrite_table(report, args.output, args.format),
        )
    else:
        report.show(args.rows, truncate=60)
