"""Spark session utilities for shared scratch space, intermediate tables and concurrent actions."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.functions.sql import identifier
from cupel.sources.storage import NewFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Recommended settings for building the session. They affect performance only, not results.
SESSION_SETTINGS = {
    # Recording the Python call site costs about a dozen JVM round trips per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs over many tables generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, which casting a very wide table would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

MAX_CONCURRENT_JOBS = 9
_SETUP_LOCK = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session may leave the setting out; it then gets a temporary folder until Python exits.
    """
    context = spark.sparkContext
    with _SETUP_LOCK:
        if context.getCheckpointDir() is None:
            folder = spark.conf.get(
                "spark.checkpoint.dir", None
            ) or _get_local_temp_dir(spark)
            context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def _get_local_temp_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="cupel-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the checkpoint folder and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    return _through_parquet(df, scratch_path(df.sparkSession, "step"))


def _through_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *metrics: Column, keep: Sequence[str] | None = None
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute named table-level aggregates in the same pass.

    The aggregates can reference any column, even if only those in ``keep`` are written.
    """
    observation = Observation()
    observed_df = df.observe(observation, *metrics)
    materialized_df = materialize(
        observed_df if keep is None else observed_df.select(*map(identifier, keep))
    )
    return materialized_df, observation.get


class Workspace:
    """Context manager that tracks a job's intermediate tables and deletes them on exit unless passed to ``keep``.

    For a step of a larger job, ownership of retained tables transfers to the ``parent`` workspace.
    """

    def __init__(self, spark: SparkSession, parent: Workspace | None = None) -> None:
        self.spark = spark
        self._parent = parent
        self._folders: dict[NewFolder, DataFrame | None] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        while self._folders:
            self._folders.popitem()[0].discard()

    def new_folder(self, label: str) -> str:
        """Return a unique path in the checkpoint folder, to be cleaned up on exit."""
        return str(self._new_folder(label))

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as an intermediate table owned by this workspace."""
        folder = self._new_folder("step")
        self._folders[folder] = table = _through_parquet(df, str(folder))
        return table

    def store_measured(
        self, df: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``df`` with ``store`` and compute named table-level aggregates in the same pass."""
        observation = Observation()
        return self.store(df.observe(observation, *metrics)), observation.get

    def release(self, *tables: DataFrame) -> None:
        """Delete intermediate tables that are no longer needed."""
        for folder in self._forget(tables):
            folder.discard()

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table that the job's result depends on from this workspace's cleanup."""
        for folder in self._forget([table]):
            if self._parent:
                self._parent._folders[folder] = table
        return table

    def _new_folder(self, label: str) -> NewFolder:
        folder = NewFolder(self.spark, f"{shared_folder(self.spark)}/{label}")
        self._folders[folder] = None
        return folder

    def _forget(self, tables: Sequence[DataFrame]) -> list[NewFolder]:
        folders = [
            folder
            for folder, df in self._folders.items()
            if any(df is table for table in tables)
        ]
        for folder in folders:
            del self._folders[folder]
        return folders


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast join threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item in a thread pool, so that small tables do not queue behind large ones.

    All jobs run to completion before the first exception, in item order, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, that can be evaluated without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
