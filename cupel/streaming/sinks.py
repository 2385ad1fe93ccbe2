"""Parquet sinks that write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cupel.operators.joins import skew_safe_join
from cupel.sources.storage import NewFolder, StoragePath
from cupel.sources.versions import find_version, get_latest_version, write_version

_BATCH_ID_COLUMN = "_batch_id"


class AppendTable:
    """An append-only table written by Spark's built-in file sink. ``path`` can be read as a table or as a stream."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option("path", self.path)

    def read(self, schema: str | None = None) -> DataFrame:
        """Read the table. Pass ``schema`` if it is partitioned and may be empty, leaving no files to infer it from."""
        return self._spark.read.load(self.path, "parquet", schema)


class BatchTable:
    """An append-only table partitioned by batch ID, for jobs that use ``foreachBatch``.

    Each batch is written to a hidden staging directory and then renamed to its partition, so ``path`` is a plain Parquet
    table that never exposes a partial batch, and replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = StoragePath(spark, path)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._partition(batch_id + 1).exists():
            raise _checkpoint_mismatch_error(str(self._path), batch_id)
        staging_dir = NewFolder(self._spark, str(self._path / "_draft"))
        try:
            batch_df.write.parquet(str(staging_dir))
            if not self._partition(batch_id).exists():
                staging_dir.move_to(self._partition(batch_id))
        finally:
            staging_dir.discard()

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        paths = [self._path] if batch_ids is None else map(self._partition, batch_ids)
        return self._spark.read.parquet(*map(str, paths)).drop(_BATCH_ID_COLUMN)

    def _partition(self, batch_id: int) -> StoragePath:
        return self._path / f"{_BATCH_ID_COLUMN}={batch_id}"


class UpsertTable:
    """A merge-on-read table with one row per key, from the latest batch containing that key. Null is a valid key.

    Each batch writes only its own rows, as a version numbered by its batch ID, so replaying a batch is idempotent.
    Readers merge those changes with the latest snapshot. A new snapshot is taken every ``snapshot_every`` batches, which
    bounds both the number of files and the rows per key that a reader merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ) -> None:
        self._spark = spark
        self._changes = f"{path}/changes"
        self._snapshots = f"{path}/snapshots"
        self._keys = keys
        self._snapshot_every = snapshot_every

    def sink(self, aggregate: DataFrame) -> DataStreamWriter:
        """Return a writer that keeps this table in sync with a streaming aggregate grouped by the table's keys."""
        return aggregate.writeStream.outputMode("update").foreachBatch(self.upsert)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key."""
        _write_batch_idempotently(
            batch_df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("long")),
            self._changes,
            batch_id,
        )
        if (batch_id + 1) % self._snapshot_every == 0:
            _write_batch_idempotently(
                self._latest_rows(self._all_rows()), self._snapshots, batch_id
            )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a semi join with ``matching``, a DataFrame of key columns."""
        df = self._all_rows()
        if matching is not None:
            df = skew_safe_join(
                df, matching.distinct(), matching.columns, "left_semi", match_nulls=True
            )
        return self._latest_rows(df).drop(_BATCH_ID_COLUMN)

    def changed_by(self, batch_id: int) -> DataFrame:
        return self._spark.read.parquet(
            find_version(self._spark, self._changes, batch_id)
        ).drop(_BATCH_ID_COLUMN)

    def _all_rows(self) -> DataFrame:
        snapshot = get_latest_version(self._spark, self._snapshots)
        snapshot_id, snapshot_paths = (
            (snapshot[0], [snapshot[1]]) if snapshot else (-1, [])
        )
        change_paths = (
            find_version(self._spark, self._changes, batch_id)
            for batch_id in count(snapshot_id + 1)
        )
        return self._spark.read.parquet(*snapshot_paths, *takewhile(bool, change_paths))

    def _latest_rows(self, df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*df.drop(*self._keys).columns), _BATCH_ID_COLUMN)
        return (
            df.groupBy(*self._keys)
            .agg(latest.alias("_row"))
            .select(*self._keys, "_row.*")
            .select(*df.columns)
        )


def _checkpoint_mismatch_error(path: str, batch_id: int) -> RuntimeError:
    return RuntimeError(
        f"{path} already holds batch {batch_id + 1}; the saved progress belongs to another table"
    )


def _write_batch_idempotently(batch_df: DataFrame, path: str, batch_id: int) -> None:
    if find_version(batch_df.sparkSession, path, batch_id + 1):
        raise _checkpoint_mismatch_error(path, batch_id)
    if find_version(batch_df.sparkSession, path, batch_id):
        # Stateful operators commit their state only when the entire batch is consumed.
        batch_df.write.save(format="noop", mode="append")
    else:
        write_version(batch_df, path, "parquet", batch_id)
