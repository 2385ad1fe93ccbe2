"""Base class for starting streaming jobs and resuming them from checkpoints."""

from __future__ import annotations

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from cupel.runtime import is_local

log = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 10

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# Keep state on disk with changelog checkpointing. Joins use one state store per partition instead of four.
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# On a local disk, the default checkpoint file manager spawns several subprocesses for every file it renames.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}
_SETTINGS_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under ``folder``, which must be on shared storage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by query name. Names must be stable across restarts."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> dict[str, StreamingQuery]:
        """Start or resume the queries. Trigger at interval ``every`` if set; otherwise process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writers = self.writers(*streams)
        with _use_state_store_defaults(self.spark):
            return {
                name: writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/progress/{name}"
                )
                for name, writer in writers.items()
            }

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Run the queries until they terminate, reporting each batch. If one fails, stop the others and raise its error."""
        active_queries = self.start(*streams, every=every)
        last_reported_batch = dict.fromkeys(active_queries, -1)
        try:
            while active_queries:
                for name, query in list(active_queries.items()):
                    if query.awaitTermination(_REPORT_INTERVAL_SECONDS):
                        del active_queries[name]
                    for progress in query.recentProgress:
                        if (
                            progress.numInputRows
                            and progress.batchId > last_reported_batch[name]
                        ):
                            self.report(name, progress)
                            last_reported_batch[name] = progress.batchId
        finally:
            for query in active_queries.values():
                query.stop()

    def report(self, name: str, progress: StreamingQueryProgress) -> None:
        n_state_rows = sum(
            operator.numRowsTotal for operator in progress.stateOperators
        )
        log.info(
            "%s batch %d: read %d rows, %d in state",
            name,
            progress.batchId,
            progress.numInputRows,
            n_state_rows,
        )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so that newly started queries inherit them."""
    with _SETTINGS_LOCK:
        settings = (
            {}
            if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            else dict(_ROCKSDB_SETTINGS)
        )
        if is_local(spark):
            settings |= {
                **_LOCAL_SETTINGS,
                "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
            }
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
