"""Streaming file sources, and helpers for replaying an existing table through them in several deliveries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.operators.audit_columns import SOURCE_FILE
from cupel.runtime import scratch_path
from cupel.sources.files import source_file, unpack_files
from cupel.sources.storage import StoragePath
from cupel.streaming.job import StreamJob

# Cap the micro-batch size to limit reprocessing after a failure. A larger backlog is split across several batches.
MAX_BATCH_BYTES = 256 * 1024**3
_READ_STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    "maxBytesPerTrigger": MAX_BATCH_BYTES,
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet files as a stream, adding each row's index within its file as ``_source_row``."""
    stream = (
        spark.readStream.schema(schema).options(**_READ_STREAM_OPTIONS).parquet(folder)
    )
    return stream.withColumn("_source_row", F.col("_metadata.row_index"))


def read_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files as a stream of lines, with columns ``value, _source_file``."""
    return (
        spark.readStream.options(**_READ_STREAM_OPTIONS)
        .text(folder, lineSep="\n")
        .withColumn(SOURCE_FILE, source_file())
    )


@dataclass(frozen=True)
class Backlog:
    """Data staged in a scratch directory, and the ``stream`` that reads it once it is delivered."""

    waiting: StoragePath
    inbox: StoragePath
    stream: DataFrame

    @classmethod
    def of_rows(cls, df: DataFrame, deliveries: int = 3) -> Backlog:
        """Stage a table, hash-partitioned by row position so that a key's rows arrive separately and out of order."""
        staging_dir, inbox = _create_scratch_dirs(df.sparkSession)
        with_delivery = df.withColumn(
            "delivery", F.pmod(F.xxhash64(F.monotonically_increasing_id()), deliveries)
        )
        with_delivery.write.partitionBy("delivery").parquet(str(staging_dir))
        if not staging_dir.names("*=*"):
            df.write.parquet(str(staging_dir / "delivery=empty"))
        return cls(
            staging_dir,
            inbox,
            read_parquet_stream(df.sparkSession, str(inbox), df.schema),
        )

    @classmethod
    def of_files(cls, records: DataFrame) -> Backlog:
        """Reconstruct and stage text files from rows of ``file_name, position, text``."""
        staging_dir, inbox = _create_scratch_dirs(records.sparkSession)
        unpack_files(records, str(staging_dir))
        if not staging_dir.names("*=*"):
            records.select("text").write.text(str(staging_dir / "file=empty"))
        return cls(
            staging_dir, inbox, read_text_stream(records.sparkSession, str(inbox))
        )

    def deliver(self, remaining_deliveries: int) -> None:
        """Move the next group of staged partitions to the inbox, splitting them evenly over the remaining deliveries."""
        for name in self.waiting.names("*=*")[::remaining_deliveries]:
            (self.waiting / name).move_to(self.inbox / name)


def backfill(job: StreamJob, *backlogs: Backlog, deliveries: int = 3) -> None:
    """Run a job over entire backlogs. The job stops after each delivery and restarts from its checkpoint."""
    for remaining_deliveries in range(deliveries, 0, -1):
        for backlog in backlogs:
            backlog.deliver(remaining_deliveries)
        job.run(*(backlog.stream for backlog in backlogs))


def _create_scratch_dirs(spark: SparkSession) -> tuple[StoragePath, StoragePath]:
    root = StoragePath(spark, scratch_path(spark, "backlog"))
    inbox = root / "inbox"
    inbox.make_folder()
    return root / "waiting", inbox
