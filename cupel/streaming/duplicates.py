"""Streaming deduplication and duplicate key monitoring."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cupel.functions.columns import all_not_null, quoted_col
from cupel.functions.text import fingerprint
from cupel.operators.audit_columns import drop_metadata
from cupel.operators.duplicates import duplicate_kind
from cupel.streaming.job import StreamJob
from cupel.streaming.sinks import AppendTable, UpsertTable


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit the first occurrence of each distinct row. The state holds a 32-byte digest per distinct row.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated row would skew a single task.
    Each Arrow batch is therefore deduplicated locally before the shuffle.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    digest = F.unhex(fingerprint([quoted_col(name) for name in stream.columns]))
    locally_deduped = stream.mapInArrow(deduplicate_arrow_batches, stream.schema)
    return (
        locally_deduped.withColumn("_digest", digest)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


class Deduplicate(StreamJob):
    """Append each distinct combination of ``columns`` to ``distinct`` once, no matter how late duplicates arrive."""

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str]
    ) -> None:
        super().__init__(spark, folder)
        self._columns = columns
        self.distinct = AppendTable(spark, f"{folder}/distinct")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "rows": self.distinct.sink(
                deduplicate_stream(stream.select(*self._columns))
            )
        }


class DuplicateMonitor(StreamJob):
    """Incrementally maintain ``findings`` to match ``classify_duplicates`` over all rows received so far.

    The aggregation state per key is two counters, total rows and distinct rows, so it does not grow with
    the number of variants of that key.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]) -> None:
        super().__init__(spark, folder)
        self._keys = keys
        self.findings = UpsertTable(spark, f"{folder}/findings", keys)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        keyed = drop_metadata(stream).filter(all_not_null(self._keys))
        occurrences = keyed.select(*self._keys, F.lit(False).alias("_is_variant"))
        variants = deduplicate_stream(keyed).select(*self._keys, F.lit(True))
        count_exprs = F.count_if(~F.col("_is_variant")).alias("n_rows"), F.count_if(
            "_is_variant"
        ).alias("n_variants")
        counts = occurrences.union(variants).groupBy(*self._keys).agg(*count_exprs)
        duplicate_keys = counts.filter(F.col("n_rows") > 1).withColumn(
            "kind", duplicate_kind(F.col("n_variants"))
        )
        return {"findings": self.findings.sink(duplicate_keys)}
