"""Helpers for running NumPy over size-bounded row chunks in Spark tasks, plus shared array utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

# Processing a chunk uses roughly 50x its text size in memory.
CHUNK_BYTES = 1 << 21
_ROW_BYTES = 32
# Shards are sized to fit in memory, so a large corpus has millions: too many for one shuffle partition each.
MAX_SHARD_TASKS = 1 << 16


def map_partitions(
    df: DataFrame,
    ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields columns by name. Missing columns are filled with nulls."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    ddl: str,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    n_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_partitions``, but call ``func`` once per chunk."""
    return map_partitions(
        df,
        ddl,
        lambda batches: (
            out for chunk in iter_chunks(batches, n_bytes) for out in func(chunk)
        ),
    )


def map_shards(
    df: DataFrame,
    ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    n_shards: int,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Like ``map_partitions``, but call ``func`` once per ``shard``, an integer less than ``n_shards``.

    Each shard's rows are sorted by ``order``. With more than ``MAX_SHARD_TASKS`` shards, tasks process multiple
    shards sequentially.
    """

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = run_offsets(batch["shard"].to_numpy())
            yield from map(batch.slice, offsets[:-1], np.diff(offsets))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, shard_batches in groupby(
            split_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            yield from func(shard_batches)

    n_tasks = min(n_shards, MAX_SHARD_TASKS)
    partitioned = df.repartitionById(n_tasks, df["shard"] % n_tasks)
    if order or n_tasks < n_shards:
        partitioned = partitioned.sortWithinPartitions("shard", *order)
    return map_partitions(partitioned, ddl, process_partition)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with ``schema``. Spark has no unsigned types, so uint64 is reinterpreted as int64."""
    n_rows = len(next(iter(columns.values())))

    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        if values is None:
            return pa.nulls(n_rows, data_type)
        if isinstance(values, np.ndarray):
            values = pa.array(
                values.view(np.int64) if values.dtype == np.uint64 else values
            )
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.RecordBatch.from_arrays(
        [to_arrow_array(columns.get(field.name), field.type) for field in schema],
        schema=schema,
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, emitting a chunk once its ``text`` reaches ``n_bytes``. Individual texts are never split."""
    pending, remaining_bytes = [], n_bytes
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < batch.num_rows:
            stop = min(
                batch.num_rows,
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= byte_offsets[stop] - byte_offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], n_bytes
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    starts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], starts, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    return pd.Series(values, copy=False).duplicated(keep=False).to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 output function, a pseudorandom bijection."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine the hashes of two consecutive parts into the hash of the sequence."""
    return splitmix64(first) + second.astype(np.uint64, copy=False)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` elements."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows]
    for shift in range(1, width):
        windows = chain(windows, hashes[shift : shift + n_windows])
    return windows


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of the big-endian uint64 at each byte offset except the last seven."""
    return np.ndarray(len(data) - 7, ">u8", data, strides=(1,))


def flatten_binary(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``flatten_binary``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> dict[str, Any]:
    """Pack the columns as bytes into one row per shard, avoiding the shuffle overhead of many tiny rows."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(shards[order])
    packed = {
        name: binary_array(values[order], offsets * values.itemsize)
        for name, values in columns.items()
    }
    return {"shard": shards[order[offsets[:-1]]].astype(np.int32), **packed}


def unpack_column(column: pa.Array, dtype: type) -> np.ndarray:
    """Decode all rows of a packed column into a single array of ``dtype``."""
    return np.frombuffer(flatten_binary(column)[0], dtype)
