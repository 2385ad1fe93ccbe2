"""An incremental suffix array index, built with the logarithmic method of Bentley and Saxe (1980).

Each new batch gets its own suffix array, which is merge-joined against the array of every existing level. It then
becomes a new level, and levels with the same number of batches are merged. After ``n`` batches there are at most
``log2(n) + 1`` levels, and each suffix has been rewritten at most that many times.

The arrays are sparse, as in Grabowski and Raniszewski, "Sampling the suffix array with minimizers" (2015). One suffix,
the minimizer, is sampled from every window of ``min_length`` bytes. The choice depends only on content, so identical
windows yield suffixes with the same prefix and no repeat is missed. Adjacent windows usually share a minimizer, which
leaves about one suffix per ``0.375 * min_length`` bytes. Suffixes are sorted by their first ``min_length / 4`` bytes.
Those that share this prefix are aggregated into one entry with a count, so frequent passages do not cause skew.

Each array is a bucketed Parquet table, sorted within each bucket, so joins and merges need no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.arrays import (
    Columns,
    binary_array,
    flatten_binary,
    sliding_uint64_view,
    map_chunks,
    run_offsets,
    splitmix64,
)
from cupel.llm.corpus import corpus_workspace, select_texts
from cupel.operators.joins import skew_safe_join
from cupel.runtime import create_literal_df, shuffle_partitions, union_all
from cupel.sources.storage import NewFolder, StoragePath

# The windows that share a minimizer begin at consecutive offsets from ``start``. In periodic text, the same run of
# windows repeats back to back; it is then stored once, with ``n_periods`` greater than 1.
LOCATION_COLUMNS = ("doc_id", "start", "n_windows", "n_periods")
_LOCATION_DDL = "doc_id long, start int, n_windows int, n_periods int"
_SEEDS_DDL = f"key long, {_LOCATION_DDL}"

_RANKED_BYTES = 8
_WINDOWS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class _Manifest:
    """Index metadata. ``levels`` lists (folder, batch count) pairs, largest first; ``seeds`` one folder per batch."""

    min_length: int
    n_buckets: int
    levels: list[tuple[str, int]] = field(default_factory=list)
    seeds: list[str] = field(default_factory=list)


class SuffixIndex:
    """A suffix index stored in ``folder``, created if it does not exist. Concurrent writers are not supported.

    A batch is committed when its manifest is written, so a failed ``add`` leaves the index unchanged. Levels superseded
    by a merge are deleted if this instance wrote them, and otherwise left to external retention management.
    """

    def __init__(self, spark: SparkSession, folder: str, min_length: int = 400) -> None:
        if min_length < 4 * _RANKED_BYTES:
            raise ValueError(f"min_length must be at least {4 * _RANKED_BYTES}")
        self.spark, self.min_length = spark, min_length
        self._folder = StoragePath(spark, folder)
        self._made_here: dict[str, NewFolder] = {}
        self._manifest = _Manifest(min_length, shuffle_partitions(spark))
        if manifests := self._folder.names("manifest-*.json"):
            self._manifest = _Manifest(
                **json.loads((self._folder / manifests[-1]).read_text())
            )
        if self._manifest.min_length != min_length:
            raise ValueError(
                f"{folder} indexes repeats of {self._manifest.min_length} bytes"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level."""
        return [n_batches for _, n_batches in self._manifest.levels]

    def add(self, batch: DataFrame) -> None:
        """Index a batch of documents and record matches within the batch and against all earlier batches.

        Document IDs must be unique within and across batches; see ``corpus.deduplicate_by_doc_id``.
        """
        with corpus_workspace(self.spark) as workspace:
            sample = partial(_sample_suffixes, min_length=self.min_length)
            suffixes = workspace.store(
                map_chunks(
                    select_texts(batch),
                    f"prefix binary, n long, {_LOCATION_DDL}",
                    sample,
                )
            )
            entries = suffixes.groupBy("prefix").agg(
                F.sum("n"), *map(F.min, LOCATION_COLUMNS)
            )
            if shuffle_partitions(self.spark) != self._manifest.n_buckets:
                entries = entries.repartition(self._manifest.n_buckets, "prefix")
            array_name = self._write_array(entries)
            seeds_name = self._write_seeds(suffixes, array_name)
            levels, superseded = [*self._manifest.levels, (array_name, 1)], []
            while len(levels) > 1 and levels[-1][1] == levels[-2][1]:
                (newer, n_batches), (older, _) = levels.pop(), levels.pop()
                levels.append((self._merge(older, newer), 2 * n_batches))
                superseded += [older, newer]

        manifest = replace(
            self._manifest, levels=levels, seeds=[*self._manifest.seeds, seeds_name]
        )
        (self._folder / f"manifest-{len(manifest.seeds):010d}.json").write_text(
            json.dumps(asdict(manifest))
        )
        self._manifest = manifest
        for name in self._made_here.keys() & superseded:
            self._made_here.pop(name).discard()

    def seeds(self) -> DataFrame:
        """Return ``key`` and ``LOCATION_COLUMNS`` for every suffix whose prefix occurs more than once.

        Suffixes with the same prefix have the same key. The result may contain duplicate rows.
        """
        if not self._manifest.seeds:
            return create_literal_df(self.spark, [], _SEEDS_DDL)
        return self.spark.read.schema(_SEEDS_DDL).parquet(
            *(str(self._folder / name) for name in self._manifest.seeds)
        )

    def _merge(self, older: str, newer: str) -> str:
        with self._table(older) as left, self._table(newer) as right:
            joined = (
                self.spark.table(left)
                .hint("merge")
                .join(self.spark.table(right), "prefix", "full")
            )
            location = (
                f"nvl({left}.{name}, {right}.{name})" for name in LOCATION_COLUMNS
            )
            return self._write_array(
                joined.selectExpr(
                    "prefix", f"nvl({left}.n, 0) + nvl({right}.n, 0)", *location
                )
            )

    def _write_array(self, entries: DataFrame) -> str:
        """Write one entry per prefix. Its location is valid only if ``n`` is 1; other locations are in the seeds."""
        name = self._new_folder("array")
        with self._table(name) as table:
            entries.write.insertInto(table)
        return name

    def _write_seeds(self, suffixes: DataFrame, array_name: str) -> str:
        key = F.xxhash64("prefix").alias("key")
        with ExitStack() as stack:
            names = [array_name, *(name for name, _ in self._manifest.levels)]
            new, *levels = (
                self.spark.table(stack.enter_context(self._table(name)))
                for name in names
            )
            duplicate_keys = new.filter("n > 1").select(key)
            seed_dfs = [
                skew_safe_join(
                    suffixes.select(key, *LOCATION_COLUMNS),
                    duplicate_keys,
                    ["key"],
                    "left_semi",
                )
            ]
            entry = F.struct("n", *LOCATION_COLUMNS)
            for level in levels:
                old = level.select("prefix", entry.alias("old")).hint("merge")
                matched = old.join(new.select("prefix", entry.alias("new")), "prefix")
                seed_dfs.append(
                    matched.select(key, F.inline(F.array("old", "new")))
                    .filter("n = 1")
                    .drop("n")
                )
            name = self._new_folder("seeds")
            union_all(seed_dfs).hint("rebalance").write.parquet(
                str(self._folder / name), mode="append"
            )
        return name

    def _new_folder(self, label: str) -> str:
        folder = NewFolder(self.spark, str(self._folder / label))
        folder.make_folder()
        name = str(folder).rpartition("/")[2]
        self._made_here[name] = folder
        return name

    @contextmanager
    def _table(self, name: str) -> Iterator[str]:
        """Temporarily register an array as an external table, since Spark reads bucketing only from the catalog."""
        table = f"suffix_{name.replace('-', '_')}"
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table} (prefix binary, n long, {_LOCATION_DDL}) USING parquet
            CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self._manifest.n_buckets} BUCKETS
            LOCATION '{(self._folder / name).uri()}'""")
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")


def _sample_suffixes(chunk: pa.RecordBatch, min_length: int) -> Iterator[Columns]:
    data, offsets = flatten_binary(chunk["text"])
    if np.diff(offsets).max() < min_length:
        return
    depth = min_length // 4
    run_starts, minimizers = _select_minimizers(data, min_length, depth)

    # Also split runs at the start of each text and after its last window, then drop windows that span two texts.
    splits = np.union1d(
        run_starts,
        np.concatenate(
            [offsets, np.maximum(offsets[1:] - min_length + 1, offsets[:-1])]
        ),
    )
    doc_indices = np.searchsorted(offsets, splits[:-1], "right") - 1
    in_bounds = splits[:-1] + min_length <= offsets[doc_indices + 1]
    starts = splits[:-1][in_bounds]
    n_windows = np.diff(splits)[in_bounds]
    doc_indices = doc_indices[in_bounds]

    is_first = np.ones(len(starts), bool)
    for run in np.flatnonzero(
        (n_windows[1:] == n_windows[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ).tolist():
        prev_start = starts[run]
        start = starts[run + 1]
        length = n_windows[run] + min_length - 1
        is_first[run + 1] = (
            data[prev_start : prev_start + length] != data[start : start + length]
        )
    first_indices = np.flatnonzero(is_first)
    n_periods = np.diff(first_indices, append=len(starts))

    suffix_starts = minimizers[
        np.searchsorted(run_starts, starts[first_indices], "right") - 1
    ]
    prefixes = sliding_window_view(np.frombuffer(data, np.uint8), depth)[suffix_starts]
    yield {
        "prefix": binary_array(prefixes, depth * np.arange(len(first_indices) + 1)),
        "n": n_periods,
        "doc_id": chunk["doc_id"].to_numpy()[doc_indices[first_indices]],
        "start": starts[first_indices] - offsets[doc_indices[first_indices]],
        "n_windows": n_windows[first_indices],
        "n_periods": n_periods,
    }


def _select_minimizers(
    data: bytes, min_length: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the minimizer changes, and the offset of each new minimizer.

    Among the suffixes with at least ``depth`` bytes inside a window, the minimizer is the one whose first eight bytes
    have the smallest hash. Ties go to the leftmost suffix.
    """
    kmers = sliding_uint64_view(data)
    n_candidates = min_length - depth + 1
    n_windows = len(data) - min_length + 1
    run_starts, minimizers = [], []
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        stop = min(start + _WINDOWS_PER_BATCH, n_windows) + n_candidates - 1
        minima = splitmix64(kmers[start:stop]) << 32 | np.arange(
            start, stop, dtype=np.uint64
        )
        span = 1
        while step := min(span, n_candidates - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        first_indices = run_offsets(minima)[:-1]
        run_starts.append(start + first_indices)
        minimizers.append((minima[first_indices] & 0xFFFFFFFF).astype(np.int64))
    run_starts = np.concatenate(run_starts)
    minimizers = np.concatenate(minimizers)
    first_indices = run_offsets(minimizers)[:-1]
    return run_starts[first_indices], minimizers[first_indices]
