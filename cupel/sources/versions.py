"""Versioned writes that isolate readers from failed or incomplete writes.

Spark's built-in overwrite deletes the target first. Here each write goes to a new folder ``v<number>-<random>``
under the target and is committed only once it contains the standard ``_SUCCESS`` marker. Earlier versions are
never deleted; ``list_superseded_versions`` lists them for external retention cleanup.

A version is either a full snapshot or *incremental*, containing only the rows to upsert into the preceding versions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cupel.sources.storage import NewFolder, StoragePath

_VERSION_NAME = re.compile(r"v(\d{10})-[0-9a-f]{32}")
_SUCCESS_MARKER = "_SUCCESS"
_UPSERT_KEYS_FILE = "_amends-{}.json"


def _list_write_attempts(
    spark: SparkSession, path: str, pattern: str = "v*"
) -> list[tuple[int, str]]:
    matches = map(_VERSION_NAME.fullmatch, StoragePath(spark, path).names(pattern))
    return [(int(match[1]), f"{path}/{match[0]}") for match in matches if match]


def _is_committed(spark: SparkSession, folder: str) -> bool:
    return StoragePath(spark, f"{folder}/{_SUCCESS_MARKER}").exists()


def list_committed_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Map each committed version number to its folder, oldest first."""
    return {
        number: folder
        for number, folder in _list_write_attempts(spark, path)
        if _is_committed(spark, folder)
    }


def find_version(spark: SparkSession, path: str, number: int) -> str | None:
    """Return the folder of version ``number``, or ``None`` if it has not been committed."""
    attempts = _list_write_attempts(spark, path, f"v{number:010d}-*")
    return next(
        (folder for _, folder in reversed(attempts) if _is_committed(spark, folder)),
        None,
    )


def get_latest_version(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """Return the number and folder of the latest committed version, if any."""
    return next(
        (
            attempt
            for attempt in reversed(_list_write_attempts(spark, path))
            if _is_committed(spark, attempt[1])
        ),
        None,
    )


def read_upsert_keys(spark: SparkSession, folder: str) -> list[str]:
    """Return the upsert key columns of an incremental version, or an empty list for any other folder."""
    path, _, name = folder.rpartition("/")
    if not _VERSION_NAME.fullmatch(name):
        return []
    keys_file = StoragePath(spark, path) / _UPSERT_KEYS_FILE.format(name)
    return json.loads(keys_file.read_text()) if keys_file.exists() else []


def list_required_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the folders needed to read ``folder``: its base snapshot, then the incremental versions up to it."""
    if not read_upsert_keys(spark, folder):
        return [folder]
    prior_folders = (
        path
        for path in list_committed_versions(spark, folder.rpartition("/")[0]).values()
        if path < folder
    )
    return [*list_required_versions(spark, max(prior_folders)), folder]


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List the version folders that predate the latest full snapshot and are not needed to read the current table."""
    latest = get_latest_version(spark, path)
    snapshot_folder = list_required_versions(spark, latest[1])[0] if latest else ""
    return [
        folder
        for _, folder in _list_write_attempts(spark, path)
        if folder < snapshot_folder
    ]


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to its latest committed version, or return it unchanged if it is unversioned.

    A folder that mixes versions and unversioned files is rejected, because reading either alone would omit data.
    """
    if not _list_write_attempts(spark, path):
        return path
    if unversioned := [
        name
        for name in StoragePath(spark, path).names("[!._]*")
        if not _VERSION_NAME.fullmatch(name)
    ]:
        raise ValueError(
            f"{path} holds written versions and also {unversioned[0]}; deliver files to a folder of their own"
        )
    if latest := get_latest_version(spark, path):
        return latest[1]
    raise FileNotFoundError(f"no write to {path} has finished")


@contextmanager
def new_version(
    spark: SparkSession, path: str, number: int | None = None
) -> Iterator[str]:
    """Yield a folder for version ``number`` (the next by default), committing on success and deleting on failure."""
    if number is None:
        number = max((n for n, _ in _list_write_attempts(spark, path)), default=0) + 1
    folder = NewFolder(spark, f"{path}/v{number:010d}")
    try:
        yield str(folder)
    except Exception:
        folder.discard()
        raise
    if not _is_committed(spark, str(folder)):
        (folder / _SUCCESS_MARKER).write_text("")


def write_version(
    df: DataFrame,
    path: str,
    fmt: str,
    number: int | None = None,
    amends: Sequence[str] = (),
    **options: object,
) -> int:
    """Write ``df`` as a new version of ``path`` and return the row count observed during the write.

    Pass the upsert key columns as ``amends`` to write an incremental version.
    """
    observation = Observation()
    with new_version(df.sparkSession, path, number) as folder:
        if amends:
            keys_file = StoragePath(df.sparkSession, path) / _UPSERT_KEYS_FILE.format(
                folder.rpartition("/")[2]
            )
            keys_file.write_text(json.dumps(list(amends)))
        df.observe(observation, F.count("*").alias("rows")).write.options(
            **options
        ).save(folder, format=fmt)
    return observation.get["rows"]
