"""Basic file system operations for any storage the Spark session can access (HDFS, S3, local)."""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import SparkSession


class StoragePath:
    """A path on a Hadoop-compatible file system, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if this is not a folder."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().getName() for status in matches)

    def holds_more_than(self, n_bytes: int) -> bool:
        """Return whether the total size of the files at this path or glob pattern exceeds ``n_bytes``."""
        matches = self._fs.globStatus(self._path) or []
        sizes = (
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in matches
        )
        return any(total > n_bytes for total in accumulate(sizes))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def head(self, n_bytes: int) -> bytes:
        """Read the first ``n_bytes`` of the file, decompressing it if its extension matches a codec."""
        codec_factory = getattr(
            self._spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._spark._jsc.hadoopConfiguration()).getCodec(
            self._path
        )
        stream = self._fs.open(self._path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = StoragePath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")


class NewFolder(StoragePath):
    """A folder with a unique random suffix, so its owner can safely delete it."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._fs.delete(self._path, True)
