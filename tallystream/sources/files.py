"""File utilities for any Hadoop-compatible file system."""

import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tallystream.schemas import Columns, to_ddl


class HadoopFileSystem:
    """Wrapper around a location's Hadoop file system, with no delete or overwrite operations."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, so the catalog and executors resolve it identically."""
        return self._fs.makeQualified(self._path(path)).toString()

    def glob_descending(self, pattern: str) -> Iterator[str]:
        """Yield matching paths in descending name order, fetching each lazily from the JVM."""
        for file_status in reversed(self._fs.globStatus(self._path(pattern)) or []):
            yield file_status.getPath().toString()

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def date_in_order(self, directory: str, after: str | None = None) -> None:
        """Set increasing modification times on part files, later than any part file in ``after``.

        The streaming file source reads the oldest files first, but tasks can finish in any order.
        """
        previous_files = (
            self._fs.globStatus(self._path(f"{after}/part-*")) if after else None
        )
        base_time_ms = max(
            [
                time.time_ns() // 10**6,
                *(f.getModificationTime() for f in previous_files or []),
            ]
        )
        part_files = self.glob_descending(f"{directory}/part-*")
        for offset_ms, path in enumerate(
            sorted(part_files, key=_parse_task_and_file_number), 1
        ):
            self._fs.setTimes(self._path(path), base_time_ms + offset_ms, -1)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def new_draft(self, directory: str) -> str:
        """Return a unique staging path under ``_drafts``, which readers of the directory ignore."""
        return f"{directory}/_drafts/{uuid.uuid4().hex}"

    def publish(self, staging_path: str, path: str) -> None:
        """Atomically rename a staged file or directory to its final path."""
        target = self._path(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target):
            raise FileExistsError(f"{path} was written by someone else in the meantime")
        if not self._fs.rename(self._path(staging_path), target):
            raise OSError(f"could not rename {staging_path} to {path}")

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        staging_path = self.new_draft(path.rpartition("/")[0])
        self.write_bytes(staging_path, text.encode())
        self.publish(staging_path, path)

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def stream_files(
    spark: SparkSession, path: str, columns: Columns, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from a directory or glob pattern.

    Unless the options set a limit, each micro-batch reads all files added since the previous one.
    Batches then follow ingestion order regardless of how rows are distributed across files. Files
    are never skipped because of their age.
    """
    return (
        spark.readStream.schema(to_ddl(columns))
        .options(recursiveFileLookup="true", maxFileAge="36500d", **options)
        .parquet(path)
    )


def _parse_task_and_file_number(path: str) -> tuple[int, int]:
    """Parse the task and file numbers from a name like ``part-00007-<job>-c012.snappy.parquet``."""
    _, task_number, *_, file_counter = (
        path.rpartition("/")[2].partition(".")[0].split("-")
    )
    return int(task_number), int(file_counter.removeprefix("c"))
