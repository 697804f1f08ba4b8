"""Directory utilities for any file system Spark supports: metadata files, sizes and atomic commits."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Spark readers ignore files whose names start with an underscore.
METADATA_FILE = "_note.json"


class ConcurrentCommitError(Exception):
    """Another writer committed the same step first. Retry from the latest committed state."""


class PendingCommit(NamedTuple):
    """An uncommitted step: the staging ``path`` to write to and the metadata (``note``) to commit with it."""

    path: str
    note: dict


@dataclass(frozen=True)
class CommitLog:
    """An append-only log of numbered step directories, each committed atomically and at most once.

    A step is written to a hidden staging directory and then renamed. This requires a file system with atomic renames,
    such as HDFS, a local disk or an object store with a hierarchical namespace.
    """

    spark: SparkSession
    folder: str

    def path(self, step: int | str) -> str:
        """Return a step's directory, or a glob pattern for all steps when given ``"*"``."""
        return f"{self.folder}/step={step}"

    def last(self) -> int | None:
        """Return the latest committed step, or None if the log is empty."""
        return max(
            (
                int(path.rpartition("=")[2])
                for path in glob_paths(self.spark, self.path("*"))
            ),
            default=None,
        )

    def note(self, step: int) -> dict | None:
        """Return a step's metadata, or None if the step is not committed."""
        return read_metadata(self.spark, self.path(step))

    def read(self, steps: Iterable[int], schema: str, table: str = "") -> DataFrame:
        """Read rows from the given step directories, or from their ``table`` subdirectories if specified."""
        return read_folders(
            self.spark, [f"{self.path(step)}/{table}" for step in steps], schema
        )

    @contextmanager
    def commit(self, step: int) -> Iterator[PendingCommit]:
        """Commit the ``with`` block's writes on success. If several writers commit the same step, all but one fail."""
        attempt_id = uuid4().hex
        pending_commit = PendingCommit(f"{self.folder}/_attempt-{attempt_id}", {})
        if self.note(step) is None:
            yield pending_commit
            write_metadata(
                self.spark,
                pending_commit.path,
                pending_commit.note | {"attempt": attempt_id},
            )
        # If another writer commits after this check, the rename only nests our hidden staging directory in its step.
        if self.note(step) is None:
            fs, staging_path = _get_filesystem_and_path(self.spark, pending_commit.path)
            fs.rename(
                staging_path, _get_filesystem_and_path(self.spark, self.path(step))[1]
            )
        metadata = self.note(step)
        if metadata is None:
            raise OSError(
                f"{pending_commit.path} could not be renamed to {self.path(step)}"
            )
        if metadata["attempt"] != attempt_id:
            raise ConcurrentCommitError(
                f"Step {step} of {self.folder} has been committed by another writer"
            )


def read_folders(
    spark: SparkSession, directories: Sequence[str], schema: str
) -> DataFrame:
    """Read Parquet files from the given directories, returning an empty DataFrame if none are given."""
    if not directories:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*directories)


def write_metadata(spark: SparkSession, directory: str, metadata: dict) -> None:
    """Write a JSON metadata file to the directory."""
    fs, path = _get_filesystem_and_path(spark, f"{directory}/{METADATA_FILE}")
    stream = fs.create(path, False)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, directory: str) -> dict | None:
    """Return a directory's metadata, or None if the directory or its metadata file does not exist."""
    fs, path = _get_filesystem_and_path(spark, f"{directory}/{METADATA_FILE}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths matching a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path)]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so that it resolves to the same location in later sessions."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return a string that changes when a table is replaced or has files added or removed."""
    fs, path = _get_filesystem_and_path(spark, location)
    return f"{fs.makeQualified(path).toString()}@{fs.getFileStatus(path).getModificationTime()}"


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
