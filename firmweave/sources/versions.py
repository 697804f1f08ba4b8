"""Track the location of each table's current version.

Jobs never overwrite a table. A job writes the next version to a new path, then *publishes* it by appending a step to
``table_versions`` in its directory. Each step is a manifest of the current version of every table, including unchanged
ones. All tables in a step therefore become visible atomically, and any job can start from another job's directory.
"""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from firmweave.sources import schemas
from firmweave.sources.folders import CommitLog, glob_paths, qualify_path

# One row per step and table. ``job`` ran the step, ``written_in_step`` is the step that introduced this version, and
# ``inherited`` marks versions carried over unchanged from a job's input directory.
STEP_VERSIONS_SCHEMA = "job string, table_name string, path string, written_in_step bigint, inherited boolean"
TABLE_VERSIONS_SCHEMA = f"{STEP_VERSIONS_SCHEMA}, step bigint"


class UnreadableTableError(Exception):
    """A table is missing, is corrupt or lacks a required column."""


def get_table_paths(spark: SparkSession, directory: str) -> dict[str, str]:
    """Map each table in a directory to its published path, falling back to the unversioned ``<table>.parquet``."""
    return _list_unversioned_tables(spark, directory) | {
        row["table_name"]: row["path"] for row in get_current_versions(spark, directory)
    }


def get_table_path(spark: SparkSession, directory: str, table: str) -> str:
    """Return the path of a table in a directory. A missing table only causes an error when the path is read."""
    return get_table_paths(spark, directory).get(table, f"{directory}/{table}.parquet")


def get_current_versions(spark: SparkSession, directory: str) -> list[dict]:
    """Return the manifest rows of the directory's latest published step, or an empty list if there is none."""
    return _read_step_versions(spark, directory, get_next_step(spark, directory) - 1)


def get_next_step(spark: SparkSession, directory: str) -> int:
    """Return the next step number to publish in the directory."""
    last_step = _get_version_log(spark, directory).last()
    return 0 if last_step is None else last_step + 1


def publish_tables(
    spark: SparkSession,
    directory: str,
    job: str,
    written_tables: Iterable[str] | Mapping[str, str],
    started_from: str,
    step: int | None = None,
) -> None:
    """Atomically publish the written tables as the directory's current versions.

    Args:
        spark: The Spark session.
        directory: The directory to publish to.
        job: The job name to record for this step.
        written_tables: Names of tables in the directory, or a mapping from table name to path.
        started_from: The input directory. Its stored tables are inherited unless ``directory`` has its own versions.
        step: The result of :func:`get_next_step` at job start, if the job builds on tables in the same directory.

    Raises:
        ConcurrentCommitError: If another job has already published that step. Nothing is published in that case.
    """
    if not isinstance(written_tables, Mapping):
        written_tables = {
            table: _list_unversioned_tables(spark, directory)[table]
            for table in written_tables
        }
    step = get_next_step(spark, directory) if step is None else step
    in_place = qualify_path(spark, started_from) == qualify_path(spark, directory)

    stored_tables = (*schemas.STORED_TABLES, *schemas.LOG_KEYS)
    inherited = {
        table: path
        for table, path in _list_unversioned_tables(spark, started_from).items()
        if table in stored_tables
    }
    if not in_place:
        inherited |= {
            row["table_name"]: row["path"]
            for row in get_current_versions(spark, started_from)
        }
    versions = {table: (path, step, True) for table, path in inherited.items()}
    for row in _read_step_versions(spark, directory, step - 1):
        if in_place or not row["inherited"]:
            versions[row["table_name"]] = (
                row["path"],
                row["written_in_step"],
                row["inherited"],
            )
    versions |= {
        table: (qualify_path(spark, path), step, False)
        for table, path in written_tables.items()
    }

    rows = [(job, table, *version) for table, version in sorted(versions.items())]
    manifest = spark.createDataFrame(
        pa.table(list(zip(*rows)), names=StructType.fromDDL(STEP_VERSIONS_SCHEMA).names)
    )
    with _get_version_log(spark, directory).commit(step) as pending_commit:
        manifest.coalesce(1).write.parquet(pending_commit.path)


def validate_tables(spark: SparkSession, directory: str, tables: Iterable[str]) -> None:
    """Raise UnreadableTableError, naming the table, if any table is unreadable or lacks a declared column.

    Spark reads missing columns as null, so a load would otherwise overwrite valid values with nulls.
    """
    paths = get_table_paths(spark, directory)
    for table in tables:
        try:
            columns = spark.read.parquet(paths[table]).columns
        except (KeyError, PySparkException, Py4JJavaError) as error:
            raise UnreadableTableError(f"Table {table} cannot be read") from error
        missing_columns = [
            name
            for name in StructType.fromDDL(schemas.TABLES[table]).names
            if name not in columns
        ]
        if missing_columns:
            raise UnreadableTableError(
                f"Table {table} lacks the columns {', '.join(missing_columns)}"
            )


def _get_version_log(spark: SparkSession, directory: str) -> CommitLog:
    return CommitLog(spark, f"{directory}/table_versions.parquet")


def _read_step_versions(spark: SparkSession, directory: str, step: int) -> list[dict]:
    rows = (
        _get_version_log(spark, directory).read([step], STEP_VERSIONS_SCHEMA).collect()
        if step >= 0
        else []
    )
    return [{"step": step, **row.asDict()} for row in rows]


def _list_unversioned_tables(spark: SparkSession, directory: str) -> dict[str, str]:
    """Return the fully qualified path of each ``<table>.parquet`` in a directory, keyed by table name."""
    paths = glob_paths(spark, f"{directory}/*.parquet")
    return {path.rpartition("/")[2].removesuffix(".parquet"): path for path in paths}
