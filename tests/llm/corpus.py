"""Helpers for building small synthetic corpora and querying the sample tables with DuckDB."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def make_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstuvé"
) -> str:
    """Generate seeded random words, varied enough to avoid accidental overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: object
) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text) pairs, with optional constant columns."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    columns |= {
        name: pa.repeat(value, len(rows)) for name, value in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def run_duckdb_query(data_dir: str, table: str, sql: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()
