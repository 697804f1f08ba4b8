"""Helpers shared by the tests: building tables, running DuckDB and comparing rows."""

import json
import math
from collections.abc import Callable, Iterable, Mapping
from fractions import Fraction
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmweave.sources.schemas import TABLES


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of an input table. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the schema of an input table. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(TABLES[table_name])
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as a list of dictionaries."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply a column function to each string and return a mapping from input to result."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(df.select("text", function(col("text"))).collect())


@cache
def plain_score(a: str, b: str) -> int:
    """Compute a reference similarity score (0-100) with the standard longest common subsequence algorithm."""
    previous_row = [0] * (len(a) + 1)
    for char_b in b:
        row = [0]
        for i, char_a in enumerate(a):
            row.append(
                previous_row[i] + 1
                if char_a == char_b
                else max(row[-1], previous_row[i + 1])
            )
        previous_row = row
    return round(Fraction(200 * previous_row[-1], len(a) + len(b)))


def read_report(output_dir: Path, name: str) -> list[dict]:
    """Read a JSON Lines report from a job's output directory."""
    files = sorted(output_dir.glob(f"reports/{name}/part-*"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles with a relative tolerance."""
    actual_rows = sorted(rows_of(actual), key=_sort_key)
    expected_rows = sorted(
        expected if isinstance(expected, list) else rows_of(expected), key=_sort_key
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert list(row) == list(expected_row)
        differences = {
            name: (row[name], value)
            for name, value in expected_row.items()
            if not _values_match(row[name], value)
        }
        assert (
            not differences
        ), f"(found, expected) in the row of {next(iter(row.values()))!r}: {differences}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11)
    return a == b


def _sort_key(row: dict) -> list[str]:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return exact_values + [
        f"{value:.6g}" for value in row.values() if isinstance(value, float)
    ]
