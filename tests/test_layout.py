"""Tests that table layouts preserve rows while avoiding shuffles in loads and enabling data skipping in screens."""

import re
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, lit, shiftright, spark_partition_id, when

from firmweave.operators.clustering import cluster_by, with_hilbert_index
from firmweave.plans import analytics, analytics_sql, layout, layout_sql, loading_sql
from firmweave.sources.bucketed import read_bucketed
from firmweave.sources.versions import get_table_path
from tests.support import assert_same_rows, make_df, run_duckdb_query


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def operators_above_bucketed_scans(plan: str) -> list[str]:
    """Return the plan lines on the path from the root to each bucketed scan."""
    operators, path = [], []
    for line in plan.splitlines():
        path[re.search(r"[^ :+-]", line).start() // 3 :] = [line]
        if "Bucketed: true" in line:
            operators += path
    return operators


def estimate_scan_size(table_path: str, range_filters: dict) -> tuple[int, float]:
    """Return the row count and fraction of row groups left after pruning on Parquet min/max statistics."""
    row_groups = []
    for file in Path(table_path.removeprefix("file:")).glob("part-*"):
        metadata = pq.read_metadata(file)
        row_groups += map(metadata.row_group, range(metadata.num_row_groups))

    def may_match(group) -> bool:
        stats = {
            column.path_in_schema: column.statistics
            for column in map(group.column, range(group.num_columns))
        }
        return all(
            stats[name].has_min_max
            and stats[name].max >= lower
            and (upper is None or stats[name].min <= upper)
            for name, (lower, upper) in range_filters.items()
        )

    scanned_groups = list(filter(may_match, row_groups))
    return sum(group.num_rows for group in scanned_groups), len(scanned_groups) / len(
        row_groups
    )


@pytest.mark.parametrize("partitions", [3, 20])
def test_bucketed_upsert_does_not_shuffle_target_table(
    spark, odd_tables, tmp_path, monkeypatch, partitions
):
    layout.bucket_companies(spark, odd_tables, tmp_path / "first", buckets=4)
    for table in spark.catalog.listTables(pattern="firmweave_*"):
        spark.sql(f"DROP TABLE {table.name}")
    session = spark.newSession()
    plans = []
    original_write = layout.write_bucketed
    session.conf.set("spark.sql.shuffle.partitions", partitions)

    def capture_plan_and_write(df, *args):
        plans.append(get_executed_plan(df))
        original_write(df, *args)

    monkeypatch.setattr(layout, "write_bucketed", capture_plan_and_write)
    changes_df = layout.bucketed_load_changes(
        session, odd_tables, tmp_path / "second", tables_dir=tmp_path / "first"
    )
    (target_plan,) = ["\n".join(operators_above_bucketed_scans(plan)) for plan in plans]
    assert "FullOuter" in target_plan and "Exchange" not in target_plan
    assert "Exchange" not in get_executed_plan(changes_df)
    assert_same_rows(changes_df, run_duckdb_query(odd_tables, layout_sql.LOAD_CHANGES))

    upserted_df = spark.read.parquet(
        get_table_path(spark, tmp_path / "second", "companies")
    )
    assert_same_rows(
        upserted_df, run_duckdb_query(odd_tables, loading_sql.UPSERTED_COMPANIES)
    )
    files = upserted_df.inputFiles()
    assert len(files) == 4
    for file in files:
        uens = pq.read_table(file.removeprefix("file://"))["uen"].to_pylist()
        assert uens == sorted(uens)

    # Verify bucket pruning: corrupt all but the last bucket so the lookup fails if it reads any other.
    for file in files[:-1]:
        Path(file.removeprefix("file://")).write_text("not Parquet")
    matched_df = layout.companies_by_uen(session, tmp_path / "second", uens[:2])
    assert sorted(row.uen for row in matched_df.collect()) == uens[:2]
    with pytest.raises(ValueError, match="no bucketed table"):
        read_bucketed(spark, f"{odd_tables}/companies.parquet")


def test_compare_versions_detects_null_and_array_changes(spark):
    before = [
        {"uen": "same", "keywords": ["a", None]},
        {"uen": "gone"},
        {"uen": "edited", "website": "w"},
    ]
    after = [before[0], {"uen": "new"}, {"uen": "edited", "keywords": []}]
    changes_df = layout.compare_versions(
        make_df(spark, "companies", before), make_df(spark, "companies", after)
    )
    expected = [
        ("edited", "updated", ["website", "keywords"]),
        ("gone", "deleted", []),
        ("new", "inserted", []),
    ]
    assert sorted(changes_df.collect()) == expected


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_adjacent_steps(spark, dimensions, bits):
    axes = {
        f"axis{n}": shiftright("id", n * bits).cast("int") % 2**bits
        for n in range(dimensions)
    }
    cells_df = (
        spark.range(2 ** (bits * dimensions))
        .withColumns(axes)
        .withColumn("cell", array(*axes))
    )
    curve = sorted(
        with_hilbert_index(cells_df, list(axes), bits, "place")[
            "place", "cell"
        ].collect()
    )
    assert [index for index, _ in curve] == list(range(len(curve)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev.cell, curr.cell)) == 1
        for prev, curr in pairwise(curve)
    )


def test_clustering_balances_partitions_with_skewed_keys(spark):
    skewed_df = spark.range(3000).withColumns(
        {"hot": when(col("id") % 3 > 0, "x"), "unknown": lit(None).cast("date")}
    )
    partition_sizes = (
        cluster_by(skewed_df, ["hot", "unknown"], "id", 10)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 3000
        and max(size for _, size in partition_sizes) < 450
    )


def test_clustering_handles_empty_table(spark, empty_tables, tmp_path):
    assert (
        layout.clustered_company_screens(spark, empty_tables, tmp_path).collect() == []
    )
    assert layout.screen_skipping_report(spark, tmp_path).collect() == []


def test_clustered_screens_match_reference_sql_and_skip_most_row_groups(
    spark, large_tables, tmp_path
):
    screened_df = layout.clustered_company_screens(spark, large_tables, tmp_path)
    expected = run_duckdb_query(large_tables, analytics_sql.SCREENED_COMPANIES)
    assert_same_rows(screened_df, expected)
    assert "EqualTo(industry,FinTech)" in get_executed_plan(screened_df)

    report = {
        row.screen: row
        for row in layout.screen_skipping_report(spark, tmp_path).collect()
    }
    for name, range_filters in analytics.SCREENS.items():
        rows_read, scanned_fraction = estimate_scan_size(
            get_table_path(spark, tmp_path, "companies"), range_filters
        )
        assert scanned_fraction < 0.5
        assert (report[name].rows_read, report[name].total_rows) == (rows_read, 10_000)
        assert report[name].matching_rows == expected["screen"].to_pylist().count(name)
