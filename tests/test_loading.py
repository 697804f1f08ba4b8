"""Loads leave the source tables unchanged, are idempotent and restartable, and account for every row."""

import json
import logging
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from firmweave.plans import analytics, cleaning, direct_loads, direct_loads_sql, loading
from firmweave.sources.schemas import LIST_FIELDS, SIZE_BANDS
from tests.support import assert_same_rows, rows_of, run_duckdb_query, write_tables


@pytest.mark.parametrize(
    ("updated", "new", "old"),
    [(["a"], (2, None), (None, 0)), (["a", "b"], (2, 2), (None, 4))],
)
def test_upsert_matches_row_by_row_semantics(spark, updated, new, old):
    target_df = spark.createDataFrame(
        [("old", 0, 0), ("idle", 0, 0)], "uen string, a int, b int"
    )
    rows = [
        ("new", 2, 2, 20),
        ("new", 1, None, 10),
        ("old", 3, 3, 1),
        ("old", None, 4, 2),
    ]
    batch_df = spark.createDataFrame(rows, "uen string, a int, b int, turn int")
    result_df, metrics = loading.upsert_company_rows(
        target_df, batch_df, "turn", updated
    )
    assert sorted(result_df.collect()) == [("idle", 0, 0), ("new", *new), ("old", *old)]
    assert metrics.get == {"rows_inserted": 1, "rows_updated": 1, "rows_after": 3}

    insert_only_df, _ = loading.upsert_company_rows(
        target_df, batch_df, "turn", updated=[]
    )
    assert sorted(insert_only_df.collect()) == [
        ("idle", 0, 0),
        ("new", 1, None),
        ("old", 0, 0),
    ]


def test_failed_write_leaves_all_tables_unchanged(spark, tmp_path, monkeypatch):
    tables = write_tables(
        tmp_path / "input",
        companies=[
            {"uen": "1", "company_name": "Poor", "data_quality_score": Decimal("0.10")}
        ],
        company_locations=[{"location_id": 1, "uen": "1"}],
    )
    before = {file: file.read_bytes() for file in Path(tables).iterdir()}
    original_write = DataFrameWriter.parquet

    def fail_locations_write(writer, path):
        if "company_locations" in path:
            raise OSError("lost")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_locations_write)
    with pytest.raises(OSError, match="lost"):
        loading.cascade_delete_companies(spark, tables, tmp_path / "output")
    assert {file: file.read_bytes() for file in Path(tables).iterdir()} == before
    assert not (tmp_path / "output/companies.parquet").exists()


def test_load_does_not_overwrite_existing_table(spark, tmp_path):
    tables = write_tables(tmp_path, companies=[{"uen": "1", "company_name": "Kept"}])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        loading.upsert_companies(spark, tables, output_dir=tables)
    assert spark.read.parquet(f"{tables}/companies.parquet").count() == 1


def test_reload_inserts_no_rows_and_keeps_ids_unique(spark, odd_tables, tmp_path):
    loading.load_company_tables(spark, odd_tables, tmp_path / "first")
    rerun_df = loading.load_company_tables(
        spark, odd_tables, tmp_path / "second", tables_dir=tmp_path / "first"
    )
    assert [row.rows_inserted for row in rerun_df.collect()] == [0] * 5
    for table in ("company_social_media", "company_financials", "company_locations"):
        ids = [
            row[0]
            for row in spark.read.parquet(
                f"{tmp_path}/second/{table}.parquet"
            ).collect()
        ]
        assert None not in ids and len(set(ids)) == len(ids)


def test_every_record_is_either_prepared_or_quarantined_with_a_reason(
    spark, odd_tables, tmp_path
):
    prepared_df = loading.prepare_company_rows(spark, odd_tables, tmp_path)
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_records.parquet")
    source_ids_df = spark.read.parquet(f"{odd_tables}/company_records.parquet").select(
        "record_id"
    )
    assert_same_rows(
        prepared_df.select("record_id").union(quarantined_df.select("record_id")),
        source_ids_df,
    )
    reasons = {row.reason for row in quarantined_df.collect()}
    assert {
        "no valid company name",
        "revenue out of range",
        "website too long",
    } < reasons


class SimulatedCrash(BaseException):
    """An abrupt termination that bypasses the job's error handling."""


def test_incremental_load_resumes_after_failure_and_crash(spark, tmp_path, monkeypatch):
    records = [
        {
            "record_id": 9 - month,
            "fetched_at": datetime(2025, month, 9),
            "uen": "2019000001A",
            "company_name": name,
        }
        for month, name in [(1, "January Name"), (2, "February Name"), (3, None)]
    ]
    tables = write_tables(tmp_path / "input", company_records=records)
    injected_errors = [None, OSError("disk full"), None, SimulatedCrash(), None]

    def flaky_upsert(*args):
        if error := injected_errors.pop(0):
            raise error
        return loading.upsert_company_rows(*args)

    def read_run_log(column: str) -> list:
        return [
            run[column]
            for run in direct_loads.monthly_run_log(spark, tmp_path)
            .orderBy("run_month")
            .collect()
        ]

    monkeypatch.setattr(direct_loads, "upsert_company_rows", flaky_upsert)
    with pytest.raises(OSError):
        direct_loads.incremental_load_with_restart(spark, tables, tmp_path)
    assert read_run_log("status") == ["completed", "failed"]
    with pytest.raises(SimulatedCrash):
        direct_loads.incremental_load_with_restart(spark, tables, tmp_path)
    assert read_run_log("status") == ["completed", "completed", "running"]

    runs_df = direct_loads.incremental_load_with_restart(spark, tables, tmp_path)
    assert_same_rows(runs_df, run_duckdb_query(tables, direct_loads_sql.MONTHLY_RUNS))
    companies_df = spark.read.parquet(f"{read_run_log('folder')[-1]}/companies.parquet")
    assert companies_df.select("company_name", "company_name_normalized").collect() == [
        ("February Name", "january name")
    ]
    assert (
        spark.read.parquet(
            *[f"{path}/quarantined_records.parquet" for path in read_run_log("folder")]
        ).count()
        == 1
    )
    assert_same_rows(
        direct_loads.incremental_load_with_restart(spark, tables, tmp_path), runs_df
    )


def test_cascade_delete_is_idempotent(spark, small_tables, tmp_path):
    first_run = loading.cascade_delete_companies(
        spark, small_tables, tmp_path
    ).collect()
    second_run = loading.cascade_delete_companies(
        spark, small_tables, tables_dir=tmp_path
    ).collect()
    assert all(row.rows_deleted for row in first_run)
    assert sorted(second_run) == sorted(
        (row.table_name, row.rows_after, 0, row.rows_after) for row in first_run
    )


def test_quality_score_sql_function_matches_stored_score(spark, odd_tables, tmp_path):
    loading.recompute_quality_scores(spark, odd_tables, tmp_path)
    arguments = ", ".join([*loading.SCORED_FIELDS, "company_size", *LIST_FIELDS])
    sql = f"SELECT bool_and(company_quality_score({arguments}) = data_quality_score) FROM companies"
    assert analytics.query_tables(spark, tmp_path, sql).first()[0]


def test_parameterized_queries_prevent_sql_injection(spark, small_tables):
    # Synthetic SQL injection payload.
    industry = "' OR '1' = '1"
    assert analytics.industry_companies_by_headcount(
        spark, small_tables, industry=industry
    ).isEmpty()
    sql = "SELECT * FROM companies WHERE industry = :industry"
    assert analytics.query_tables(
        spark, small_tables, sql, {"industry": industry}
    ).isEmpty()


def test_imputed_employee_counts_fall_within_size_band(spark, odd_tables):
    companies_by_uen = {
        row["uen"]: row
        for row in rows_of(spark.read.parquet(f"{odd_tables}/companies.parquet"))
    }
    for row in cleaning.impute_employee_counts(spark, odd_tables).collect():
        company = companies_by_uen.pop(row.uen)
        low, high = SIZE_BANDS.get(company["company_size"], (1, 100))
        assert (row.range_low, row.range_high, row.imputed) == (
            low,
            high,
            company["number_of_employees"] is None,
        )
        assert row.number_of_employees in (
            range(low, high + 1) if row.imputed else [company["number_of_employees"]]
        )
    assert not companies_by_uen
