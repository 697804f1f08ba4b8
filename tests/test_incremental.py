"""Tests that incremental loads produce the same result as a full run. All companies are synthetic."""

import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from firmweave.plans import incremental_sql, incremental_store, loading_sql
from firmweave.plans.incremental_store import (
    compact_store,
    create_store,
    delete_low_quality_companies,
    load_delivery,
)
from firmweave.sources.folders import ConcurrentCommitError
from tests.support import assert_same_rows, make_df, run_duckdb_query, write_tables

A, B, C, D = (f"201900000{number}A" for number in range(4))


def fail_on_write(patch: pytest.MonkeyPatch, table_name: str) -> None:
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer, path):
        if table_name in path:
            raise OSError("stopped")
        original_write(writer, path)

    patch.setattr(DataFrameWriter, "parquet", write_or_fail)


def make_records_df(spark, *rows: tuple):
    return make_df(
        spark,
        "company_records",
        [{"record_id": n, "company_name": name, **fields} for n, name, fields in rows],
    )


def test_store_matches_full_load_and_refresh_at_every_step(spark, odd_tables, tmp_path):
    history_df = incremental_store.incremental_store_refresh(
        spark, odd_tables, tmp_path
    )
    assert_same_rows(
        history_df, run_duckdb_query(odd_tables, incremental_sql.SUMMARY_PER_STEP)
    )

    loaded_version = incremental_store.open_store(spark.newSession(), tmp_path, step=3)
    assert_same_rows(
        loaded_version.table("companies"),
        run_duckdb_query(odd_tables, loading_sql.UPSERTED_COMPANIES),
    )
    links_df = loaded_version.table("company_social_media")
    expected = run_duckdb_query(odd_tables, loading_sql.UPSERTED_SOCIAL_MEDIA)
    assert_same_rows(links_df.drop("social_id"), expected.drop_columns("stored_id"))
    assert links_df.select("social_id").distinct().count() == expected.num_rows

    files_before_rerun = set(tmp_path.rglob("*"))
    incremental_store.incremental_store_refresh(spark, odd_tables, tmp_path)
    assert set(tmp_path.rglob("*")) == files_before_rerun


def test_commit_writes_only_changes_and_rejects_conflicting_commit(
    spark, tmp_path, monkeypatch
):
    def count_written_rows(step: int) -> list[int]:
        step_dir = tmp_path / "store" / f"step={step}"
        return [
            pq.read_table(step_dir / f"{name}.parquet").num_rows
            for name in incremental_store.STORE_TABLES
        ]

    def get_industry_metrics(version) -> dict:
        summary_rows = version.summary().filter("industry <> 'Energy'").collect()
        return {
            row.industry: (
                row.company_count,
                row.avg_employees,
                row.companies_with_linkedin,
            )
            for row in summary_rows
        }

    common_fields = {"company_name": "Old", "company_size": "Unknown"}
    companies = [
        {"uen": A, "industry": "Retail", "number_of_employees": 7, **common_fields},
        {
            "uen": B,
            "industry": "Retail",
            "data_quality_score": Decimal("0.50"),
            **common_fields,
        },
        {"uen": C, "industry": "Tourism", **common_fields},
        *[
            {"uen": f"{n}X", "industry": "Energy", "founding_year": n, **common_fields}
            for n in range(500)
        ],
    ]
    links = [
        {"social_id": n, "uen": uen, "linkedin": "old"}
        for n, uen in enumerate([A, A, D, D, D, None, "1X"])
    ]
    input_dir = write_tables(
        tmp_path / "input", companies=companies, company_social_media=links
    )
    initial_version = create_store(spark, input_dir, tmp_path / "store")
    batch_df = make_records_df(
        spark,
        (1, "Moves", {"uen": A, "industry": "Media", "facebook": "facebook.example/a"}),
        (
            2,
            "Empties its group",
            {
                "uen": C,
                "industry": "Media",
                "website": "c.example",
                "number_of_employees": "4",
            },
        ),
        (3, "Adopts orphans", {"uen": D, "industry": "Education"}),
        (4, None, {}),
    )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        fail_on_write(patch, "summary_totals")
        load_delivery(initial_version, batch_df, "May")
    assert incremental_store.open_store(spark, tmp_path / "store") == initial_version

    loaded_version = load_delivery(initial_version, batch_df, "May")
    assert get_industry_metrics(loaded_version) == {
        "Retail": (1, None, 0),
        "Media": (3, 4, 0),
        "Education": (3, None, 3),
    }
    assert (
        count_written_rows(1) == [3, 2, 4]
        and load_delivery(initial_version, batch_df, "May") == loaded_version
    )
    with pytest.raises(ConcurrentCommitError):
        delete_low_quality_companies(initial_version, "from the same version")

    compacted_version = compact_store(
        delete_low_quality_companies(loaded_version, "tidy up")
    )
    assert get_industry_metrics(compacted_version) == {
        "Retail": (1, None, 0),
        "Media": (1, 4, 0),
    }
    assert (count_written_rows(2), count_written_rows(3)) == ([2, 5, 2], [502, 2, 502])
    assert all(
        "step=3" in file for file in compacted_version.table("companies").inputFiles()
    )
    assert get_industry_metrics(initial_version) == {
        "Retail": (3, 7, 2),
        "Tourism": (1, None, 0),
    }


def test_load_compacts_store_at_configured_interval(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "input",
        company_records=[{"record_id": 1, "uen": A, "company_name": "Kiln"}],
    )
    for steps_per_compaction, expected_steps in [(2, (1, 0)), (1, (2, 2)), (1, (2, 2))]:
        summary_df = incremental_store.load_store_delivery(
            spark,
            input_dir,
            tmp_path / "store",
            steps_per_compaction=steps_per_compaction,
        )
        version = incremental_store.open_store(spark, tmp_path / "store")
        assert (
            version.step,
            version.full_step,
        ) == expected_steps and summary_df.first().company_count == 1
    assert (
        version.table("companies").first().uen == A
        and version.table("company_social_media").isEmpty()
    )
