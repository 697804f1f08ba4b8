"""Tests that jobs run in sequence on one store and preserve referential integrity. All companies are fictional."""

import random
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from firmweave.plans import analytics, loading, profiles, store
from firmweave.sources.folders import ConcurrentCommitError
from firmweave.sources.versions import publish_tables, get_table_paths
from tests.support import rows_of, write_tables

GOOD, POOR = "2019000001A", "2019000002B"


def read_current_table(spark, store_dir, table: str):
    return spark.read.parquet(get_table_paths(spark, store_dir)[table])


@pytest.fixture
def two_companies(tmp_path) -> str:
    """Write inputs for one company that meets the quality threshold and one that is deleted with its LLM response."""
    record = {
        "record_id": 1,
        "uen": GOOD,
        "company_name": "Good",
        "website": "good.example",
        "industry": "Retail",
    }
    record |= {
        "number_of_employees": "5",
        "company_size": "5",
        "revenue": "9",
        "contact_phone": "61234567",
    }
    record |= {
        "contact_email": "a@good.example",
        "keywords": "hats",
        "products_offered": "caps",
    }
    return write_tables(
        tmp_path / "input",
        company_records=[record | {"source_of_data": "Feed"}],
        companies=[
            {"uen": POOR, "company_name": "Poor", "data_quality_score": Decimal("0.49")}
        ],
        llm_responses=[{"response_id": 1, "uen": POOR}] * 2 + [{"response_id": 2}],
        data_sources=[{"source_id": 1, "source_name": "Feed"}],
    )


def test_steps_build_on_previous_version_and_commit_atomically(
    spark, two_companies, tmp_path, monkeypatch
):
    store_dir = tmp_path / "store"
    row_counts = defaultdict(list)
    for row in sorted(
        store.maintain_company_store(spark, two_companies, store_dir).collect()
    ):
        row_counts[row.table_name].append(row.row_count)
    assert row_counts == {
        "companies": [1, 2, 2, 2, 1, 1, 1],
        "company_social_media": [0] * 7,
        "company_financials": [0, 0, 1, 1, 1, 1, 1],
        "company_locations": [0, 0, 1, 1, 1, 1, 1],
        "company_field_sources": [0, 0, 5, 5, 5, 5, 5],
        "company_analytics": [0, 0, 0, 2, 2, 1, 1],
        "llm_responses": [3, 3, 3, 3, 1, 1, 1],
    }

    paths_before = get_table_paths(spark, store_dir)
    original_write = DataFrameWriter.parquet

    def fail_on_locations_write(writer, path):
        if "company_locations" in path:
            raise OSError("lost")
        original_write(writer, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(DataFrameWriter, "parquet", fail_on_locations_write)
        store.maintain_company_store(
            spark, two_companies, store_dir, ["cascade_delete_companies"]
        )
    assert get_table_paths(spark, store_dir) == paths_before

    resumed_df = store.maintain_company_store(
        spark.newSession(), "unused", store_dir, ["company_analytics_refresh"]
    )
    assert sorted(
        row for row in resumed_df.collect() if row.table_name == "companies"
    ) == [
        (6, "companies", "cascade_delete_companies", 1, 1, 0.5),
        (7, "companies", "company_analytics_refresh", 1, 1, 0.5),
    ]


def test_jobs_read_load_output_and_refresh_replaces_previous_version(
    spark, two_companies, tmp_path
):
    loading.upsert_companies(spark, two_companies, tmp_path / "upserted")
    load_stats_df = loading.load_company_tables(
        spark, two_companies, tables_dir=tmp_path / "upserted"
    )
    assert ("companies", 2, 0, 1, 2) in load_stats_df.collect()

    for source_dir, industries in (
        (tmp_path / "upserted", {None, "Retail"}),
        (two_companies, {None}),
    ):
        analytics.company_analytics_refresh(spark, source_dir, tmp_path / "reports")
        summary_df = analytics.query_tables(
            spark, tmp_path / "reports", "SELECT industry FROM company_analytics"
        )
        assert {row.industry for row in summary_df.collect()} == industries
        assert {
            row.industry
            for row in read_current_table(
                spark, tmp_path / "reports", "companies"
            ).collect()
        } == industries


def test_job_publishes_nothing_after_concurrent_commit(
    spark, two_companies, tmp_path, monkeypatch
):
    original_refresh = analytics.company_analytics_refresh

    def company_analytics_refresh(*args, **kwargs):
        original_refresh(*args, **kwargs)
        publish_tables(
            spark,
            tmp_path,
            "rival",
            {"company_analytics": f"{tmp_path}/rival"},
            started_from=tmp_path,
        )

    monkeypatch.setattr(
        analytics, "company_analytics_refresh", company_analytics_refresh
    )
    with pytest.raises(ConcurrentCommitError, match="Step 1"):
        store.maintain_company_store(
            spark, two_companies, tmp_path, ["company_analytics_refresh"]
        )
    assert get_table_paths(spark, tmp_path)["company_analytics"].endswith("/rival")


def test_stand_in_merge_remaps_lineage_logs_and_llm_responses(spark, tmp_path):
    companies = [
        {"uen": uen, "company_name": "Harbour Noodle House"}
        for uen in ("5A", "1T", "2T")
    ]
    input_dir = write_tables(
        tmp_path / "input",
        companies=companies,
        llm_responses=[{"response_id": 1, "uen": "2T"}],
    )
    log_tables = {
        "company_field_sources": {
            "uen": ["1T", "5A", "2T", "1T", "2T"],
            "field_name": ["website", "website", "industry", "industry", "industry"],
            "source_id": [1, 1, 1, 1, 2],
            "confidence_score": [0.1, 0.2, 0.3, 0.4, 0.5],
        },
        "entity_matches": {"primary_uen": ["1T", None], "duplicate_uen": ["2T", "1T"]},
    }
    for table, columns in log_tables.items():
        pq.write_table(pa.table(columns), f"{input_dir}/{table}.parquet")
    store.consolidate_stand_in_companies(spark, input_dir, tmp_path)

    expected_lineage = [
        ("5A", "industry", 1, 0.4),
        ("5A", "industry", 2, 0.5),
        ("5A", "website", 1, 0.2),
    ]
    assert (
        sorted(read_current_table(spark, tmp_path, "company_field_sources").collect())
        == expected_lineage
    )
    assert set(read_current_table(spark, tmp_path, "entity_matches").collect()) == {
        ("5A", "2T"),
        (None, "1T"),
    }
    assert read_current_table(spark, tmp_path, "llm_responses").select(
        "uen"
    ).collect() == [("5A",)]


def test_counts_orphans_and_removes_only_rows_of_deleted_companies(
    spark, two_companies, tmp_path
):
    # Only the low-quality company is in the companies table at this point.
    uens = [GOOD, POOR, POOR, "unknown", "unknown", GOOD.lower(), None]
    log_tables = {
        "company_field_sources": {"uen": uens, "source_id": [1, 1, 1, 1, 1, 9, None]},
        "entity_matches": {"primary_uen": uens[:2], "duplicate_uen": [POOR, GOOD]},
        "data_quality_log": {"uen": pa.array([], pa.string())},
    }
    for table, columns in log_tables.items():
        pq.write_table(pa.table(columns), f"{two_companies}/{table}.parquet")
    assert sorted(
        store.enforce_log_table_keys(spark, two_companies, tmp_path).collect()
    ) == [
        ("company_field_sources", "source_id", 7, 1, 1, 2, 5),
        ("company_field_sources", "uen", 7, 4, 3, 2, 5),
        ("data_quality_log", "uen", 0, 0, 0, 0, 0),
        ("entity_matches", "primary_uen", 2, 1, 1, 1, 1),
        ("llm_processing_log", "uen", 2, 0, 0, 1, 1),
    ]
    assert ("company_field_sources", "uen", "unknown", 2) in read_current_table(
        spark, tmp_path, "orphan_keys"
    ).collect()
    rerun = store.enforce_log_table_keys(
        spark, two_companies, tables_dir=tmp_path
    ).collect()
    assert sorted((row.rows_before, row.rows_deleted) for row in rerun) == [
        (0, 0),
        (1, 0),
        (1, 0),
        (5, 0),
        (5, 0),
    ]

    loading.cascade_delete_companies(spark, two_companies, tmp_path / "cascaded")
    assert read_current_table(
        spark, tmp_path / "cascaded", "entity_matches"
    ).collect() == [(GOOD, POOR)]


def test_merges_stand_ins_into_registered_companies(spark, tmp_path):
    companies = [
        {
            "uen": "5A",
            "company_name": "Harbour Noodle House",
            "number_of_employees": 0,
            "keywords": ["soup"],
        },
        {
            "uen": "6A",
            "company_name": "Harbour Noodle House Ltd",
            "website": "https://six.example",
        },
        {"uen": "7A", "company_name": "Seven", "website": " "},
        {
            "uen": "1T",
            "company_name": "Harbor Noodle House",
            "number_of_employees": 7,
            "keywords": ["tea", "soup"],
        },
        {
            "uen": "2T",
            "company_name": "HARBOUR NOODLE HOUSE",
            "number_of_employees": 9,
            "industry": "F&B",
        },
        {
            "uen": "3T",
            "company_name": "Harbour Noodle House",
            "website": "https://six.example",
        },
        {"uen": "4T", "company_name": "Harbour Poodle Hotel", "website": " "},
        {"uen": "8t", "company_name": "Seven"},
    ]
    locations = [
        {"location_id": n, "uen": uen}
        for n, uen in enumerate(["1T", "1T", "4T", "5A", None])
    ]
    input_dir = write_tables(
        tmp_path / "input",
        companies=companies,
        company_locations=locations,
        company_financials=[{"financial_id": 1, "uen": "2T"}],
    )
    df = store.consolidate_stand_in_companies(spark, input_dir, tmp_path).orderBy("uen")
    actual_df = df[
        "uen",
        "merged_uens",
        "moved_rows",
        "number_of_employees",
        "keywords",
        "data_quality_score",
    ]
    assert actual_df.collect() == [
        ("4T", [], 0, None, None, None),
        ("5A", ["1T", "2T"], 3, 7, ["soup", "tea"], Decimal("0.20")),
        ("6A", ["3T"], 0, None, [], Decimal("0.10")),
        ("7A", [], 0, None, None, None),
        ("8t", [], 0, None, None, None),
    ]
    remapped_locations = sorted(
        read_current_table(spark, tmp_path, "company_locations").collect()
    )
    assert [row.uen for row in remapped_locations] == ["5A", "5A", "4T", "5A", None]
    assert sorted(read_current_table(spark, tmp_path, "stand_in_merges").collect()) == [
        ("1T", "5A", "name_fuzzy", 0.97),
        ("2T", "5A", "name_fuzzy", 1.0),
        ("3T", "6A", "website_exact", 1.0),
    ]


def test_profile_uses_latest_values_from_child_tables(spark, tmp_path):
    early = datetime(2023, 1, 1)
    late = datetime(2024, 1, 1)
    child_tables = {
        "company_social_media": [
            {
                "social_id": 1,
                "updated_at": late,
                "linkedin": "tie lost",
                "facebook": " ",
            },
            {"social_id": 2, "updated_at": late, "linkedin": " tie won"},
            {
                "social_id": 3,
                "updated_at": early,
                "linkedin": "older",
                "facebook": "older",
            },
            {"social_id": 4, "facebook": "undated"},
        ],
        "company_financials": [
            {
                "financial_id": 1,
                "annual_revenue": Decimal(1),
                "revenue_year": 2023,
                "updated_at": late,
            },
            {
                "financial_id": 2,
                "annual_revenue": Decimal(2),
                "revenue_year": 2023,
                "updated_at": early,
            },
            {
                "financial_id": 3,
                "revenue_year": 2024,
                "funding_raised": Decimal(3),
                "last_funding_date": early.date(),
            },
            {
                "financial_id": 4,
                "annual_revenue": Decimal(4),
                "funding_raised": Decimal(4),
                "valuation": Decimal(4),
            },
        ],
        "company_locations": [
            {"location_id": 1, "city": "head office", "location_type": "headquarters"},
            {
                "location_id": 2,
                "city": "other",
                "location_type": "Headquarters",
                "is_primary": False,
            },
        ],
    }
    input_dir = write_tables(
        tmp_path,
        companies=[
            {"uen": GOOD, "company_name": "Good"},
            {"uen": POOR, "company_name": "Poor"},
        ],
        **{
            table: [row | {"uen": GOOD} for row in rows]
            for table, rows in child_tables.items()
        },
    )
    df = profiles.publish_company_profiles(spark, input_dir).orderBy("uen")
    actual_df = df[
        "linkedin",
        "facebook",
        "annual_revenue",
        "funding_raised",
        "valuation",
        "city",
        "location_count",
    ]
    assert actual_df.collect() == [
        (" tie won", "older", 1, 3, None, "head office", 2),
        (*[None] * 6, 0),
    ]
