"""Small synthetic test cases with hand-computed results, covering ties and boundary values."""

import json
from datetime import date, datetime

import pytest

from firmweave.operators import components
from firmweave.plans import crawl, enrichment, logs, matching, matching_sql
from tests.support import assert_same_rows, run_duckdb_query, write_tables

UEN, OTHER_UEN = "2019000001A", "2019000002B"


def add_row_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)]


def make_review(
    left_id: int, right_id: int, is_duplicate: bool | None, day: int = 1
) -> dict:
    decision = {"is_duplicate": is_duplicate, "reviewed_at": datetime(2025, 6, day)}
    return {"left_record_id": left_id, "right_record_id": right_id, **decision}


@pytest.fixture
def reviewed_records(tmp_path) -> str:
    """Write records and reviews: records 1 and 2 share a UEN, pairs 1/3 and 4/5 have similar names, 6 is unmatched."""
    names = [
        "Harbour Noodle House",
        "Other Name",
        "Harbor Noodle House",
        "Quay Metalworks",
        "Quay Metalwork",
        "Zest",
    ]
    records = [
        {"company_name": name, "uen": UEN if index < 2 else None}
        for index, name in enumerate(names)
    ]
    reviews = [
        make_review(3, 2, False),
        make_review(1, 2, False),
        make_review(6, 5, True, 2),
        make_review(5, 6, False),
    ]
    reviews += [
        make_review(5, 6, None, 3),
        make_review(4, 5, False),
        make_review(5, 4, True),
        make_review(1, 99, True),
    ]
    return write_tables(
        tmp_path / "input",
        company_records=add_row_ids("record_id", records),
        match_reviews=add_row_ids("review_id", reviews),
    )


def test_reviews_remove_name_matches_and_add_links_but_keep_uen_matches(
    spark, reviewed_records, tmp_path
):
    assert sorted(
        matching.apply_manual_matches(spark, reviewed_records, tmp_path).collect()
    ) == [
        (1, 1, 2, 1, 1),
        (2, 1, 2, 1, 1),
        (3, 3, 1, 1, 0),
        (4, 4, 3, 4, 0),
        (5, 4, 3, 4, 0),
        (6, 4, 3, 6, 0),
    ]
    matches_df = spark.read.parquet(f"{tmp_path}/entity_matches.parquet")
    assert sorted(
        matches_df[
            "duplicate_record_id", "primary_record_id", "match_type", "review_id"
        ].collect()
    ) == [
        (2, 1, "uen_exact", None),
        (5, 4, "manual", 7),
        (5, 4, "name_fuzzy", None),
        (6, 5, "manual", 3),
    ]
    assert spark.read.parquet(f"{tmp_path}/open_conflicts.parquet").collect() == [
        (2, 2, 1, 1)
    ]
    assert spark.read.parquet(f"{tmp_path}/golden_records.parquet").count() == 3


def test_duplicate_detection_is_evaluated_against_latest_decided_review(
    spark, reviewed_records
):
    assert sorted(
        matching.duplicate_detection_quality(spark, reviewed_records).collect()
    ) == [
        ("exact_keys", 4, 0, 2, 1, 0.0, 0.0, False),
        ("keys_and_names", 4, 1, 1, 2, 1 / 3, 0.5, False),
    ]


def test_entities_match_reference_with_fully_distributed_edge_contraction(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(components, "MAX_TASK_EDGES", 0)
    assert_same_rows(
        matching.resolve_entities(spark, odd_tables),
        run_duckdb_query(odd_tables, matching_sql.ENTITIES),
    )


def test_golden_record_skips_empty_values_and_unions_arrays_in_order(spark, tmp_path):
    records = [
        {
            "company_name": "First",
            "number_of_employees": "0",
            "revenue": "0",
            "keywords": "tea, Tea",
        },
        {
            "company_name": "Second",
            "number_of_employees": "7",
            "keywords": "soup, tea",
            "source_of_data": "B",
        },
        {
            "company_name": "Third",
            "number_of_employees": "9",
            "is_it_delisted": False,
            "source_of_data": "A",
        },
        {
            "company_name": "Fourth",
            "is_it_delisted": True,
            "source_of_data": "B",
            "description": "",
        },
    ]
    input_dir = write_tables(
        tmp_path,
        company_records=add_row_ids(
            "record_id", [row | {"uen": UEN} for row in records]
        ),
    )
    expected = {
        "entity_id": 1,
        "record_count": 4,
        "source_of_data": "B, A",
        "company_name": "First",
    }
    expected |= {
        "number_of_employees": 7,
        "revenue": 0.0,
        "keywords": ["tea", "Tea", "soup"],
        "is_it_delisted": True,
    }
    expected |= {
        "description": "",
        "about_content": None,
        "services_offered": [],
        "data_quality_score": 0.4,
    }
    assert_same_rows(
        matching.merge_golden_records(spark, input_dir).select(*expected), [expected]
    )


def test_adaptive_rate_changes_only_beyond_thresholds_and_persists_across_days(
    spark, tmp_path
):
    errors_by_ts = {
        datetime(2025, 6, 1, 23, 58): [None] * 19 + ["timeout"],
        datetime(2025, 6, 1, 23, 59, 59): [None],
        datetime(2025, 6, 2, 0, 0): [None] * 4 + ["429"],
        datetime(2025, 6, 2, 0, 1): ["rate_limit"] * 5,
        datetime(2025, 6, 9, 0, 0): [None],
    }
    rows = [
        {"host": "A", "requested_at": ts, "error_type": error}
        for ts in errors_by_ts
        for error in errors_by_ts[ts]
    ]
    input_dir = write_tables(
        tmp_path, crawl_requests=add_row_ids("request_id", rows) * 2
    )
    history = sorted(crawl.adaptive_rate_history(spark, input_dir).collect())
    assert [row.action for row in history] == [
        "keep",
        "raise",
        "keep",
        "lower",
        "raise",
    ]
    assert [row.rate_after for row in history] == pytest.approx(
        [2.0, 2.4, 1.2, 0.1, 0.12]
    )


def test_llm_calls_are_deduplicated_and_grouped_by_hour(spark, tmp_path):
    common = {
        "model_name": "m",
        "uen": UEN,
        "prompt_type": "industry_classification",
        "input_text": "two words",
    }
    calls = [
        {
            "processed_at": datetime(2025, 6, 1, 9),
            "output_text": "Retail",
            "processing_time_ms": 10,
        },
        {
            "processed_at": datetime(2025, 6, 1, 9, 59, 59),
            "error_message": "timeout",
            "processing_time_ms": 30,
        },
        {"processed_at": datetime(2025, 6, 1, 10), "output_text": "cannot say"},
    ]
    input_dir = write_tables(
        tmp_path,
        llm_responses=add_row_ids("response_id", [call | common for call in calls]) * 2,
    )
    assert sorted(enrichment.llm_hourly_throughput(spark, input_dir).collect()) == [
        ("m", datetime(2025, 6, 1, 9), 2, 1, 20.0, 3, 0.45, 0.5),
        ("m", datetime(2025, 6, 1, 10), 1, 1, None, 4, 0.5, 0.0),
    ]


def test_histogram_buckets_include_lower_bound_and_last_bucket_includes_max(
    spark, tmp_path
):
    common = {"timestamp": "2025-06-01T00:00:00", "metric_type": "histogram"}
    values = [
        ("wide", 0),
        ("wide", 9.9),
        ("wide", 10),
        ("wide", 90),
        ("wide", 100),
        ("flat", 7),
        ("flat", 7),
    ]
    lines = [
        {"raw_line": json.dumps(common | {"metric_name": name, "value": value})}
        for name, value in values
    ]
    input_dir = write_tables(tmp_path, log_lines=add_row_ids("line_id", lines))
    assert sorted(
        logs.metric_histogram_buckets(spark, input_dir).drop("tag_set").collect()
    ) == [
        ("flat", 1, 7, 7, 2),
        ("wide", 1, 0, 10, 2),
        ("wide", 2, 10, 20, 1),
        ("wide", 10, 90, 100, 2),
    ]
