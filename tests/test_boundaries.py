"""Boundary and tie-breaking tests for audits, loads and searches, using synthetic rows and hand-computed results."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

from firmweave.plans import analytics, crawl, direct_loads, loading, logs, matching
from tests.support import write_tables

A = "2019000001A"
B = "2019000002B"
C = "2019000003C"
RUN_TIME = datetime(2025, 7, 1)
INSTANT = timedelta(microseconds=1)


def make_rows(columns: str, *values: tuple) -> list[dict]:
    """Build rows with sequential IDs starting at 1 in the first column. Trailing columns may be omitted."""
    return [
        dict(zip(columns.split(), (row_id, *row)))
        for row_id, row in enumerate(values, 1)
    ]


def test_rate_limit_windows_exclude_requests_exactly_one_minute_or_hour_old(
    spark, tmp_path
):
    seconds = [0, 0, 1, 60, 3600]
    requests = [
        ("A", RUN_TIME + timedelta(seconds=second), 500 if second else None)
        for second in seconds
    ]
    requests = make_rows("request_id host requested_at wait_ms", *requests)
    limits = make_rows(
        "source_id host requests_per_second requests_per_minute requests_per_hour",
        ("a", 1.0, 2, 3),
        ("A",),
    )
    data_dir = write_tables(
        tmp_path, crawl_requests=[*requests, requests[-1]], data_sources=limits
    )
    assert sorted(
        crawl.rate_limit_violations(spark, data_dir)
        .drop("host", "requested_at")
        .collect()
    ) == [
        (2, 0, 2, 2, True, False, False),
        (3, 1_000_000, 3, 3, False, True, False),
        (4, 59_000_000, 2, 4, False, False, True),
    ]
    assert crawl.host_rate_stats(spark, data_dir).collect() == [
        ("a", 5, 1.5, 0.3, RUN_TIME + timedelta(hours=1), 1, 3)
    ]


def test_linking_prefers_uen_then_website_then_name_and_breaks_ties_by_lowest_uen(
    spark, tmp_path
):
    name = "abcdefghijklmnopqrst"
    website = "https://shared.example"
    companies = [
        {"uen": uen, "company_name": name, "website": website} for uen in (C, B)
    ]
    records = [
        (name, C, website),
        ("Other", A, website),
        (f"{name[:17]}xyz",),
        (f"{name[:16]}wxyz",),
    ]
    records = make_rows("record_id company_name uen website", *records)
    data_dir = write_tables(tmp_path, companies=companies, company_records=records)
    assert sorted(matching.link_records_to_companies(spark, data_dir).collect()) == [
        (1, "uen_exact", C, 1),
        (2, "website_exact", B, 1),
        (3, "name_fuzzy", B, 0.85),
        (4, "new", None, None),
    ]


def test_upsert_updates_all_matching_child_rows_from_last_non_empty_record(
    spark, tmp_path
):
    records = [
        ("First", A, "linkedin.example/a", None, "5"),
        ("Second", A, None, "facebook.example/a", None, True),
        ("Silent", A, None, None, "0"),
        ("New", B, "linkedin.example/b", None, "7"),
    ]
    data_dir = write_tables(
        tmp_path,
        company_records=make_rows(
            "record_id company_name uen linkedin facebook revenue is_it_delisted",
            *records,
        ),
        company_social_media=make_rows(
            "social_id uen linkedin twitter", (A, "old", "kept"), (A,), (None, "old")
        ),
        company_financials=make_rows(
            "financial_id uen annual_revenue revenue_currency", (A, Decimal(1), "USD")
        ),
    )
    social_media_df = loading.upsert_social_media(spark, data_dir)[
        "uen", "stored_id", "linkedin", "facebook", "twitter"
    ]
    assert set(social_media_df.collect()) == {
        (A, 1, None, "https://facebook.example/a", "kept"),
        (A, 2, None, "https://facebook.example/a", None),
        (None, 3, "old", None, None),
        (B, None, "https://linkedin.example/b", None, None),
    }
    financials = loading.upsert_financials(spark, data_dir).collect()
    assert sorted(row[:5] for row in financials) == [
        (A, 1, None, "USD", 2025),
        (B, None, 7, "SGD", 2025),
    ]


def test_registry_load_keeps_last_valid_payload_per_company(spark, tmp_path):
    def make_payload(uen: str, employees: object, revenue: object) -> tuple:
        listing = {"uen": uen, "company_name": "Shop", "industry": "Retail"}
        return "registry", json.dumps(
            listing | {"employee_count": employees, "annual_revenue": revenue}
        )

    payloads = [
        make_payload(A, 1, 10),
        make_payload(A, "3", 30),
        make_payload(A, "many", 50),
        make_payload(B, 6, 0),
        make_payload(C, 9, None),
    ]
    data_dir = write_tables(
        tmp_path, source_payloads=make_rows("payload_id feed payload", *payloads)
    )
    assert direct_loads.registry_atomic_load(spark, data_dir).collect() == [
        ("Retail", 2, 4.5, 15)
    ]


def test_throughput_intervals_require_increasing_count_and_timestamp(spark, tmp_path):
    def make_log_line(second: int, cleaned_count: int) -> tuple:
        entry = {
            "timestamp": f"2025-06-01T00:00:{second:02}",
            "level": "INFO",
            "logger": "etl",
        }
        return "run", json.dumps(
            entry | {"message": f"Cleaned {cleaned_count}/900 companies"}
        )

    progress_lines = [
        make_log_line(0, 100),
        make_log_line(2, 200),
        make_log_line(2, 300),
        make_log_line(5, 100),
        make_log_line(6, 100),
        make_log_line(14, 300),
    ]
    data_dir = write_tables(
        tmp_path, log_lines=make_rows("line_id run_id raw_line", *progress_lines)
    )
    assert logs.cleaning_throughput(spark, data_dir).collect() == [
        ("run", 2, 300, 10, 30, 25)
    ]


def test_searches_match_whole_elements_and_words_with_inclusive_similarity_threshold(
    spark, tmp_path
):
    companies = [
        {
            "uen": "1",
            "company_name": "House, NOODLE!",
            "keywords": ["tax filing", None, "payroll", "payroll"],
        },
        {
            "uen": "2",
            "company_name": "Noodles House Cafe Pte",
            "keywords": ["payroll", "Cold chain"],
        },
        *[
            {"uen": uen, "company_name": name}
            for uen, name in (("4", "abcxy"), ("3", "ABCYX"), ("5", "abcxyz"))
        ],
    ]
    data_dir = write_tables(tmp_path, companies=companies)
    offerings_df = analytics.offering_search(spark, data_dir).drop("company_name")
    assert offerings_df.collect() == [("all_keywords", "1", ["payroll", "tax filing"])]
    assert analytics.name_text_search(spark, data_dir).drop(
        "company_name"
    ).collect() == [("noodle house", "1")]
    trigram_matches_df = analytics.trigram_name_search(spark, data_dir, ["abcdef"])[
        "position", "uen", "similarity"
    ]
    assert sorted(trigram_matches_df.collect()) == [(1, "3", 0.3), (2, "4", 0.3)]
