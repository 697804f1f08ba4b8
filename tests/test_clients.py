"""Tests for jobs that call an LLM or crawl websites. All responses are synthetic; no network access is needed."""

import io
import json
import sys
import urllib.error
import urllib.request
from datetime import datetime
from email.message import Message
from itertools import pairwise

import pytest
from pyspark import cloudpickle

from firmweave.plans import crawl, enrichment
from firmweave.plans.cleaning import clean_company_records
from firmweave.plans.crawl import Crawler, HttpClient
from firmweave.plans.enrichment import CompletionEndpoint, fill_missing_fields
from firmweave.sources.versions import get_table_path
from tests.support import write_tables

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FailingModel:
    """Fake model that returns "Retail", fails any batch containing "poison", and logs one dot per answered prompt."""

    name = "touchy"

    def __init__(self, log_path):
        self.notes = log_path

    def generate(self, prompts):
        if any("poison" in prompt for prompt in prompts):
            raise RuntimeError("choked")
        with open(self.notes, "a") as log_file:
            log_file.write("." * len(prompts))
        return ["Retail"] * len(prompts)


class FlakyWebClient:
    def get(self, url):
        if "down" in url:
            raise TimeoutError("no answer")
        return (404, "Nothing here") if "gone" in url else (200, f"text of {url}")


def test_prompts_include_company_name_and_excerpts(spark, odd_tables):
    prompts_df = enrichment.render_enrichment_prompts(spark, odd_tables).join(
        clean_company_records(spark, odd_tables), "record_id"
    )
    for row in prompts_df.collect():
        assert all(
            text in row.prompt
            for text in (row.company_name, row.site_text, row.extra_text, row.team_text)
        )
        if row.prompt_type == "data_quality_assessment":
            assert all(
                str(value) in row.prompt
                for value in (row.website, row.industry, row.contact_email)
                if value
            )


def test_batch_inference_isolates_failures_and_deduplicates_prompts(spark, tmp_path):
    records = [
        {
            "record_id": n,
            "uen": f"201900000{n}A",
            "company_name": "Shop",
            "website_content": text,
        }
        for n, text in enumerate(
            ["We sell hats", "We sell hats", "We sell poison", None]
        )
    ]
    data_dir = write_tables(tmp_path / "input", company_records=records)
    responses_df = enrichment.llm_batch_inference(
        spark, data_dir, FailingModel(tmp_path / "notes")
    )
    rows = responses_df.collect()
    assert len({row.response_id for row in rows}) == len(rows) == 18
    for row in rows:
        should_fail = "poison" in row.input_text
        assert (row.output_text, row.error_message) == (
            (None, "RuntimeError: choked") if should_fail else ("Retail", None)
        )
        assert row.processing_time_ms >= 0

    enriched_df = fill_missing_fields(
        clean_company_records(spark, data_dir), responses_df
    ).orderBy("record_id")
    assert [row.industry for row in enriched_df.collect()] == [
        "Retail",
        "Retail",
        None,
        None,
    ]
    assert len((tmp_path / "notes").read_text()) == 6


def test_rerun_sends_only_prompts_without_stored_response(spark, tmp_path):
    model = FailingModel(tmp_path / "notes")
    hats_record = {"record_id": 1, "company_name": "Hats", "website_content": "Hats"}
    first_data_dir = write_tables(tmp_path / "first", company_records=[hats_record])
    first_rows = enrichment.llm_batch_inference(
        spark, first_data_dir, model, tmp_path / "earlier"
    ).collect()
    caps_record = hats_record | {"record_id": 2, "company_name": "Caps"}
    second_data_dir = write_tables(
        tmp_path / "second", company_records=[hats_record, caps_record]
    )
    second_rows = enrichment.llm_batch_inference(
        spark, second_data_dir, model, tables_dir=tmp_path / "earlier"
    ).collect()
    assert [row.output_text for row in second_rows] == ["Retail"] * 12
    assert len((tmp_path / "notes").read_text()) == 12
    assert (
        sorted(second_rows)[:6] == sorted(first_rows)
        and len({row.response_id for row in second_rows}) == 12
    )


def test_enriches_entities_with_or_without_uen_and_rerun_retries_only_failed_prompts(
    spark, tmp_path
):
    populated_fields = {
        "keywords": "hats",
        "company_size": "5",
        "products_offered": "caps",
        "contact_email": "a@b.example",
    }
    populated_fields |= {"contact_phone": "61234567"}
    records = [
        {"record_id": 1, "company_name": "Hat Shop", **populated_fields},
        {"record_id": 2, "company_name": "Hat Shop Ltd", "website_content": "Hats"},
        {
            "record_id": 3,
            "company_name": "Apothecary",
            "website_content": "poison",
            "uen": "2019000001A",
            **populated_fields,
        },
        {"record_id": 4, "company_name": "Silent Works"},
    ]
    data_dir = write_tables(tmp_path / "input", company_records=records)
    model = FailingModel(tmp_path / "notes")
    prompt_types = ["industry_classification", "data_quality_assessment"]
    for expected_call_count in (4, 5):
        result_df = enrichment.enrich_entities_with_model(
            spark, data_dir, model, tmp_path
        )
        assert sorted(
            result_df[
                "entity_id", "record_count", "asked", "replies", "industry"
            ].collect()
        ) == [
            (1, 2, prompt_types, ["Retail", "Retail"], "Retail"),
            (3, 1, prompt_types, [None, "Retail"], None),
            (4, 1, [], [], None),
        ]
        calls = spark.read.parquet(
            get_table_path(spark, tmp_path, "entity_calls")
        ).collect()
        assert (
            len(calls) == expected_call_count
            and len((tmp_path / "notes").read_text()) == 3
        )
    assert [
        call.entity_id for call in calls if "[industry] Retail" in call.input_text
    ] == [1]


def test_incremental_crawl_fetches_only_new_stale_or_failed_sites(spark, tmp_path):
    previous_visits = {
        "fresh": (200, datetime(2025, 6, 2)),
        "old": (200, datetime(2025, 6, 1)),
        "bad": (503, datetime(2025, 6, 9)),
    }
    data_dir = write_tables(
        tmp_path,
        company_records=[
            {"record_id": n, "company_name": "Shop", "website": f"{name}.example"}
            for n, name in enumerate([*previous_visits, "new"])
        ],
        site_visits=[
            {
                "visit_id": 10**6 + n,
                "url": f"https://{name}.example",
                "status_code": status,
                "visited_at": visited_at,
            }
            for n, (name, (status, visited_at)) in enumerate(previous_visits.items())
        ],
    )
    visits = crawl.fetch_company_sites(
        spark, data_dir, Crawler(FlakyWebClient()), tmp_path / "second", data_dir
    ).collect()
    assert {visit.url for visit in visits} == {
        "https://old.example",
        "https://bad.example",
        "https://new.example",
    }
    assert min(visit.visit_id for visit in visits) > 10**6 + 2

    rerun_df = crawl.fetch_company_sites(
        spark,
        data_dir,
        Crawler(FlakyWebClient()),
        tmp_path / "third",
        tmp_path / "second",
    )
    assert (
        rerun_df.isEmpty()
        and spark.read.parquet(f"{tmp_path}/third/site_visits.parquet").count() == 6
    )


class RobotsRestrictedWebClient:
    """Fake client that logs every request. Its robots.txt disallows /private and sets a 7-second crawl delay."""

    def __init__(self, log_path):
        self.notes = log_path

    def get(self, url):
        with open(self.notes, "a") as log_file:
            log_file.write(f"{url}\n")
        if "down" in url:
            raise TimeoutError("no answer")
        if "endless" in url:
            raise crawl.ResponseTooLargeError(200, 3)
        return 200, (
            "User-agent: *\nDisallow: /private\nCrawl-delay: 7"
            if "robots" in url
            else "Mail a@shop.example"
        )


def test_crawl_skips_disallowed_pages_and_respects_crawl_delay(spark, tmp_path):
    websites = [
        "shop.example",
        "shop.example/endless",
        "shop.example/private/x",
        "down.example",
    ]
    records = [
        {"record_id": n, "company_name": "Shop", "website": site}
        for n, site in enumerate(websites)
    ]
    data_dir = write_tables(tmp_path / "input", company_records=records)
    crawler = Crawler(
        RobotsRestrictedWebClient(tmp_path / "notes"), crawl.SimulatedClock(0)
    )
    result_df = crawl.crawl_permitted_sites(
        spark, data_dir, tmp_path, crawler=crawler
    ).orderBy("website")
    assert result_df[
        "outcome", "disallow_rule", "status_code", "delay_seconds", "contact_email"
    ].collect() == [
        ("robots_unknown", None, None, 1, None),
        ("fetched", None, 200, 7, "a@shop.example"),
        ("failed", None, 200, 7, None),
        ("disallowed", "/private", None, 7, None),
    ]
    requested_urls = (tmp_path / "notes").read_text().split()
    assert sorted(requested_urls[:2]) == [
        "https://down.example/robots.txt",
        "https://shop.example/robots.txt",
    ]
    assert sorted(requested_urls[2:]) == [
        "https://shop.example",
        "https://shop.example/endless",
    ]

    crawl.crawl_permitted_sites(spark, data_dir, tmp_path, crawler=crawler)
    visits = sorted(
        spark.read.parquet(get_table_path(spark, tmp_path, "site_visits")).collect()
    )
    assert sorted(visit.visited_at.second for visit in visits) == [7, 7, 14, 14]
    assert (
        spark.read.parquet(get_table_path(spark, tmp_path, "skipped_sites")).count()
        == 4
    )


class LongCrawlDelayWebClient:
    """Fake client whose robots.txt sets a 25-hour crawl delay."""

    def get(self, url):
        return 200, "User-agent: *\nCrawl-delay: 90000"


def test_crawl_delay_over_one_day_is_respected_in_replay_and_across_live_runs(
    spark, tmp_path
):
    def get_visit_offsets_seconds(output_dir, start: datetime) -> list[float]:
        visits = spark.read.parquet(
            get_table_path(spark, output_dir, "site_visits")
        ).collect()
        return sorted((visit.visited_at - start).total_seconds() for visit in visits)

    status, robots_txt = LongCrawlDelayWebClient().get(
        "https://slow.example/robots.txt"
    )
    data_dir = write_tables(
        tmp_path / "input",
        company_records=[
            {"record_id": n, "company_name": "Shop", "website": f"slow.example/{n}"}
            for n in (1, 2)
        ],
        site_visits=[
            {
                "visit_id": 1,
                "url": "https://slow.example",
                "robots_status_code": status,
                "robots_txt": robots_txt,
            }
        ],
    )
    crawl.crawl_permitted_sites(spark, data_dir, tmp_path / "replay")
    assert get_visit_offsets_seconds(tmp_path / "replay", datetime(2025, 7, 1)) == [
        90_000,
        180_000,
    ]

    outcomes = []
    for start in (0, 89_000, 179_000):
        crawler = Crawler(LongCrawlDelayWebClient(), crawl.SimulatedClock(start))
        result_df = crawl.crawl_permitted_sites(
            spark, data_dir, tmp_path, crawler=crawler
        )
        outcomes.append([row.outcome for row in result_df.orderBy("website").collect()])
    assert outcomes == [
        ["deferred", "deferred"],
        ["fetched", "deferred"],
        ["waiting", "fetched"],
    ]
    assert get_visit_offsets_seconds(tmp_path, datetime(1970, 1, 1)) == [
        90_000,
        180_000,
    ]
    assert spark.read.parquet(
        get_table_path(spark, tmp_path, "deferred_sites")
    ).isEmpty()


def test_dry_run_replays_latest_recorded_responses(spark, tmp_path):
    fields = ("url", "status_code", "html", "robots_status_code", "robots_txt")
    recorded_responses = [
        ("https://a.example", 200, "old", 200, "User-agent: *\nDisallow: /"),
        ("http://A.example/x", None, None, 404, "User-agent: *\nDisallow: /"),
        ("https://a.example", 503, "busy", None, None),
        (
            "https://b.example",
            200,
            "<p>",
            200,
            "User-agent: bot\nDisallow: /\nCrawl-delay: 9",
        ),
    ]
    shared_timestamp = {"visited_at": datetime(2025, 6, 1)}
    visits = [
        dict(zip(fields, values), visit_id=visit_id, **shared_timestamp)
        for visit_id, values in enumerate(recorded_responses)
    ]
    websites = ["a.example", "b.example", "b.example/new", "c.example"]
    records = [
        {"record_id": n, "company_name": "Shop", "website": site}
        for n, site in enumerate(websites)
    ]
    result_df = crawl.crawl_permitted_sites(
        spark, write_tables(tmp_path, company_records=records, site_visits=visits)
    )
    assert result_df.orderBy("website")[
        "outcome", "status_code", "delay_seconds"
    ].collect() == [
        ("failed", 503, 1),
        ("fetched", 200, 1),
        ("failed", None, 1),
        ("robots_unknown", None, 1),
    ]


def test_fetch_respects_rate_limits_and_records_failures(spark, tmp_path):
    websites = [f"busy.example/{n}" for n in range(12)] + ["busy.example/0", None]
    websites += ["down.example", "gone.example", "closed.example"]
    data_dir = write_tables(
        tmp_path / "input",
        company_records=[
            {"record_id": n, "company_name": "Shop", "website": site}
            for n, site in enumerate(websites)
        ],
        data_sources=[
            {"source_id": 1, "host": "BUSY.example", "requests_per_second": 50.0}
            | {"requests_per_minute": 300, "requests_per_hour": 100_000},
            {"source_id": 2, "host": "closed.example", "requests_per_hour": 0},
        ],
    )
    crawler = Crawler(FlakyWebClient(), requests_per_lane=5)
    visits = {
        row.url: row
        for row in crawl.fetch_company_sites(spark, data_dir, crawler).collect()
    }
    assert len({visit.visit_id for visit in visits.values()}) == 15

    throttled_visits = [visit for url, visit in visits.items() if "busy" in url]
    assert all(
        v.html == f"text of {v.url}"
        and v.robots_txt == "text of https://busy.example/robots.txt"
        for v in throttled_visits
    )
    # 300 requests per minute is one every 0.2 seconds. A sleep may overshoot, shortening the gap to another lane's request.
    assert (
        min(
            (b - a).total_seconds()
            for a, b in pairwise(sorted(visit.visited_at for visit in throttled_visits))
        )
        > 0.1
    )
    timed_out_visit = visits["https://down.example"]
    blocked_visit = visits["https://closed.example"]
    assert (timed_out_visit.status_code, timed_out_visit.error) == (
        None,
        "TimeoutError: no answer",
    )
    assert visits["https://gone.example"].status_code == 404
    assert (blocked_visit.html, blocked_visit.error) == (
        None,
        "the host allows no requests",
    )


def test_completion_endpoint_returns_responses_in_prompt_order(monkeypatch):
    def fake_urlopen(request, timeout):
        prompts = json.loads(request.data)["prompt"]
        return io.StringIO(
            json.dumps(
                {
                    "choices": [
                        {"index": n, "text": p.upper()} for n, p in enumerate(prompts)
                    ][::-1]
                }
            )
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert CompletionEndpoint("http://model.example/v1/completions", "any").generate(
        ["a", "b"]
    ) == ["A", "B"]


def test_http_client_returns_error_pages(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 503, "busy", Message(), io.BytesIO("später".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert HttpClient().get("https://site.example") == (503, "später")
    assert HttpClient(max_bytes=None).get("https://site.example") == (503, "später")
    with pytest.raises(
        crawl.ResponseTooLargeError, match="longer than 3 bytes"
    ) as exc_info:
        HttpClient(max_bytes=3).get("https://site.example")
    assert exc_info.value.status_code == 503
