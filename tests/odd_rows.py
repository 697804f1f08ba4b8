"""Synthetic edge-case rows for every table: nulls, duplicates, ties, boundary values, Unicode and malformed text."""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

# Start of New York's DST gap: a job that depends on the session time zone gets these timestamps wrong.
DST_GAP_START = datetime(2025, 3, 9, 2, 0)
UENS = [
    None,
    "",
    "2019000001A",
    "2019000002B",
    "2019000003C",
    "2019000004D",
    "2019000005E",
]
NAMES = [
    *[
        "Vemo Ltd Co",
        "Vemo Co Ltd",
        "Vemo Pte. Ltd.",
        "vemo 　private limited ltd",
        "Vemo Sdn Bhd\n",
        "Co Ltd",
    ],
    *[
        "İstanbul Çay Evi",
        "istanbul çay evi",
        "ΟΔΟΣ Trading",
        "新加坡贸易有限公司",
        "新加坡贸易有限公同",
        "𝒜𝒜 labs ²",
        "😀x",
    ],
    *[
        "under_score",
        "under score",
        "ab",
        "abc",
        "--",
        "a" * 100,
        "a" * 101,
        "x" * 199 + " yz",
        "Café 'Pte' \"Q\"",
    ],
    *[
        "Harbour Noodle House 12",
        "Harbour Noodle House 98",
        "Harbor Noodle House",
        "House Noodle Harbour",
        "Data Labs",
    ],
]
RECORD_VALUES = {
    "source_of_data": [
        None,
        "",
        " ",
        "Odd Roll",
        " odd roll plus\t",
        "FUNDRELLE and Ochre Pages",
        "Ω",
        "unlisted",
    ],
    "uen": [
        *UENS,
        *[None] * 12,
        " no.2019000001a/hq",
        "201900001A",
        "1820190000055ß",
        "２０１９０００００１A",
    ],
    "company_name": [*NAMES, None, "", "  ", "A", "😀"],
    "website": [
        *[None] * 14,
        *[
            "",
            " ",
            "https://",
            "/about",
            "HTTP://Odd.Example/",
            "www.Odd.example:8080/A/b;c?d#e",
            "odd.example/",
        ],
        *[
            "http://odd.example//",
            "https://www.",
            "odd.example;x/y",
            "a b\nc/d\n",
            "httpodd.example",
            "w" * 501,
        ],
    ],
    "industry": [
        None,
        "",
        "　",
        "IT",
        " f&b ",
        "F & B",
        "e commerce",
        "Technolgy",
        "??",
        "non_profit",
        "AUTOMOBILE",
    ]
    + ["Technology", "Retail", "Retail / " + "x" * 100],
    "company_size": [
        None,
        "",
        "Unknown",
        "unknwn",
        "enterprise",
        "medium",
        "1,000",
        "1000+",
        "9" * 400,
        "0",
        "٥٠",
    ]
    + [" Enterprise (1000+)\n", "enterprise (1000+)", "010 or 051"],
    "number_of_employees": [
        None,
        "",
        "0",
        "-3",
        "+7",
        " 12 ",
        "10-20",
        "1,200",
        "2147483647",
        "2147483648",
        "9" * 20,
    ],
    "revenue": [
        None,
        "",
        "0",
        "-0",
        "-5",
        ".",
        ".5",
        "5.",
        "1.2.3",
        "1.005",
        "S$2.675M",
        "9" * 400,
        "9999999999999",
    ]
    + ["10000000000000", "9999999999999.999"],
    "founding_year": [None, "", "1899", "est. 1999", "2026 or 2001", "120250", "2025"],
    "contact_email": [
        None,
        "",
        " ",
        " Desk@Odd.Example ",
        "a@b.c",
        "a@b..cd",
        "a@b.cd\nx",
        "é@odd.example",
    ]
    + ["a@" + "b." * 5000 + "cd", "K@odd.example"],
    "contact_phone": [
        None,
        "",
        "6123 4567",
        "+65 9123-4567",
        "65123456",
        "6551234567",
        "006561234567",
        "٦١٢٣٤٥٦٧",
    ],
    "linkedin": [
        None,
        "",
        "LinkedIn.example",
        "http://www.linkedin.example?x\ny",
        "linkedin.example.test/a",
        "HTTP://x",
    ],
    "facebook": [
        None,
        " fb.example/Odd ",
        "facebook.example:80/a",
        "m.facebook.example",
        "https://fb.example#top",
    ],
    "instagram": [None, "\t", "www.instagram.example/odd", "instagramXexample"],
    "keywords": [
        None,
        "",
        "ab, abc;ABC|abc, a b　",
        "😀😀,😀😀😀",
        ",".join(f"key{n}" for n in range(13)),
        "a\nb",
    ],
    "products_offered": [None, ";;", "nuts; bolts"],
    "services_offered": [None, " ", "repairs|hire"],
    "hq_country": [None, "", "Malaysia", "Singapore", "c" * 50, "c" * 51],
    "no_of_locations": [None, 0, -1, 3],
    "is_it_delisted": [None, False, True],
    "stock_exchange_code": [None, None, "", "ODD", "s" * 20, "s" * 21],
    "description": [None, "", "😀" * 600],
    "website_content": [None, "", " ", "Private BANKing and biotech", "trading " * 400],
    "team_content": [None, "t" * 1001],
}
LLM_RESPONSES = {
    "industry_classification": [
        "fintech",
        " other media\n",
        "x" * 49,
        "x" * 50,
        "I cannot say",
        "F&B",
    ],
    "company_size_estimation": [
        "SMALL (11-50) or unknown",
        "tiny",
        "Enterprise (1000+)",
    ],
    "data_quality_assessment": [
        "0.85",
        ".85",
        "85%",
        "-0.125",
        "n/a",
        "0.",
        "9" * 400,
        "0.845 " + "x" * 1000,
    ],
    "keyword_extraction": [
        "Keywords: ai, data labs, cloud\n",
        "KEYWORD:keywords: abc",
        "a,b",
        "abc," * 12,
    ],
    "products_services_extraction": [
        *[
            "PRODUCTS: a; [b]\nSERVICES: c;;c\nd",
            "services: x products: y",
            "PRODUCTS:SERVICES:",
            "none",
        ],
        "products: 1;2;3;4;5;6",
    ],
    "contact_info_extraction": [
        "EMAIL:\n PHONE: 1\r\nADDRESS:",
        "email: Not Found\nphone:  2 x",
        "Address: a",
        "?",
    ],
    "error": ["boom"],
}
PAYLOADS = [
    *[
        None,
        "",
        "null",
        "[]",
        "{}",
        '[{"company_name": "In A List"}]',
        '{"company_name": "Cut',
        "{'company_name': 'Q'}",
    ],
    *[
        '{"company_name": "Tail"} junk',
        '{"company_name": "One"},{"company_name": "Two"}',
        '{"company_name": "Shut"}]',
    ],
    ' {"company_name": 5, "uen": "x2019000001a", "industry": true, "registration_date": 20190101, "category": 1.5}\n',
    '{"company_name": "Odd Float", "revenue": 12345678.9, "is_it_delisted": "true", "number_of_employees": [1,2]}',
    '{"company_name": "Odd Flag", "is_it_delisted": false, "category": "e-commerce d\'ÉTÉ 3d", "meta": {"uen": "1"}}',
    '{"uen": "2019000002B", "company_name": "", "employee_count": "007", "annual_revenue": 5,'
    ' "registration_date": "1/2/19"}',
    '{"uen": "2019000002B", "company_name": "Odd Two", "employee_count": 3.0, "annual_revenue": 5, "category": ""}',
    '{"uen": "2019000003C", "company_name": "Odd \\"3\\"", "employee_count": 2147483648, "annual_revenue": null}',
    '{"uen": "", "company_name": "Odd Four", "employee_count": 4, "annual_revenue": 9999999999999, "industry": null}',
]
PAGES = [
    *[
        None,
        "",
        "plain < text & more @ singapore",
        "<p>cut off <a href='https://linkedin.example/cut",
        "<!-- open a@b.cd",
    ],
    "<script>var a = '<a href=\"facebook.example\">' + 'x@y.zz'",
    '<A HREF = "https://facebook.example/?u=linkedin.example&amp;x=1">one</A><a href=instagram.example/x>two</a>'
    "<a data-href='facebook.example/no' title=\"href='facebook.example/no'\">three</a><area href='linkedin.example'>",
    '<meta name="Description" content="wrong"><META content="a > b &eacute;&#x1F600;&#150;" NAME=description>',
    "<meta name='description'><p>desk<b>&commat;</b>odd&period;example, +65&nbsp;6123 4567 &unknown; &copy2025</p>",
    '<form class="x SEARCH"><input type="Search"></form><a href="#"><b>Ne</b>XT</a>'
    '<script type="application/ld+json">{}</script>',
    "<!DOCTYPE html><style>@media {}</style><!-- +65 --><input type=search>"
    + '<i class="Company listing">Singapore</i>' * 6,
    '<a href="#">back</a> next <p class="&#112;ager">&#0;&#xD800;&#99999999999;</p><!-- <input type="search"> -->',
    "<p>" + "long text " * 30_000 + "</p>" + "<br>" * 5000 + "last@odd.example",
    "<p>éa@odd.example x@y@..z -.é-b.c@odd.example_ or -.b.c@odd.example.</p>",
]
EXTRA_LOG_FIELDS = [
    *[
        {"message": f"{verb} {stage}"}
        for verb in ("Starting", "Completed", "Failed")
        for stage in ("Load", "load", "", "a\nb")
    ],
    *[
        {"message": f"Cleaned {done}/90 companies"}
        for done in (0, 10, 20, 20, 50, "9" * 16)
    ],
    *[
        {"message": "Cleaned 1/2 companies\n"},
        {"message": 5, "level": None, "module": [1], "function": True},
    ],
    *[{"line": line} for line in (7, "7", 7.0, 2**31, -1)],
    *[
        {"source": "Odd", "records_extracted": extracted, "errors": errors}
        for extracted, errors in [(5, 1), (0, "2"), (1.5, 1), (-9, None)]
    ],
    {"source": 3, "records_extracted": 1},
    *[
        {"metric_type": metric_type, "metric_name": name, "value": value, "tags": tags}
        for metric_type in ("counter", "gauge", "histogram")
        for name, value, tags in [
            ("odd", 1, {"b": "1", "a": "2", "B": None}),
            ("odd", 2.5, {"a": "2", "b": "1"}),
            ("odd", 1e3, {"a": "1", "a-b": "2"}),
            ("odd", -4, "none"),
            ("odd", 10**20, []),
            ("odd", "5", {}),
            ("odd", True, None),
            (7, 1, {}),
        ]
    ],
]
INVALID_TIMESTAMPS = [
    "2025-02-30T00:00:00",
    "2025-01-01 00:00:00",
    "2025-01-01T24:00:00",
    "2025-01-01T00:00:00.1234567",
    5,
    None,
]


def make_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Return edge-case rows by table name. IDs are small or negative, so the rows can be appended to any sample."""
    rng = random.Random(seed)

    def make_random_rows(id_column: str, count: int, **choices: list) -> list[dict]:
        return [
            {id_column: n - 5}
            | {name: rng.choice(values) for name, values in choices.items()}
            for n in range(count)
        ]

    def make_timestamps(step: timedelta, count: int) -> list[datetime]:
        return [DST_GAP_START + step * n for n in range(-count, count)]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rows[::7]

    foreign_keys = {"uen": [*UENS, "2019000001a", "orphan"]}
    return {
        "company_records": make_random_rows(
            "record_id",
            260,
            fetched_at=make_timestamps(timedelta(days=9), 3),
            **RECORD_VALUES,
        )
        + [
            record
            | {
                "record_id": 1000 + n,
                "company_name": f"{rng.getrandbits(64):x}",
                "uen": None,
            }
            for n, record in enumerate(
                make_random_rows(
                    "record_id", 120, fetched_at=[DST_GAP_START], **RECORD_VALUES
                )
            )
        ],
        "source_payloads": add_duplicates(
            [
                {
                    "payload_id": n,
                    "feed": feed,
                    "source_name": "Odd Roll",
                    "fetched_at": DST_GAP_START,
                    "payload": payload,
                }
                for n, (feed, payload) in enumerate(
                    (feed, payload)
                    for payload in PAYLOADS
                    for feed in (
                        "exchange",
                        "registry",
                        "category",
                        "directory",
                        "Registry",
                    )
                )
            ]
        ),
        "companies": [
            company | {"uen": UENS[n + 1] if n < 5 else f"ODD{n}" + "u" * (n % 20)}
            for n, company in enumerate(
                make_random_rows(
                    "uen",
                    70,
                    company_name=[
                        *NAMES,
                        "",
                        "\\N",
                        " a,\r\nb\\",
                        "\\\\N",
                        "null",
                        "\x00\r",
                    ],
                    website=[
                        None,
                        "",
                        "https://odd.example",
                        "see http://www.odd.example/x",
                        "https://www.",
                        "HTTP://A",
                    ],
                    industry=[
                        None,
                        "",
                        "Technology",
                        "technology",
                        "Logistics",
                        "Healthcare",
                    ],
                    number_of_employees=[None, -1, 0, 50, 500, 2**31 - 1],
                    company_size=[None, "Unknown", "Micro (1-10)", "micro"],
                    revenue=[
                        None,
                        Decimal("-1.00"),
                        Decimal("1.01"),
                        Decimal("1000000.00"),
                        Decimal("9999999999999.99"),
                    ],
                    founding_year=[None, 1799, 1800, 2020, 2026],
                    keywords=[
                        None,
                        [],
                        [None],
                        [""],
                        ["tax filing", None, "payroll", "payroll"],
                        ["Cold chain", 'a"b,\n'],
                    ],
                    data_quality_score=[
                        None,
                        *map(
                            Decimal,
                            ["-0.10", "0.40", "0.49", "0.50", "0.60", "0.80", "1.01"],
                        ),
                    ],
                    created_at=[
                        None,
                        DST_GAP_START + timedelta(minutes=30, microseconds=1),
                    ],
                )
            )
        ],
        "company_social_media": make_random_rows(
            "social_id",
            30,
            **foreign_keys,
            linkedin=[None, "", "old"],
            twitter=[None, "old"],
        ),
        "company_financials": make_random_rows(
            "financial_id",
            30,
            **foreign_keys,
            revenue_currency=[None, "USD"],
            revenue_year=[2020],
        ),
        "company_locations": make_random_rows(
            "location_id",
            30,
            **foreign_keys,
            location_type=[None, "headquarters", "Headquarters"],
        ),
        "data_sources": [
            {
                "source_id": -2,
                "source_name": "Odd Roll Plus",
                "source_type": "directory",
                "host": "ODD.example",
            }
            | {
                "url": "https://odd.example",
                "access_method": "hybrid",
                "requests_per_minute": 3,
                "refresh_days": 2**31 // 1000,
            },
            {
                "source_id": -1,
                "source_name": "odd roll",
                "source_type": "all",
                "host": "odd.example",
                "requests_per_hour": 1,
            }
            | {"url": "https://odd.example"},
            {
                "source_id": 998,
                "source_name": "ω",
                "source_type": "",
                "refresh_days": 0,
            },
            {
                "source_id": 999,
                "source_name": "known",
                "source_type": "other",
                "access_method": "scraping",
            },
        ],
        "site_visits": make_random_rows(
            "visit_id",
            120,
            url=[
                "https://odd.example",
                "https://ODD.example",
                "http://odd.example//",
                "https://www.",
                "",
            ],
            visited_at=[
                *make_timestamps(timedelta(minutes=40), 4),
                datetime(2025, 6, 1),
            ],
            status_code=[200, 200, 200, 404, None],
            html=PAGES,
            robots_status_code=[200, 200, 404, None],
            robots_txt=[
                None,
                "USER-AGENT: *\nDisallow: /x",
                "User-agent:*\nDisallow: /\nCrawl-Delay: 1",
            ],
        ),
        "llm_responses": add_duplicates(
            [
                call
                | {
                    "output_text": rng.choice(
                        [*LLM_RESPONSES[call["prompt_type"]], None, " "]
                    )
                }
                for call in make_random_rows(
                    "response_id",
                    400,
                    uen=UENS,
                    model_name=["odd", "Odd"],
                    prompt_type=list(LLM_RESPONSES),
                    input_text=[None, " two words "],
                    error_message=[None, None, None, None, ""],
                    processing_time_ms=[None, 0, -1, 7],
                    processed_at=make_timestamps(timedelta(hours=1), 2),
                )
            ]
        ),
        "crawl_requests": add_duplicates(
            make_random_rows(
                "request_id",
                900,
                requested_at=[
                    *make_timestamps(timedelta(seconds=20), 12),
                    *make_timestamps(timedelta(microseconds=250_000), 4),
                    *make_timestamps(timedelta(minutes=30), 4),
                    *make_timestamps(timedelta(hours=13), 8),
                    *[
                        datetime(1970, 1, 1) + timedelta(seconds=n / 2)
                        for n in (-121, -1, 1)
                    ],
                ],
                host=["odd.example", "ODD.EXAMPLE", "calm.example", ""],
                error_type=[*[None] * 30, "429", "rate_limit", "RATE_LIMIT", ""],
                wait_ms=[None, 0, 2**31 - 1],
            )
        ),
        "log_lines": add_duplicates(
            make_random_rows(
                "line_id",
                900,
                run_id=["odd-1", "odd-2"],
                raw_line=[
                    *[
                        json.dumps({"timestamp": timestamp.isoformat()} | extra)
                        for timestamp in make_timestamps(timedelta(seconds=7.5), 5)
                        for extra in EXTRA_LOG_FIELDS
                    ],
                    *[
                        json.dumps({"timestamp": timestamp, "message": "Starting Load"})
                        for timestamp in INVALID_TIMESTAMPS
                    ]
                    * 3,
                    *[
                        '{"timestamp": "2025-01-01T00:00:00", "message": "\\u0053tarting Load"}'
                    ]
                    * 5,
                    *[
                        "",
                        "plain",
                        '{"timestamp": "2025-01-01T00:00:00"',
                        '{"timestamp": "2025-01-01T00:00:00"} x',
                    ]
                    * 3,
                ],
            )
        ),
        "match_reviews": make_random_rows(
            "review_id",
            20,
            left_record_id=[0, 1, 2, 10**15],
            right_record_id=[0, 3, 4],
            is_duplicate=[None, True, False],
        ),
    }
