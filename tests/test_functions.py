"""Example-based tests for the column functions."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from firmweave.functions.text import trigrams
from firmweave.plans import cleaning, enrichment
from firmweave.plans.enrichment import INDUSTRY_PROMPT
from firmweave.plans.logs import extract_metric_values
from firmweave.plans.similar_names import name_score
from firmweave.settings import SocialHosts
from firmweave.sources.schemas import INDUSTRIES
from tests.support import evaluate_column_function, make_df, plain_score

EXAMPLES = {
    "name": (
        cleaning.clean_name,
        {"  Acme 　 Foo\n": "Acme Foo", "A": None, "x" * 250: "x" * 200, None: None},
    ),
    "matching name": (
        cleaning.normalize_name,
        {
            "Test Company Pte Ltd": "test",
            "Foo Ltd Co": "foo ltd",
            "Foo Co Ltd": "foo",
            "Foo Pte. Ltd.": "foo pte ltd",
            "Café & Bar": "café bar",
            "Ltd": "ltd",
        },
    ),
    "uen": (
        cleaning.clean_uen,
        {
            "201512345K": None,
            "uen: 2015123456k (sg)": "2015123456K",
            "180012345678A": None,
        },
    ),
    "short uen": (
        lambda uen: cleaning.clean_uen(uen, (5, 6)),
        {"201512345K": "201512345K", "20151234K": None},
    ),
    "website": (
        cleaning.clean_website,
        {
            "www.A.example": "https://www.a.example",
            "https://A.b/Path?q=1#t": "https://a.b/Path",
            " http://x/ ": "http://x",
        }
        | {"": None, "/about": None},
    ),
    "email": (
        cleaning.clean_email,
        {" Info@A.example": "info@a.example", "broken@1": None, "": None},
    ),
    "phone": (
        cleaning.clean_phone,
        {
            "+65 6123 4567": "+65 6123 4567",
            "6591234567": "+65 9123 4567",
            "12345": None,
        },
    ),
    "profile link": (
        lambda url: cleaning.clean_social_link(url, SocialHosts().linkedin),
        {
            "www.LinkedIn.example/A?b": "https://www.LinkedIn.example/A?b",
            "https://sg.linkedin.example/x": None,
        },
    ),
    "revenue": (
        cleaning.clean_revenue,
        {"S$1,000.50": 1000.5, "1.2.3": None, "-5": 5.0, "abc": None, "9" * 400: None},
    ),
    "year": (
        lambda year: cleaning.clean_founding_year(year, 2025),
        {"est. 1999": 1999, "1750": None, "2099": None},
    ),
    "head count": (
        cleaning.clean_head_count,
        {"50+": 50, "unknown": None, "10-20": 10, "1,200": 1},
    ),
    "thousands": (
        cleaning.strip_thousands,
        {"1,200,000": "1200000", "10,20": "10,20", "1,2000": "1,2000"},
    ),
    "list": (
        cleaning.clean_list,
        {
            "tools, AI; sea freight |7,tools, ": ["tools", "sea freight", "tools"],
            None: [],
        },
    ),
    "industry": (
        cleaning.normalize_industry,
        {
            "IT": "Technology",
            "E-COMMERCE": "E-commerce",
            " consulting ": "Professional Services",
            " ": None,
        }
        | {
            "Healthcar": "Healthcare",
            "AUTOMOBILE": "Automotive",
            "Transportation": "Other",
        },
    ),
    "size": (
        cleaning.normalize_size,
        {
            "11-50 staff": "Small (11-50)",
            "1000+": "Large (201-1000)",
            "1001": "Enterprise (1000+)",
            "1,000": "Micro (1-10)",
        }
        | {
            "enterprise": "Enterprise (1000+)",
            "medium": "Unknown",
            "": "Unknown",
            None: None,
        },
    ),
    "trigrams": (trigrams, {"Ab, a": ["  a", " ab", "ab ", " a "], "--": []}),
    "keywords": (
        enrichment.parse_keywords,
        {"Keywords: ai, software, data analytics": ["software", "data analytics"]},
    ),
    "products": (
        enrichment.parse_products,
        {"PRODUCTS: a1; b1\nSERVICES: c1": ["a1", "b1"], "none": []},
    ),
    "services": (enrichment.parse_services, {"PRODUCTS: a1; b1\nSERVICES: c1": ["c1"]}),
    "labelled line": (
        lambda response: enrichment.parse_labelled_line(response, "PHONE"),
        {
            "EMAIL: x\nphone: 1 2 \nADDRESS: y": "1 2",
            "PHONE: Not found": None,
            "PHONE:": None,
        },
    ),
    "quality": (enrichment.parse_quality, {"0.85": 0.85, "85%": 1.0, "n/a": 0.5}),
    "confidence": (
        lambda response: enrichment.reply_confidence(
            response, lit(INDUSTRY_PROMPT)
        ).cast("double"),
        {"Technology": 0.9, "cannot say": 0.5, "F&B": 0.6},
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_column_function_returns_expected_values(spark, name):
    function, expected = EXAMPLES[name]
    assert evaluate_column_function(spark, function, expected) == expected


@pytest.mark.parametrize(
    "name", ["uen", "website", "email", "phone", "profile link", "industry", "size"]
)
def test_cleaning_is_idempotent(spark, name):
    function, expected = EXAMPLES[name]
    assert evaluate_column_function(spark, function, expected.values()) == {
        value: value for value in expected.values()
    }


def test_duplicate_tag_keeps_last_value(spark):
    tag_sets = {
        '{"b": "2", "a": "x", "b": "1"}': "a=x,b=1",
        '{"b": "1", "a": null}': "b=1",
        '"{}"': "",
        "[]": "",
    }
    line_template = '{"timestamp": "2025-06-01T00:00:00", "tags": %s, "metric_type": "gauge", "metric_name": "m", "value": 1}'
    lines_df = make_df(
        spark,
        "log_lines",
        [
            {"line_id": n, "raw_line": line_template % tags}
            for n, tags in enumerate(tag_sets)
        ],
    )
    assert [
        row.tag_set
        for row in extract_metric_values(lines_df, "gauge").orderBy("line_id").collect()
    ] == [*tag_sets.values()]


def test_name_score_matches_reference_across_64_bit_word_boundaries(spark):
    rng = random.Random(1)
    lengths = [1, 2, 30, 63, 64, 65, 127, 128, 129, 200]
    pairs = [
        ["".join(rng.choices("ab é😀\0", k=k)) for k in (m, n)]
        for m in lengths
        for n in [0, *lengths]
    ]
    pairs += [["a" * 200, "a" * 199], ["a" * 64 + "b" * 64 + "a", "ba" * 70]]
    pairs_df = spark.createDataFrame(pa.table(list(zip(*pairs)), names=["a", "b"]))
    for a, b, score in pairs_df.select(
        "a", "b", name_score(col("a"), col("b"))
    ).collect():
        assert score == plain_score(a, b)


def test_closest_label_matches_brute_force_search(spark):
    rng = random.Random(2)
    labels = [label for label in INDUSTRIES if label.isalpha()]
    typos = [
        "".join(
            c if rng.random() < 0.8 else rng.choice(["", "x", c * 2]) for c in label
        )
        for label in labels * 20
    ]

    def find_best_label(typo: str) -> str | None:
        label = max(labels, key=lambda label: plain_score(label.lower(), typo.lower()))
        return label if plain_score(label.lower(), typo.lower()) >= 80 else None

    actual = evaluate_column_function(
        spark, lambda typo: cleaning.closest_label(typo, labels, 80), typos
    )
    assert actual == {typo: find_best_label(typo) for typo in typos}
