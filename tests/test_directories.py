"""Tests that directory listing extraction matches Python's HTML parser. The inline pages are synthetic."""

import re
from datetime import datetime
from html.parser import HTMLParser

import pyarrow.parquet as pq

from firmweave.plans import cleaning, directories
from firmweave.sources.schemas import COMPANY_RECORDS
from tests.support import make_df, write_tables


class ListingParser(HTMLParser):
    """Reference parser that collects the name and phone of each listing with a closing tag."""

    def __init__(self, html: str):
        super().__init__()
        self.open, self.listings = [], []
        self.feed(html)

    def handle_starttag(self, tag, attributes):
        element = {
            "tag": tag,
            "class": dict(attributes[::-1]).get("class") or "",
            "text": "",
        }
        for ancestor in self.open:
            ancestor.setdefault(f"first {tag}", element)
        self.open.append(element)

    def handle_data(self, data):
        for element in () if self.cdata_elem in ("script", "style") else self.open:
            element["text"] += data

    def handle_endtag(self, tag):
        if indices := [
            index for index, element in enumerate(self.open) if element["tag"] == tag
        ]:
            element, self.open = self.open[indices[-1]], self.open[: indices[-1]]
            if re.search(
                "company|business|listing|directory", element["class"].lower()
            ):
                self.listings.append(
                    tuple(
                        element.get(f"first {name}", {}).get("text")
                        for name in ("b", "span")
                    )
                )


def listings_of(spark, pages: list[str], tags=("b", "span")) -> list[list[tuple]]:
    visits_df = make_df(
        spark,
        "site_visits",
        [{"visit_id": n, "html": html} for n, html in enumerate(pages)],
    )
    listings_by_page = [[] for _ in pages]
    for row in (
        directories.extract_page_listings(visits_df.select("visit_id", "html"), *tags)
        .orderBy("place")
        .collect()
    ):
        listings_by_page[row.visit_id].append((row.name, row.phone))
    return listings_by_page


def test_sample_page_listings_match_reference_parser(spark, medium_tables):
    pages = (
        pq.read_table(f"{medium_tables}/site_visits.parquet")["html"]
        .drop_null()
        .to_pylist()
    )
    expected = [sorted(ListingParser(html).listings, key=repr) for html in pages]
    assert [
        sorted(listings, key=repr) for listings in listings_of(spark, pages)
    ] == expected
    assert sum(map(len, expected)) > 100


def test_handles_nested_unclosed_and_hidden_elements(spark):
    cases = {
        "<DIV Class='x Listing'><div><B>A &amp; <i>B</i></B></div><span>1</span><b>C</b></div>": [
            ("A & B", "1")
        ],
        "<ul class=directory><li class=company><b>A</b></li><li class=company><span>2</span></li></ul>": [
            ("A", "2"),
            ("A", None),
            (None, "2"),
        ],
        "</p><p class=business><b>open<!-- <span>no</span> --> end</p> after</b>": [
            ("open end", None)
        ],
        "<p class=company><script>'<b>no</b>'</script><b/><b>second</b><span title='>'>3</span></p>": [
            ("", "3")
        ],
        "<p class=company></p><b>outside</b><p id=company><b>no class</b></p>": [
            (None, None)
        ],
        "<p class=company><b>cut off</b></p": [],
        "": [],
    }
    assert listings_of(spark, list(cases)) == list(cases.values())
    assert listings_of(
        spark, ["<p class=company><h3>A</h3><a>1</a></p>"], ("H3", "a")
    ) == [[("A", "1")]]


def test_deduplicates_by_directory_and_name_keeping_latest_phone(spark, tmp_path):
    def make_visit(
        visit_id: int,
        day: int,
        *listings: tuple,
        host: str = "dir.example",
        status: int = 200,
    ) -> dict:
        html = "".join(
            f"<p class=listing><b>{name}</b><span>{phone}</span></p>"
            for name, phone in listings
        )
        base_fields = {"visit_id": visit_id, "visited_at": datetime(2025, 6, day)}
        return base_fields | {
            "url": f"https://{host}/list",
            "status_code": status,
            "html": html,
        }

    visits = [
        make_visit(9, 1, ("Kiln", "61111111"), ("KILN", "none"), ("x", "61111111")),
        make_visit(2, 2, ("Kiln", "62222222")),
        make_visit(
            3, 2, ("Kiln", "63333333"), (" Kiln\n", "64444444"), host="DIR.example:8080"
        ),
        make_visit(4, 3, ("Kiln", "invalid")),
        make_visit(5, 4, ("Kiln", "65555555"), status=404),
        make_visit(6, 4, ("Kiln", "65555555"), host="registry.example"),
    ]
    source_types = [
        ("dir.example", "official"),
        ("Dir.Example", "directory"),
        ("dir.example", "directory"),
    ]
    sources = [
        {
            "source_id": source_id,
            "source_name": f"Source {source_id}",
            "host": host,
            "source_type": source_type,
        }
        for source_id, (host, source_type) in enumerate(
            [*source_types, ("registry.example", "Directory"), (None, "directory")]
        )
    ]
    input_dir = write_tables(
        tmp_path / "input", site_visits=visits, data_sources=sources
    )
    assert sorted(
        directories.harvest_directory_listings(
            spark, input_dir, tmp_path, last_record_id=10**6
        ).collect()
    ) == [
        (1, "KILN", "Source 1", None, 1, datetime(2025, 6, 1), datetime(2025, 6, 1)),
        (
            1,
            "Kiln",
            "Source 1",
            "+65 6444 4444",
            4,
            datetime(2025, 6, 1),
            datetime(2025, 6, 3),
        ),
    ]

    output_df = spark.read.parquet(f"{tmp_path}/company_records.parquet")
    assert output_df.dtypes == spark.createDataFrame([], COMPANY_RECORDS).dtypes
    cleaned_df = cleaning.clean_records(output_df).filter("record_id > 1000000")
    assert sorted(row.company_name for row in cleaned_df.collect()) == ["KILN", "Kiln"]
