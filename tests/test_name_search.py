"""English name search matches a full scan that uses a pure-Python reference stemmer."""

import random
import re
from pydoc_data.topics import topics

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmweave.functions import english
from firmweave.plans import name_search
from tests.support import write_tables

VOWELS = "aeiouy"
# Examples from the stemmer's specification, as alternating words and stems.
KNOWN_STEMS = """
    consign consign consigned consign consignment consign consistency consist consolation consol consolatory consolatori
    consolidating consolid conspicuously conspicu conspiracy conspiraci conspirators conspir constables constabl
    constancy constanc knackeries knackeri knavish knavish kneaded knead kneeling kneel knightly knight knitting knit
    knives knive ties tie cries cri gas gas gaps gap kiwis kiwi luxuriated luxuri hopped hop hoped hope cry cri by by
    say say generously generous generate generat communism communism skies sky dying die news news innings inning
    agreed agre feed feed trading trade shipping ship companies compani cafés café yes yes employer employ""".split()


def plain_stem(word: str) -> str:
    if len(word) <= 2 or word in english.IRREGULAR_STEMS:
        return english.IRREGULAR_STEMS.get(word, word)
    for pos in range(len(word)):
        if word[pos] == "y" and (pos == 0 or word[pos - 1] in VOWELS):
            word = f"{word[:pos]}Y{word[pos + 1 :]}"

    def find_region_start(start: int) -> int:
        ends = [
            n + 1
            for n in range(start + 1, len(word))
            if word[n - 1] in VOWELS and word[n] not in VOWELS
        ]
        return min(ends, default=len(word))

    def has_vowel(text: str) -> bool:
        return any(letter in VOWELS for letter in text)

    def ends_in_short_syllable(text: str) -> bool:
        cv_pattern = "".join("v" if letter in VOWELS else "c" for letter in text)
        return cv_pattern == "vc" or (
            cv_pattern.endswith("cvc") and text[-1] not in "wxY"
        )

    def split_longest_suffix(suffixes) -> tuple[str, str]:
        suffix = max(
            (suffix for suffix in suffixes if word.endswith(suffix)),
            key=len,
            default="",
        )
        return word.removesuffix(suffix), suffix

    r1 = next(
        (
            len(prefix)
            for prefix in ("gener", "commun", "arsen")
            if word.startswith(prefix)
        ),
        find_region_start(0),
    )
    r2 = find_region_start(r1)

    base, suffix = split_longest_suffix(["sses", "ied", "ies", "us", "ss", "s"])
    if suffix in ("sses", "ied", "ies"):
        word = base + ("ss" if suffix == "sses" else "i" if len(base) > 1 else "ie")
    elif suffix == "s" and has_vowel(base[:-1]):
        word = base
    if word in english.POST_PLURAL_EXCEPTIONS:
        return word

    base, suffix = split_longest_suffix(["eed", "eedly", "ed", "edly", "ing", "ingly"])
    if suffix.startswith("eed"):
        word = base + "ee" if len(base) >= r1 else word
    elif suffix and has_vowel(base):
        if base.endswith(tuple(letter * 2 for letter in "bdfgmnprt")):
            word = base[:-1]
        else:
            word = base + "e" * (
                base.endswith(("at", "bl", "iz"))
                or (len(base) == r1 and ends_in_short_syllable(base))
            )
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    for replacements, region in (
        (english.STEP_2_SUFFIXES, r1),
        (english.STEP_3_SUFFIXES, r1),
        (english.STEP_4_SUFFIXES, r2),
    ):
        base, suffix = split_longest_suffix(replacements)
        if suffix and len(base) >= (r2 if suffix == "ative" else region):
            if base[-1] in english.REQUIRED_PRECEDING_LETTERS.get(suffix, base[-1]):
                word = base + replacements[suffix]

    base, suffix = split_longest_suffix(["e", "l"])
    if suffix == "e" and (
        len(base) >= r2 or (len(base) >= r1 and not ends_in_short_syllable(base))
    ):
        word = base
    if suffix == "l" and len(base) >= r2 and base.endswith("l"):
        word = base
    return word.replace("Y", "y")


def reference_tokenize(text: str) -> list[str]:
    return [
        word
        for word in dict.fromkeys(re.findall(r"[^\W_]+", text.lower()))
        if word not in english.STOP_WORDS
    ]


def reference_search(data_dir: str, queries) -> list[tuple]:
    query_terms = {
        query: set(map(plain_stem, reference_tokenize(query))) for query in queries
    }
    matches = []
    for company in pq.read_table(f"{data_dir}/companies.parquet").to_pylist():
        stems = {
            word: plain_stem(word)
            for word in reference_tokenize(company["company_name"])
        }
        for query, terms in query_terms.items():
            if terms and terms <= set(stems.values()):
                matched_words = [word for word, stem in stems.items() if stem in terms]
                matches.append(
                    (query, company["uen"], company["company_name"], matched_words)
                )
    return sorted(matches)


def test_stemmer_on_known_examples_and_real_and_synthetic_words(spark):
    rng = random.Random(0)
    fragments = [
        *english.STEP_2_SUFFIXES,
        *english.STEP_3_SUFFIXES,
        *english.STEP_4_SUFFIXES,
        *english.IRREGULAR_STEMS,
        *english.POST_PLURAL_EXCEPTIONS,
    ]
    fragments += [
        *"aeioyybdlstwxé7",
        *"sses ied ies us eed ed ing ly at bl iz tt ll gener commun arsen".split(),
    ] * 4
    words = {
        "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(40_000)
    }
    words |= {*re.findall("[a-z]+", " ".join(topics.values())), *KNOWN_STEMS}
    stems = dict(
        english.with_stems(
            spark.createDataFrame(pa.table({"word": list(words)})).repartition(4)
        ).collect()
    )
    assert [stems[word] for word in KNOWN_STEMS[::2]] == KNOWN_STEMS[1::2]
    assert {
        word: stem for word, stem in stems.items() if stem != plain_stem(word)
    } == {}


def test_saved_searches_and_record_name_candidates_share_one_index(
    spark, medium_tables, tmp_path
):
    results_df = name_search.english_name_search(spark, medium_tables, tmp_path)
    assert sorted(results_df.collect()) == reference_search(
        medium_tables, name_search.ENGLISH_SEARCHES
    )
    assert "In(term" in results_df._jdf.queryExecution().executedPlan().toString()

    candidates_df = name_search.record_name_candidates(spark, medium_tables, tmp_path)
    actual = {row[0]: row[1:] for row in candidates_df.collect()}
    hits_by_query = {query: [] for query in actual}
    for query, uen, name, _ in reference_search(medium_tables, actual):
        hits_by_query[query].append((len(reference_tokenize(name)), uen))
    assert actual == {
        query: (len(hits), min(hits, default=(0, None))[1])
        for query, hits in hits_by_query.items()
    }
    assert (
        len(actual) > name_search.MAX_FILTER_TERMS
        and len(list(tmp_path.glob("versions/*"))) == 1
    )


@pytest.mark.parametrize("max_filter_terms", [0, 1000])
def test_search_results_reflect_updated_companies(
    spark, empty_tables, tmp_path, monkeypatch, max_filter_terms
):
    monkeypatch.setattr(name_search, "MAX_FILTER_TERMS", max_filter_terms)
    assert (
        name_search.english_name_search(spark, empty_tables, tmp_path).collect() == []
    )

    names = [
        "Trading & TRADES of Trading",
        "Trader's Café",
        "Cafe Ship-Shipping",
        "The Of",
        "Tradewinds",
    ]
    companies = [
        {"uen": str(number), "company_name": name} for number, name in enumerate(names)
    ]
    queries = [
        "trade",
        "trade",
        "cafés",
        "ships, and the CAFE",
        "traders",
        "of the",
        "",
        "trade unheard",
        None,
    ]
    tables = write_tables(tmp_path / "input", companies=companies)
    results_df = name_search.english_name_search(spark, tables, tmp_path, queries)
    assert sorted(results_df.drop("company_name").collect()) == [
        ("cafés", "1", ["café"]),
        ("ships, and the CAFE", "2", ["cafe", "ship", "shipping"]),
        ("trade", "0", ["trading", "trades"]),
        ("traders", "1", ["trader"]),
    ]
    assert name_search.english_name_search(spark, tables, tmp_path, []).collect() == []
