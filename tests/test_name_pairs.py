"""Similarity joins return the same results as a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from firmweave.plans import matching, matching_sql, similar_names
from firmweave.settings import Settings
from tests.support import plain_score, rows_of, run_duckdb_query, write_tables


def make_misspelled_names(seed: int, alphabet: str = "abcdé 😀") -> list[str]:
    """Generate groups of synthetic names with random edits, so that many pairs score near the threshold."""
    rng = random.Random(seed)
    names = set()
    for length in (2, 3, 4, 6, 7, 10, 13, 20, 26, 33, 70):
        original = rng.choices(alphabet, k=length)
        for _ in range(16):
            chars = list(original)
            # Spread the edits across the name, or concentrate them at its start or end.
            low, high = rng.choice([(0, 1), (0, 0.3), (0.7, 1)])
            for _ in range(rng.randint(0, 1 + length // 5)):
                pos = int(rng.uniform(low, high) * len(chars))
                chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
            names.add("".join(chars))
    return sorted(names)


def make_names_df(spark, names):
    """Build a DataFrame of names ranked in input order, followed by one null name."""
    return spark.createDataFrame(
        pa.table({"name": [*names, None], "rank": range(len(names) + 1)})
    )


def collect_pairs(pairs_df) -> list[tuple]:
    return sorted(map(tuple, pairs_df.collect()))


def reference_best_match(name: str, candidates: list[str]) -> list[tuple]:
    """Return the name with the score and rank of its best match, or an empty list if nothing matches."""
    scores = [
        plain_score(name, other) if min(len(name), len(other)) >= 3 else 0
        for other in candidates
    ]
    return (
        [(name, max(scores), scores.index(max(scores)))]
        if max(scores, default=0) >= 85
        else []
    )


def reference_pairs(pairs, min_score: int) -> list[tuple]:
    scored = ((a, b, plain_score(a, b)) for a, b in pairs if min(len(a), len(b)) >= 3)
    return sorted(pair for pair in scored if pair[2] >= min_score)


@pytest.mark.parametrize(
    ("min_score", "tile_rows"), [(85, 10_000), (85, 3), (60, 10_000), (94, 10_000)]
)
def test_similar_names_matches_brute_force(spark, min_score, tile_rows):
    names = make_misspelled_names(seed=min_score + tile_rows)
    expected = reference_pairs(combinations(names, 2), min_score)
    assert len(expected) > 50
    assert (
        collect_pairs(
            similar_names.find_similar_names(
                make_names_df(spark, names), min_score, tile_rows
            )
        )
        == expected
    )


def force_prefix_length(monkeypatch: pytest.MonkeyPatch, prefix_length: int) -> None:
    """Force every signature to use prefixes of the given length, as far as its chunk allows."""
    monkeypatch.setattr(similar_names, "MIN_NAMES_FOR_HEADS", 0)
    monkeypatch.setattr(similar_names, "HEAD_SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(
        similar_names, "_head_cost", lambda length, *_: lit(abs(length - prefix_length))
    )


def build_signature_rows(spark, names: list[str]):
    signatures_df = similar_names._generate_signatures(
        make_names_df(spark, names).dropna(), 85
    )
    return similar_names._hash_signatures(
        similar_names._assign_self_join_sides(signatures_df)
    )


@pytest.mark.parametrize(
    ("min_score", "head_length"), [(85, 1), (85, 2), (85, 5), (40, 3)]
)
def test_prefix_filtering_preserves_all_pairs(
    spark, monkeypatch, min_score, head_length
):
    force_prefix_length(monkeypatch, head_length)
    names = [
        name
        for name in make_misspelled_names(seed=head_length, alphabet="abcdefghijklé 😀")
        if len(name) < 30
    ]
    expected = reference_pairs(combinations(names, 2), min_score)
    assert (
        collect_pairs(
            similar_names.find_similar_names(make_names_df(spark, names), min_score)
        )
        == expected
    )


def test_signature_prefixes_separate_names_sharing_only_an_industry_term(
    spark, monkeypatch
):
    def count_shared_signatures(df) -> int:
        return (
            df.groupBy("signature")
            .agg(count_distinct("name").alias("names"))
            .filter("names > 1")
            .count()
        )

    force_prefix_length(monkeypatch, 2)
    signatures_df = build_signature_rows(
        spark, ["bekumo vulsy trading", "zapifa hocwe trading"]
    )
    prefixed_df = similar_names._add_signature_prefixes(
        signatures_df,
        similar_names._choose_prefix_lengths(signatures_df, width=3),
        longest=2,
    )
    assert (
        count_shared_signatures(signatures_df)
        > 0
        == count_shared_signatures(prefixed_df)
    )


def test_prefixes_apply_only_to_large_blocks_of_dissimilar_names_and_preserve_pairs(
    spark, monkeypatch
):
    rng = random.Random(2)
    random_names = [
        "".join(rng.choices("abcdefghijklmnop", k=9)) + " trading" for _ in range(150)
    ]
    random_names += [
        name[:pos] + name[pos + 1 :] for pos, name in zip(range(9), random_names)
    ]
    branch_names = [f"noodle house {number}" for number in range(100, 250)]
    for name, value in {
        "MIN_NAMES_FOR_HEADS": 0,
        "HEAD_SAMPLE_SHARE": 1.0,
        "PAIRS_PER_ROW": 2,
    }.items():
        monkeypatch.setattr(similar_names, name, value)

    signatures_df = build_signature_rows(spark, random_names)
    block_sizes_df = (
        signatures_df.join(
            similar_names._choose_prefix_lengths(signatures_df, width=3), "signature"
        )
        .groupBy("signature")
        .count()
    )
    assert block_sizes_df.agg(F.min("count")).first()[0] > 10
    assert similar_names._choose_prefix_lengths(
        build_signature_rows(spark, branch_names), width=3
    ).isEmpty()
    pairs_df = similar_names.find_similar_names(
        make_names_df(spark, random_names + branch_names), 85
    )
    assert collect_pairs(pairs_df) == reference_pairs(
        combinations(sorted(random_names + branch_names), 2), 85
    )


@pytest.mark.parametrize("tile_rows", [10_000, 40])
def test_closest_earlier_names_with_many_near_duplicates(spark, tile_rows):
    rng = random.Random(7)
    names = [
        f"noodle house branch {number}" for number in rng.sample(range(3000), 300)
    ] + make_misspelled_names(seed=7)[::2]
    rng.shuffle(names)
    expected = [
        match
        for rank, name in enumerate(names)
        for match in reference_best_match(name, names[:rank])
    ]
    queries_df = make_names_df(spark, names).withColumn("wanted", lit(True))
    matches_df = similar_names.find_closest_earlier_names(
        queries_df, 85, tile_rows=tile_rows
    )
    assert collect_pairs(matches_df) == sorted(expected)


def test_closest_names_in_another_table(spark):
    names = make_misspelled_names(
        seed=5, alphabet="abcdefghijklmnopqrstuvwxyz0123 "
    ) + [f"the outlet {n}" for n in range(300)]
    queries, candidates = names[::2], names[::3]
    matches_df = similar_names.find_closest_names(
        make_names_df(spark, queries).select("name"),
        make_names_df(spark, candidates),
        85,
    )
    assert collect_pairs(matches_df) == sorted(
        match for name in queries for match in reference_best_match(name, candidates)
    )


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables", "large_tables"])
def test_approximate_search_has_90_percent_recall_and_no_false_positives(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_pairs = set(collect_pairs(similar_names.similar_name_pairs(spark, data_dir)))
    approx_pairs = collect_pairs(similar_names.approx_name_pairs(spark, data_dir))
    assert len(set(approx_pairs)) == len(approx_pairs) >= 0.9 * len(exact_pairs)
    assert set(approx_pairs) < exact_pairs


def test_approximate_search_finds_each_pair_independently_of_other_names(spark):
    names = make_misspelled_names(seed=8)
    all_pairs = collect_pairs(
        similar_names.find_similar_names_approx(
            make_names_df(spark, names).repartition(3), 85
        )
    )
    subset_pairs = collect_pairs(
        similar_names.find_similar_names_approx(make_names_df(spark, names[::2]), 85)
    )
    assert (
        subset_pairs
        == [pair for pair in all_pairs if set(pair[:2]) <= set(names[::2])]
        != []
    )


def test_approximate_search_on_edge_case_names(spark, odd_tables):
    exact_pairs = {
        tuple(row.values())
        for row in rows_of(
            run_duckdb_query(odd_tables, matching_sql.SIMILAR_NAME_PAIRS)
        )
    }
    approx_pairs = set(
        map(tuple, similar_names.approx_name_pairs(spark, odd_tables).collect())
    )
    assert approx_pairs <= exact_pairs and len(approx_pairs) >= 0.9 * len(exact_pairs)


@pytest.mark.parametrize(("min_percent", "tile_rows"), [(70, 2), (30, 10_000)])
def test_trigram_search_matches_brute_force(spark, tmp_path, min_percent, tile_rows):
    names = (
        make_misspelled_names(seed=min_percent, alphabet="abcdefg ")
        + ["same name"] * 9
        + ["name same", "a a", "a b"]
    )
    companies = {f"{number:04d}": name for number, name in enumerate(names)}
    trigrams = {
        uen: {
            f"  {word} "[i : i + 3]
            for word in name.split()
            for i in range(len(word) + 1)
        }
        for uen, name in companies.items()
        if len(name.strip()) >= 2
    }
    pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    )
    tables = write_tables(
        tmp_path,
        companies=[
            {"uen": uen, "company_name": name} for uen, name in companies.items()
        ],
    )
    actual = similar_names.trigram_similar_companies(
        spark, tables, min_percent, tile_rows
    ).collect()
    assert sorted(map(tuple, actual)) == [
        pair for pair in pairs if pair[2] >= min_percent / 100
    ]


def test_fuzzy_matching_can_require_matching_digits(spark, tmp_path):
    names = [
        "Harbour Noodle House 12",
        "Harbour Noodle House 98",
        "Harbor Noodle House 98",
    ]
    tables = write_tables(
        tmp_path,
        company_records=[
            {"record_id": n, "company_name": name} for n, name in enumerate(names)
        ],
    )
    matches_df = matching.fuzzy_name_matches(
        spark, tables, Settings(name_digits_must_match=True)
    )
    assert [(row.record_id, row.matched_record_id) for row in matches_df.collect()] == [
        (2, 1)
    ]


def test_approximate_matching_misses_only_names_with_edits_throughout_the_prefix(
    spark, tmp_path
):
    names = [
        f"{prefix} international shipping"
        for prefix in ("abcdefghijklmn", "abcdefghijklmm", "xbcxefxhixklxn")
    ]
    tables = write_tables(
        tmp_path,
        company_records=[
            {"record_id": n, "company_name": name} for n, name in enumerate(names)
        ],
    )
    for approximate, expected_ids in ((False, [1, 2]), (True, [1])):
        matches_df = matching.fuzzy_name_matches(
            spark, tables, Settings(approximate_names=approximate)
        )
        assert sorted(row.record_id for row in matches_df.collect()) == expected_ids
