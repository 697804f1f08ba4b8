"""Name search limits shuffle volume and memory use without missing any pairs."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from firmweave.plans import similar_names
from firmweave.settings import DEFAULTS
from tests.test_name_pairs import (
    reference_best_match,
    force_prefix_length,
    collect_pairs,
    make_misspelled_names,
    make_names_df,
    build_signature_rows,
    reference_pairs,
)


def make_shortened_names() -> list[str]:
    """Generate progressively shorter synthetic names, so that similar pairs span every length boundary."""
    rng = random.Random(3)
    chars = rng.choices("abcdefghijklmnop ", k=125)
    names = []
    while len(chars) > 50:
        names.append("".join(chars))
        for _ in range(2):
            del chars[rng.randrange(len(chars))]
    rng.shuffle(names)
    return names


@pytest.mark.parametrize("tile_rows", [10_000, 20])
def test_long_names_are_shuffled_once_per_join_side_without_missing_pairs(
    spark, tile_rows
):
    assert build_signature_rows(spark, ["long name " * 20]).count() == 2
    names = make_shortened_names()
    pairs_df = similar_names.find_similar_names(
        make_names_df(spark, names), 85, tile_rows
    )
    assert collect_pairs(pairs_df) == reference_pairs(
        combinations(sorted(names), 2), 85
    )


def test_long_name_uses_one_index_row_and_is_searchable(spark):
    assert (
        similar_names.index_names(
            make_names_df(spark, ["long name " * 20]), DEFAULTS
        ).count()
        == 1
    )
    names = make_shortened_names() + [
        name for name in make_misspelled_names(seed=4) if 3 <= len(name) < 30
    ]
    ranked_df = make_names_df(spark, names).dropna()
    is_indexed = col("rank") % 2 == 0
    index = similar_names.index_names(ranked_df.filter(is_indexed), DEFAULTS)
    matches_df = similar_names.find_closest_indexed_names(
        ranked_df.filter(~is_indexed), index, DEFAULTS
    )
    expected = [
        match
        for rank in range(1, len(names), 2)
        for match in reference_best_match(names[rank], names[:rank])
    ]
    assert collect_pairs(matches_df) == sorted(expected)


def test_prefix_filtering_and_tiling_share_one_shuffle_that_excludes_prefixes(
    spark, monkeypatch
):
    force_prefix_length(monkeypatch, 2)
    monkeypatch.setattr(similar_names, "HEADED_WEIGHT", 0.5)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    names = [name for name in make_misspelled_names(seed=9) if len(name) < 30]
    pairs_df = similar_names.find_similar_names(
        make_names_df(session, names), 85, tile_rows=4
    )
    plan = (
        pairs_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("MapInArrow")[2]
    )
    post_shuffle, pre_shuffle, _ = re.split(r"- Exchange ", plan)
    assert (
        "to_take" in post_shuffle
        and "Generate" in pre_shuffle
        and not re.search("Generate.*to_take", pre_shuffle)
    )
    assert collect_pairs(pairs_df) == reference_pairs(combinations(names, 2), 85)


def test_buckets_are_bounded_in_bytes_and_never_split_a_signature(monkeypatch):
    monkeypatch.setattr(similar_names, "BUCKET_BYTES", 2000)
    signatures = sorted([*range(-300, 300), *range(0, 300, 7), *[5] * 60])
    table = pa.table({"signature": signatures, "name": ["n" * 100] * len(signatures)})
    buckets = [
        bucket["signature"].to_pylist()
        for bucket in similar_names._iter_buckets(table.to_batches(10))
    ]
    assert sum(buckets, []) == signatures
    assert sum(len(set(bucket)) for bucket in buckets) == 600
    assert max(len(bucket) for bucket in buckets if 5 not in bucket) <= 30
    assert list(similar_names._iter_buckets([])) == []
