"""Tests that DartMinHash estimates weighted Jaccard similarity and that clusters match an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from firmweave.llm import near_dedup
from tests.llm.corpus import make_documents_df, sort_rows, make_random_text


def count_shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


@pytest.mark.parametrize(
    "elements, heaviest", [(1, 9), (6, 400), (300, 3), (20_000, 2)]
)
def test_signatures_estimate_weighted_jaccard_similarity(elements, heaviest):
    rng = np.random.default_rng(elements)
    hashes = rng.integers(2**64, size=elements, dtype=np.uint64)
    weights = rng.integers(1, heaviest + 1, (2, elements))
    a, b = near_dedup.dart_signatures(
        np.repeat([0, 1], elements), np.tile(hashes, 2), weights.ravel(), 4_000
    )
    assert (a == b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    unbatched_signature = near_dedup.dart_signatures(
        np.zeros(elements, int), hashes, weights[0], 4_000
    )
    assert (unbatched_signature == a).all() and a.all()


@pytest.mark.parametrize(
    "tile_bytes, crowd_texts", [(1 << 20, 512), (12_000, 512), (1 << 20, 1)]
)
def test_clusters_match_all_pairs_comparison(
    spark, monkeypatch, tile_bytes, crowd_texts
):
    monkeypatch.setattr(near_dedup, "TILE_BYTES", tile_bytes)
    monkeypatch.setattr(near_dedup, "CROWD_TEXTS", crowd_texts)
    edit_chain = [make_random_text(1, 200)]
    for step in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, step))
    texts = [
        *edit_chain,
        *[
            apply_random_edits(make_random_text(2, 150), 1 + seed % 5, seed)
            for seed in range(60)
        ],
        *[
            f"{make_random_text(3, 80)} {make_random_text(500 + seed, 20)}"
            for seed in range(30)
        ],
        *[
            make_random_text(4, 104),
            make_random_text(4, 84),
            make_random_text(5, 104),
            make_random_text(5, 83),
        ],
        *[
            "la " * 104,
            "la " * 90,
            "la " * 30,
            make_random_text(6, 40),
            make_random_text(6, 40).upper(),
            "two words",
            "two  words",
            "two",
        ],
        *[
            make_random_text(7, 30_000),
            apply_random_edits(make_random_text(7, 30_000), 200, 0),
            None,
            "",
            " \n",
            *[make_random_text(8, 50)] * 20,
        ],
    ]
    rows = list(zip(random.Random(0).sample(range(-999, 999), len(texts)), texts))

    shingle_counts = {doc_id: count_shingles(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    totals = {doc_id: counts.total() for doc_id, counts in shingle_counts.items()}
    for a, b in combinations(sorted(shingle_counts, key=totals.get), 2):
        overlap = (shingle_counts[a] & shingle_counts[b]).total()
        if 5 * overlap >= 4 * (totals[a] + totals[b] - overlap):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    expected = [
        (doc_id, min(cluster), len(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]

    clusters_df = near_dedup.cluster_near_duplicates(
        make_documents_df(spark, rows, digest=1, node="x")
    ).drop("digest")
    assert sorted(clusters_df.collect()) == sorted(expected)


@pytest.mark.parametrize("passage_words, bucket_of_copies", [(50, 0), (86, 1)])
def test_pruning_drops_texts_sharing_only_a_passage_and_keeps_near_duplicates(
    spark, passage_words, bucket_of_copies
):
    rows = [
        (
            seed,
            f"{make_random_text(-1, passage_words)} {make_random_text(1_000 + seed, 100 - passage_words)}",
        )
        for seed in range(300)
    ]
    rows += [(300, make_random_text(5_000, 104)), (301, make_random_text(5_000, 84))]
    texts_df = make_documents_df(spark, rows).toDF("node", "text")
    bucket = when(col("node") >= 300, bucket_of_copies).otherwise(0)
    members_df = texts_df.select(
        bucket.alias("bucket"), "node", col("node").alias("component")
    )
    candidates_df = near_dedup._prune_candidates(
        members_df, texts_df, threshold=0.8, shingle_words=5
    )
    assert sorted(row.node for row in candidates_df.collect()) == [300, 301]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c, text_d = (make_random_text(seed, 100) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (6, f"{text_a} more"),
        (None, text_b),
        (7, text_c),
        (7, text_d),
    ]
    deduplicated_df = near_dedup.drop_near_duplicates(
        make_documents_df(spark, rows, key="k", copy=0, kept=False)
    )
    assert deduplicated_df.columns == ["doc_id", "text", "key", "copy", "kept"]
    expected = [(5, text_a), (None, text_b), (7, text_c), (7, text_d)]
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        (*row, "k", 0, False) for row in expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        near_dedup.cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
    )
