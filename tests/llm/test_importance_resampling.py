"""Tests for importance resampling against a reference implementation that counts every word n-gram."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmweave.llm.importance_resampling import (
    UNIGRAM_FEATURES,
    Features,
    draw,
    select_sampled_documents,
    compute_importance_weights,
    target_importance_resampling,
)
from firmweave.llm.prefix_crc import compute_prefix_crcs, compute_substring_crcs
from tests.llm.corpus import make_documents_df, sort_rows, make_random_text

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_gumbel_noise(doc_id: int | None) -> int:
    hash_bits = int(
        hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
            :8
        ],
        16,
    )
    return math.floor(-1000 * math.log(-math.log((hash_bits + 0.5) / 2**32)))


def reference_resample(
    rows: list[tuple], targets: list[str], features: Features, percent: int
) -> list[tuple]:
    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        sizes = range(features.min_words, features.max_words + 1)
        ngrams = [
            b" ".join(words[start : start + size])
            for size in sizes
            for start in range(len(words) - size + 1)
        ]
        return [zlib.crc32(ngram) % features.buckets for ngram in ngrams]

    raw_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    raw_total = raw_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }

    scored_rows = []
    for doc_id, text in rows:
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        scored_rows.append(
            (
                len(tokenize(text)) < 20,
                doc_id,
                len(hash_ngrams(text)),
                weight,
                weight + compute_gumbel_noise(doc_id),
            )
        )
    scored_rows.sort(key=lambda row: (row[0], -row[4], row[1] is None, row[1]))
    sample_size = percent * sum(not row[0] for row in scored_rows) // 100
    return sort_rows(
        (*row[1:], rank if rank <= sample_size else None)
        for rank, row in enumerate(scored_rows, 1)
    )


@settings(deadline=None, max_examples=50)
@given(st.binary(max_size=800))
def test_prefix_crcs_match_zlib(data):
    assert compute_prefix_crcs(np.frombuffer(data, np.uint8)).tolist() == [
        zlib.crc32(data[:n]) for n in range(len(data) + 1)
    ]


def test_substring_crcs_match_zlib_for_any_length():
    rng = np.random.default_rng(0)
    data = rng.integers(256, size=200_000, dtype=np.uint8)
    lengths = np.array(
        [
            0,
            1,
            2,
            255,
            256,
            257,
            511,
            65_535,
            65_536,
            65_793,
            140_000,
            *rng.integers(3000, size=200),
        ]
    )
    starts = rng.integers(50_000, size=len(lengths))
    expected = [
        zlib.crc32(data[start : start + length])
        for start, length in zip(starts, lengths)
    ]
    assert (
        compute_substring_crcs(
            compute_prefix_crcs(data), starts, starts + lengths
        ).tolist()
        == expected
    )


def test_resampling_matches_reference_on_sample_tables(spark, small_tables):
    columns = (
        pq.read_table(f"{small_tables}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    targets = pq.read_table(f"{small_tables}/benchmark.parquet")["text"].to_pylist()
    result_df = target_importance_resampling(spark, small_tables)
    assert result_df.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert sort_rows(result_df.collect()) == reference_resample(
        list(zip(*columns)), targets, UNIGRAM_FEATURES, 10
    )


@pytest.mark.parametrize(
    "features", [UNIGRAM_FEATURES, Features(1, 3, 97), Features(2, 2, 5000)]
)
def test_resampling_matches_reference_on_edge_cases_and_longer_ngrams(spark, features):
    rows = [(seed, make_random_text(seed, 17 + seed)) for seed in range(12)]
    rows += [
        (20, None),
        (21, ""),
        (22, " ,;\n"),
        (23, "one"),
        (24, "ÉCOLE École_A1\x00z İ 東京 " * 9),
    ]
    rows += [
        (25, make_random_text(25, 200_000)),
        (26, "x" * 70_000),
        (None, make_random_text(27, 40)),
        rows[5],
        rows[5],
        (5, make_random_text(28, 30)),
    ]
    targets = [
        make_random_text(5, 22),
        make_random_text(5, 22),
        make_random_text(27, 10).upper(),
        None,
        "",
    ]
    documents_df = make_documents_df(
        spark, rows, weight="own", rank="own", position="own", n_words="own"
    )
    ranked_df = draw(
        compute_importance_weights(
            documents_df, make_documents_df(spark, enumerate(targets)), features
        ),
        percent=50,
    )
    assert sort_rows(ranked_df.select(*RESULT_COLUMNS).collect()) == reference_resample(
        rows, targets, features, 50
    )


def test_breaks_score_ties_by_smallest_doc_id(spark):
    rows = [
        (doc_id, 0, 20, -compute_gumbel_noise(doc_id)) for doc_id in (7, None, 3, 9)
    ]
    weights_df = spark.createDataFrame(
        rows, "doc_id bigint, text_crc bigint, n_words bigint, weight bigint"
    )
    assert dict(draw(weights_df, percent=99).select("doc_id", "rank").collect()) == {
        3: 1,
        7: 2,
        9: 3,
        None: None,
    }


def test_sampled_documents_resemble_target_and_preserve_input_columns(spark):
    rows = [
        (seed, make_random_text(seed, 60, "ab" if seed % 10 == 0 else "cd"))
        for seed in range(100)
    ]
    documents_df = make_documents_df(spark, rows, key="own")
    ranked_df = draw(
        compute_importance_weights(
            documents_df,
            make_documents_df(spark, [(0, make_random_text(1000, 20_000, "ab"))]),
        )
    )
    assert sort_rows(
        select_sampled_documents(documents_df, ranked_df).collect()
    ) == sort_rows((*r, "own") for r in rows[::10])


def test_handles_empty_corpus_or_target(spark):
    rows = [(1, make_random_text(1, 30))]
    empty_df = make_documents_df(spark, [])
    assert (
        draw(
            compute_importance_weights(empty_df, make_documents_df(spark, rows))
        ).collect()
        == []
    )
    ranked_df = draw(
        compute_importance_weights(make_documents_df(spark, rows), empty_df),
        percent=100,
    )
    assert sort_rows(ranked_df.select(*RESULT_COLUMNS).collect()) == reference_resample(
        rows, [], UNIGRAM_FEATURES, 100
    )
