"""Test byte-, word- and line-level deduplication against brute-force reference implementations."""

import hashlib
import random
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from firmweave.llm import line_dedup, substring_dedup, suffix_dedup
from firmweave.llm.arrays import GOLDEN_RATIO, merge_intervals, rabin_karp
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_random_text,
    run_duckdb_query,
)
from tests.support import assert_same_rows

CLASHING_COLUMNS = {
    "text_crc": "x",
    "starts": 1,
    "start": "x",
    "lines": 2,
    "removed": "x",
    "document": 3,
    "kept": 4,
}


def make_edge_case_rows() -> list[tuple]:
    """Build rows with duplicate texts and IDs, overlaps at every offset, periodic and long texts, a hot passage and nulls."""
    rng = random.Random(0)
    passage = make_random_text(1, 60)
    long_text = make_random_text(2, 30_000)
    texts = [
        passage,
        passage,
        None,
        "",
        " \n\t",
        "short",
        "a" * 400,
        "ab " * 200,
        "\0" * 99,
        "\0" * 130,
        "日本語" * 60,
    ]
    texts += [
        long_text,
        long_text[120_000:130_000],
        f"{make_random_text(3, 30)} x {make_random_text(3, 30)}",
        passage.replace(" ", "\r\n "),
    ]
    texts += [
        make_random_text(100 + n, 5)
        + passage[n : n + rng.randint(70, 130)]
        + make_random_text(300 + n, 5)
        for n in range(120)
    ]
    texts += ["".join(rng.choices(["a ", "b "], [9, 1], k=200)) for _ in range(20)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    duplicate_row = (-900, make_random_text(4, 40))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, passage),
        (2**62, make_random_text(4, 40)),
        (700, make_random_text(5, 40)),
        (700, make_random_text(5, 50)),
    ]


def deduplicate_and_sort(rows: list[tuple]) -> list[tuple]:
    return sorted(
        {row for row in rows if None not in row},
        key=lambda row: (row[0], zlib.crc32(row[1].encode())),
    )


def runs(mask: list[bool]) -> tuple[list[int], list[int]]:
    boundaries = np.flatnonzero(np.diff([False, *mask, False])).tolist()
    return boundaries[::2], boundaries[1::2]


def reference_byte_dedup(rows: list[tuple], width: int) -> list[tuple]:
    seen, removal_masks = set(), {}
    for row in deduplicate_and_sort(rows):
        data = row[1].encode()
        mask = removal_masks[row] = [False] * len(data)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                mask[start : start + width] = [True] * width
            seen.add(data[start : start + width])
    results = []
    for doc_id, text in rows:
        data = (text or "").encode()
        mask = removal_masks.get((doc_id, text), [False] * len(data))
        results.append(
            (
                doc_id,
                len(data),
                *runs(mask),
                bytes(b for b, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return results


@pytest.mark.parametrize(
    "min_bytes, passes, bucket_bytes", [(100, 2, 6 << 20), (19, 1, 6_000)]
)
def test_byte_dedup_matches_brute_force(spark, min_bytes, passes, bucket_bytes):
    rows = make_edge_case_rows()
    documents_df = make_documents_df(spark, rows, **CLASHING_COLUMNS)
    result_df = suffix_dedup.remove_repeated_bytes(
        documents_df, min_bytes, passes, bucket_bytes
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_byte_dedup(rows, min_bytes)
    )


def test_byte_dedup_handles_hot_passage_spanning_buckets(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            make_random_text(rng.randrange(40), 8)
            + make_random_text(99, 11)
            + make_random_text(rng.randrange(40, 80), 8),
        )
        for n in range(300)
    ]
    result_df = suffix_dedup.remove_repeated_bytes(
        make_documents_df(spark, rows), passes=1, bucket_bytes=1_500
    )
    assert sort_rows(result_df.collect()) == sort_rows(reference_byte_dedup(rows, 100))


def test_byte_dedup_report_matches_brute_force_on_sample_data(spark, small_tables):
    rows = [
        tuple(row)
        for row in spark.read.parquet(f"{small_tables}/documents.parquet")[
            "doc_id", "text"
        ].collect()
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(starts),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, starts, _, retained_bytes in reference_byte_dedup(rows, 100)
    ]
    assert sorted(
        suffix_dedup.suffix_array_dedup(spark, small_tables).collect()
    ) == sorted(expected)


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 2**63, 2**64 - 1])] * 3), max_size=60
    )
)
def test_multikey_quicksort_matches_builtin_sort(rows):
    order = suffix_dedup.multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert [rows[i] for i in order] == sorted(rows) and len(set(order)) == len(rows)


@pytest.mark.parametrize("length", [0, 3, 4, 30])
def test_rabin_karp_matches_polynomial_hash(length):
    symbols = np.random.default_rng(0).integers(2**64, size=length, dtype=np.uint64)
    windows = [symbols[start : start + 4].tolist() for start in range(length - 3)]
    expected = [
        sum(s * GOLDEN_RATIO ** (3 - n) for n, s in enumerate(window)) % 2**64
        for window in windows
    ]
    assert rabin_karp(symbols, 4).tolist() == expected


def test_merges_nested_and_adjacent_intervals():
    starts, ends = merge_intervals(
        np.array([20, 0, 2, 10, 14]), np.array([25, 10, 4, 13, 15])
    )
    assert (starts.tolist(), ends.tolist()) == ([0, 14, 20], [13, 15, 25])


@pytest.mark.parametrize("width, passes", [(13, 2), (1, 1)])
def test_word_dedup_matches_brute_force(spark, width, passes):
    rows = make_edge_case_rows()
    seen = set()
    removal_masks = {}
    for _, doc_rows in groupby(deduplicate_and_sort(rows), key=lambda row: row[0]):
        doc_windows = set()
        for row in doc_rows:
            words = row[1].encode().split()
            mask = removal_masks[row] = [False] * len(words)
            for start in range(len(words) - width + 1):
                doc_windows.add(window := tuple(words[start : start + width]))
                if window in seen:
                    mask[start : start + width] = [True] * width
        seen |= doc_windows
    expected = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        mask = removal_masks.get((doc_id, text), [False] * len(words))
        expected.append(
            (
                doc_id,
                len(words),
                sum(mask),
                *runs(mask),
                [w for w, is_removed in zip(words, mask) if not is_removed],
            )
        )

    result = substring_dedup.remove_repeated_windows(
        make_documents_df(spark, rows, **CLASHING_COLUMNS), width, passes
    ).collect()
    assert sort_rows(
        (*row[:-1], row.text.encode().split()) for row in result
    ) == sort_rows(expected)


def test_hashed_windows_are_deduplicated_within_batch():
    batch = pa.record_batch(
        {"doc_id": [5, 5], "text_crc": [9, 9], "text": ["buy it now " * 5_000] * 2}
    )
    (windows,) = substring_dedup._hashed_windows([batch], width=13, part=0, parts=1)
    assert windows["start"].to_pylist() == [0, 1, 2]


def test_word_dedup_removes_all_occurrences_except_in_first_document(spark):
    repeated_text = "buy it now " * 50
    first_df = make_documents_df(spark, [(1, repeated_text)])
    second_df = make_documents_df(
        spark, [(2, f"{repeated_text}my own words {repeated_text}end")]
    )
    result_df = substring_dedup.remove_repeated_windows(
        first_df.coalesce(1).union(second_df)
    )
    assert sorted(result_df["doc_id", "n_removed", "text"].collect()) == [
        (1, 0, repeated_text),
        (2, 300, "my own words end"),
    ]


def test_word_dedup_preserves_line_breaks(spark):
    rows = [(1, "a b c"), (2, "Title\n\n a b\nc  tail\tend\n")]
    result_df = substring_dedup.remove_repeated_windows(
        make_documents_df(spark, rows), window_words=3, passes=1
    )
    assert dict(result_df["doc_id", "text"].collect()) == {
        1: "a b c",
        2: "Title\n\n tail\tend\n",
    }


def test_word_dedup_report_matches_reference_sql(spark, medium_tables):
    expected = run_duckdb_query(
        medium_tables, "documents", substring_dedup.REMAINING_WORDS_SQL
    )
    assert_same_rows(substring_dedup.word_window_dedup(spark, medium_tables), expected)


def make_lines(seeds: range) -> list[str]:
    return [make_random_text(seed, 6) for seed in seeds]


def reference_line_dedup(rows: list[tuple], width: int) -> list[tuple]:
    seen, removal_masks = set(), {}
    for row in deduplicate_and_sort(rows):
        lines = row[1].split("\n")
        mask = removal_masks[row] = [False] * len(lines)
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        for start, last in zip(nonblank_indices, nonblank_indices[width - 1 :]):
            if (block := tuple(lines[start : last + 1])) in seen:
                mask[start : last + 1] = [True] * len(block)
            seen.add(block)
    results = []
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        mask = removal_masks.get((doc_id, text), [False] * len(lines))
        retained_text = text and "\n".join(
            line for line, is_removed in zip(lines, mask) if not is_removed
        )
        results.append(
            (doc_id, retained_text, len(lines), sum(mask), len(runs(mask)[0]))
        )
    return results


def test_line_windows_cover_text_and_hashes_are_shift_invariant(spark):
    block = make_lines(range(60))
    rows = [
        (shift, 0, make_lines(range(100, 100 + shift)) + block) for shift in range(5)
    ]
    lines_df = spark.createDataFrame(
        rows, "doc_id bigint, text_crc bigint, lines array<string>"
    )
    windows = (
        line_dedup.chunk_lines(lines_df)
        .select("doc_id", inline("windows"))
        .orderBy("doc_id", "start")
        .collect()
    )
    block_hashes = [row.hash for row in windows if row.doc_id == 0]
    assert len(set(block_hashes)) == 59
    for shift in range(5):
        doc_windows = [row for row in windows if row.doc_id == shift]
        assert [(row.start, row.end) for row in doc_windows] == [
            (start, start + 2) for start in range(59 + shift)
        ]
        assert [row.hash for row in doc_windows[shift:]] == block_hashes


def test_inserted_line_changes_only_nearby_chunk_boundaries(spark):
    block = make_lines(range(300))
    rows = [(0, 0, block), (1, 0, [*block[:150], "an inserted line", *block[150:]])]
    lines_df = spark.createDataFrame(
        rows, "doc_id bigint, text_crc bigint, lines array<string>"
    )
    chunks = line_dedup.chunk_lines(lines_df).orderBy("start").collect()
    before, after = (
        [row for row in chunks if row.doc_id == doc_id] for doc_id in (0, 1)
    )
    assert [row.start for row in before] == [
        0,
        *(row.end for row in before[:-1]),
    ] and before[-1].end == 300
    assert (
        {2, 3, 4} <= {row.end - row.start for row in before[:-1]} <= set(range(2, 12))
    )

    realigned_chunks = {(row.start - (row.start > 150), row.hash) for row in after}
    assert {
        (row.start, row.hash) for row in before if row.end < 149 or row.start > 153
    } <= realigned_chunks


def test_line_dedup_removes_long_block_by_chunks_and_only_edges_by_windows(spark):
    block = make_lines(range(300))
    rows = [
        (1, "\n".join(["first", *block, "last"])),
        (2, "\n".join(["a", "b", *block, "c"])),
    ]
    result = (
        line_dedup.remove_repeated_chunks(make_documents_df(spark, rows))
        .filter("doc_id = 2")
        .first()
    )
    assert (result.text, result.n_removed_lines, result.n_removed_chunks) == (
        "a\nb\nc",
        300,
        1,
    ) and 0 < result.n_edge_lines < 15


def test_line_dedup_fully_removes_embedded_blocks_of_two_to_six_lines(spark):
    rows, expected = [], {}
    for n in range(100):
        pool = make_lines(range(30 * n, 30 * n + 30))
        block = pool[: 2 + n % 5]
        before = pool[10 : 10 + n % 4]
        after = pool[15 : 15 + n % 3]
        original = "\n".join([*pool[20:23], *block, *pool[23:26]])
        rows += [(n, original), (1_000 + n, "\n".join([*before, *block, *after]))]
        expected |= {n: original, 1_000 + n: "\n".join([*before, *after])}
    assert (
        dict(
            line_dedup.remove_repeated_chunks(make_documents_df(spark, rows))[
                "doc_id", "text"
            ].collect()
        )
        == expected
    )


@pytest.mark.parametrize("copies", [2, 50])
def test_line_dedup_removes_blocks_of_short_lines(spark, copies):
    rows = [(n, f"{make_random_text(n, 6)}\nHome\nMenu") for n in range(copies)]
    result_df = line_dedup.remove_repeated_chunks(make_documents_df(spark, rows))
    assert sorted(result_df["doc_id", "text"].collect()) == [
        rows[0],
        *[(n, make_random_text(n, 6)) for n in range(1, copies)],
    ]


@pytest.mark.parametrize("width", [2, 3])
def test_line_dedup_matches_brute_force(spark, width):
    rng = random.Random(2)
    pool = [*make_lines(range(12)), "a", "b", "ok", "", " \t\r"]
    rows = make_edge_case_rows() + [
        (1_000 + n, "\n".join(rng.choices(pool, k=rng.randrange(25))))
        for n in range(150)
    ]
    rows.append((2_000, "\n".join([make_random_text(20, 8)] * 20_000)))
    result_df = line_dedup.remove_repeated_chunks(
        make_documents_df(spark, rows), width
    ).drop("n_edge_lines")
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_line_dedup(rows, width)
    )


def test_line_dedup_removes_only_duplicate_chunks(spark):
    block = make_lines(range(40))
    unique_lines = make_lines(range(100, 107))
    duplicate_row = (9, "\n".join(make_lines(range(300, 310))))
    rows = [
        (1, "\n".join(block)),
        (2, "\n".join(block)),
        (3, "\n".join([*unique_lines[:3], *block, *unique_lines[3:]])),
        (
            4,
            "\n".join(
                [*make_lines(range(200, 204)), block[5], *make_lines(range(204, 208))]
            ),
        ),
        (5, None),
        (6, ""),
        (7, "ok\nthanks"),
        (8, "ok\nthanks"),
        duplicate_row,
        duplicate_row,
        (None, "\n".join(block)),
        (10, "\n".join(make_lines(range(400, 430)) * 2)),
        (11, "\n".join(make_lines(range(1_000, 21_000)))),
        (12, f"\n{block[0]}\n"),
        (13, f"\n{block[0]}\n"),
    ]
    result = line_dedup.remove_repeated_chunks(
        make_documents_df(spark, rows, n_lines="x", **CLASHING_COLUMNS)
    ).collect()
    unchanged_rows = [row for row in rows if row[0] not in (2, 3, 8, 10)]
    assert sort_rows(row[:2] for row in result if not row.n_removed_lines) == sort_rows(
        unchanged_rows
    )
    assert all(
        row[name] == value for row in result for name, value in CLASHING_COLUMNS.items()
    )

    modified_docs = {row.doc_id: row for row in result if row.n_removed_lines}
    assert (
        modified_docs[2].text,
        modified_docs[2].n_lines,
        modified_docs[2].n_removed_lines,
    ) == ("", 40, 40)
    assert (
        modified_docs[8].text,
        modified_docs[8].n_lines,
        modified_docs[8].n_removed_lines,
    ) == ("", 2, 2)
    retained_lines = modified_docs[3].text.split("\n")
    assert [
        line for line in retained_lines if line not in block
    ] == unique_lines and len(retained_lines) == 47 - modified_docs[
        3
    ].n_removed_lines < 20
    assert modified_docs[10].n_removed_lines > 18 and set(
        modified_docs[10].text.split("\n")
    ) == set(make_lines(range(400, 430)))


def test_line_dedup_resolves_hash_collisions_by_content(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda column: F.length(column).cast("bigint") % 1
    )
    first_text = "\n".join(make_lines(range(3)))
    second_text = "\n".join(make_lines(range(3, 6)))
    result_df = line_dedup.remove_repeated_chunks(
        make_documents_df(spark, [(1, first_text), (2, second_text), (3, second_text)])
    )
    assert dict(result_df["doc_id", "text"].collect()) == {
        1: first_text,
        2: second_text,
        3: "",
    }


@pytest.mark.parametrize(
    "remove",
    [
        suffix_dedup.remove_repeated_bytes,
        substring_dedup.remove_repeated_windows,
        line_dedup.remove_repeated_chunks,
    ],
)
def test_empty_input_produces_no_rows(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []
