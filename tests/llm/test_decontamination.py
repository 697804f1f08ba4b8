"""Tests for benchmark decontamination against a reference edit distance implementation."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import Row

from firmweave.llm import decontamination
from tests.llm.corpus import make_documents_df, sort_rows, make_random_text


def reference_edit_distance(pattern: list, text: list) -> int:
    prev_row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        row = [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row)


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 0), (1, 1), (0, 1)]
        )
        words[pos : pos + n_deleted] = [f"new{rng.random()}"] * n_inserted
    return words


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert decontamination.infix_edit_distance(
        pattern, text
    ) == reference_edit_distance(pattern, text)


def test_walk_embedding_preserves_word_order():
    window = np.random.default_rng(0).integers(1, 2**64, (1, 24), dtype=np.uint64)
    for walk in (
        decontamination.WalkFamily.draw(24, 20).embed(window)[:, :, 0].T.tolist()
    ):
        visited = list(dict.fromkeys(walk))
        assert visited == [*window[0].tolist(), 0][: len(visited)] and len(visited) > 10


@pytest.mark.parametrize(
    "lengths", [range(5, 25), range(25, 65, 2), range(70, 270, 10)]
)
def test_search_meets_target_recall_at_max_edit_distance(lengths):
    rng = random.Random(0)
    items = [make_random_text(length, length).split() for length in lengths]
    index = decontamination.BenchmarkIndex(
        [
            Row(item_id=item_id, text=" ".join(item))
            for item_id, item in enumerate(items)
        ],
        0.15,
        0.99,
    )
    texts = [
        [
            *make_random_text(1_000 + n, n % 7).split(),
            *apply_random_edits(item, len(item) * 15 // 100, rng),
            *make_random_text(2_000 + n, n % 3).split(),
        ]
        for n, item in enumerate(items * 40)
    ]
    matches = list(
        index.search(
            *decontamination.normalized_words(
                pa.array([" ".join(words) for words in texts])
            )
        )
    )
    assert len(matches) >= 0.99 * len(texts)
    assert all(item_id == row % len(items) for row, item_id, _ in matches)
    assert all(
        distance == reference_edit_distance(items[item_id], texts[row])
        for row, item_id, distance in matches[:20]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_matches_only_contaminated_documents(spark, block_bytes):
    item = make_random_text(1, 40)
    other_item = make_random_text(2, 20)
    chinese_item = "今天天气很好我们去公园散步吧"
    words = item.split()
    benchmark_rows = [
        (1, item),
        (1, item),
        (2, other_item),
        (3, None),
        (4, ""),
        (5, "too short"),
        (None, chinese_item),
        (6, "?! --"),
    ]
    rows = [
        (1, item),
        (
            2,
            f"{make_random_text(3, 50_000)} {item.upper().replace(' ', ', ')}! {make_random_text(4, 9)} {other_item}",
        ),
        (
            3,
            " ".join(
                "changed" if pos in (7, 30) else word for pos, word in enumerate(words)
            ),
        ),
        (
            4,
            " ".join(
                "changed" if pos % 6 == 2 else word for pos, word in enumerate(words)
            ),
        ),
        (5, " ".join(words[:20])),
        (6, " ".join(words[20:])),
        (7, " ".join(reversed(words))),
        (8, None),
        (9, ""),
        (10, "this is too short"),
        (11, f"他说{chinese_item}然后走了"),
        (None, other_item),
        (12, other_item),
        (12, other_item),
    ]
    matches_df = decontamination.find_benchmark_items(
        make_documents_df(spark, rows, item_id="x", text_crc="x"),
        make_documents_df(spark, benchmark_rows).withColumnRenamed("doc_id", "item_id"),
        block_bytes=block_bytes,
    )
    expected = [
        (1, 1, 0),
        (2, 1, 0),
        (2, 2, 0),
        (3, 1, 2),
        (11, None, 0),
        (None, 2, 0),
        (12, 2, 0),
        (12, 2, 0),
    ]
    assert sort_rows(matches_df.drop("text_crc").collect()) == sort_rows(
        [*expected, (10, 5, 0)]
    )


def test_report_handles_short_items_unspaced_scripts_and_distance_ties(spark, tmp_path):
    thai_item = "เมืองหลวงของประเทศไทยคือเมืองอะไรและตั้งอยู่ริมแม่น้ำสายใด"
    items = [
        (4, "Who wrote this poem?"),
        (3, thai_item),
        (9, "zeugma"),
        (2, "wrote this"),
    ]
    rows = [
        (1, "Tell me: who wrote this poem, please"),
        (2, f"คำถามข้อแรก{thai_item}จงตอบ"),
        (3, "A ZEUGMA!"),
        (4, "who"),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_documents_df(spark, items).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    report_df = decontamination.benchmark_decontamination(spark, str(tmp_path)).select(
        "doc_id", "n_items", "item_id"
    )
    assert sorted(report_df.collect()) == [
        (1, 2, 2),
        (2, 1, 3),
        (3, 1, 9),
        (4, 0, None),
    ]


def test_matches_agree_with_brute_force_search(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCKS_PER_ROUTER", 2)
    rng = random.Random(3)
    items = [
        make_random_text(length, length).split()
        for length in (1, 2, 4, 7, 13, 14, 20, 27, 40, 55)
    ]
    texts = [
        [
            *make_random_text(100 + n, 5).split(),
            *apply_random_edits(item, rng.randint(0, len(item) // 4), rng),
            *make_random_text(500 + n, 5).split(),
        ]
        for n, item in enumerate(items * 15)
    ]
    distances = {
        (row, n, reference_edit_distance(item, text))
        for row, text in enumerate(texts)
        for n, item in enumerate(items)
    }
    expected = {
        (row, n, distance)
        for row, n, distance in distances
        if 100 * distance <= 15 * len(items[n])
    }

    benchmark_df = make_documents_df(spark, enumerate(map(" ".join, items))).toDF(
        "item_id", "text"
    )
    documents_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    matches = set(
        decontamination.find_benchmark_items(
            documents_df, benchmark_df, block_bytes=300
        )
        .drop("text_crc")
        .collect()
    )
    assert (
        matches <= expected
        and len(matches) >= 0.99 * len(expected)
        and 100 < len(expected) < len(texts)
    )


def test_router_sends_near_duplicates_to_their_block_and_skips_clean_texts():
    rng = random.Random(5)
    items = [
        make_random_text(length, length).split()
        for length in (1, 3, 6, 7, 19, 20, 41, 120)
    ]
    indexes = [
        decontamination.BenchmarkIndex([Row(item_id=0, text=" ".join(item))], 0.15, 0.5)
        for item in items
    ]
    router = decontamination.BlockRouter(
        list("abcdefgh"), [index.anchors() for index in indexes]
    )
    texts = [
        " ".join(apply_random_edits(item, len(item) * 15 // 100, rng))
        for item in items * 50
    ]
    routes = router.route(
        *decontamination.normalized_words(
            pa.array([*texts, make_random_text(999, 5000, "xyz"), None])
        )
    )
    assert [routes[path].tolist() for path in "abcdefgh"] == [
        list(range(block, 400, 8)) for block in range(8)
    ]


def test_benchmark_is_indexed_on_executors(spark, monkeypatch):
    normalized_words = decontamination.normalized_words

    def normalize_on_executor_only(texts):
        if TaskContext.get() is None:
            raise AssertionError("Texts were normalized outside a task.")
        return normalized_words(texts)

    monkeypatch.setattr(decontamination, "normalized_words", normalize_on_executor_only)
    documents_df = make_documents_df(
        spark, [(n, make_random_text(n, 20)) for n in range(30)]
    )
    matches_df = decontamination.find_benchmark_items(
        documents_df,
        documents_df.withColumnRenamed("doc_id", "item_id"),
        block_bytes=1_000,
    )
    assert sorted(matches_df.drop("text_crc").collect()) == [
        (n, n, 0) for n in range(30)
    ]


def test_multi_block_search_scans_documents_once_and_cleans_up_index_files(
    spark, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    # Force one text per batch so the task has more batches than it buffers at once.
    monkeypatch.setattr(decontamination, "BATCH_BYTES", 1)
    documents_df = make_documents_df(
        spark, [(n, make_random_text(n, 20)) for n in range(40)]
    ).coalesce(1)
    matches_df = decontamination.find_benchmark_items(
        documents_df.mapInArrow(count_rows, documents_df.schema),
        documents_df.withColumnRenamed("doc_id", "item_id"),
        block_bytes=1_000,
    )
    assert sorted(matches_df.drop("text_crc").collect()) == [
        (n, n, 0) for n in range(40)
    ]
    assert rows_read.value == 40
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.index"))


def test_matches_do_not_span_document_boundaries():
    words = make_random_text(1, 40).split()
    index = decontamination.BenchmarkIndex(
        [Row(item_id=1, text=" ".join(words))], 0.15, 0.99
    )
    halves = decontamination.normalized_words(
        pa.array([" ".join(words[:20]), " ".join(words[20:])])
    )
    assert list(index.search(*halves)) == []


@pytest.mark.parametrize("n_documents, n_items", [(0, 1), (1, 0)])
def test_empty_input_returns_no_matches(spark, n_documents, n_items):
    benchmark_df = make_documents_df(
        spark, [(1, make_random_text(1, 20))] * n_items
    ).withColumnRenamed("doc_id", "item_id")
    matches_df = decontamination.find_benchmark_items(
        make_documents_df(spark, [(1, make_random_text(1, 20))] * n_documents),
        benchmark_df,
    )
    assert matches_df.collect() == []


def test_report_flags_sample_documents_containing_benchmark_items(spark, medium_tables):
    def normalize_text(text: str) -> str:
        return "".join(filter(str.isalnum, text.casefold()))

    items = [
        normalize_text(row.text)
        for row in spark.read.parquet(f"{medium_tables}/benchmark.parquet").collect()
    ]
    rows = spark.read.parquet(f"{medium_tables}/documents.parquet").collect()
    texts = {row.doc_id: normalize_text(row.text) for row in rows}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    report = decontamination.benchmark_decontamination(spark, medium_tables).collect()
    assert len(report) == len(texts) and exact_match_ids
    assert {row.doc_id for row in report if row.edit_distance == 0} == exact_match_ids
    assert all(row.contaminated == (row.n_items > 0) for row in report)
