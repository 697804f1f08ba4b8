"""Test that each corpus pipeline stage is applied to the previous stage's output."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import make_random_text

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        "kept": pa.string(),
        "n_lines": pa.string(),
        "text_crc": pa.string(),
    }
)


def write_corpus(data_dir, rows: list[tuple], benchmark_items: list[str]) -> str:
    records = [
        {"doc_id": doc_id, "text": text, "n_lines": "own"} for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table(),
        data_dir / "labels.parquet",
    )
    benchmark = {
        "item_id": pa.array(range(len(benchmark_items)), pa.int64()),
        "text": pa.array(benchmark_items, pa.string()),
    }
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    block = "\n".join(make_random_text(seed, 8) for seed in range(100, 130))
    benchmark_item = make_random_text(50, 30)
    rows = [
        *[
            (1, block),
            (2, make_random_text(2, 200)),
            (3, make_random_text(3, 20_000)),
            (None, make_random_text(4, 80)),
        ],
        *[
            (10, None),
            (11, ""),
            (12, "too short"),
            (13, "again and again " * 40),
            (2, "same id, bad text"),
        ],
        *[(20, block), (21, f"{make_random_text(5, 300)}\n{block}")],
        *[(30, f"{make_random_text(2, 200)} and more"), (2, make_random_text(2, 200))],
        (40, f"{make_random_text(6, 60)} {benchmark_item} {make_random_text(7, 60)}"),
    ]
    plan_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, [benchmark_item]), str(tmp_path / "out")
    )

    outputs = [
        pq.read_table(tmp_path / "out" / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [output.sort_by("doc_id")["doc_id"].to_pylist() for output in outputs] == [
        [1, 2, 2, 3, 20, 21, 30, 40, None],
        [1, 2, 2, 3, 21, 30, 40, None],
        [1, 2, 3, 21, 40, None],
        [1, 2, 3, 21, None],
    ]
    assert all(output.schema.equals(DOCUMENTS_SCHEMA) for output in outputs)
    final_docs = {row["doc_id"]: row for row in outputs[-1].to_pylist()}
    assert all(
        row["n_chars"] == len(row["text"]) and row["n_lines"] == "own"
        for row in final_docs.values()
    )
    assert final_docs[1]["text"] == block and final_docs[21]["text"].count("\n") < 10
    assert {row.doc_id for row in plan_df.collect()} == final_docs.keys()


def test_near_duplicate_contaminated_and_short_documents_are_dropped_after_line_dedup(
    spark, tmp_path
):
    benchmark_lines = [
        make_random_text(1, 6),
        make_random_text(2, 6),
        make_random_text(3, 36),
    ]
    original = [make_random_text(seed, 60) for seed in range(10, 20)]
    near_duplicate = [*original[:5], *(f"{line} more" for line in original[5:])]
    footer = f"{make_random_text(30, 30)}\n{make_random_text(31, 30)}"
    rows = [
        *[
            (
                n,
                "\n".join([make_random_text(40 + n, 80), *benchmark_lines])
                + f" {make_random_text(50 + n, 80)}",
            )
            for n in (1, 2)
        ],
        *[(3, "\n".join(original)), (4, "\n".join(near_duplicate))],
        *[
            (5, f"{make_random_text(5, 90)}\n{footer}"),
            (6, f"{make_random_text(6, 50)}\n{footer}"),
            (7, f"{make_random_text(7, 49)}\n{footer}"),
        ],
        (8, f"{make_random_text(8, 2000)}\n{footer}"),
    ]
    corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, rows, [" ".join(benchmark_lines)]),
        str(tmp_path / "out"),
    )

    outputs = [
        pq.read_table(tmp_path / "out" / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[1:]
    ]
    retained_ids = [sorted(set(output["doc_id"].to_pylist())) for output in outputs]
    assert retained_ids == [
        [1, 2, 3, 4, 5, 6, 8],
        [1, 2, 3, 5, 6, 8],
        [3, 5, 6, 8],
        [3, 5, 6, 8],
    ]


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
