"""Test WARC and token store round trips, and that batch packing includes each token exactly once."""

import hashlib
import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from firmweave.llm import packing, token_store, tokenizing, warc
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_random_text,
    run_duckdb_query,
)
from tests.support import assert_same_rows

PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "digest": pa.int32(),
    }
)


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
        )
    )


def html(seed: int) -> str:
    return f"<html><body><nav>{make_random_text(0, 80)}</nav><p>{make_random_text(seed, 30)}</p></body></html>"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    rows = [(n, f"https://site.example/{n}", html(n)) for n in range(100, 400)]
    rows += [(n, "https://copy.example/", html(100)) for n in (7, 5, None)]
    rows += [
        (10, None, None),
        (11, "", ""),
        (12, "https://a.example/é b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\0"),
    ]
    rows += [(n, None, "é" * 49 + "a") for n in (20, 21)] + [
        (n, None, "é" * 50) for n in (22, 23)
    ]
    rows += (
        [(30, None, html(30))] * 2
        + [(None, None, html(31))] * 2
        + [(0, None, make_random_text(1, 200_000))]
    )
    output_dir = tmp_path_factory.mktemp("archive")
    warc.write_archives(make_pages_df(spark, rows), str(output_dir), file_bytes=40_000)
    return rows, output_dir


def test_archive_round_trip_stores_duplicates_as_revisit_records(spark, archive):
    rows, output_dir = archive
    expected = []
    for page_id, _, text in rows:
        payload = (text or "").encode()
        original_id = {html(100): 5, "é" * 50: 22}.get(text, page_id)
        record = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        expected.append(
            (
                page_id,
                *record[:2],
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record[2],
            )
        )
    assert sort_rows(
        warc.read_archives(spark, str(output_dir)).drop("url").collect()
    ) == sort_rows(expected)


def test_index_entries_point_to_single_frames_compressed_with_embedded_dictionary(
    archive,
):
    rows, output_dir = archive
    index = pq.read_table(output_dir / "index.parquet").to_pylist()
    files = {
        path.name: path.read_bytes() for path in (output_dir / "archives").iterdir()
    }
    assert (
        len(index) == len(rows)
        and len(files) > 1
        and files.keys() == {entry["file"] for entry in index}
    )

    size_ratios = []
    for entry in index:
        content = files[entry["file"]]
        magic, length = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + length])
        )
        frame = content[entry["offset"] :][: entry["length"]]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry['record_type']}\r\n".encode()
        )
        size_ratios.append(len(frame) / len(zstandard.compress(record)))
    assert np.median(size_ratios) < 0.5


def test_archive_write_is_idempotent_on_task_retry(spark, tmp_path, monkeypatch):
    payloads = [html(n).encode() for n in range(60)]
    pages = [
        {
            "page_id": n,
            "url": None,
            "payload": payload,
            "digest": hashlib.sha256(payload).hexdigest(),
            "original": None,
        }
        for n, payload in enumerate(payloads)
    ]

    def yield_batch_then_fail():
        yield pa.RecordBatch.from_pylist(pages[:33])
        raise OSError("lost")

    monkeypatch.setattr(
        warc.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    write = partial(
        warc._write_files,
        archive_dir=str(tmp_path),
        dictionary=b"",
        date="2025",
        file_bytes=5_000,
    )
    with pytest.raises(OSError, match="lost"):
        list(write(yield_batch_then_fail()))
    list(write([pa.RecordBatch.from_pylist(pages)]))
    assert sorted(
        row.page_id for row in warc.read_archives(spark, str(tmp_path)).collect()
    ) == list(range(60))


def test_rejects_corrupted_archive(archive):
    content = min((archive[1] / "archives").iterdir()).read_bytes()
    # Deliberately corrupted: one flipped bit, and a file truncated within its last record.
    for corrupted in (
        content[:-40] + bytes([content[-40] ^ 1]) + content[-39:],
        content[:-40],
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(warc.parse_archive(corrupted))


@pytest.mark.parametrize("n_pages", [0, 1])
def test_writes_archive_with_too_few_pages_to_train_dictionary(
    spark, tmp_path, n_pages
):
    warc.write_archives(
        make_pages_df(spark, [(1, None, "<p>")] * n_pages), str(tmp_path)
    )
    assert (
        warc.read_archives(spark, str(tmp_path)).select("payload").collect()
        == [(b"<p>",)] * n_pages
    )


def test_warc_round_trip_matches_reference_sql(spark, medium_tables):
    expected = run_duckdb_query(medium_tables, "pages", warc.ARCHIVED_PAGES_SQL)
    assert_same_rows(warc.warc_round_trip(spark, medium_tables), expected)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_ids_match_tokenizer(monkeypatch, name, by_word):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    encoder = tokenizing.TextEncoder(tokenizing.read_tokenizer(path))
    parts = [
        *map(chr, range(256)),
        *"́ İΣς東😀",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'LL",
    ]
    parts += ["the", "Word", "ÉTÉ", "ß", " ", " ", " ", ".", ",", "!"] * 30
    rng = random.Random(0)
    assert encoder.by_word == by_word
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 30_000)
    for batch_size in [1] * 50 + [100] * 30:
        texts = [
            "".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(batch_size)
        ]
        for text, packed_ids in zip(texts, encoder.encode(pa.array(texts)).to_pylist()):
            expected = tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(packed_ids, encoder.id_type).tolist() == expected, text


@pytest.mark.parametrize(
    "length, vocabulary",
    [(1, 1), (5_000, 1), (1_024, 2), (1_025, 300), (400_000, 70_000)],
)
def test_block_coder_is_lossless_and_near_entropy_bound(length, vocabulary):
    ids = (np.random.default_rng(0).zipf(1.2, length) % vocabulary).astype(np.uint32)
    counts = np.bincount(ids, minlength=vocabulary)
    coder = token_store.BlockCoder(token_store.scale_frequencies(counts))
    block = coder.encode(ids)
    assert coder.decode(block).tolist() == ids.tolist()
    assert len(block) <= 1.06 * -np.log2(counts[ids] / length).sum() / 8 + 250


def test_block_coder_rejects_corrupted_block_and_mismatched_frequency_table():
    ids = np.random.default_rng(0).integers(50, size=9_000)
    coder = token_store.BlockCoder(token_store.scale_frequencies(np.bincount(ids)))
    block = coder.encode(ids)
    with pytest.raises(ValueError, match="frequencies"):
        token_store.BlockCoder(token_store.scale_frequencies(np.ones(50, int))).decode(
            block
        )
    # Deliberately corrupted: one flipped bit.
    with pytest.raises(ValueError, match="damaged"):
        coder.decode(block[:3_000] + bytes([block[3_000] ^ 1]) + block[3_001:])


def test_token_store_contains_all_documents_in_order(spark, tmp_path):
    rows = [(n * 7 % 200 - 50, make_random_text(n, n % 40)) for n in range(200)]
    rows += [
        (500, None),
        (501, " \n"),
        (None, "no id"),
        (502, "twice"),
        (502, "twice"),
        (502, "other"),
    ]
    rows += [(2**62, "a<|endoftext|>b"), (503, make_random_text(0, 30_000))]
    token_store.write_token_store(
        make_documents_df(spark, rows, range=1, ids="x"),
        str(tmp_path),
        block_bytes=1_500,
    )

    tokenizer = Tokenizer.from_str(tokenizing.read_tokenizer())
    expected = []
    start = 0
    for doc_id, text in sorted(
        rows,
        key=lambda row: (row[0] is None, row[0], zlib.crc32((row[1] or "").encode())),
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert (
        token_store.read_token_store(spark, str(tmp_path)).orderBy("start").collect()
        == expected
    )

    files = sorted((tmp_path / "blocks.parquet").glob("part-*"))
    stored_ids = [
        doc_id
        for file in files
        for ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in ids
    ]
    assert len(files) > 1 and stored_ids == [row[0] for row in expected]


def test_empty_input_produces_empty_store_and_no_batches(spark, tmp_path):
    token_store.write_token_store(make_documents_df(spark, []), str(tmp_path))
    assert token_store.read_token_store(spark, str(tmp_path)).collect() == []
    assert (
        packing.pack_into_batches(
            packing.count_tokens(make_documents_df(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize("buckets", [1, 2, 4, 20])
def test_optimal_boundaries_minimize_padding(buckets):
    rng = random.Random(buckets)
    for _ in range(20):
        histogram = {
            length: rng.choice([1, 2, 50]) for length in rng.sample(range(1, 60), 10)
        }
        lengths = sorted(histogram)
        candidates = [
            (*lower, lengths[-1])
            for lower in combinations(lengths[:-1], min(buckets, 10) - 1)
        ]
        boundaries = packing.optimal_boundaries(histogram, buckets)
        costs = [
            sum(
                n * min(end for end in candidate if end >= length)
                for length, n in histogram.items()
            )
            for candidate in (boundaries, *candidates)
        ]
        assert (
            costs[0] == min(costs)
            and len(boundaries) <= buckets
            and boundaries == sorted(set(boundaries))
        )


def test_batches_are_full_and_contain_each_token_once(spark):
    rng = random.Random(0)
    rows = [(n, 17 if n % 3 == 0 else rng.randint(1, 150)) for n in range(3_000)]
    rows += [(None, 5), (1, 9), (1, 9), (-1, None), (-2, 0), (-3, 64), (-4, 100_000)]
    lengths_df = spark.createDataFrame(
        pa.table([*zip(*rows), [0] * len(rows)], names=["doc_id", "n_tokens", "bucket"])
    )
    plan = packing.pack_into_batches(
        lengths_df, max_length=64, buckets=5, batch_tokens=500
    ).collect()

    segments = [
        (doc_id, offset, min(64, n - offset))
        for doc_id, n in rows
        for offset in range(0, n or 0, 64)
    ]
    assert sort_rows(row[:3] for row in plan) == sort_rows(segments)
    boundaries = packing.optimal_boundaries(
        Counter(segment[2] for segment in segments), 5
    )
    assert all(
        row.padded_length == min(end for end in boundaries if end >= row.n_tokens)
        for row in plan
    )

    batches = defaultdict(list)
    for row in plan:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(
        sorted(slots) == list(range(len(slots))) and len(slots) * n <= 500
        for (_, n), slots in batches.items()
    )
    assert (
        max(
            Counter(
                n for (_, n), slots in batches.items() if len(slots) < 500 // n
            ).values()
        )
        == 1
    )

    repacked_df = packing.pack_into_batches(
        lengths_df.repartition(5), max_length=64, buckets=5, batch_tokens=500
    )
    assert sort_rows(repacked_df.collect()) == sort_rows(plan)


def test_token_counts_include_end_of_document_token(spark):
    counts_df = packing.count_tokens(
        make_documents_df(
            spark, [(1, None), (2, ""), (None, "Hello, world")], n_tokens="x"
        )
    )
    assert dict(counts_df.collect()) == {1: 1, 2: 1, None: 4}


def test_token_store_is_unchanged_when_ranges_exceed_broadcast_limit(
    spark, small_tables, monkeypatch
):
    expected = sorted(token_store.token_store_round_trip(spark, small_tables).collect())
    monkeypatch.setattr(token_store, "MAX_BROADCAST_RANGES", 0)
    assert (
        sorted(token_store.token_store_round_trip(spark, small_tables).collect())
        == expected
    )
