"""Deduplicate long byte substrings across a corpus with a distributed suffix array, keeping the first occurrence.

A *window* is a substring of ``min_bytes`` bytes within one document. Sorting one suffix per byte would shuffle 100
times the corpus size, so the suffix array is sparse: it only holds suffixes that start at *anchors*. A window's anchor
is its minimizer, the position of the n-gram with the lowest hash. This depends only on the window's content, so
identical windows have their anchors at the same offset and no duplicate is missed, while about 40 adjacent windows
share one suffix.

1. Emit one row per anchor with its suffix and preceding bytes, limited to the extent of its windows.
2. Range-partition the suffixes into buckets by their leading bytes, using sampled boundaries. The suffix position is
   part of the partition key to avoid skew: a passage shared by a third of the corpus is spread over many buckets.
3. Sort each bucket with multikey quicksort, and find identical windows from the longest common prefix (LCP) of
   adjacent suffixes.
4. Compare windows across buckets if they could have a duplicate beyond their bucket's first or last suffix.
5. Merge each document's duplicate windows into spans and remove them from its text.

Hashes are only used to select anchors. Duplicates are always confirmed by exact byte comparison.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    crc32,
    length,
    lit,
    rank,
    sha2,
)

from firmweave.llm.arrays import (
    GOLDEN_RATIO,
    bounded_batches,
    expand_counts,
    merge_intervals,
)
from firmweave.llm.staging import checkpoint_and_free_shuffles

# Number of windows scanned at a time. Bounds memory usage regardless of text length.
SCAN_WINDOWS = 1 << 17
BATCH_BYTES = 4 << 20

# ``opening`` holds the suffix's leading bytes as an integer. It preserves sort order and is much cheaper to compare.
SUFFIX_SCHEMA = "opening int, suffix binary, before binary, doc_id bigint, text_crc bigint, position int, echoes int"
MATCH_SCHEMA = "doc_id bigint, text_crc bigint, start int, end int, open_window binary"
DEDUPED_DOCUMENT_SCHEMA = "doc_id bigint, n_bytes bigint, span_starts array<int>, span_ends array<int>, kept binary"


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return each document's removal stats and remaining-text SHA-256."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_bytes(documents).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        F.size("span_starts").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 100,
    passes: int = 2,
    bucket_bytes: int = 6 << 20,
) -> DataFrame:
    """Remove every byte covered by a window that also occurs under a smaller ``doc_id`` or earlier in the same text.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the removed half-open byte ranges as ``span_starts`` and
    ``span_ends``, and the remaining bytes as ``kept``. ``kept`` is binary, as a span can end inside a UTF-8 character.

    Null text is treated as empty. Rows with a null ``doc_id`` are excluded from matching and keep their text. Duplicate
    rows all get the same result, and different texts with the same id are ordered by checksum. Very long texts are
    searched in full, empty input returns no rows, and other columns are ignored.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        min_bytes: Minimum length of a duplicate substring to remove. Must be at least 8.
        passes: Number of sequential passes, each sorting an independent subset of the suffixes. Executor disk usage is
            about three times the text size divided by this value. Does not affect the result.
        bucket_bytes: Bytes of input text represented by the suffixes in one bucket. A task needs about 30 times this
            much memory. Does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError(f"min_bytes must be at least 8, not {min_bytes}")
    text = coalesce("text", lit("")).cast("binary")
    texts = documents.select(
        col("doc_id").cast("bigint"), crc32(text).alias("text_crc"), text.alias("text")
    )
    texts_with_id = texts.filter(col("doc_id").isNotNull())

    total_bytes = texts_with_id.agg(F.sum(length("text"))).first()[0] or 0
    n_buckets = max(
        math.ceil(total_bytes / passes / bucket_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    matches_per_pass = [
        checkpoint_and_free_shuffles(
            texts_with_id.mapInArrow(
                partial(
                    _anchored_suffixes, min_bytes=min_bytes, part=part, parts=passes
                ),
                SUFFIX_SCHEMA,
            )
            .repartitionByRange(n_buckets, "opening", "suffix", "doc_id", "position")
            .mapInArrow(partial(_search_bucket, min_bytes=min_bytes), MATCH_SCHEMA)
        )
        for part in range(passes)
    ]
    matches = reduce(DataFrame.unionByName, matches_per_pass)

    # Each bucket emits only its first occurrence of an unresolved window, so group size is bounded by the bucket count.
    occurrence_spec = Window.partitionBy("open_window").orderBy(
        "doc_id", "text_crc", "start"
    )
    cross_bucket_matches = (
        matches.filter(col("open_window").isNotNull())
        .withColumn("occurrence", rank().over(occurrence_spec))
        .filter(col("occurrence") > 1)
        .drop("occurrence")
    )
    duplicates = (
        matches.filter(col("open_window").isNull())
        .unionByName(cross_bucket_matches)
        .repartition("doc_id", "text_crc")
        .groupBy("doc_id", "text_crc")
        .agg(collect_list("start").alias("starts"), collect_list("end").alias("ends"))
    )
    return texts.join(duplicates, ["doc_id", "text_crc"], "left").mapInArrow(
        _remove_spans, DEDUPED_DOCUMENT_SCHEMA
    )


# Suffix selection


def _anchor_bytes(min_bytes: int) -> int:
    """Return the anchor n-gram size: long enough to be rare, short enough to give each window many candidates."""
    return 8 * max(1, min(3, min_bytes // 32))


def _anchored_suffixes(
    batches: Iterator[pa.RecordBatch], min_bytes: int, part: int, parts: int
) -> Iterator[pa.RecordBatch]:
    """Yield one suffix row per anchor in hash partition ``part`` of ``parts``."""
    for batch in bounded_batches(batches, BATCH_BYTES):
        texts = batch["text"].to_pylist()
        data, offsets = b"".join(texts), np.cumsum([0, *map(len, texts)])
        for scan_start in range(0, len(data) - min_bytes + 1, SCAN_WINDOWS):
            hashes, *positions = _find_anchors(
                data[scan_start : scan_start + SCAN_WINDOWS + min_bytes - 1], min_bytes
            )
            anchor, first, last = (scan_start + position for position in positions)

            # Exclude windows that extend beyond the anchor's document.
            row = np.searchsorted(offsets, anchor, "right") - 1
            first, last = np.maximum(first, offsets[row]), np.minimum(
                last, offsets[row + 1] - min_bytes
            )
            selected = (first <= last) & (hashes % parts == part)
            if not selected.any():
                continue
            row, anchor, first, last = (
                row[selected],
                anchor[selected],
                first[selected],
                last[selected],
            )
            suffix = pa.array(
                [
                    data[a:b]
                    for a, b in zip(anchor.tolist(), (last + min_bytes).tolist())
                ],
                pa.binary(),
            )
            before = pa.array(
                [data[a:b] for a, b in zip(first.tolist(), anchor.tolist())],
                pa.binary(),
            )

            # Text with a short period repeats the same anchor in every period. Run-length encode these anchors: keep
            # the first, and store the number of duplicate windows that follow its own in ``echoes``.
            same_context = pc.and_(
                pc.equal(suffix[1:], suffix[:-1]), pc.equal(before[1:], before[:-1])
            )
            continues_run = same_context.to_numpy(zero_copy_only=False) & (
                first[1:] == last[:-1] + 1
            )
            run_starts = np.flatnonzero(np.append(True, ~continues_run))
            repeat_counts = (
                last[np.append(run_starts[1:], len(last)) - 1] - last[run_starts]
            )
            sort_prefixes = (
                np.ndarray(len(data) - 3, ">u4", data, strides=(1,))[anchor[run_starts]]
                >> 1
            )
            yield pa.record_batch(
                {
                    "opening": sort_prefixes.astype(np.int32),
                    "suffix": suffix.take(run_starts),
                    "before": before.take(run_starts),
                    "doc_id": batch["doc_id"].take(row[run_starts]),
                    "text_crc": batch["text_crc"].take(row[run_starts]),
                    "position": (anchor - offsets[row])[run_starts].astype(np.int32),
                    "echoes": repeat_counts.astype(np.int32),
                }
            )


def _find_anchors(
    data: bytes, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's hash and position, and the start offsets of the first and last windows that use it."""
    ngram_bytes = _anchor_bytes(min_bytes)
    n_positions = len(data) - ngram_bytes + 1
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    minimizers = np.zeros(n_positions, np.uint64)
    for offset in range(0, ngram_bytes, 8):
        minimizers += words[offset : offset + n_positions]
        minimizers *= GOLDEN_RATIO

    # Pack the position into the low 32 bits so the sliding minimum breaks hash ties by leftmost position.
    minimizers &= 0xFFFFFFFF00000000
    minimizers |= np.arange(n_positions, dtype=np.uint64)
    n_covered = 1
    n_candidates = min_bytes - ngram_bytes + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step

    first = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
    last = np.append(first[1:], len(minimizers)) - 1
    return (
        minimizers[first] >> 32,
        (minimizers[first] & 0xFFFFFFFF).astype(np.int64),
        first,
        last,
    )


# Per-bucket sorting and duplicate detection


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically (Bentley and Sedgewick, 1997).

    Each range of rows is partitioned three ways around a pivot in one column, and only the rows equal to the pivot
    advance to the next column. Instead of recursing, each iteration partitions all unsorted ranges at once.
    """
    n_rows, n_columns = keys.shape
    flat_keys = keys.ravel()
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([n_rows])
    columns = np.array([0])
    while (is_unsorted := (sizes > 1) & (columns < n_columns)).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        columns = columns[is_unsorted]
        range_offsets = np.cumsum(sizes) - sizes
        range_ids, index_in_range = expand_counts(sizes)
        rows = order[starts[range_ids] + index_in_range]
        values = flat_keys[rows * n_columns + columns[range_ids]]
        pivots = values[range_offsets + rng.integers(sizes)][range_ids]

        split_starts, split_sizes = [], []
        for mask in (values < pivots, values == pivots, values > pivots):
            indices = np.flatnonzero(mask)
            parent_ranges = range_ids[indices]
            size = np.bincount(parent_ranges, minlength=len(starts))
            order[
                (starts - np.cumsum(size) + size)[parent_ranges]
                + np.arange(len(indices))
            ] = rows[indices]
            split_starts.append(starts)
            split_sizes.append(size)
            starts = starts + size
        starts = np.concatenate(split_starts)
        sizes = np.concatenate(split_sizes)
        columns = np.concatenate([columns, columns + 1, columns])
    return order


def _sort_strings(
    strings: pa.ChunkedArray, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices of the zero-padded byte strings and each sorted string's LCP with its predecessor."""
    width = (max_bytes // 8 + 1) * 8
    padded = np.zeros((len(strings), width), np.uint8)
    row_offset = 0
    for chunk in strings.chunks:
        offsets = np.frombuffer(chunk.buffers()[1], np.int32)[
            chunk.offset : chunk.offset + len(chunk) + 1
        ]
        data = np.append(
            np.frombuffer(chunk.buffers()[2] or b"", np.uint8),
            np.zeros(width, np.uint8),
        )
        in_bounds = np.arange(width, dtype=np.int32) < np.diff(offsets)[:, None]
        padded[row_offset : row_offset + len(chunk)] = (
            sliding_window_view(data, width)[offsets[:-1]] * in_bounds
        )
        row_offset += len(chunk)

    order = multikey_quicksort(padded.view(">u8").astype(np.uint64))
    padded = padded[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    return order, np.append(0, mismatches.argmax(axis=1))


def _search_bucket(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within this bucket and the unresolved windows that need a cross-bucket comparison."""
    input_batches = list(batches)
    if not input_batches:
        return
    bucket = pa.Table.from_batches(input_batches)

    def build_matches(
        rows: pa.Table,
        start: np.ndarray,
        end: np.ndarray,
        windows: list[bytes] | None = None,
    ) -> list:
        position = rows["position"].to_numpy()
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "text_crc": rows["text_crc"],
                "start": (position + start).astype(np.int32),
                "end": (position + end).astype(np.int32),
                "open_window": (
                    pa.array(windows, pa.binary())
                    if windows
                    else pa.nulls(len(rows), pa.binary())
                ),
            }
        ).to_batches()

    runs = bucket.filter(pc.greater(bucket["echoes"], 0))
    suffix_lengths = pc.binary_length(runs["suffix"]).to_numpy()
    yield from build_matches(
        runs, suffix_lengths - min_bytes + 1, suffix_lengths + runs["echoes"].to_numpy()
    )

    # A suffix's LCP with any suffix in another bucket is at most its LCP with this bucket's first or last suffix.
    order, lcp = _sort_strings(bucket["suffix"].cast(pa.binary()), min_bytes)
    lcp_with_first = np.minimum.accumulate(np.append(min_bytes, lcp[1:]))
    lcp_with_last = np.minimum.accumulate(np.append(min_bytes, lcp[:0:-1]))[::-1]
    boundary_lcp = np.maximum(lcp_with_first, lcp_with_last)

    # Most suffixes don't even share their anchor n-gram with a neighbour. Sort the rest by reversed ``before`` as well.
    is_candidate = np.maximum.reduce(
        [lcp, np.append(lcp[1:], 0), boundary_lcp]
    ) >= _anchor_bytes(min_bytes)
    rows = bucket.take(order[is_candidate])
    lcp = lcp[is_candidate]
    boundary_lcp = boundary_lcp[is_candidate]
    backward_order, backward_lcp = _sort_strings(
        pc.binary_reverse(rows["before"]).cast(pa.binary()), min_bytes
    )
    backward_rank = np.argsort(backward_order)

    # Dense-rank the anchors in corpus order. Duplicate input rows get the same rank, so neither counts as earlier.
    corpus_keys = np.stack(
        [rows[name].to_numpy() for name in ("position", "text_crc", "doc_id")]
    )
    corpus_order = np.lexsort(corpus_keys)
    corpus_rank = np.cumsum(
        np.append(False, np.diff(corpus_keys[:, corpus_order]).any(axis=0))
    )
    min_lookback = min_bytes - pc.binary_length(rows["suffix"]).to_numpy()[corpus_order]
    max_lookback = pc.binary_length(rows["before"]).to_numpy()[corpus_order]

    # Two windows that start ``lookback`` bytes before their anchors match if the LCPs in both directions cover them.
    span_start = np.zeros(len(rows), int)
    span_end = np.zeros(len(rows), int)
    unresolved_indices = []
    for lookback in range(max_lookback.max() + 1):
        eligible = np.flatnonzero(
            (min_lookback <= lookback) & (lookback <= max_lookback)
        )
        indices, ranks = corpus_order[eligible], corpus_rank[eligible]
        content_key = np.cumsum(lcp < min_bytes - lookback)[indices] * (len(rows) + 1)
        content_key += np.cumsum(backward_lcp < lookback)[backward_rank[indices]]
        _, first_seen, group_ids = np.unique(
            content_key, return_index=True, return_inverse=True
        )

        duplicates = indices[ranks > ranks[first_seen][group_ids]]
        span_start[duplicates] = -lookback
        span_end[duplicates] = np.maximum(span_end[duplicates], min_bytes - lookback)
        unresolved_indices.append(
            indices[first_seen][
                boundary_lcp[indices[first_seen]] >= min_bytes - lookback
            ]
        )

    match_indices = np.flatnonzero(span_end)
    yield from build_matches(
        rows.take(match_indices), span_start[match_indices], span_end[match_indices]
    )

    lookbacks, _ = expand_counts(
        np.array([len(indices) for indices in unresolved_indices])
    )
    unresolved = rows.take(np.concatenate(unresolved_indices))
    contexts = zip(
        unresolved["before"].to_pylist(),
        unresolved["suffix"].to_pylist(),
        lookbacks.tolist(),
    )
    windows = [
        before[len(before) - n :] + suffix[: min_bytes - n]
        for before, suffix, n in contexts
    ]
    yield from build_matches(unresolved, -lookbacks, min_bytes - lookbacks, windows)


# Span removal


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, BATCH_BYTES):
        span_starts, span_ends, deduped_texts = [], [], []
        for text, starts, ends in zip(
            batch["text"].to_pylist(), batch["starts"], batch["ends"]
        ):
            if starts.is_valid:
                starts, ends = merge_intervals(
                    starts.values.to_numpy(), ends.values.to_numpy()
                )
            else:
                starts = ends = np.empty(0, np.int32)
            span_starts.append(starts)
            span_ends.append(ends)
            deduped_texts.append(
                b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "span_starts": pa.array(span_starts, pa.list_(pa.int32())),
                "span_ends": pa.array(span_ends, pa.list_(pa.int32())),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )
