"""Remove passages that also occur in an earlier document by counting Rabin-Karp hashes of word windows.

1. Each sliding window of words gets two independent Rabin-Karp hashes, truncated to 96 bits in total. For 100 TB of
   text, the probability of any hash collision is about one in a thousand.
2. For each window, Spark counts its occurrences in documents with a smaller id.
3. Each document's duplicate windows are merged into maximal intervals, which are removed from its text.

Only hashes and positions are shuffled for the count. The texts are shuffled once, to join with their intervals. Windows
are deduplicated within each batch before counting, so neither a passage shared by many documents nor a phrase repeated
many times in one text causes skew.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    crc32,
    flatten,
    lit,
    rank,
    regexp_replace,
    sha2,
    trim,
)

from firmweave.llm.arrays import (
    bounded_batches,
    expand_counts,
    merge_intervals,
    mix_hash,
    rabin_karp,
    split_words,
)
from firmweave.llm.staging import checkpoint_and_free_shuffles

BATCH_BYTES = 4 << 20

# Keep only the high 32 bits of the second hash. The column order keeps each row's incompressible bytes contiguous,
# which reduces the shuffle size.
SECOND_HASH_MASK = 0xFFFFFFFF00000000
WINDOW_SCHEMA = "second_hash bigint, hash bigint, start int, doc_id bigint, text_crc bigint, in_batch tinyint"
# A window's status within its batch: not a known duplicate, found in an earlier document, or repeated in its own text.
ALONE, SEEN_EARLIER, ECHOED = range(3)
DEDUPED_DOCUMENT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, span_starts array<int>, span_ends array<int>, text string"

# DuckDB SQL equivalent of ``word_window_dedup`` that compares the words directly instead of their hashes.
REMAINING_WORDS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS content
    FROM words
), judged AS (
    SELECT *, place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def word_window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word windows and return each document's word counts and a digest of its remaining words."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_windows(documents).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def remove_repeated_windows(
    documents: DataFrame, window_words: int = 13, passes: int = 2
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed``, the removed half-open word ranges as ``span_starts`` and ``span_ends``, and the
    remaining ``text``, with its original line breaks and spacing.

    A null text is treated as empty. Rows with a null ``doc_id`` are excluded from matching and keep their text. Rows
    with the same id are not deduplicated against each other, so duplicate rows get the same result. Long texts are not
    truncated, empty input produces no rows, and extra columns are ignored.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        window_words: Minimum length, in words, of a duplicate passage to remove.
        passes: Number of independent hash partitions to count sequentially. Executors need disk space of about four
            times the text size divided by this value. Does not affect the result.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be positive, not {window_words}")
    text = coalesce("text", lit(""))
    texts = documents.select(
        col("doc_id").cast("bigint"), crc32(text).alias("text_crc"), text.alias("text")
    )

    earlier_occurrences = (
        rank().over(Window.partitionBy("hash", "second_hash").orderBy("doc_id")) - 1
    )
    pass_results = [
        checkpoint_and_free_shuffles(
            texts.filter(col("doc_id").isNotNull())
            .mapInArrow(
                partial(_hashed_windows, width=window_words, part=part, parts=passes),
                WINDOW_SCHEMA,
            )
            .withColumn("earlier_occurrences", earlier_occurrences)
            .filter(
                (col("in_batch") == SEEN_EARLIER) | (col("earlier_occurrences") > 0)
            )
            .repartition("doc_id", "text_crc")
            .groupBy("doc_id", "text_crc")
            .agg(
                collect_list("start").alias("starts"),
                bool_or(col("in_batch") == ECHOED).alias("has_echoes"),
            )
        )
        for part in range(passes)
    ]
    duplicate_windows = (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy("doc_id", "text_crc")
        .agg(
            flatten(collect_list("starts")).alias("starts"),
            bool_or("has_echoes").alias("has_echoes"),
        )
    )
    return texts.join(duplicate_windows, ["doc_id", "text_crc"], "left").mapInArrow(
        partial(_remove_duplicate_spans, width=window_words), DEDUPED_DOCUMENT_SCHEMA
    )


def _window_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both hashes of every ``width``-word window in the concatenated texts, and the word count of each text."""
    vocabulary, word_ids, word_counts = split_words(texts)
    vocabulary_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, vocabulary_bytes)), "<u8"
    )
    return (
        rabin_karp(word_hashes[::2][word_ids], width),
        rabin_karp(word_hashes[1::2][word_ids], width),
        word_counts,
    )


def _hashed_windows(
    batches: Iterator[pa.RecordBatch], width: int, part: int, parts: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window in hash partition ``part``, skipping repeats within the same text."""
    for batch in bounded_batches(batches, BATCH_BYTES):
        hashes, second_hashes, word_counts = _window_hashes(batch["text"], width)
        row_idx, starts = (
            values[: len(hashes)] for values in expand_counts(word_counts)
        )
        selected = np.flatnonzero(
            (starts + width <= word_counts[row_idx]) & ((hashes >> 32) % parts == part)
        )
        if not len(selected):
            continue
        hashes, second_hashes, row_idx = (
            hashes[selected],
            second_hashes[selected] & SECOND_HASH_MASK,
            row_idx[selected],
        )
        doc_ids = batch["doc_id"].to_numpy()[row_idx]
        text_crcs = batch["text_crc"].to_numpy()[row_idx]

        # Find duplicate windows within the batch and map each to its first occurrence in the earliest document.
        order = np.argsort(hashes)
        matches_next = np.diff(hashes[order]) == 0
        dup_idx = order[np.append(matches_next, False) | np.append(False, matches_next)]
        dup_idx = dup_idx[
            np.lexsort(
                [dup_idx, doc_ids[dup_idx], second_hashes[dup_idx], hashes[dup_idx]]
            )
        ]
        is_first = np.ones(len(dup_idx), bool)
        is_first[1:] = (np.diff(hashes[dup_idx]) != 0) | (
            np.diff(second_hashes[dup_idx]) != 0
        )
        first_idx = dup_idx[is_first][np.cumsum(is_first) - 1]

        # Occurrences in later documents are known duplicates and need no count, so salt them to avoid skew.
        # Repeats within the same text are dropped here and inherit the result of their first occurrence.
        is_later = doc_ids[dup_idx] > doc_ids[first_idx]
        is_repeat = ~is_first & ~is_later & (text_crcs[dup_idx] == text_crcs[first_idx])
        status = np.full(len(hashes), ALONE, np.int8)
        emit_mask = np.ones(len(hashes), bool)
        later_idx = dup_idx[is_later]
        (
            status[later_idx],
            status[first_idx[is_repeat]],
            emit_mask[dup_idx[is_repeat]],
        ) = (SEEN_EARLIER, ECHOED, False)
        hashes[later_idx] = mix_hash(
            hashes[later_idx] + doc_ids[later_idx].view(np.uint64)
        )

        yield pa.record_batch(
            {
                "second_hash": second_hashes.view(np.int64),
                "hash": hashes.view(np.int64),
                "start": starts[selected].astype(np.int32),
                "doc_id": doc_ids,
                "text_crc": text_crcs,
                "in_batch": status,
            }
        ).filter(emit_mask)


def _find_matching_windows(
    text: pa.Array, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the start positions of all windows in a single text that match a window at one of ``starts``."""
    hashes, second_hashes, _ = _window_hashes(text, width)
    return np.flatnonzero(
        np.isin(hashes, hashes[starts]) & np.isin(second_hashes, second_hashes[starts])
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Merge each document's duplicate windows into spans and remove them along with their trailing whitespace."""
    for batch in bounded_batches(batches, BATCH_BYTES):
        n_words, span_starts, span_ends, deduped_texts = [], [], [], []
        has_internal_repeats = batch["has_echoes"].to_pylist()
        for row_idx, (text, dup_starts) in enumerate(
            zip(batch["text"].cast(pa.binary()).to_pylist(), batch["starts"])
        ):
            data = np.frombuffer(b" " + text, np.uint8)
            is_space = (data == 32) | ((9 <= data) & (data <= 13))
            word_offsets = np.append(
                np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text)
            )

            starts = ends = np.empty(0, np.int32)
            if dup_starts.is_valid:
                starts = dup_starts.values.to_numpy()
                if has_internal_repeats[row_idx]:
                    starts = _find_matching_windows(
                        batch["text"].take([row_idx]), starts, width
                    ).astype(np.int32)
                starts, ends = merge_intervals(starts, starts + width)
                text = b"".join(
                    text[a:b]
                    for a, b in zip(
                        [0, *word_offsets[ends]], [*word_offsets[starts], len(text)]
                    )
                )
            n_words.append(len(word_offsets) - 1)
            span_starts.append(starts)
            span_ends.append(ends)
            deduped_texts.append(text)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(
                    [(b - a).sum() for a, b in zip(span_starts, span_ends)], pa.int64()
                ),
                "span_starts": pa.array(span_starts, pa.list_(pa.int32())),
                "span_ends": pa.array(span_ends, pa.list_(pa.int32())),
                "text": pa.array(deduped_texts, pa.string()),
            }
        )
