"""Sample documents to match a target corpus using DSIR importance resampling (Xie et al., 2023).

1. A text's *features* are its word n-grams, hashed into buckets with CRC-32. The text is normalized to words separated
   by single spaces and scanned once to compute prefix CRCs. Each n-gram's CRC is then derived from two prefix CRCs.
2. Spark counts features per bucket across all documents and the full target corpus. A bucket's *log ratio* is the log
   of its target probability over its source probability, both with add-one smoothing. A document's *weight* is the sum
   of its features' log ratios.
3. Gumbel noise is added to the weights and the top scores are selected, which is equivalent to sampling without
   replacement in proportion to the likelihood ratios.

Log ratios and noise are fixed-point integers (thousandths), so sums do not depend on row order. Texts are read once for
the counts and once for the weights, and are not shuffled. Only one log ratio per bucket passes through the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    crc32,
    desc,
    floor,
    lit,
    log,
    sha2,
    struct,
    substring,
    when,
)

from firmweave.llm.arrays import bounded_batches, text_bytes
from firmweave.llm.prefix_crc import compute_prefix_crcs, compute_substring_crcs
from firmweave.operators.skew import skew_join, with_position
from firmweave.settings import ensure_checkpoint_dir

BATCH_BYTES = 1 << 20
# The log-ratio table is serialized with each task and takes 32 MB at this limit.
MAX_BUCKETS = 1 << 22
SPACE = ord(" ")
# Byte lookup table that lowercases A-Z and maps non-alphanumeric ASCII to a space.
BYTE_NORMALIZATION_TABLE = np.frombuffer(
    b"".join(
        bytes([code]).lower() if code > 127 or chr(code).isalnum() else b" "
        for code in range(256)
    ),
    np.uint8,
)


@dataclass(frozen=True)
class Features:
    """Word n-grams of length ``min_words`` to ``max_words``, hashed into ``buckets``. Every occurrence is counted."""

    min_words: int = 1
    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.min_words <= self.max_words and 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"Features need at least one word, and from 1 to {MAX_BUCKETS} buckets."
            )

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word count of each text, and the row index and hash bucket of each n-gram."""
        normalized, word_ends, n_words = normalise(texts)
        word_starts = np.append(0, word_ends[:-1] + 1)
        word_rows = np.repeat(np.arange(len(texts)), n_words)
        prefix_crcs = compute_prefix_crcs(normalized)
        rows, crcs = [], []
        for end_offset in range(self.min_words - 1, self.max_words):
            end_rows = word_rows[end_offset:]
            ngram_starts = np.flatnonzero(word_rows[: len(end_rows)] == end_rows)
            rows.append(word_rows[ngram_starts])
            crcs.append(
                compute_substring_crcs(
                    prefix_crcs,
                    word_starts[ngram_starts],
                    word_ends[ngram_starts + end_offset],
                )
            )
        return (
            n_words,
            np.concatenate(rows),
            np.concatenate(crcs) % np.uint32(self.buckets),
        )


UNIGRAM_FEATURES = Features()


def target_importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weight and score against the benchmark, and its rank if it is in the 10% sample."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return draw(compute_importance_weights(documents, benchmark)).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def compute_importance_weights(
    documents: DataFrame, target: DataFrame, features: Features = UNIGRAM_FEATURES
) -> DataFrame:
    """Return ``doc_id``, ``text_crc``, ``n_words``, ``n_features`` and ``weight`` (in thousandths) per input row.

    A word is a sequence of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. Null and empty
    texts have no features and a weight of 0. Very long texts are not truncated and need about 30 times their size in
    memory. Neither corpus is deduplicated. An empty target gives a uniform target distribution over the buckets.
    Null ids are preserved, and other columns are ignored.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        target: Rows with ``text`` that represent the target distribution.
        features: N-gram range and number of hash buckets.
    """
    compute_weights = partial(
        _compute_text_weights,
        features=features,
        gains=compute_bucket_log_ratios(documents, target, features),
    )
    texts = documents.select(
        col("doc_id").cast("bigint"), crc32("text").alias("text_crc"), "text"
    )
    return texts.mapInArrow(
        compute_weights,
        "doc_id bigint, text_crc bigint, n_words bigint, n_features bigint, weight bigint",
    )


def draw(
    weights: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Apply Gumbel top-k sampling, adding a ``score`` and a 1-based ``rank`` that is null for unsampled rows.

    The noise depends only on the seed and id, with a null id treated as an empty string. Ties are broken by ascending
    id, nulls last. Duplicate rows get consecutive ranks. The sample size is rounded down, so it may be 0 for small inputs.

    Args:
        weights: Output of :func:`compute_importance_weights`.
        percent: Percentage of eligible rows to sample.
        min_words: Minimum word count for a row to be eligible. Shorter texts have near-zero weights regardless of content.
        seed: Seed for the Gumbel noise.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, not {percent}")
    ensure_checkpoint_dir(weights.sparkSession)

    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = weights.withColumn(
        "score", col("weight") + floor(-1000 * log(-log(uniform)))
    ).checkpoint()

    is_eligible = col("n_words") >= min_words
    sample_size = percent * scored.filter(is_eligible).count() // 100
    ranked = with_position(
        scored, [~is_eligible, desc("score"), asc_nulls_last("doc_id"), "text_crc"]
    )
    return ranked.withColumn(
        "rank", when(col("position") <= sample_size, col("position"))
    ).drop("position")


def select_sampled_documents(documents: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the documents sampled by :func:`draw`, with all columns. All duplicates of a sampled row are included."""
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"), crc32("text").alias("text_crc")
    )
    sampled_keys = (
        ranked.filter(col("rank").isNotNull())
        .select(struct("doc_id", "text_crc").alias("key"))
        .distinct()
    )
    keyed_documents = documents.select(
        join_key.alias("key"), struct("*").alias("document")
    )
    return skew_join(keyed_documents, sampled_keys, "key", "left_semi").select(
        "document.*"
    )


def compute_bucket_log_ratios(
    documents: DataFrame, target: DataFrame, features: Features
) -> np.ndarray:
    """Return each bucket's log ratio of smoothed target probability to smoothed source probability, in thousandths."""
    smoothed_counts = []
    for corpus in (documents, target):
        partial_counts = corpus.select("text").mapInArrow(
            partial(_count_buckets, features=features), "bucket int, n long"
        )
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.ones(features.buckets, np.int64)
        counts[totals["bucket"].to_numpy()] += totals["n"].to_numpy()
        smoothed_counts.append(counts)
    source_counts, target_counts = smoothed_counts
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    return np.floor(1000 * np.log(ratios)).astype(np.int64)


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized bytes (one space after each word), word end offsets and per-text word counts."""
    data, text_offsets = text_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )
    data = BYTE_NORMALIZATION_TABLE.take(data)
    is_word_byte = data != SPACE
    is_word_end = ~is_word_byte & np.roll(is_word_byte, 1)
    normalized = data[is_word_byte | is_word_end]
    return (
        normalized,
        np.flatnonzero(normalized == SPACE),
        np.add.reduceat(is_word_end, text_offsets[:-1], dtype=np.int64),
    )


def _count_buckets(
    batches: Iterator[pa.RecordBatch], features: Features
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(features.buckets, np.int64)
    for batch in bounded_batches(batches, BATCH_BYTES):
        _, _, buckets = features.of_texts(batch["text"])
        counts += np.bincount(buckets, minlength=features.buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets.astype(np.int32), "n": counts[nonempty_buckets]}
    )


def _compute_text_weights(
    batches: Iterator[pa.RecordBatch], features: Features, gains: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, BATCH_BYTES):
        n_words, rows, buckets = features.of_texts(batch["text"])
        weights = np.zeros(batch.num_rows, np.int64)
        np.add.at(weights, rows, gains.take(buckets))
        metrics = {
            "n_words": n_words,
            "n_features": np.bincount(rows, minlength=batch.num_rows),
            "weight": weights,
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text_crc": batch["text_crc"], **metrics}
        )
