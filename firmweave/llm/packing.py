"""Group documents into training batches, using a few length buckets chosen to minimize padding.

1. Count each document's tokens, and split documents longer than the model's context into multiple sequences.
2. Build a histogram of sequence lengths in Spark. It has at most one row per length, up to the context length.
3. Use dynamic programming to find the bucket boundaries that minimize padding. Each sequence is padded to the upper
   boundary of its bucket.
4. Shuffle each bucket deterministically and split it into batches that fill the token budget. Only the last batch of
   a bucket can be partial.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from firmweave.llm.arrays import bounded_batches
from firmweave.llm.tokenizing import TextEncoder, read_tokenizer
from firmweave.settings import ensure_checkpoint_dir

# Sub-partitions (lanes) per bucket for parallel row numbering, so that no task has to hold an entire bucket.
LANES = 1024
BATCH_BYTES = 4 << 20


def length_bucket_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Split the documents into sequences and return each sequence's batch and slot."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_into_batches(count_tokens(documents, tokenizer_path))


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row, including one end-of-document token. Null texts count as empty."""
    return documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        partial(_count_batch_tokens, definition=read_tokenizer(tokenizer_path)),
        "doc_id bigint, n_tokens bigint",
    )


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in bounded_batches(batches, BATCH_BYTES):
        if encoder is None:
            encoder = TextEncoder(definition)
        packed_bytes = (
            pc.binary_length(encoder.encode(batch["text"])).to_numpy().astype(np.int64)
        )
        n_tokens = packed_bytes // np.dtype(encoder.id_type).itemsize + 1
        yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": n_tokens})


def pack_into_batches(
    token_counts: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Assign every token of every document to exactly one batch slot.

    Returns one row per sequence: ``doc_id``, ``first_token`` (offset in the document), ``n_tokens``, ``bucket``, the
    bucket's ``padded_length``, ``batch_id`` (consecutive from 0), and the ``slot`` within the batch.

    Rows with a null or non-positive token count produce no sequences. Duplicate rows and rows with a null ``doc_id``
    are packed normally. Other columns are ignored. The result is independent of the input partitioning.

    Args:
        token_counts: Rows with ``doc_id`` and ``n_tokens``.
        max_length: Maximum sequence length in tokens.
        buckets: Maximum number of distinct padded lengths.
        batch_tokens: Maximum number of tokens per batch, including padding.
    """
    if buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "Packing needs a bucket, and batches that can hold the longest sequence."
        )
    spark = token_counts.sparkSession
    ensure_checkpoint_dir(spark)

    token_offsets = sequence(lit(0), col("n_tokens") - 1, lit(max_length))
    sequences = (
        token_counts.select("doc_id", col("n_tokens").cast("bigint"))
        .filter(col("n_tokens") > 0)
        .withColumn("first_token", explode(token_offsets))
        .withColumn(
            "n_tokens", least(col("n_tokens") - col("first_token"), lit(max_length))
        )
        .checkpoint()
    )

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, buckets) or [max_length]
    sequences = sequences.withColumns(
        {
            "bucket": size(
                F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
            ),
            "draw": xxhash64("doc_id", "first_token", "n_tokens"),
        }
    ).withColumn("lane", pmod("draw", lit(LANES)))

    # Compute each lane's offset in its bucket and each bucket's first batch id. Collects at most buckets x LANES rows.
    lane_counts = sequences.groupBy("bucket", "lane").count().toArrow()
    bucket = lane_counts["bucket"].to_numpy()
    lane = lane_counts["lane"].to_numpy()
    lane_sizes = np.zeros((len(boundaries), LANES), np.int64)
    lane_sizes[bucket, lane] = lane_counts["count"].to_numpy()
    batch_sizes = batch_tokens // np.array(boundaries)
    batch_counts = -(-lane_sizes.sum(axis=1) // batch_sizes)
    layout = pa.table(
        {
            "bucket": bucket,
            "lane": lane,
            "lane_start": (lane_sizes.cumsum(axis=1) - lane_sizes)[bucket, lane],
            "padded_length": np.array(boundaries)[bucket],
            "batch_size": batch_sizes[bucket],
            "first_batch": (batch_counts.cumsum() - batch_counts)[bucket],
        }
    )

    lane_window = Window.partitionBy("bucket", "lane").orderBy(
        "draw", "doc_id", "first_token"
    )
    return (
        sequences.withColumn("place", row_number().over(lane_window) - 1)
        .join(broadcast(spark.createDataFrame(layout)), ["bucket", "lane"])
        .withColumn("place", col("lane_start") + col("place"))
        .select(
            "doc_id",
            "first_token",
            "n_tokens",
            "bucket",
            "padded_length",
            (col("first_batch") + floor(col("place") / col("batch_size"))).alias(
                "batch_id"
            ),
            (col("place") % col("batch_size")).alias("slot"),
        )
    )


def optimal_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending upper boundaries that minimize total padding.

    ``cost[j]`` is the minimum token count, including padding, for the ``j`` shortest lengths with the buckets used so
    far. Each iteration adds a bucket and finds the best split point for each end length. Ties go to the lower split.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = cumulative_counts * np.array([0, *lengths])
    splits = []
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_cost, split = cost.copy(), [0]
        for end, length in enumerate(lengths, 1):
            totals = (
                prev_cost[:end]
                + (cumulative_counts[end] - cumulative_counts[:end]) * length
            )
            split.append(int(totals.argmin()))
            cost[end] = totals[split[end]]
        splits.append(split)

    ends = [len(lengths)]
    for split in reversed(splits):
        ends.append(split[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]
