"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence length.

Tasks tokenize the documents and split them into *chunks*. Spark counts the chunks of each length, and
:mod:`~firmweave.llm.linear_grouping` turns that histogram into a packing plan. The chunks are then numbered in length
order across range partitions, and each chunk's sequence and offset are derived from its row number. Packing is
therefore global and independent of the input partitioning, and no task has to hold all the chunks of one length.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from firmweave.llm.arrays import bounded_batches, expand_counts, text_bytes
from firmweave.llm.linear_grouping import SequenceRun, plan_sequences
from firmweave.llm.tokenizing import ByteLevelEncoder, read_tokenizer
from firmweave.operators.skew import with_position
from firmweave.settings import ensure_checkpoint_dir

TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 1024
END_ID = 2
ID_BYTES = 4
BATCH_BYTES = 4 << 20
# Bounds the plan size. The planner usually runs out of chunks to swap well before this limit.
SWAPS_PER_LENGTH = 16

CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SLOT_COLUMNS = (
    "length",
    "first_position",
    "end_position",
    "copies",
    "first_sequence",
    "first_offset",
)


def linear_grouping_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents and return each chunk with its token id checksum, sequence id and offset."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    chunks = tokenize_and_chunk(documents, tokenizer_path)
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append the end token, and split it into chunks if it exceeds the capacity.

    Returns one row per chunk with its ``doc_id``, zero-based index ``piece``, ``start`` offset in the document,
    ``length`` and token ``ids`` as little-endian uint32. Only a document's first chunk can be below the capacity.

    A null or empty text gives one chunk with only the end token. Long texts are not truncated. Null document ids pass
    through, duplicate rows give duplicate chunks, empty input gives empty output, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    chunk_batches = partial(
        _chunk_texts,
        definition=read_tokenizer(tokenizer_path, TOKENIZER),
        capacity=capacity,
        end_id=end_id,
    )
    return documents.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        chunk_batches, CHUNK_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    max_groups: int = 768,
    small_fraction: float = 0.25,
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence, both without gaps.

    Existing columns with those names are overwritten, and all others pass through. A row whose length is null or below
    1 gets null for both, and a length above the capacity raises an error. Chunks of equal length are ordered by row
    hash, so the result doesn't depend on the input partitioning. Duplicate rows each get their own slot, and empty
    input gives empty output.

    Args:
        chunks: A DataFrame with a ``length`` column.
        capacity: The maximum number of tokens per sequence.
        max_groups: The maximum number of sizes that large chunks are rounded to. Rounding wastes about
            ``capacity / max_groups / 2`` tokens per chunk, which small chunks partly fill. Planning time is cubic in
            this value.
        small_fraction: The fraction of the capacity up to which a chunk counts as small.
    """
    if capacity < 1 or max_groups < 1 or not 0 <= small_fraction <= 1:
        raise ValueError(
            "capacity and groups must be positive, and small_share from 0 to 1."
        )
    spark = chunks.sparkSession
    ensure_checkpoint_dir(spark)

    # Wrap the input row in a struct, so its column names can't collide with the working columns.
    length = least(greatest(col("length").cast("bigint"), lit(0)), lit(capacity + 1))
    wrapped = chunks.select(
        length.alias("length"), struct("*").alias("row")
    ).checkpoint()
    counts = dict(wrapped.groupBy("length").count().collect())
    if capacity + 1 in counts:
        raise ValueError(
            f"{counts[capacity + 1]} pieces are longer than the capacity of {capacity}"
        )
    histogram = np.array(
        [0, *(counts.get(length, 0) for length in range(1, capacity + 1))]
    )
    plan = plan_sequences(
        histogram,
        max_groups,
        int(small_fraction * capacity),
        SWAPS_PER_LENGTH * capacity,
    )

    # max_groups and capacity bound the plan size, so the slot table is safe to broadcast.
    slots = broadcast(
        spark.createDataFrame(compute_slot_ranges(plan, histogram)).withColumnRenamed(
            "length", "slot_length"
        )
    )
    numbered = with_position(
        wrapped.withColumn("draw", xxhash64(col("row").cast("string"))),
        ["length", "draw"],
    )
    position = col("position") - 1 - counts.get(0, 0)
    in_range = (position >= col("first_position")) & (position < col("end_position"))
    slot_index = position - col("first_position")
    packed_row = (
        col("row")
        .withField(
            "sequence_id",
            col("first_sequence") + call_function("div", slot_index, col("copies")),
        )
        .withField(
            "offset", col("first_offset") + slot_index % col("copies") * col("length")
        )
    )
    joined = numbered.join(
        slots, (col("length") == col("slot_length")) & in_range, "left"
    )
    return joined.select(packed_row.alias("placed")).select("placed.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with its ``ids`` and the chunks' ``doc_ids`` and ``offsets``.

    The offsets mark the attention mask boundaries. A sequence has at most as many chunks as tokens.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def compute_slot_ranges(plan: list[SequenceRun], histogram: np.ndarray) -> pa.Table:
    """Return the range of chunk positions for each length in each run, with chunks numbered by ascending length."""
    next_position = (np.cumsum(histogram) - histogram).tolist()
    ranges, first_sequence = [], 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, copies in pattern:
            first_position = next_position[length]
            next_position[length] += copies * n_sequences
            ranges.append(
                (
                    length,
                    first_position,
                    next_position[length],
                    copies,
                    first_sequence,
                    offset,
                )
            )
            offset += length * copies
        first_sequence += n_sequences
    return pa.table(
        list(np.array(ranges, np.int64).reshape(-1, len(SLOT_COLUMNS)).T),
        names=SLOT_COLUMNS,
    )


def _chunk_texts(
    batches: Iterator[pa.RecordBatch], definition: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in bounded_batches(batches, BATCH_BYTES):
        encoder = encoder or ByteLevelEncoder(definition)
        terminated_ids = pc.binary_join_element_wise(
            encoder.encode(batch["text"]), end_id.to_bytes(ID_BYTES, "little"), b""
        )
        data, doc_offsets = text_bytes(terminated_ids)
        n_tokens = np.diff(doc_offsets) // ID_BYTES
        n_chunks = -(-n_tokens // capacity)
        row_indices, chunk_indices = expand_counts(n_chunks)
        ends = n_tokens[row_indices] - capacity * (
            n_chunks[row_indices] - 1 - chunk_indices
        )
        starts = np.maximum(ends - capacity, 0)
        chunk_offsets = np.append(0, doc_offsets[row_indices] + ID_BYTES * ends).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(row_indices),
                    [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)],
                ),
            }
        )
