"""Store a corpus as token ids, compressed with a static range asymmetric numeral system (rANS; Duda, 2013).

A store is a directory with two tables:

* ``frequencies.parquet``: corpus-wide token frequencies, normalized to sum to 2**20 and shared by all blocks.
* ``blocks.parquet``: one row per block of whole documents, sorted by ascending ``doc_id`` across all files. Each row
  holds the corpus offset of its first token, its documents' ids and lengths, and the encoded ``block``.

Each block can be decoded independently given the frequency table. Its tokens are assigned round-robin to interleaved
coders (*lanes*) that write a single stream of 32-bit words. Checkpoints store the lane states at four offsets in the
stream, so the four segments can be decoded in parallel. All numbers are little-endian::

    header       "RANS" | tokens u32 | lanes u32 | crc32 of the frequencies u32
    checkpoints  4 x (offset into the stream u32 | crc32 of the segment's ids as u32 | lanes x state u64)
    stream       u32 words
"""

import math
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    length,
    lit,
    spark_partition_id,
)

from firmweave.llm.arrays import bounded_batches
from firmweave.llm.staging import checkpoint_and_free_shuffles
from firmweave.llm.tokenizing import TextEncoder, read_tokenizer
from firmweave.settings import default_output_dir

PRECISION_BITS = 20
# Between tokens, each lane's state stays in [STATE_LOWER_BOUND, 2**32 * STATE_LOWER_BOUND).
STATE_LOWER_BOUND = 1 << 31
CHECKPOINTS = 4
TOKENS_PER_LANE = 1_024
MAGIC = b"RANS"
HEADER_FORMAT = "<4sIII"
# Maximum number of range partitions whose start offsets (12 bytes each) are broadcast.
MAX_BROADCAST_RANGES = 2_000_000


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to a store, read it back, and return each document's offset, token count and checksum."""
    store_dir = f"{output_dir or default_output_dir(spark)}/token_store"
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_store(documents, store_dir, tokenizer_path)
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def write_token_store(
    documents: DataFrame,
    store_dir: str,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    block_bytes: int = 4 << 20,
    file_bytes: int = 64 << 20,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new store in ascending ``doc_id`` order.

    Null text is treated as empty and stored as just ``end_id``. Rows with a null ``doc_id`` sort last. Rows with the
    same id are all stored, ordered by text checksum. Empty input produces an empty store. Other columns are ignored.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        store_dir: Output directory. Must not already contain a store.
        tokenizer_path: Path to a tokenizer file; see ``read_tokenizer``.
        end_id: Vocabulary id of the end-of-document token.
        block_bytes: Bytes of input text per block. A longer document gets a larger block.
        file_bytes: Approximate bytes of input text per output file.
    """
    spark = documents.sparkSession
    definition = read_tokenizer(tokenizer_path)
    encoder = TextEncoder(definition)
    id_type = encoder.id_type
    vocabulary_size = encoder.tokenizer.get_vocab_size()
    if not 0 <= end_id < vocabulary_size:
        raise ValueError(
            f"end_id must be below the vocabulary's size of {vocabulary_size}, not {end_id}"
        )

    text = coalesce("text", lit("")).cast("binary")
    texts = documents.select(col("doc_id").cast("bigint"), text.alias("text"))
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_partitions = max(
        math.ceil(total_bytes / file_bytes), spark.sparkContext.defaultParallelism
    )

    # Tokenization is the expensive step, so checkpoint its output for both counting and encoding. This also pins the
    # range partition boundaries, which Spark determines by sampling.
    sort_keys = [asc_nulls_last("doc_id"), crc32("text")]
    uncompressed_blocks = checkpoint_and_free_shuffles(
        texts.repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(
                _tokenize_range,
                definition=definition,
                end_id=end_id,
                block_bytes=block_bytes,
            ),
            "start_in_range bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary",
        )
        .withColumn("range", spark_partition_id())
    )

    # The driver collects only one row per vocabulary token and one per partition.
    token_counts = (
        uncompressed_blocks.select("ids")
        .mapInArrow(
            partial(_count_ids, id_type=id_type, size=vocabulary_size),
            "token_id bigint, count bigint",
        )
        .groupBy("token_id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[token_counts["token_id"].to_numpy()] = token_counts["count"].to_numpy()
    frequencies = scale_frequencies(counts)
    partition_sizes = dict(
        sorted(uncompressed_blocks.groupBy("range").sum("n_tokens").collect())
    )
    partition_offsets = pa.table(
        {
            "range": pa.array(partition_sizes, pa.int32()),
            "range_start": pa.array(
                [0, *accumulate(partition_sizes.values())][:-1], pa.int64()
            ),
        }
    )

    frequency_table = pa.table(
        {"token_id": np.arange(vocabulary_size), "frequency": frequencies}
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{store_dir}/frequencies.parquet"
    )
    join_strategy = (
        "broadcast" if len(partition_sizes) <= MAX_BROADCAST_RANGES else "merge"
    )
    (
        uncompressed_blocks.join(
            spark.createDataFrame(partition_offsets).hint(join_strategy), "range"
        )
        .select(
            (col("range_start") + col("start_in_range")).alias("start"),
            "doc_ids",
            "lengths",
            "ids",
        )
        .mapInArrow(
            partial(_encode_blocks, id_type=id_type, frequencies=frequencies),
            "start bigint, doc_ids array<bigint>, lengths array<bigint>, block binary",
        )
        .write.option("compression", "none")
        .option("parquet.enable.dictionary", "false")
        .parquet(f"{store_dir}/blocks.parquet")
    )


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Decode a store into one row per document: ``doc_id``, ``start``, ``n_tokens``, and ``ids`` as little-endian u32.

    The job fails if a block is corrupt or was written with a different frequency table.
    """
    frequency_table = (
        spark.read.parquet(f"{store_dir}/frequencies.parquet")
        .toArrow()
        .sort_by("token_id")
    )
    return spark.read.parquet(f"{store_dir}/blocks.parquet").mapInArrow(
        partial(_decode_documents, frequencies=frequency_table["frequency"].to_numpy()),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _tokenize_range(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    encoder, token_offset = None, 0
    for batch in bounded_batches(batches, block_bytes):
        if encoder is None:
            encoder = TextEncoder(definition)
        packed_end_id = np.array(end_id, encoder.id_type).tobytes()
        documents = [
            ids + packed_end_id for ids in encoder.encode(batch["text"]).to_pylist()
        ]
        lengths = [len(ids) // len(packed_end_id) for ids in documents]
        yield pa.record_batch(
            {
                "start_in_range": [token_offset],
                "n_tokens": [sum(lengths)],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["doc_id"]
                ),
                "lengths": [lengths],
                "ids": [b"".join(documents)],
            }
        )
        token_offset += sum(lengths)


def _count_ids(
    batches: Iterator[pa.RecordBatch], id_type: str, size: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(size, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            counts += np.bincount(
                np.frombuffer(ids.as_buffer(), id_type), minlength=size
            )
    observed_ids = np.flatnonzero(counts)
    yield pa.record_batch({"token_id": observed_ids, "count": counts[observed_ids]})


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], id_type: str, frequencies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    coder = BlockCoder(frequencies)
    for batch in batches:
        for row, ids in enumerate(batch["ids"]):
            block = coder.encode(np.frombuffer(ids.as_buffer(), id_type))
            yield batch.slice(row, 1).drop_columns("ids").append_column(
                "block", pa.array([block])
            )


def _decode_documents(
    batches: Iterator[pa.RecordBatch], frequencies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    coder = BlockCoder(frequencies)
    for batch in batches:
        for start, doc_ids, lengths, block in zip(
            batch["start"], batch["doc_ids"], batch["lengths"], batch["block"]
        ):
            ids, offsets = coder.decode(block.as_py()), np.append(
                0, np.cumsum(lengths.values.to_numpy())
            )
            if offsets[-1] != len(ids):
                raise ValueError(
                    f"The block at token {start} doesn't have the length of its documents."
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": pa.array(
                        [
                            document.tobytes()
                            for document in np.split(ids, offsets[1:-1])
                        ],
                        pa.binary(),
                    ),
                }
            )


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Normalize token counts to frequencies that sum to 2**20, with a minimum of 1 for every observed token."""
    is_observed = counts > 0
    remaining_slots = (1 << PRECISION_BITS) - is_observed.sum()
    if remaining_slots < 0:
        raise ValueError(
            f"A store holds at most {1 << PRECISION_BITS} different tokens."
        )
    frequencies = is_observed + np.floor(
        counts / max(1, counts.sum()) * remaining_slots
    ).astype(np.int64)
    frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
    return frequencies


class BlockCoder:
    """Encodes and decodes rANS blocks with a fixed frequency table. Each step is vectorized across all lanes."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        tokens = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self.token_of_slot = np.repeat(tokens, frequencies)
        self.checksum = zlib.crc32(frequencies.astype("<u4"))

    @staticmethod
    def checkpoint_layout(n_lanes: int) -> np.dtype:
        """Return the structured dtype of a checkpoint."""
        return np.dtype(
            [("offset", "<u4"), ("crc", "<u4"), ("states", "<u8", (n_lanes,))]
        )

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode a non-empty array of ids as a block. rANS is last-in, first-out, so ids are encoded in reverse."""
        n_lanes = math.ceil(len(ids) / TOKENS_PER_LANE)
        segments = np.pad(
            ids, (0, -len(ids) % (CHECKPOINTS * n_lanes)), "edge"
        ).reshape(CHECKPOINTS, -1, n_lanes)
        checkpoints = np.zeros(CHECKPOINTS, self.checkpoint_layout(n_lanes))
        states = np.full(n_lanes, STATE_LOWER_BOUND, np.uint64)
        stream_chunks = []

        for checkpoint, segment in zip(checkpoints[::-1], segments[::-1]):
            frequencies = self.frequencies.take(segment)
            first_slots = self.first_slots.take(segment)
            if not frequencies.all():
                raise ValueError("A token has no frequency in the table.")
            for frequency, first_slot in zip(frequencies[::-1], first_slots[::-1]):
                overflow_lanes = (
                    (states >> (63 - PRECISION_BITS)) >= frequency
                ).nonzero()[0]
                overflow_states = states[overflow_lanes]
                stream_chunks.append(overflow_states)
                states[overflow_lanes] = overflow_states >> 32
                quotients, remainders = np.divmod(states, frequency)
                states = (quotients << PRECISION_BITS) + remainders + first_slot
            checkpoint["states"], checkpoint["crc"] = states, zlib.crc32(
                segment.astype("<u4")
            )

        stream_chunks.reverse()
        checkpoints["offset"] = np.cumsum([0, *map(len, stream_chunks)])[
            : -1 : segments.shape[1]
        ]
        header = struct.pack(HEADER_FORMAT, MAGIC, len(ids), n_lanes, self.checksum)
        return (
            header
            + checkpoints.tobytes()
            + np.concatenate(stream_chunks).astype("<u4").tobytes()
        )

    def decode(self, block: bytes) -> np.ndarray:
        """Decode a block's token ids from all checkpoints in parallel and verify each segment's checksum."""
        magic, n_tokens, n_lanes, checksum = struct.unpack_from(HEADER_FORMAT, block)
        if magic != MAGIC or checksum != self.checksum:
            raise ValueError("The block was not written with these frequencies.")
        checkpoints = np.frombuffer(
            block,
            self.checkpoint_layout(n_lanes),
            CHECKPOINTS,
            struct.calcsize(HEADER_FORMAT),
        )
        stream = np.frombuffer(
            block, "<u4", offset=struct.calcsize(HEADER_FORMAT) + checkpoints.nbytes
        )

        states = checkpoints["states"].flatten()
        offsets = checkpoints["offset"].astype(np.int64)
        first_lanes = np.arange(CHECKPOINTS + 1) * n_lanes
        segments = np.empty(
            (CHECKPOINTS, math.ceil(n_tokens / (CHECKPOINTS * n_lanes)), n_lanes), "<u4"
        )
        for step in range(segments.shape[1]):
            slots = states & ((1 << PRECISION_BITS) - 1)
            ids = self.token_of_slot.take(slots.view(np.int64)).astype(np.int64)
            segments[:, step] = ids.reshape(CHECKPOINTS, n_lanes)
            states = (
                self.frequencies.take(ids) * (states >> PRECISION_BITS)
                + slots
                - self.first_slots.take(ids)
            )

            # Renormalize: lanes below the lower bound read the next words of their segment, in lane order.
            underflow_lanes = (states < STATE_LOWER_BOUND).nonzero()[0]
            segment_bounds = underflow_lanes.searchsorted(first_lanes)
            read_counts = segment_bounds[1:] - segment_bounds[:-1]
            read_positions = (offsets - segment_bounds[:-1]).repeat(
                read_counts
            ) + np.arange(len(underflow_lanes))
            states[underflow_lanes] = (states[underflow_lanes] << 32) | stream.take(
                read_positions, mode="clip"
            )
            offsets += read_counts

        if [zlib.crc32(segment) for segment in segments] != checkpoints["crc"].tolist():
            raise ValueError(
                "The block is damaged: its ids don't match their checksums."
            )
        return segments.ravel()[:n_tokens]
