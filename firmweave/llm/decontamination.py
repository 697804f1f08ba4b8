"""Detect documents that contain a benchmark item, allowing for word substitutions, insertions and deletions.

Matching uses word-level edit distance after case folding and punctuation removal. The search follows EmbedJoin
(Zhang and Zhang, 2017):

1. The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a window of words. Each step
   emits the current word, and a hash of the word and step decides whether to advance. The walks of two similar windows
   diverge at an edit and later realign, so a small edit distance maps to a small Hamming distance.
2. A few sampled coordinates of a walk form a locality-sensitive hashing (LSH) key. Item keys are indexed and probed
   with each document's sliding windows. Walks are added until simulated copies with the maximum allowed edits reach
   the target recall.
3. Each candidate item is verified against the matching document region by exact edit distance.

A bigram prefilter skips windows that share too few bigrams with the benchmark; it never rejects a copy within the edit
threshold. Tasks index the benchmark in blocks and write the indexes to shared storage. A search task normalizes each
text once and routes it only to blocks that could match, loading one index at a time. Documents are therefore read once
and never shuffled, and a larger benchmark adds little work for uncontaminated texts.
"""

import math
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    crc32,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from firmweave.llm.arrays import (
    GOLDEN_RATIO,
    bounded_batches,
    expand_counts,
    merge_intervals,
    split_words,
    text_bytes,
)
from firmweave.settings import default_output_dir

# Each item is fully covered by windows of the largest width that does not exceed its length.
WINDOW_WIDTHS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48)
KEYS_PER_WALK = 8
COORDINATES_PER_KEY = 4
SIMULATED_COPIES = 1_000
PAIR_TABLE_BITS = 22
BATCH_BYTES = 4 << 20
BATCH_WINDOWS = 256
# Number of text batches a search task buffers to amortize the cost of loading an index.
BATCHES_PER_LOAD = 16
# A router uses about 1 MB of memory per MB of benchmark text.
BLOCKS_PER_ROUTER = 64
MAX_ANCHOR_WORDS = 5
# Scripts written without spaces, plus the Japanese prolonged sound mark, which is in none of these Unicode scripts.
UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}\p{Yi}\x{30FC}])"
# These characters all take at least three bytes in UTF-8, so their leading byte is at least this value.
LOWEST_UNSPACED_BYTE = 0xE0

MATCH_SCHEMA = "doc_id bigint, text_crc bigint, item_id bigint, edit_distance int"


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and closest item (lowest id on ties)."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")

    match_summary = (
        find_benchmark_items(documents, benchmark)
        .groupBy(struct("doc_id", "text_crc").alias("key"))
        .agg(
            count_distinct("item_id").alias("n_items"),
            F.min(struct("edit_distance", "item_id")).alias("closest"),
        )
    )
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"), crc32("text").alias("text_crc")
    )
    return (
        documents.select(join_key.alias("key"))
        .join(match_summary, "key", "left")
        .select(
            "key.doc_id",
            col("closest").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "closest.item_id",
            "closest.edit_distance",
        )
    )


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.15,
    target_recall: float = 0.99,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``text_crc``, ``item_id`` and ``edit_distance`` for each input row and item it contains.

    Every match is verified, and exact copies are always found. Every item with at least one word is searched for, so
    exclude items like "yes" that would match clean texts by chance. Null and empty texts never match, and very long
    texts are not truncated. Null ids are preserved, duplicate documents produce duplicate rows, and items are
    deduplicated. An empty input produces no rows, and other columns are ignored.

    During the search, indexes are stored in a temporary directory under ``spark.checkpoint.dir``, which must be
    accessible to both Spark and PyArrow on every node.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        benchmark: Rows with ``item_id`` and ``text``.
        max_edit_share: Maximum edits as a fraction of an item's word count, at most 0.25.
        target_recall: Required single-window recall for copies with the maximum edits. Recall is higher for copies
            with fewer edits and for items with multiple windows.
        block_bytes: Average bytes of item text per block. A block's index can use up to 100 times as much memory.
    """
    if not (0 <= max_edit_share <= 0.25 and 0 < target_recall < 1):
        raise ValueError(
            "max_edit_share must be from 0 to 0.25, and target_recall between 0 and 1."
        )
    texts = documents.select(
        col("doc_id").cast("bigint"), crc32("text").alias("text_crc"), "text"
    )
    items = (
        benchmark.select(col("item_id").cast("bigint"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )

    item_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(item_bytes / block_bytes))
    blocks = items.withColumn("block", pmod(xxhash64("item_id", "text"), lit(n_blocks)))

    index_dir = default_output_dir(documents.sparkSession)
    index_uri = (
        re.sub("^s3a:", "s3:", index_dir)
        if urlsplit(index_dir).scheme
        else os.path.abspath(index_dir)
    )
    store, base_path = FileSystem.from_uri(index_uri)

    def save_index(index: BenchmarkIndex | BlockRouter) -> str:
        # Use a unique file per attempt so that partial output from a failed task is never read.
        path = f"{base_path}/{uuid4().hex}.index"
        with store.open_output_stream(path) as file:
            cloudpickle.dump(index, file)
        return path

    def write_index(block: pa.Table) -> pa.Table:
        index = BenchmarkIndex(block.to_pylist(), max_edit_share, target_recall)
        return pa.table(
            {
                "block": block["block"][:1],
                "path": [save_index(index)],
                "anchors": [index.anchors().tobytes()],
            }
        )

    def write_router(index_metadata: pa.Table) -> pa.Table:
        anchors = [
            np.frombuffer(packed, np.uint64)
            for packed in index_metadata["anchors"].to_pylist()
        ]
        return pa.table(
            {
                "path": [
                    save_index(BlockRouter(index_metadata["path"].to_pylist(), anchors))
                ]
            }
        )

    store.create_dir(base_path)
    try:
        # Blocks are small but expensive to index. Repartition explicitly so Spark does not coalesce many into one task.
        routers = (
            blocks.repartition(n_blocks, "block")
            .groupBy("block")
            .applyInArrow(write_index, "block bigint, path string, anchors binary")
            .groupBy(floor(col("block") / BLOCKS_PER_ROUTER))
            .applyInArrow(write_router, "path string")
        )
        search_partition = partial(
            _search_documents,
            store=store,
            router_paths=[row.path for row in routers.collect()],
        )
        return texts.mapInArrow(search_partition, MATCH_SCHEMA).checkpoint()
    finally:
        store.delete_dir(base_path)


def _search_documents(
    batches: Iterator[pa.RecordBatch], store: FileSystem, router_paths: list[str]
) -> Iterator[pa.RecordBatch]:
    """Search each text in a partition against the indexes it is routed to, loading one index at a time."""

    def load_index(path: str) -> BenchmarkIndex | BlockRouter:
        with store.open_input_stream(path) as file:
            return cloudpickle.loads(file.read())

    chunks = bounded_batches(batches, BATCH_BYTES)
    normalized = (
        (batch.drop_columns("text"), *normalized_words(batch["text"]))
        for batch in chunks
    )
    while buffered_batches := list(islice(normalized, BATCHES_PER_LOAD)):
        for router in map(load_index, router_paths):
            routes = [
                router.route(words, text_offsets)
                for _, words, text_offsets in buffered_batches
            ]
            for path in sorted(set().union(*routes)):
                index = load_index(path)
                for (ids, words, text_offsets), rows_by_path in zip(
                    buffered_batches, routes
                ):
                    if path in rows_by_path:
                        yield from _search_rows(
                            index, ids, words, text_offsets, rows_by_path[path]
                        )
                del index


def _search_rows(
    index: "BenchmarkIndex",
    ids: pa.RecordBatch,
    words: np.ndarray,
    text_offsets: np.ndarray,
    rows: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield the matches for the selected rows of a normalized batch."""
    word_counts = np.diff(text_offsets)[rows]
    row_idx, word_pos = expand_counts(word_counts)
    if results := list(
        index.search(
            words[text_offsets[rows][row_idx] + word_pos],
            np.append(0, np.cumsum(word_counts)),
        )
    ):
        matched_rows, item_ids, distances = zip(*results)
        matches = ids.take(rows[list(matched_rows)]).append_column(
            "item_id", pa.array(item_ids, pa.int64())
        )
        yield matches.append_column("edit_distance", pa.array(distances, pa.int32()))


def normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes, ignoring case and punctuation, and each text's offsets into it.

    In scripts written without spaces, such as Chinese and Thai, each character counts as a word.
    """
    segmented = texts.fill_null("")
    if text_bytes(segmented)[0].max(initial=0) >= LOWEST_UNSPACED_BYTE:
        segmented = pc.replace_substring_regex(
            segmented, UNSPACED_SCRIPT_PATTERN, r" \1 "
        )
    vocabulary, word_ids, word_counts = split_words(segmented)
    casefolded = unicodedata.normalize(
        "NFKC", "\n".join(vocabulary.to_numpy(zero_copy_only=False))
    ).casefold()
    normalized_vocabulary = re.sub(r"[^\w\n]+", "", casefolded).encode().split(b"\n")
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, normalized_vocabulary), np.uint64
    )[word_ids]

    nonempty_idx = np.flatnonzero(hashes != xxhash.xxh3_64_intdigest(b""))
    return hashes[nonempty_idx], nonempty_idx.searchsorted(
        np.append(0, np.cumsum(word_counts))
    )


# CGK embedding and LSH keys


@dataclass
class WalkFamily:
    """CGK random walks for one window width, and the coordinates sampled to build their LSH keys.

    Attributes:
        multipliers: Odd hash multipliers, indexed by (step, walk). A walk advances when the top bit of the product
            with the current word hash is set.
        coordinates: Sampled step numbers, indexed by (coordinate, walk, key).
    """

    multipliers: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def draw(cls, width: int, n_walks: int) -> "WalkFamily":
        """Generate the first ``n_walks`` seeded walks for ``width``. A walk needs two steps per word on average."""
        generators = [
            np.random.default_rng([width, walk_idx]) for walk_idx in range(n_walks)
        ]
        multipliers = [
            rng.integers(2**64, size=2 * width, dtype=np.uint64) | 1
            for rng in generators
        ]
        coordinates = [
            rng.integers(2 * width, size=(COORDINATES_PER_KEY, KEYS_PER_WALK))
            for rng in generators
        ]
        return cls(np.stack(multipliers, axis=1), np.stack(coordinates, axis=1))

    @classmethod
    def calibrate(cls, width: int, n_edits: int, target_recall: float) -> "WalkFamily":
        """Return the smallest family that reaches ``target_recall`` on simulated copies with ``n_edits`` edits."""
        rng = np.random.default_rng(width)
        originals = rng.integers(
            2**64, size=(SIMULATED_COPIES, width + n_edits), dtype=np.uint64
        )
        copies = originals
        positions = np.arange(width + n_edits)
        for _ in range(n_edits):
            # Source positions after the edit shift by -1 for an insertion, 0 for a substitution and 1 for a deletion.
            edit_pos, shift = rng.integers(
                [0, -1], [width, 2], (SIMULATED_COPIES, 1, 2)
            ).transpose(2, 0, 1)
            copies = np.take_along_axis(
                copies,
                (positions + shift * (positions >= edit_pos)) % len(positions),
                axis=1,
            )
            new_words = rng.integers(2**64, size=edit_pos.shape, dtype=np.uint64)
            copies = np.where((positions == edit_pos) & (shift < 1), new_words, copies)

        n_walks = 0
        missed = np.arange(SIMULATED_COPIES)
        max_misses = int((1 - target_recall) * SIMULATED_COPIES)
        while True:
            n_walks = max(4, 2 * n_walks)
            family = cls.draw(width, n_walks)
            has_collision = (
                family.keys(originals[missed, :width])
                == family.keys(copies[missed, :width])
            ).any(axis=1)
            still_missed = ~np.logical_or.accumulate(has_collision)
            if (meets_recall := still_missed.sum(axis=1) <= max_misses).any():
                return cls.draw(width, int(meets_recall.argmax()) + 1)
            missed = missed[still_missed[-1]]

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the current word hash for each (step, walk, window), or 0 once the walk passes the window's end."""
        n_steps, n_walks = self.multipliers.shape
        words = np.pad(windows, [(0, 0), (0, 1)])
        positions = np.tile(np.arange(len(words)) * words.shape[1], (n_walks, 1))
        embeddings = np.empty((n_steps, n_walks, len(words)), np.uint64)
        for step in range(n_steps):
            embeddings[step] = words.take(positions)
            positions += (
                (embeddings[step] * self.multipliers[step, :, None]) >> 63
            ).view(np.int64)
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return LSH keys indexed by (walk, key, window), hashing each key's index with its sampled words."""
        embeddings = self.embed(windows)
        walk_idx = np.arange(embeddings.shape[1])[:, None]
        keys = np.arange(self.coordinates[0].size, dtype=np.uint64).reshape(
            -1, KEYS_PER_WALK, 1
        )
        for sampled_steps in self.coordinates:
            keys = (keys + embeddings[sampled_steps, walk_idx]) * GOLDEN_RATIO
        return keys


# Benchmark index


@dataclass
class WindowTable:
    """LSH table for item windows of one width: sorted ``keys``, each key's window, and each window's item and offset."""

    width: int
    family: WalkFamily
    min_known_pairs: int
    keys: np.ndarray
    key_windows: np.ndarray
    items: np.ndarray
    offsets: np.ndarray


class BenchmarkIndex:
    """Approximate-match index over one block of benchmark items."""

    def __init__(
        self, block: list[dict], max_edit_share: float, target_recall: float
    ) -> None:
        words, text_offsets = normalized_words(
            pa.array([item["text"] for item in block], pa.string())
        )
        self.item_ids = [item["item_id"] for item in block]
        self.item_words = [
            words[text_offsets[item] : text_offsets[item + 1]]
            for item in range(len(block))
        ]
        self.max_edits = [
            math.floor(max_edit_share * len(words) + 1e-9) for words in self.item_words
        ]

        windows_by_width = defaultdict(list)
        for item, words in enumerate(self.item_words):
            if len(words):
                width = max(width for width in WINDOW_WIDTHS if width <= len(words))
                last_offset = len(words) - width
                windows_by_width[width] += [
                    (item, offset)
                    for offset in (*range(0, last_offset, width), last_offset)
                ]

        # Bit n of a bigram's hash bucket is set if the bigram occurs in a window of the n-th table.
        self.tables = []
        self.known_pairs = np.zeros(1 << PAIR_TABLE_BITS, np.uint16)
        for bit, (width, locations) in enumerate(sorted(windows_by_width.items())):
            windows = np.stack(
                [
                    self.item_words[item][offset : offset + width]
                    for item, offset in locations
                ]
            )
            self.known_pairs[self.pair_cells(windows)] |= 1 << bit

            # At least one of an item's disjoint windows has at most the mean edit count; an edit breaks up to two bigrams.
            edit_limit = max(
                self.max_edits[item] // (len(self.item_words[item]) // width)
                for item, _ in locations
            )
            family = WalkFamily.calibrate(
                width, min(edit_limit, math.ceil(max_edit_share * width)), target_recall
            )
            window_batches = np.split(
                windows, range(BATCH_WINDOWS, len(windows), BATCH_WINDOWS)
            )
            keys = np.concatenate(
                [family.keys(batch) for batch in window_batches], axis=2
            ).ravel()
            order = keys.argsort()
            key_windows = (order % len(windows)).astype(np.int32)
            self.tables.append(
                WindowTable(
                    width,
                    family,
                    width - 1 - 2 * edit_limit,
                    keys[order],
                    key_windows,
                    *np.array(locations).T,
                )
            )

    @staticmethod
    def pair_cells(words: np.ndarray) -> np.ndarray:
        """Return each word bigram's hash bucket in ``known_pairs``."""
        return (
            (words[..., :-1] * GOLDEN_RATIO + words[..., 1:]) >> (64 - PAIR_TABLE_BITS)
        ).view(np.int64)

    def anchors(self) -> np.ndarray:
        """Split each item into ``max_edits + 1`` segments and return the distinct hashes of their leading n-grams.

        Any match leaves at least one segment unedited, so a text with no anchor cannot contain any of the items.
        """
        anchors = [np.empty(0, np.uint64)]
        for words, max_edits in zip(self.item_words, self.max_edits):
            if segment_length := len(words) // (max_edits + 1):
                *_, hashes = islice(ngram_hashes(words), segment_length)
                anchors.append(hashes[::segment_length][: max_edits + 1])
        return np.unique(np.concatenate(anchors))

    def search(
        self, words: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int | None, int]]:
        """Yield (row, item id, minimum edit distance) for each item found in the normalized texts."""
        padded = np.pad(words, (0, max(WINDOW_WIDTHS)))
        bigram_masks = self.known_pairs.take(self.pair_cells(padded))

        candidates = defaultdict(list)
        for bit, table in enumerate(self.tables):
            prefix_counts = np.append(
                0, np.cumsum(bigram_masks >> bit & 1, dtype=np.int32)
            )
            bigram_counts = (
                prefix_counts[table.width - 1 :][: len(words)]
                - prefix_counts[: len(words)]
            )
            candidate_starts = np.flatnonzero(bigram_counts >= table.min_known_pairs)
            for batch_start in range(0, len(candidate_starts), BATCH_WINDOWS):
                starts = candidate_starts[batch_start : batch_start + BATCH_WINDOWS]
                keys = table.family.keys(
                    sliding_window_view(padded, table.width)[starts]
                ).ravel()
                lower_bounds = table.keys.searchsorted(keys)
                hits = np.flatnonzero(
                    table.keys.take(lower_bounds, mode="clip") == keys
                )
                hit_idx, hit_offset = expand_counts(
                    table.keys.searchsorted(keys[hits], "right") - lower_bounds[hits]
                )
                windows = table.key_windows[
                    lower_bounds[hits][hit_idx] + hit_offset
                ].astype(np.int64)
                window_idx, start_idx = np.divmod(
                    np.unique(windows * len(starts) + hits[hit_idx] % len(starts)),
                    len(starts),
                )

                rows = text_offsets.searchsorted(starts[start_idx], "right") - 1
                item_starts = starts[start_idx] - table.offsets[window_idx]
                for row, item, item_start in zip(
                    rows.tolist(),
                    table.items[window_idx].tolist(),
                    item_starts.tolist(),
                ):
                    candidates[row, item].append(item_start)

        for (row, item), item_starts in sorted(candidates.items()):
            pattern, max_edits = self.item_words[item].tolist(), self.max_edits[item]
            margin = max_edits + min(len(pattern), max(WINDOW_WIDTHS)) // 2
            regions = np.add.outer([-margin, len(pattern) + margin], item_starts).clip(
                text_offsets[row], text_offsets[row + 1]
            )
            distance = min(
                infix_edit_distance(pattern, words[a:b].tolist())
                for a, b in zip(*merge_intervals(*regions))
            )
            if distance <= max_edits:
                yield row, self.item_ids[item], distance


class BlockRouter:
    """Routes each text to the saved block indexes that share an anchor n-gram with it."""

    def __init__(self, paths: list[str], anchors: list[np.ndarray]) -> None:
        blocks = np.repeat(np.arange(len(paths)), list(map(len, anchors)))
        all_anchors = np.concatenate(anchors)
        order = all_anchors.argsort()
        self.paths = paths
        self.anchors = all_anchors[order]
        self.blocks = blocks[order]
        # A sparse, single-hash Bloom filter lets most n-grams skip the binary search over the sorted anchors.
        self.cell_bits = max(16, (16 * len(order)).bit_length())
        self.cells = np.zeros(1 << self.cell_bits, bool)
        self.cells[self.anchors >> (64 - self.cell_bits)] = True

    def route(
        self, words: np.ndarray, text_offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map each index path to the rows containing one of its anchors, omitting indexes with no such rows."""
        routing_mask = np.zeros((len(self.paths), len(text_offsets) - 1), bool)
        for hashes in ngram_hashes(words):
            starts = np.flatnonzero(
                self.cells.take((hashes >> (64 - self.cell_bits)).view(np.int64))
            )
            lower_bounds = self.anchors.searchsorted(hashes[starts])
            hit_idx, hit_offset = expand_counts(
                self.anchors.searchsorted(hashes[starts], "right") - lower_bounds
            )
            routing_mask[
                self.blocks[lower_bounds[hit_idx] + hit_offset],
                text_offsets.searchsorted(starts[hit_idx], "right") - 1,
            ] = True
        return {
            path: np.flatnonzero(row_mask)
            for path, row_mask in zip(self.paths, routing_mask)
            if row_mask.any()
        }


def ngram_hashes(words: np.ndarray) -> Iterator[np.ndarray]:
    """Yield an array of word n-gram hashes for each n from 1 to ``MAX_ANCHOR_WORDS``."""
    hashes = np.zeros(len(words) + 1, np.uint64)
    for offset in range(MAX_ANCHOR_WORDS):
        hashes = (hashes[:-1] + words[offset:]) * GOLDEN_RATIO
        yield hashes


def infix_edit_distance(pattern: list[int], text: list[int]) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text (Myers, 1999).

    Each column of the dynamic programming matrix is encoded as two bit vectors marking its +1 and -1 vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)

    vertical_pos, vertical_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        matches = symbol_masks.get(symbol, 0) | vertical_neg
        diagonal_zero = (
            ((matches & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | matches
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & high_bit) - bool(horizontal_neg & high_bit)
        min_distance = min(min_distance, distance)
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & full_mask
        vertical_pos = (
            (horizontal_neg << 1) | ~(diagonal_zero | (horizontal_pos << 1))
        ) & full_mask
    return min_distance
