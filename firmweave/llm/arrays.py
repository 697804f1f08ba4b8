"""Executor-side array helpers for slicing batches, splitting words and hashing sliding windows."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator. The first is odd, so it has an inverse modulo 2**64.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, row_overhead: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of ``text``, not counting each slice's last row.

    Each row counts an extra ``row_overhead`` bytes towards the limit.
    """
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + row_overhead
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and the offsets that delimit each text. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace. Return the vocabulary, each word's index into it, and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    counts = np.add.reduceat(
        is_word, word_lists.offsets.to_numpy()[:-1], dtype=np.int64
    )
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[is_word], counts


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def rabin_karp(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of every sliding window of ``width`` unsigned symbols.

    A rolling hash normally needs a loop. To vectorize it, symbol ``i`` is scaled by the ``i``-th power of the base's
    modular inverse, which makes each window's hash a rescaled difference of two prefix sums.
    """
    powers = np.cumprod(np.full(len(symbols), GOLDEN_RATIO, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(symbols), pow(GOLDEN_RATIO, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(symbols * inverse_powers)]
    )
    return (prefix_sums[width:] - prefix_sums[:-width]) * powers[width - 1 :]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return np.concatenate([starts[:1], starts[1:][has_gap]]), np.concatenate(
        [ends[:-1][has_gap], ends[-1:]]
    )
