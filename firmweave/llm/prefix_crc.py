"""Compute the CRC-32 of any substring from the CRCs of two prefixes.

A CRC is a polynomial remainder over GF(2), so ``crc(a + b) == shift(crc(a), len(b)) ^ crc(b)``, where the shift
multiplies by ``x ** (8 * len(b))``. Addition in GF(2) is XOR, which is its own inverse. XORing ``crc(a + b)`` with
the shifted CRC of ``a`` therefore cancels the prefix and leaves ``crc(b)``, regardless of the substring's length.
"""

import zlib
from functools import cache
from itertools import accumulate

import numpy as np

# The CRC-32 polynomial used by zlib and Spark, in reflected form (lowest power first).
CRC_POLYNOMIAL = 0xEDB88320
LANE_BYTES = 250


def compute_prefix_crcs(data: np.ndarray) -> np.ndarray:
    """Return the CRC of every prefix of ``data``, from the empty prefix to the full input.

    Each CRC depends on the previous one. To vectorize the computation, the bytes are split into lanes that are
    processed in parallel, each seeded with the CRC of all preceding lanes.
    """
    lanes = np.pad(data, (0, LANE_BYTES - len(data) % LANE_BYTES)).reshape(
        -1, LANE_BYTES
    )
    registers = ~np.fromiter(
        accumulate(lanes[:-1], lambda crc, lane: zlib.crc32(lane, crc), initial=0),
        np.uint32,
    )
    register_states = np.empty((LANE_BYTES, len(lanes)), np.uint32)
    for offset, next_bytes in enumerate(np.ascontiguousarray(lanes.T)):
        register_states[offset] = registers
        registers = _shift_by_one(registers ^ next_bytes)
    return ~register_states.T.ravel()[: len(data) + 1]


def compute_substring_crcs(
    prefix_crcs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the CRC of each byte range ``[start, end)``, given the output of :func:`compute_prefix_crcs`."""
    lengths = ends - starts
    shifted_crcs = _apply_shift(
        _shift_table(0), lengths & 255, prefix_crcs.take(starts)
    )
    for digit in range(1, (int(lengths.max(initial=0)).bit_length() + 7) // 8):
        idx = np.flatnonzero(lengths >> 8 * digit)
        shifted_crcs[idx] = _apply_shift(
            _shift_table(digit), lengths[idx] >> 8 * digit & 255, shifted_crcs[idx]
        )
    return prefix_crcs.take(ends) ^ shifted_crcs


def _shift_by_one(crcs: np.ndarray) -> np.ndarray:
    return _crc_table().take(crcs.astype(np.uint8)) ^ (crcs >> 8)


@cache
def _crc_table() -> np.ndarray:
    remainders = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        remainders = (remainders >> 1) ^ (remainders & 1) * np.uint32(CRC_POLYNOMIAL)
    return remainders


@cache
def _shift_table(digit: int) -> np.ndarray:
    """Build the lookup table for shifting a CRC by ``n * 256 ** digit`` bytes, indexed by ``[n, byte_pos, byte]``."""
    shifted = [
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    ]
    for _ in range(255):
        if digit == 0:
            shifted.append(_shift_by_one(shifted[-1]))
        else:
            prev_table = _shift_table(digit - 1)
            shifted.append(
                _apply_shift(
                    prev_table, 128, _apply_shift(prev_table, 128, shifted[-1])
                )
            )
    return np.stack(shifted)


def _apply_shift(
    table: np.ndarray, shifts: np.ndarray | int, crcs: np.ndarray
) -> np.ndarray:
    """Shift each CRC by XORing the table entries for its four bytes, which is valid because the shift is linear."""
    result = np.zeros_like(crcs)
    row_offsets = shifts * 1024
    for byte_pos in range(4):
        result ^= table.take(
            row_offsets + 256 * byte_pos + (crcs >> 8 * byte_pos & 255)
        )
    return result
