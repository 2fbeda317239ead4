"""Bring equal 64-bit keys together across a cluster, many keys to a row.

Keys travel as packed arrays. Each task cuts its keys by value into ranges and
sends one row for each range, so a shuffle carries 8 bytes a key, and a task
that receives a range works on plain arrays.
"""

from __future__ import annotations

import numpy as np

#: Keys of one range that a task should get.
RANGE_KEYS = 500_000


def ranges_for(keys: int) -> int:
    return max(1, keys // RANGE_KEYS)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Rows of numbers, ascending by the first. That column is stored as its steps,
    byte by byte, so that the leading zeros of all steps lie together and compress."""
    steps = np.diff(keys[:, 0], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return np.ascontiguousarray(steps.T).tobytes() + keys[:, 1:].tobytes()


def unpack_sorted(packed: bytes, width: int) -> np.ndarray:
    """What ``pack_sorted`` was given, in rows of ``width`` numbers."""
    n = len(packed) // 8 // width
    steps = np.frombuffer(packed, np.uint8, 8 * n).reshape(8, n)
    first = np.cumsum(np.ascontiguousarray(steps.T).view(np.uint64).ravel(), dtype=np.uint64)
    rest = np.frombuffer(packed, np.uint64, n * (width - 1), 8 * n).reshape(n, width - 1)
    return np.column_stack([first, rest])
