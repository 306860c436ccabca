"""A keyed permutation of 0..size-1 that any task can evaluate at any index without a lookup table.

A Feistel network permutes the range up to the next even power of two, and cycle-walking (Black and
Rogaway, 2002) reapplies it until the value is in range. It is intended for shuffling and is not
cryptographically secure.
"""

import hashlib

import numpy as np

from reelwise.llm.arrays import splitmix64


def permute(
    values: np.ndarray, size: int, key: str, inverse: bool = False
) -> np.ndarray:
    """Apply the permutation defined by ``key`` to ``values``, or its inverse if ``inverse``."""
    permuted = np.array(values, np.int64).view(np.uint64)
    if (permuted >= size).any():
        raise ValueError(f"Only values from 0 to {size - 1} can be permuted.")
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = np.frombuffer(hashlib.blake2b(key.encode()).digest(), "<u8")
    pending = np.arange(len(permuted))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
        permuted[pending] = (right << half_bits) | left
        pending = pending[permuted[pending] >= size]
    return permuted.view(np.int64)
