"""Fixed-depth suffix sorting for a block of text, using bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

import numpy as np

from playtally.llm.arrays import run_start_indices, run_starts

NGRAM_SIZE = 8


def grams(data: bytes, length: int = NGRAM_SIZE) -> np.ndarray:
    """Encode the zero-padded n-gram of up to eight bytes at each position as an order-preserving integer."""
    windows = np.ndarray(len(data), ">u8", data + bytes(NGRAM_SIZE), strides=(1,))
    return windows.astype(np.uint64) >> np.uint64(8 * (NGRAM_SIZE - length))


def sort_suffixes(data: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted by the first `depth` bytes of each suffix, and each position's bucket pointer.

    A bucket is a range of the array whose suffixes share the prefix sorted so far, and its pointer is its start index.
    Two positions with at least `depth` bytes remaining share a pointer if and only if those `depth` bytes are equal.
    """
    sorted_depth = min(NGRAM_SIZE, depth)
    suffixes = np.arange(len(data), dtype=np.int32)
    pointers = np.full(len(data) + depth, -1, np.int32)
    tied = _split_buckets(
        suffixes, pointers, suffixes.copy(), grams(data, sorted_depth)
    )
    _refine_buckets(suffixes, pointers, tied, sorted_depth, depth)
    return suffixes, pointers[: len(data)]


def _refine_buckets(
    suffixes: np.ndarray,
    pointers: np.ndarray,
    tied: np.ndarray,
    sorted_depth: int,
    depth: int,
) -> None:
    """Recursively sort the buckets at the `tied` indices by the pointers at a later offset.

    Each level reads the pointers updated by the previous one, so it can double the sorted depth (prefix doubling).
    """
    offset = min(sorted_depth, depth - sorted_depth)
    if offset and len(tied):
        tied_suffixes = suffixes[tied]
        keys = (pointers[tied_suffixes].astype(np.int64) << 32) + pointers[
            tied_suffixes + offset
        ]
        tied = _split_buckets(suffixes, pointers, tied, keys)
        del tied_suffixes, keys
        _refine_buckets(suffixes, pointers, tied, sorted_depth + offset, depth)


def _split_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at `indices` into one bucket per key, and return the indices that are still tied."""
    order = np.argsort(keys)
    sorted_suffixes = suffixes[indices][order]
    is_bucket_start = run_starts(keys[order])
    suffixes[indices] = sorted_suffixes
    pointers[sorted_suffixes] = indices[run_start_indices(is_bucket_start)]
    return indices[~(is_bucket_start & np.append(is_bucket_start[1:], True))]
