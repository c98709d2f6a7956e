"""Content-defined text segmentation that guarantees identical windows get the same anchor.

A window is `window_size` consecutive bytes. Its anchor is the minimum hash of the shorter n-grams it contains
(a minimizer; Roberts et al., 2004). Adjacent windows usually share an anchor, and each such run forms a segment.
"""

from collections.abc import Iterator

import numpy as np

from playtally.llm.arrays import run_starts
from playtally.llm.suffix_buckets import NGRAM_SIZE, grams

# Fibonacci hashing constant (2^64 / golden ratio): an odd multiplier with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 24) - 1)
_WINDOWS_PER_CHUNK = 1 << 15


def iter_segments(
    data: bytes | memoryview,
    text_ends: np.ndarray,
    window_size: int,
    anchor_length: int | None = None,
) -> Iterator[dict[str, np.ndarray]]:
    """Yield segments, one chunk at a time, for the texts concatenated in `data` with end offsets `text_ends`.

    Each segment has its text's `row` index, a `start` offset in that text, a count of `windows`, an `anchor` and a
    `digest` of its bytes. `repeats` is true if the anchor occurs more than once in it, as in highly repetitive text.
    Anchors cover up to a third of a window unless `anchor_length` is given. Longer anchors produce shorter segments.
    """
    text_starts = np.append(0, text_ends[:-1])
    for chunk_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_CHUNK):
        chunk = bytes(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window_size - 1]
        )
        hashes, ngram_length = _rolling_hashes(
            chunk, anchor_length or max(window_size // 3, 1)
        )
        if anchor_length and (remaining := anchor_length - ngram_length):
            hashes = _mix_bits(
                hashes[:-remaining] * _HASH_MULTIPLIER + hashes[remaining:]
            )
        hashes_per_window = window_size - (anchor_length or ngram_length) + 1
        anchor_positions = _minimizer_positions(hashes, hashes_per_window)
        anchors = hashes[anchor_positions]
        is_start = run_starts(anchors)
        for boundaries in (
            text_starts - chunk_start,
            text_ends - window_size + 1 - chunk_start,
        ):
            is_start[
                boundaries[slice(*np.searchsorted(boundaries, [0, len(is_start)]))]
            ] = True
        first_idx = np.flatnonzero(is_start)
        last_idx = np.append(first_idx[1:], len(is_start)) - 1
        row_idx = np.searchsorted(text_ends, chunk_start + first_idx, "right")
        in_bounds = chunk_start + first_idx + window_size <= text_ends[row_idx]
        first_idx = first_idx[in_bounds]
        last_idx = last_idx[in_bounds]
        row_idx = row_idx[in_bounds]
        cumsum = np.cumsum(hashes)
        yield {
            "row": row_idx,
            "start": (chunk_start + first_idx - text_starts[row_idx]).astype(np.int32),
            "windows": (last_idx - first_idx + 1).astype(np.int32),
            "anchor": anchors[first_idx].view(np.int64),
            "digest": (
                cumsum[last_idx + hashes_per_window - 1]
                - cumsum[first_idx]
                + hashes[first_idx]
            ).astype(np.int32),
            "repeats": anchor_positions[first_idx] != anchor_positions[last_idx],
        }


def _rolling_hashes(data: bytes, max_length: int) -> tuple[np.ndarray, int]:
    """Return all n-gram hashes and the n-gram length, grown cheaply by doubling without exceeding `max_length`."""
    length = min(NGRAM_SIZE, max_length)
    hashes = _mix_bits(grams(data, length)[: len(data) - length + 1])
    while 2 * length <= max_length:
        hashes = _mix_bits(hashes[:-length] * _HASH_MULTIPLIER + hashes[length:])
        length *= 2
    return hashes, length


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values *= _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def _minimizer_positions(hashes: np.ndarray, hashes_per_window: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing high bits and breaking ties leftmost."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < hashes_per_window:
        shift = min(width, hashes_per_window - width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        width += shift
    return (minima & _POSITION_MASK).view(np.int64)
