"""Vectorized helpers for edit distance search: segment hashing and exact verification.

An edit affects at most one segment of a sequence. By the pigeonhole principle, at least one of
``k + 1`` segments is unchanged after any ``k`` edits (Wu and Manber, 1992).
"""

from __future__ import annotations

import numpy as np

from linkrank.llm.arrays import segment_ids, ranges

PADDING = 0


def padded_windows(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of symbols per ``[start, end)`` range, padded or truncated to ``width``."""
    indices = starts[:, None] + np.arange(width)
    return np.where(
        indices < ends[:, None], symbols.take(indices, mode="clip"), PADDING
    )


def even_split_lengths(totals: np.ndarray, num_parts: np.ndarray) -> np.ndarray:
    """Split each total into ``num_parts`` nearly equal lengths and return them as a flat array."""
    total_indices = segment_ids(num_parts)
    part_indices = ranges(np.zeros_like(num_parts), num_parts)
    return (totals[total_indices] + part_indices) // num_parts[total_indices]


def rolling_hashes(symbols: np.ndarray, n: int) -> np.ndarray:
    """Hash the window of ``n`` symbols starting at each position. The last windows wrap around."""
    hashes = np.zeros(len(symbols), np.uint64)
    for shift in range(n):
        hashes += np.roll(symbols, -shift)
        hashes *= 0x9E3779B97F4A7C15
    return hashes


def best_matches(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each row, find the substring of the text with the minimum edit distance to the pattern.

    The result has three rows: distance, start and end. Each dynamic programming cell packs the cost
    and the alignment's start position as ``cost * scale + start``.
    """
    scale = texts.shape[1] + 1
    columns = np.arange(scale, dtype=np.int32)
    dp_row = np.tile(columns, (len(texts), 1))
    for symbols in patterns.T:
        diagonal = dp_row[:, :-1] + np.int32(scale) * (texts != symbols[:, None])
        dp_row += scale
        np.minimum(dp_row[:, 1:], diagonal, out=dp_row[:, 1:])
        dp_row = (
            np.minimum.accumulate(dp_row - scale * columns, axis=1) + scale * columns
        )
    return np.stack([*np.divmod(dp_row.min(axis=1), scale), dp_row.argmin(axis=1)])
