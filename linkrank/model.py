"""Constants and argument validation for the ranking model."""

from __future__ import annotations

import math

# The probability that a random walk follows a link rather than teleports, and the id that means
# "no page" in generated graphs, text files and crawl tables.
DAMPING = 0.85
SENTINEL = 0

ITERATIONS = 10

_MAX_K = math.isqrt(2**63 - 1)


def check_damping(alpha: float) -> None:
    """Reject a damping factor outside [0, 1]."""
    if not 0 <= alpha <= 1:
        raise ValueError(f"damping must lie between 0 and 1, not {alpha}")


def check_iterations(iterations: int) -> None:
    """Reject a negative number of iterations."""
    if iterations < 0:
        raise ValueError(f"iterations must not be negative, but is {iterations}")


def check_page_count(num_pages: int | None) -> None:
    """Reject an explicit page count below 1, since ranks are divided by it."""
    if num_pages is not None and num_pages < 1:
        raise ValueError(f"the number of pages must be at least 1, not {num_pages}")


def check_chain_count(k: int) -> None:
    """Reject a chain graph that is empty or whose ids would overflow 64-bit integers."""
    if not 1 <= k <= _MAX_K:
        raise ValueError(f"k must lie between 1 and {_MAX_K}, not {k}")
