"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

A tile pairs a substring of one sequence with an identical substring of the other. Tiles never
overlap and may appear in any order, so a passage matches even if its parts have been reordered.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from operator import or_

_HASH_BASE = 1_000_003
_HASH_MODULUS = 2**61 - 1


def find_greedy_tiles(
    pattern: list[int], text: list[int], min_match: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (pattern start, text start, length), selecting the longest matches first.

    Ties are broken by earliest position in the pattern, then in the text. The search length starts
    at the length of the shorter sequence and is halved until it reaches ``min_match``.
    """
    marks = bytearray(len(pattern)), bytearray(len(text))
    tiles = []
    search_length = min(len(pattern), len(text))
    while search_length >= min_match:
        heap = list(_find_maximal_matches(pattern, text, marks, search_length))
        heapq.heapify(heap)
        while heap:
            neg_length, p, t = heapq.heappop(heap)
            length = -neg_length
            overlap_mask = bytes(
                map(or_, marks[0][p : p + length], marks[1][t : t + length])
            )
            if any(overlap_mask):
                for start, end in _find_unmarked_runs(overlap_mask, search_length):
                    heapq.heappush(heap, (start - end, p + start, t + start))
            else:
                marks[0][p : p + length] = marks[1][t : t + length] = b"\x01" * length
                tiles.append((p, t, length))
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def _find_maximal_matches(
    pattern: list[int],
    text: list[int],
    marks: tuple[bytearray, bytearray],
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield maximal unmarked matches of at least ``search_length`` tokens, with length negated."""

    def is_unmarked_match(p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(pattern) and 0 <= t < len(text)
        return (
            in_bounds and pattern[p] == text[t] and not marks[0][p] and not marks[1][t]
        )

    starts_by_hash = defaultdict(list)
    for p, window_hash in _iter_rolling_hashes(pattern, marks[0], search_length):
        starts_by_hash[window_hash].append(p)
    if not starts_by_hash:
        return
    for t, window_hash in _iter_rolling_hashes(text, marks[1], search_length):
        for p in starts_by_hash.get(window_hash, ()):
            if not is_unmarked_match(p - 1, t - 1):
                length = 0
                while is_unmarked_match(p + length, t + length):
                    length += 1
                if length >= search_length:
                    yield -length, p, t


def _iter_rolling_hashes(
    tokens: list[int], marks: bytearray, window_size: int
) -> Iterator[tuple[int, int]]:
    """Yield the start offset and Karp-Rabin hash of each unmarked window."""
    leading_weight = pow(_HASH_BASE, window_size - 1, _HASH_MODULUS)
    for start, end in _find_unmarked_runs(marks, window_size):
        window_hash = 0
        for last in range(start, end):
            window_hash = (window_hash * _HASH_BASE + tokens[last]) % _HASH_MODULUS
            if (first := last - window_size + 1) >= start:
                yield first, window_hash
                window_hash -= tokens[first] * leading_weight


def _find_unmarked_runs(
    marks: bytes | bytearray, min_length: int
) -> list[tuple[int, int]]:
    return [
        run.span() for run in re.finditer(b"\x00+", marks) if len(run[0]) >= min_length
    ]
