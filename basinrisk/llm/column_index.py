"""Sort all suffixes of many short strings by adding one column of symbols at a time.

Round ``j`` inserts the suffixes of length ``j`` of all strings into the Burrows-Wheeler
transform of the shorter ones, reading and writing it from end to end. The place of each
new suffix follows from the symbol inserted the round before, and so does the number of
symbols that it shares with its neighbours. No suffix is ever compared with another.
"""

from __future__ import annotations

import numpy as np


def _least_between(common: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``common[first:last + 1]`` for each pair of places."""
    if not len(first):
        return common[:0]
    order = np.argsort(-first)  # descending, so that reduceat skips what lies between two ranges
    edges = np.empty(2 * len(first), np.int64)
    edges[::2], edges[1::2] = first[order], last[order] + 1
    out = np.empty(len(first), common.dtype)
    out[order] = np.minimum.reduceat(np.append(common, common.dtype.type(0)), edges)[::2]
    return out


class ColumnIndex:
    """Transform and common prefixes of strings that don't hold the byte 0xFF (as in UTF-8).

    ``before`` holds the symbol before each suffix in sorted order (0: none, otherwise the
    byte plus 1), ``common`` how many bytes it shares with the suffix before it.
    """

    def __init__(self, data: np.ndarray, edges: np.ndarray):
        self.data, self.edges = data, edges
        self.sizes = np.diff(edges)
        strings = len(self.sizes)
        kind = np.uint8 if self.sizes.max(initial=0) < 255 else np.uint32
        self.before = self._column(np.arange(strings), 0)
        self.common = np.zeros(strings, kind)
        place, active = np.arange(strings), np.arange(strings)
        for length in range(1, int(self.sizes.max(initial=0)) + 1):
            going = self.sizes[active] >= length
            place = self._insert(place[going], self._column(active[going], length))
            active = active[going]

    def _column(self, strings: np.ndarray, length: int) -> np.ndarray:
        """The symbol before the suffix of ``length`` of each string."""
        at = self.edges[strings + 1] - length - 1
        inside = at >= self.edges[strings]
        out = np.zeros(len(strings), np.uint8)
        out[inside] = self.data[at[inside]] + np.uint8(1)
        return out

    def _insert(self, place: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Insert the suffixes that begin with the symbols at ``place``; return their places."""
        order = np.argsort(self.before, kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        ended = len(order) - np.count_nonzero(self.before)
        k, symbol = number[place], self.before[place]
        earlier, later = order[np.maximum(k - 1, 0)], order[np.minimum(k + 1, len(order) - 1)]
        has_earlier = (k > 0) & (self.before[earlier] == symbol)
        has_later = (k + 1 < len(order)) & (self.before[later] == symbol)
        new = len(self.sizes) + k - ended
        above = np.zeros(len(place), self.common.dtype)
        above[has_earlier] = _least_between(self.common, earlier[has_earlier] + 1, place[has_earlier]) + 1
        below = _least_between(self.common, place[has_later] + 1, later[has_later]) + 1
        old = np.ones(len(order) + len(place), bool)
        old[new] = False
        before, common = np.empty(len(old), np.uint8), np.empty(len(old), self.common.dtype)
        before[old], common[old] = self.before, self.common
        before[new], common[new] = symbols, above
        common[new[has_later] + 1] = below
        self.before, self.common = before, common
        return new

    def suffixes(self, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, string and start of each suffix of ``least`` bytes or more, found by walking the transform."""
        number = np.empty(len(self.before), np.int64)
        number[np.argsort(self.before, kind="stable")] = np.arange(len(self.before))
        number += len(self.sizes) - (len(number) - np.count_nonzero(self.before))
        place, active, found = np.arange(len(self.sizes)), np.arange(len(self.sizes)), []
        for length in range(1, int(self.sizes.max(initial=0)) + 1):
            going = self.sizes[active] >= length
            active = active[going]
            place = number[place[going]]
            if length >= least:
                found.append((place, active, self.sizes[active] - length))
        if not found:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(x) for x in zip(*found))


def later_repeats(data: np.ndarray, edges: np.ndarray, order: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes that also start earlier: their string and start.

    ``order[i] + start`` orders the starts; equal ones don't count as earlier.
    """
    index = ColumnIndex(data, edges)
    place, string, start = index.suffixes(length)
    group = np.cumsum(index.common < length)[place]
    when = order[string] + start
    by_group = np.argsort(group)
    firsts = np.flatnonzero(np.append(True, np.diff(group[by_group]) != 0)) if len(group) else by_group
    least = np.zeros(len(group), np.int64)
    if len(group):
        least[by_group] = np.repeat(np.minimum.reduceat(when[by_group], firsts), np.diff(np.append(firsts, len(group))))
    late = when > least
    return string[late], start[late]
