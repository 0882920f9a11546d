"""A two-way index of word sequences, for counting phrases up to four words long.

The index keeps, for every place in a text, the word before it with places sorted by
what follows (a Burrows-Wheeler transform over word ids), and the same for the text
read backwards. All places of a phrase are an interval in both orders. Putting a word
before or after the phrase leads to a part of one interval, and the number of smaller
words in it says where that part lies in the other.

Places are sorted by ``DEPTH`` words only, which keeps the intervals of all phrases of
that length and is much cheaper than a full sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basinrisk.llm.words import as_texts

DEPTH = 4
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
#: 0 for bytes of words, 1 for blanks between words, 2 for marks and line ends, which no phrase crosses.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2


def word_ids(texts) -> tuple[pa.Array, np.ndarray]:
    """Distinct words in lower case and order, and all texts as ids from 1 on; 0 ends every run of words."""
    texts = as_texts(texts)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data and len(texts) else np.zeros(0, np.uint8)
    first = np.zeros(len(raw) + 1, bool)
    first[bounds - bounds[0]] = True
    kind = _KIND[raw]
    word = kind == 0
    start = word.copy()
    start[1:] &= ~word[:-1] | first[1:-1]
    starts = np.flatnonzero(start)
    if not len(starts):
        return pa.array([], pa.large_string()), np.zeros(0, np.int64)
    letters = _FOLD[raw[word]]
    edges = np.append(np.cumsum(word, dtype=np.int32)[starts] - 1, len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges.tobytes()), pa.py_buffer(letters.tobytes()))
    coded = words.dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary)
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(1, len(order) + 1)
    run = np.cumsum(kind == 2, dtype=np.int32)[starts] + np.cumsum(first[:-1], dtype=np.int32)[starts]
    last = np.append(run[1:] != run[:-1], True)
    ids = np.zeros(len(starts) + np.count_nonzero(last), np.int64)
    ids[np.arange(len(starts)) + np.cumsum(last) - last] = rank[coded.indices.to_numpy()]
    return coded.dictionary.take(order), ids


def _transform(ids: np.ndarray) -> np.ndarray:
    """The word before every place, places sorted by the ``DEPTH`` words from them on."""
    rank, reach = ids, 1
    while True:
        key = np.roll(rank, -reach)
        key += rank * (rank.max() + 1)
        order = np.argsort(key)
        reach *= 2
        if reach >= DEPTH:
            return np.roll(ids, 1)[order].astype(np.uint32)
        key = key[order]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.append(False, key[1:] != key[:-1]))


@dataclass
class Phrases:
    """Phrases of one length: their words, first places in both orders, and numbers of occurrences."""

    words: list[np.ndarray]
    left: np.ndarray
    right: np.ndarray
    count: np.ndarray

    def where(self, kept: np.ndarray | slice) -> Phrases:
        return Phrases([w[kept] for w in self.words], self.left[kept], self.right[kept], self.count[kept])


class PhraseIndex:
    """``before`` serves extension to the left, ``after`` to the right."""

    def __init__(self, before: np.ndarray, after: np.ndarray):
        self.before, self.after = before, after
        self._steps: dict[int, np.ndarray] = {}

    @classmethod
    def of(cls, ids: np.ndarray) -> PhraseIndex:
        return cls(_transform(ids), _transform(ids[::-1]))

    def words(self) -> Phrases:
        """All single words."""
        count = np.bincount(self.before)
        first = np.cumsum(count) - count
        found = np.flatnonzero(count)
        found = found[found > 0]
        return Phrases([found], first[found], first[found], count[found])

    def _step(self, transform: np.ndarray) -> np.ndarray:
        """The place, in the same order, of the word before each place."""
        if id(transform) not in self._steps:
            step = np.empty(len(transform), np.uint32)
            step[np.argsort(transform, kind="stable")] = np.arange(len(transform), dtype=np.uint32)
            self._steps[id(transform)] = step
        return self._steps[id(transform)]

    def extend(self, phrases: Phrases, to_left: bool, places: int = 1 << 19) -> Iterator[Phrases]:
        """Every phrase with each word that occurs before it, or after it.

        Phrases are taken in groups of about ``places`` occurrences, to bound memory.
        """
        group = (np.cumsum(phrases.count) - phrases.count) // places
        edges = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)) if len(group) else [0]
        for first, last in zip(edges[:-1], edges[1:]):
            yield self._extend(phrases.where(slice(first, last)), to_left)

    def _extend(self, phrases: Phrases, to_left: bool) -> Phrases:
        transform = self.before if to_left else self.after
        near, far = (phrases.left, phrases.right) if to_left else (phrases.right, phrases.left)
        edges = np.append(0, np.cumsum(phrases.count))
        which = np.repeat(np.arange(len(phrases.count)), phrases.count)
        at = np.arange(edges[-1]) + (near - edges[:-1])[which]
        key = which * (np.int64(transform.max()) + 1) + transform[at]
        order = np.argsort(key)
        key = key[order]
        firsts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        parent, word = which[order[firsts]], transform[at[order[firsts]]].astype(np.int64)
        place = np.minimum.reduceat(self._step(transform)[at[order]], firsts).astype(np.int64)
        other = far[parent] + firsts - edges[parent]
        words = [w[parent] for w in phrases.words]
        longer = Phrases([word, *words] if to_left else [*words, word], place if to_left else other,
                         other if to_left else place, np.diff(np.append(firsts, len(key))))
        return longer.where(word > 0)
