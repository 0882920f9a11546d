"""Words of a batch of texts, as codes into the batch's own vocabulary.

A word is a run of bytes other than the six ASCII white-space characters.
Text repeats its words, so work done once per distinct word of a batch and then
spread by code is much cheaper than work done per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


@dataclass
class WordBatch:
    """``codes[starts[i]:starts[i + 1]]`` are the words of text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.starts))


def as_texts(column) -> pa.Array:
    """A text column as one array of large strings; a null text is empty.

    A slice is copied first: string functions misread a cast slice, whose offsets
    don't begin at 0.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.take(pa.array(np.arange(len(column))))
    return pc.fill_null(column.cast(pa.large_string()), "")


def word_batch(column, lower: bool = True) -> WordBatch:
    """Split texts into words; ``lower`` folds A-Z only."""
    texts = as_texts(column)
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    starts = lists.offsets.to_numpy().astype(np.int64)
    values = lists.values.slice(starts[0], starts[-1] - starts[0])
    starts = starts - starts[0]
    full = pc.greater(pc.binary_length(values), 0)
    if not pc.all(full).as_py() and len(values):
        kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
        starts, values = kept[starts], values.filter(full)
    encoded = values.dictionary_encode()
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), starts)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 2500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound what a task holds."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``starts``; 0 for an empty text."""
    which = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return np.bincount(which, weights=values, minlength=len(starts) - 1)


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each distinct word."""
    import xxhash

    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w) for w in vocabulary.to_pylist()), np.uint64, len(vocabulary))
