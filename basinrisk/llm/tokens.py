"""Token ids of whole texts by a tokenizer of the ``tokenizers`` library.

A byte-pair tokenizer first cuts a text into pieces that it then encodes one by
one. A cut always falls before a run of white space and, with the usual patterns,
between a letter and the punctuation after it. So a text's ids are those of its
parts between such cuts, in a row. Each worker remembers the ids of parts it has
met, up to ``REMEMBERED`` of them, and encodes only new ones.

Added tokens such as ``<|endoftext|>`` are found before a text is cut, so a text
that names one is encoded whole.
"""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basinrisk.llm.words import as_texts

REMEMBERED = 600_000
_WHITE, _LETTER, _MARK = np.zeros((3, 256), bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LETTER[list(string.ascii_letters.encode())] = True
_MARK[list(string.punctuation.encode())] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_parts(column) -> tuple[pa.Array, np.ndarray]:
    """Cut texts into parts that encode on their own; the parts, and each text's first part.

    No cut follows other Unicode white space, as a tokenizer reads the whole run
    as one.
    """
    texts = as_texts(column)
    if not len(texts):
        return pa.array([], pa.large_binary()), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    white = _WHITE[raw]
    cuts = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    last, second, third = (raw[np.maximum(cuts - k, 0)] for k in (1, 2, 3))
    wide = (second == 0xC2) & ((last == 0x85) | (last == 0xA0)) | (
        (third == 0xE2) & (second >= 0x80) & (second <= 0x81) | (third == 0xE1) & (second == 0x9A)
        | (third == 0xE3) & (second == 0x80))
    cut = np.append(False, _LETTER[raw[:-1]] & _MARK[raw[1:]])[:len(raw)]
    cut[cuts[~wide]] = True
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    cuts = np.flatnonzero(cut)
    ends = np.append(cuts, len(raw)).astype(np.int64)
    parts = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(cuts), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(raw.tobytes())])
    return parts, np.searchsorted(cuts, bounds)


class Encoder:
    """Encodes batches of texts, keeping the ids of known words between batches."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        added = self.tokenizer.get_added_tokens_decoder().values()
        # A normalizer can turn other text into a name that is sought after it, so then every text matches.
        self.names = "|".join("" if t.normalized and normalizer is not None else re.escape(t.content) for t in added)
        self.has_names = len(added) > 0
        self.forget()

    def forget(self) -> None:
        """Drop the ids of all parts, as at the end of a task."""
        self.known: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, parts: list[bytes]) -> None:
        for first in range(0, len(parts), 20_000):
            new = parts[first:first + 20_000]
            found = [x.ids for x in self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)]
            ends = self.starts[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            if ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), ends[-1]), np.uint32)])
            self.ids[self.starts[-1]:ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.starts = np.concatenate([self.starts, ends])

    def encode(self, column, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch of texts in a row, and where each text starts (one more entry than texts).

        ``end_id`` follows each text if given. A null text is empty.
        """
        texts = as_texts(column)
        whole = np.zeros(0, np.int64)
        if self.has_names:
            named = pc.match_substring_regex(texts, self.names, ignore_case=self.folds_case)
            whole = np.flatnonzero(named.to_numpy(zero_copy_only=False))
        if len(whole):
            found = [np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
                     for i in whole.tolist()]
            ids, bounds = self._encode_parts(pc.if_else(named, pa.scalar("", texts.type), texts))
            size = np.zeros(len(bounds), np.int64)
            size[whole + 1] = [len(x) for x in found]
            ids = np.insert(ids, np.repeat(bounds[whole], size[whole + 1]), np.concatenate(found))
            bounds = bounds + np.cumsum(size)
        else:
            ids, bounds = self._encode_parts(texts)
        if end_id is None:
            return ids, bounds
        return np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))

    def _encode_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``encode`` for texts that name no added token."""
        parts, first_part = text_parts(pc.ascii_lower(texts) if self.folds_case else texts)
        coded = parts.dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) + len(words) > REMEMBERED:
            self.forget()
        self._learn([w for w in words if w not in self.known])
        slot = np.fromiter((self.known[w] for w in words), np.int64, len(words))
        codes = coded.indices.to_numpy()
        starts = self.starts
        size = (starts[slot + 1] - starts[slot])[codes]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(starts[slot][codes] - before[:-1], size) + np.arange(before[-1])]
        return ids, before[first_part]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker's encoder for a tokenizer file."""
    return Encoder(path)
