"""Find and remove long passages that occur earlier in the same or another document.

Every passage of ``length`` bytes has an anchor: of the shorter byte strings (grams) in it,
the one with the least hash. Equal passages have equal anchors, so texts are cut into short
overlapping strings, one per anchor, and strings under an anchor that occurs once are left
out at once. The rest meet by anchor. Equal strings are held once, and all suffixes of the
others are sorted column by column, which shows what they share (``column_index``).

No anchor's strings have to fit into one task: where there are too many, they are cut again
by longer grams, down to a gram for each passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinrisk.llm.column_index import later_repeats
from basinrisk.llm.memory import releasing
from basinrisk.llm.stored import stored
from basinrisk.session import ship_package

#: Strings sorted at once, and the most that one anchor may bring.
SORTED_STRINGS = 20_000
_TEXT_BYTES = 4 << 20
#: Tasks that share the rows of a very common anchor.
SPREAD = 64
_WEIGHT = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def gram_hashes(raw: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of each ``gram`` bytes in a row, by doubling."""
    part, width = _WEIGHT[raw], 1
    out, done = None, 0
    while True:
        if gram & width:
            if out is None:
                out = part
            else:
                size = len(raw) - done - width + 1
                out = out[:size] * np.uint64(pow(_BASE, width, 1 << 64)) + part[done:done + size]
            done += width
        if 2 * width > gram:
            break
        part = part[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + part[width:]
        width *= 2
    out = (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def anchored_strings(raw: np.ndarray, edges: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Cut texts so that every passage of ``length`` bytes lies in one string with its anchor.

    Returns each string's text, start, end (in ``raw``) and anchor. A string holds no
    passage twice, as the second would have an anchor further on.
    """
    empty = np.zeros(0, np.int64)
    if len(raw) < length:
        return empty, empty, empty, empty
    hashes = gram_hashes(raw, gram)
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    wide, width = length - gram + 1, 1
    while 2 * width <= wide:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if wide > width:
        least = np.minimum(least[:width - wide], least[wide - width:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))[:len(anchor)]
    whole = np.arange(len(anchor)) + length <= edges[text + 1]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1])
    first = np.flatnonzero(new & whole)
    last = np.searchsorted(np.flatnonzero(~whole), first)
    stops = np.append(np.flatnonzero(~whole), len(anchor))[last]
    starts = np.append(np.flatnonzero(new), len(anchor))
    end = np.minimum(starts[np.searchsorted(starts, first, side="right")], stops) + length - 1
    return text[first], first, end, hashes[anchor[first]].view(np.int64)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary()).take(pa.array(np.arange(len(column))))
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64)[:len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8)[edges[0]:edges[-1]] if data else np.zeros(0, np.uint8)), edges - edges[0]


def _by_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int = _TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, or of one longer text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        edges = np.append(np.flatnonzero(np.append(True, np.diff(size // most) > 0)), len(batch))
        for first, last in zip(edges[:-1], edges[1:]):
            if last > first:
                yield batch.slice(first, last - first)


def _binary(raw: np.ndarray, first: np.ndarray, end: np.ndarray) -> pa.Array:
    size = end - first
    edges = np.append(0, np.cumsum(size))
    data = raw[np.repeat(first - edges[:-1], size) + np.arange(edges[-1])]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first), [None, pa.py_buffer(edges.tobytes()), pa.py_buffer(data.tobytes())]).cast(pa.binary())


_STRINGS = "anchor bigint, id bigint, version bigint, at bigint, size bigint, piece binary"
_FOUND = "id bigint, version bigint, at bigint, size bigint, piece binary"


def _string_rows(anchor: pa.Array, rows: pa.Array, batch: pa.RecordBatch, at: np.ndarray, size: np.ndarray,
                 pieces: pa.Array) -> pa.RecordBatch:
    """Strings with their anchors. One that equals an earlier string of the batch is a repeat already.

    Repeats lose their bytes and get an anchor of their own, so copies of a common string
    don't all travel to one task.
    """
    ids = batch.column("id").take(rows)
    key, code = ids.to_numpy(), pieces.dictionary_encode().indices.to_numpy()
    order = np.lexsort((at, key, code))
    first = np.append(True, np.diff(code[order]) != 0)[:len(order)]
    earliest = order[np.flatnonzero(first)[np.cumsum(first) - 1]] if len(order) else order
    late = np.zeros(len(order), bool)
    late[order] = (key[order] != key[earliest]) | (at[order] != at[earliest])
    return pa.RecordBatch.from_arrays(
        [pc.if_else(late, pa.array(key * 1_000_003 + at), anchor), ids, batch.column("version").take(rows), pa.array(at),
         pa.array(size.astype(np.int64)), pc.if_else(late, None, pieces)],
        ["anchor", "id", "version", "at", "size", "piece"])


def _cutter(length: int, gram: int):
    """Task that cuts the column ``piece`` and returns anchors with the strings themselves."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_bytes(batches, "piece"):
            raw, edges = _bytes_of(batch.column("piece"))
            text, first, end, anchor = anchored_strings(raw, edges, length, gram)
            rows = pa.array(text)
            at = batch.column("at").to_numpy()[text] + first - edges[text]
            yield _string_rows(pa.array(anchor), rows, batch, at, end - first, _binary(raw, first, end))
    return releasing(cut)


def _anchor_finder(length: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_bytes(batches, "text"):
            raw, edges = _bytes_of(batch.column("text"))
            text, first, end, anchor = anchored_strings(raw, edges, length, gram)
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), batch.column("id").take(rows), batch.column("version").take(rows),
                 pa.array((first - edges[text]).astype(np.int64)), pa.array((end - first).astype(np.int32))],
                ["anchor", "id", "version", "at", "size"])
    return releasing(find)


def _slice_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings listed in ``wanted`` of each text."""
    for batch in _by_bytes(batches, "text"):
        raw, edges = _bytes_of(batch.column("text"))
        lists = batch.column("wanted")
        text = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        wanted = lists.flatten()
        at = wanted.field("at").to_numpy()
        first = at + edges[text]
        rows = pa.array(text)
        size = wanted.field("size").to_numpy()
        yield _string_rows(wanted.field("anchor"), rows, batch, at, size, _binary(raw, first, first + size))


def _repeat_finder(length: int, most: int):
    """Task over strings sorted by anchor, string and place; returns repeats, and strings under too common anchors.

    A repeat has no ``piece``; a string that has to be cut again has one.
    """
    def out(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 4 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["id", "version", "at", "size", "piece"])

    def solve(block: list[tuple]) -> Iterator[tuple]:
        data = np.frombuffer(b"".join(r[5] for r in block), np.uint8)
        edges = np.append(0, np.cumsum([len(r[5]) for r in block]))
        _, rank = np.unique(np.array([r[1] for r in block]), return_inverse=True)
        order = (rank << 40) + np.array([r[3] for r in block])
        string, start = later_repeats(data, edges, order, length)
        if not len(string):
            return
        sort = np.lexsort((start, string))
        string, start = string[sort], start[sort]
        new = np.flatnonzero(np.append(True, (np.diff(string) != 0) | (np.diff(start) != 1)))
        last = np.append(new[1:], len(string)) - 1
        for s, a, b in zip(string[new].tolist(), start[new].tolist(), start[last].tolist()):
            yield block[s][1], block[s][2], block[s][3] + a, b - a + length, None

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        block: list[tuple] = []
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in groupby(rows, key=lambda r: r[0]):
            held, common, before = [], False, None
            for row in group:
                if row[5] is None:
                    yield row[1], row[2], row[3], row[4], None
                    continue
                if before is not None and row[5] == before[5]:
                    if (row[1], row[3]) > (before[1], before[3]):
                        yield row[1], row[2], row[3], row[4], None
                        continue
                before = row
                held.append(row)
                if common or len(held) > most:
                    common = True
                    yield from ((r[1], r[2], r[3], 0, r[5]) for r in held)
                    held = []
            if len(held) > 1:
                block += held
            if len(block) >= most:
                yield from solve(block)
                block = []
        if block:
            yield from solve(block)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in found(batches):
            rows.append(row)
            if len(rows) == 10_000:
                yield out(rows)
                rows = []
        if rows:
            yield out(rows)
    return releasing(find)


def repeated_spans(docs: DataFrame, length: int, gram: int | None = None, most: int = SORTED_STRINGS) -> DataFrame:
    """``id``, ``version``, ``at`` and ``size`` of spans that only hold passages with an earlier copy.

    ``docs`` has ``id``, ``version`` and ``text``. Spans may overlap.
    """
    gram = gram or max(1, length // 3)
    anchors = docs.mapInArrow(_anchor_finder(length, gram), "anchor bigint, id bigint, version bigint, at bigint, size int")
    common = stored(anchors.groupBy("anchor").count().where("count > 1"), "common-anchors")
    # Rows of an anchor that holds over a thousandth of them are dealt to many tasks. There are at most a thousand.
    many = (common.agg(F.sum("count")).first()[0] or 0) / 1000
    hot = F.broadcast(common.where(F.col("count") > many).select("anchor", F.lit(SPREAD).alias("spread")))
    dealt = anchors.join(hot, "anchor", "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("id", "at"), "spread"), F.lit(0)))
    parts = F.when(F.col("count") > many, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    wanted = stored(dealt.join(common.select("anchor", F.explode(parts).alias("part")), ["anchor", "part"]).groupBy("id", "version")
                    .agg(F.collect_list(F.struct("anchor", "at", "size")).alias("wanted")), "anchors")
    strings = docs.join(wanted, ["id", "version"]).mapInArrow(releasing(_slice_strings), _STRINGS)
    results = []
    while True:
        sorted_strings = strings.repartition("anchor").sortWithinPartitions("anchor", "piece", "id", "at")
        found = stored(sorted_strings.mapInArrow(_repeat_finder(length, most), _FOUND), "repeats")
        results.append(found.where("piece is null").drop("piece"))
        again = found.where("piece is not null")
        if gram == length or again.isEmpty():
            break
        gram = length - (length - gram) // 2
        strings = again.mapInArrow(_cutter(length, gram), _STRINGS)
    spans = results[0]
    for more in results[1:]:
        spans = spans.union(more)
    return spans


def _remover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed spans out of each text."""
    for batch in _by_bytes(batches, "text"):
        raw, edges = _bytes_of(batch.column("text"))
        lists = batch.column("found")
        text = np.repeat(np.arange(len(batch)), pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False))
        spans = lists.flatten()
        first = spans.field("at").to_numpy() + edges[text]
        cover = np.bincount(first, minlength=len(raw) + 1)
        cover -= np.bincount(first + spans.field("size").to_numpy(), minlength=len(raw) + 1)
        gone = np.cumsum(cover)[:-1] > 0
        start = gone.copy()
        inner = edges[1:-1][edges[1:-1] < len(raw)]
        start[1:] &= ~gone[:-1]
        start[inner] = gone[inner]
        kept = np.append(0, np.cumsum(~gone))[edges]
        begun = np.append(0, np.cumsum(start))[edges]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.diff(edges)), pa.array(np.diff(begun)),
             _binary(raw[~gone], kept[:-1], kept[1:])], ["id", "n_bytes", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text",
                   gram: int | None = None, most: int = SORTED_STRINGS) -> DataFrame:
    """Remove every byte that lies in a passage of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller integer id, or before it in a text of the
    same id. Passages are judged on the texts as given. Returns the id, ``n_bytes``,
    ``n_spans`` (removed runs) and ``kept``, the bytes left, which may end inside a character.

    A null text is empty, and a null id comes before all others. Rows that repeat an id
    aren't earlier than each other, so equal rows stay or go together. Other columns are
    ignored. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    # The least long stands for a null id; "version" tells apart texts that share an id.
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(-2 ** 63)).alias("id"),
                       F.xxhash64(text).alias("version"), text.alias("text"))
    spans = (repeated_spans(rows, length, gram, most).groupBy("id", "version")
             .agg(F.collect_list(F.struct("at", "size")).alias("found")))
    kind = docs.schema[id_col].dataType.simpleString()
    cut = (rows.join(spans, ["id", "version"], "left")
           .mapInArrow(releasing(_remover), "id bigint, n_bytes bigint, n_spans bigint, kept binary"))
    return cut.select(F.when(F.col("id") != -2 ** 63, F.col("id")).cast(kind).alias(id_col), "n_bytes", "n_spans", "kept")
