"""Pack documents into sequences of a fixed capacity.

Pieces of one length are interchangeable, so the packing is worked out on the
number of pieces of each length: at most ``capacity`` numbers, whatever the size
of the corpus. A plan says which places the pieces of each length take; every
piece then finds its place from its number among the pieces of its length. The
result is the packing that one machine with all pieces in memory would find.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinrisk.llm.memory import releasing
from basinrisk.llm.ranks import number_in_group
from basinrisk.llm.stored import stored
from basinrisk.llm.tokens import encoder
from basinrisk.llm.words import small_batches
from basinrisk.session import ship_package

#: Token ids that a task hands over at once.
BATCH_IDS = 1 << 22


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity``.

    Returns a row per piece: the id, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length`` and ``ids``, its ids as little-endian unsigned 32-bit
    integers. Each document ends with ``end_id``, so an empty or null text gives one
    piece of length 1.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _cut(batches)
        encoder(tokenizer).forget()

    def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, bounds = encoder(tokenizer).encode(batch.column(1), end_id)
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(sizes[doc] - start, capacity)
            edges = np.append(0, np.cumsum(length))  # pieces follow each other without gaps
            step = max(1, BATCH_IDS // capacity)
            for first in range(0, len(doc), step):
                part = slice(first, first + step)
                ends = edges[first:first + step + 1]
                data = ids[ends[0]:ends[-1]].astype("<u4")
                offsets = (4 * (ends - ends[0])).astype(np.int32)
                held = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc[part])), pa.array(piece[part].astype(np.int32)),
                     pa.array(start[part].astype(np.int64)), pa.array(length[part].astype(np.int64)), held],
                    ["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col))
            .mapInArrow(releasing(cut), f"id {kind}, piece int, start bigint, length bigint, ids binary")
            .withColumnRenamed("id", id_col))


class _Gaps:
    """Open sequences by free space, as ranges of neighbouring sequence numbers."""

    def __init__(self) -> None:
        self.free: list[int] = []
        self.ranges: dict[int, list[tuple[int, int]]] = {}

    def add(self, gap: int, first: int, count: int) -> None:
        if gap <= 0 or count <= 0:
            return
        if gap not in self.ranges:
            bisect.insort(self.free, gap)
            self.ranges[gap] = []
        self.ranges[gap].append((first, count))

    def take(self, gap: int) -> tuple[int, int]:
        found = self.ranges[gap].pop()
        if not self.ranges[gap]:
            del self.ranges[gap]
            self.free.remove(gap)
        return found

    def tightest(self, length: int) -> int | None:
        at = bisect.bisect_left(self.free, length)
        return self.free[at] if at < len(self.free) else None


def packing_plan(counts: Mapping[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length.

    Pieces over a third of the capacity fit at most twice into a sequence. The
    longest one left is matched with the longest other that still fits beside it.
    Smaller pieces then go, longest first, to the sequence with the least space
    that suffices, or to a new one.

    A row says: pieces ``rank`` to ``rank + count - 1`` of a length lie in the
    sequences from ``sequence`` on, ``per`` of them in each from ``offset`` on.
    """
    plan: list[tuple[int, int, int, int, int, int]] = []
    placed = dict.fromkeys(counts, 0)
    gaps, sequences = _Gaps(), 0

    def put(length: int, count: int, sequence: int, per: int, offset: int) -> None:
        plan.append((length, placed[length], count, sequence, per, offset))
        placed[length] += count

    left = {n: c for n, c in counts.items() if 3 * n > capacity and c > 0}
    order = sorted(left)
    while order:
        big = order[-1]
        at = bisect.bisect_right(order, capacity - big) - 1
        mate = order[at] if at >= 0 else None
        if mate == big and left[big] == 1:
            mate = order[at - 1] if at > 0 else None
        if mate is None:
            count = left[big]
            put(big, count, sequences, 1, 0)
            gaps.add(capacity - big, sequences, count)
        elif mate == big:
            count = left[big] // 2
            put(big, 2 * count, sequences, 2, 0)
            gaps.add(capacity - 2 * big, sequences, count)
            left[big] -= count
        else:
            count = min(left[big], left[mate])
            put(big, count, sequences, 1, 0)
            put(mate, count, sequences, 1, big)
            gaps.add(capacity - big - mate, sequences, count)
            left[mate] -= count
        left[big] -= count
        sequences += count
        order = [n for n in order if left[n]]

    for length in sorted((n for n, c in counts.items() if 3 * n <= capacity and c > 0), reverse=True):
        rest = counts[length]
        while rest:
            gap = gaps.tightest(length)
            if gap is None:
                fresh = -(-rest // (capacity // length))
                gaps.add(capacity, sequences, fresh)
                sequences += fresh
                gap = capacity
            first, count = gaps.take(gap)
            per = gap // length
            full = min(count, rest // per)
            offset = capacity - gap
            if full:
                put(length, full * per, first, per, offset)
                gaps.add(gap - per * length, first, full)
                rest -= full * per
            if full < count and rest:
                put(length, rest, first + full, rest, offset)
                gaps.add(gap - rest * length, first + full, 1)
                full, rest = full + 1, 0
            gaps.add(gap, first + full, count - full)
    columns = ["length", "rank", "count", "sequence", "per", "offset"]
    return pd.DataFrame(plan, columns=columns, dtype="int64").sort_values(["length", "rank"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Pieces of a sequence lie side by side from offset 0. Repeated rows are packed
    as often as they occur. ``pieces`` is written once to the shared checkpoint
    folder, as it is read more than once.
    """
    ship_package(pieces.sparkSession)
    pieces = stored(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must be 1 to {capacity}")
    plan = packing_plan(counts, capacity)
    key = plan["length"].to_numpy() * np.int64(1 << 48) + plan["rank"].to_numpy()
    table = {c: plan[c].to_numpy() for c in ("rank", "sequence", "per", "offset")}

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, number = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        at = np.searchsorted(key, size * np.int64(1 << 48) + number, side="right") - 1
        step = number - table["rank"][at]
        return pd.DataFrame({"sequence_id": table["sequence"][at] + step // table["per"][at],
                             "offset": table["offset"][at] + step % table["per"][at] * size})

    numbered = number_in_group(pieces, ["length"], F.struct(id_col, "piece"), [F.col(id_col), F.col("piece")], "_rank")
    return (numbered.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.*"))
