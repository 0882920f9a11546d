"""Near duplicates by SimHash, searched with BK-trees.

Fingerprints are cut into ``radius + 2`` blocks of bits. Two of them that differ in
at most ``radius`` bits agree in at least two whole blocks, so each pair of blocks
names a shard, and a link within the radius lies inside some shard. A shard's
fingerprints form a BK-tree: a child hangs from its parent by their Hamming
distance, and a search follows only edges whose distance is within the radius of
the distance to the node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinrisk.llm.components import connected_components
from basinrisk.llm.ranks import number_rows
from basinrisk.llm.words import as_texts, small_batches
from basinrisk.session import cut_lineage, ship_package

BITS = 64
#: Pairs of fingerprint and node that a search holds at once.
FRONTIER = 1 << 20


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text's runs of ``shingle`` words, after lower-casing A-Z.

    A bit is 1 if over half of the runs' XXH64 hashes (seed 42) have it. A text
    with fewer words counts as one run; one without words has fingerprint 0.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), last.tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first:first + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (64 bits as a signed long) and ``text_mark`` of each whole text; null is empty.

    ``text_mark`` is a short hash that tells apart the texts of rows with one id.
    """
    ship_package(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = as_texts(batch.column(1))
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64)), batch.column(2)],
                                             ["id", "fingerprint", "text_mark"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col), F.xxhash64(text_col).alias("text_mark"))
            .mapInArrow(sketch, f"id {kind}, fingerprint bigint, text_mark bigint")
            .withColumnRenamed("id", id_col))


class Forest:
    """BK-trees of many shards, built and searched level by level.

    ``shard`` holds sorted numbers, ``codes`` the distinct fingerprints of each.
    """

    def __init__(self, shard: np.ndarray, codes: np.ndarray):
        self.codes = codes
        firsts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
        self.root = np.repeat(firsts, np.diff(np.append(firsts, len(shard))))
        waiting = np.setdiff1d(np.arange(len(codes)), firsts, assume_unique=True)
        at = self.root[waiting]
        edges, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(waiting):
            edge = at * (BITS + 1) + np.bitwise_count(codes[waiting] ^ codes[at])
            taken, first, where = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(waiting[first])
            left = np.ones(len(waiting), bool)
            left[first] = False
            at, waiting = waiting[first][where][left], waiting[left]
        order = np.argsort(edges := np.concatenate(edges))
        self.edges, self.children = edges[order], np.concatenate(children)[order]

    def near(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions whose fingerprints differ in at most ``radius`` bits, in batches."""
        everyone = np.arange(len(self.codes))
        work = [(everyone[i:i + FRONTIER // 8], self.root[i:i + FRONTIER // 8])
                for i in range(0, len(everyone), FRONTIER // 8)]
        while work:
            query, node = work.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                work += [(query[half:], node[half:]), (query[:half], node[:half])]
                continue
            apart = np.bitwise_count(self.codes[query] ^ self.codes[node]).astype(np.int64)
            hit = (apart <= radius) & (query > node)
            if hit.any():
                yield query[hit], node[hit]
            low = np.searchsorted(self.edges, node * (BITS + 1) + np.maximum(apart - radius, 0))
            high = np.searchsorted(self.edges, node * (BITS + 1) + np.minimum(apart + radius, BITS), side="right")
            count = high - low
            if total := int(count.sum()):
                step = np.arange(total) - np.repeat(np.cumsum(count) - count, count)
                work.append((np.repeat(query, count), self.children[np.repeat(low, count) + step]))


def join_groups(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked positions the least label among them, in place."""
    while True:
        one, two = label[left], label[right]
        apart = one != two
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        low, high = np.minimum(one, two)[apart], np.maximum(one, two)[apart]
        np.minimum.at(label, high, low)
        while (label != (next_label := label[label])).any():
            label[:] = next_label


def shard_links(shard: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within the radius, one for each fingerprint at most."""
    label = np.arange(len(codes))
    for left, right in Forest(shard, codes).near(radius):
        join_groups(label, left, right)
    linked = np.flatnonzero(label != np.arange(len(codes)))
    return codes[linked], codes[label[linked]]


def near_groups(prints: DataFrame, radius: int, id_col: str = "doc_id") -> DataFrame:
    """Add ``component_id``: the smallest id that links of at most ``radius`` bits reach.

    Equal fingerprints count once in the search, so exact copies cost nothing
    there. Every document keeps its row; one without near copies is its own group.
    """
    spark = prints.sparkSession
    ship_package(spark)
    codes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("_first"))
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [np.uint64(a | b).astype(np.int64).item() for a, b in combinations(blocks, 2)]
    keyed = codes.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("shard")).select("shard.*", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
            many = ~(new & np.append(new[1:], True))
            a, b = shard_links(np.cumsum(new)[many], rows[many, 2].view(np.uint64), radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        held, size = [], 0
        for batch in batches:
            held.append(np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], axis=1))
            size += len(batch)
            if size >= 200_000:  # whole shards go, the last one waits for the rest of its rows
                rows = np.concatenate(held)
                last = np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1))
                if len(last):
                    yield links(np.ascontiguousarray(rows[:last[-1] + 1]))
                    rows = rows[last[-1] + 1:]
                held, size = [rows], len(rows)
        if size:
            yield links(np.concatenate(held))

    found = (keyed.repartition("pair", "bits").sortWithinPartitions("pair", "bits", "fingerprint")
             .mapInArrow(search, "a bigint, b bigint"))
    groups = connected_components(found).withColumnsRenamed({"node": "fingerprint", "component": "_group"})
    labelled = codes.join(groups, "fingerprint", "left").withColumn("_group", F.coalesce("_group", "fingerprint"))
    least = labelled.groupBy("_group").agg(F.min("_first").alias("component_id"))
    of_code = labelled.select("fingerprint", "_group").join(least, "_group").drop("_group")
    return prints.join(of_code, "fingerprint").select(*prints.columns, "component_id")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint``, ``text_mark`` and ``component_id`` of every document.

    Fingerprints are written once to the shared checkpoint folder.
    """
    return near_groups(cut_lineage(simhash(docs, shingle, id_col, text_col)), radius, id_col)


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id.

    Of rows that share this id the first stays, and so it does if no row of a group
    has an id. ``docs`` is written once to the shared checkpoint folder.
    """
    rows = number_rows(docs)
    groups = near_duplicate_groups(rows, shingle, radius, "_row", text_col).select("_row", "component_id")
    place = F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("_row").alias("row"))
    first = (groups.join(rows.select("_row", F.col(id_col)), "_row")
             .groupBy("component_id").agg(F.min(place).alias("_first")).select(F.col("_first.row").alias("_row")))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)
