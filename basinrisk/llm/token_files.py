"""Token ids in files of fixed-width bits.

A file is a set of segments, kept as rows of a Parquet table so that any store
Spark can write serves, and a lost task leaves nothing behind. A segment holds
whole documents: each id takes the fewest bits that hold the largest id of the
vocabulary. Ids lie in blocks of ``BLOCK``, each a whole number of bytes, and
``block_offsets`` gives the byte at which each begins, so any id can be read by
unpacking one block.

Columns: ``part`` and ``start`` (the segment's place: its write task, and the ids
of that task before it), ``bits``, ``n_ids``, ``payload``, ``block_offsets``, and
``doc_ids`` with ``doc_sizes`` in order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basinrisk.llm.tokens import encoder
from basinrisk.llm.words import small_batches
from basinrisk.session import checkpoint_dir, ship_package

BLOCK = 4096
#: A segment is closed once it holds this many ids.
SEGMENT_IDS = 1 << 20


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits``-wide little-endian fields without gaps."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    fields = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(fields.ravel(), bitorder="little").tobytes()


def unpack_bits(payload: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a payload."""
    if bits in (8, 16, 32):
        return np.frombuffer(payload, f"<u{bits // 8}", count).astype(np.uint32)
    raw = np.frombuffer(payload, np.uint8)
    fields = np.unpackbits(raw, count=count * bits, bitorder="little").reshape(count, bits)
    whole = np.zeros((count, 32), np.uint8)
    whole[:, :bits] = fields
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


def read_ids(segment, first: int, count: int) -> np.ndarray:
    """Ids ``first`` to ``first + count - 1`` of a segment row, from the blocks that hold them."""
    low, high = first // BLOCK, -(-(first + count) // BLOCK)
    begin = segment["block_offsets"][low]
    ids = unpack_bits(bytes(segment["payload"][begin:]), segment["bits"],
                      min(high * BLOCK, segment["n_ids"]) - low * BLOCK)
    return ids[first - low * BLOCK:first - low * BLOCK + count]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", segment_ids: int = SEGMENT_IDS) -> None:
    """Tokenize ``docs`` and write them to ``path`` in ascending id order.

    Texts are sorted before they are tokenized, so each is tokenized once. A null
    text is empty and leaves ``end_id`` alone.
    """
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        code = encoder(tokenizer)
        bits = bits_for(max(code.tokenizer.get_vocab_size(), end_id + 1))
        waiting: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate([w[0] for w in waiting])
            sizes = np.concatenate([w[1] for w in waiting])
            offsets = np.arange(0, len(ids), BLOCK, dtype=np.int64) * bits // 8
            row = [part, start, bits, len(ids), pack_bits(ids, bits), offsets.tolist(),
                   pa.concat_arrays([w[2] for w in waiting]), sizes.tolist()]
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            columns = [pa.array([v], k) for v, k in zip(row[:6], kinds, strict=True)]
            columns += [pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), row[6]),
                        pa.array([row[7]], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, names)

        held = 0
        for batch in small_batches(batches):
            ids, bounds = code.encode(batch.column(1), end_id)
            first = 0
            while first < len(batch):
                last = min(max(int(np.searchsorted(bounds, bounds[first] + segment_ids - held)), first + 1), len(batch))
                waiting.append((ids[bounds[first]:bounds[last]], np.diff(bounds[first:last + 1]),
                                batch.column(0).slice(first, last - first)))
                held += int(bounds[last] - bounds[first])
                first = last
                if held >= segment_ids:
                    yield segment()
                    start, held, waiting = start + held, 0, []
        if waiting:
            yield segment()

    names = ["part", "start", "bits", "n_ids", "payload", "block_offsets", "doc_ids", "doc_sizes"]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = ("part int, start bigint, bits int, n_ids bigint, payload binary, block_offsets array<bigint>, "
              f"doc_ids array<{kind}>, doc_sizes array<bigint>")
    (docs.select(F.col(id_col), F.col(text_col)).repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)
     .mapInArrow(write, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: ``doc_id``, ``start`` over all documents, ``n_tokens`` and ``ids`` (bytes).

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    segments = spark.read.parquet(path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, start, bits, count, payload, _, docs, sizes = (batch.column(i)[row] for i in range(8))
                data = memoryview(unpack_bits(payload.as_buffer(), bits.as_py(), count.as_py()).astype("<u4").tobytes())
                size = sizes.values.to_numpy()
                ends = np.cumsum(size)
                spans = [bytes(data[4 * (e - n):4 * e]) for n, e in zip(size.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(size), part.as_py(), np.int32)), docs.values,
                     pa.array(start.as_py() + ends - size), pa.array(size), pa.array(spans, pa.binary())],
                    ["part", "doc_id", "_start", "n_tokens", "ids"])

    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    docs = segments.mapInArrow(unpack, f"part int, doc_id {kind}, _start bigint, n_tokens bigint, ids binary")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each write task.
    parts = (segments.groupBy("part").agg(F.sum("n_ids").alias("_n"))
             .select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (docs.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("_before") + F.col("_start")).alias("start"), "n_tokens", "ids"))


def new_token_path(spark: SparkSession) -> str:
    """A path for token files that no other run uses, in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"

