"""Phrases whose words occur together far more often than apart.

Documents are indexed in shards of bounded size, one language each. The shards count
their words and pairs, and Spark sums these over all shards. Each shard then hears which
of its pairs are frequent overall and extends only those, so longer phrases are counted
only where they can be frequent. A shard never drops a phrase for being rare in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinrisk.llm.memory import release, releasing
from basinrisk.llm.phrase_index import PhraseIndex, Phrases, word_ids
from basinrisk.llm.stored import stored
from basinrisk.llm.words import small_batches
from basinrisk.session import broadcast_measured_tables, ship_package

#: Bytes of text that one shard indexes, unless a single text is longer.
SHARD_BYTES = 4 << 20
NO_LANGUAGE = "und"
_INDEX = "shard bigint, lang string, n_words bigint, vocabulary binary, before binary, after binary"
_COUNTS = "shard bigint, lang string, phrase string, n int, f bigint"


def _pack(values: np.ndarray) -> bytes:
    return len(values).to_bytes(8, "little") + pa.compress(values.astype("<u4").tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], 4 * size, "zstd", asbytes=True), "<u4")


def index_shards(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Index all texts, a row per shard, written to the shared checkpoint folder.

    A null language is ``und``; a null text has no words.
    """
    ship_package(docs.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Array]] = {}
        sizes: dict[str, int] = {}
        number = TaskContext.get().partitionId() << 32

        def shard(lang: str) -> pa.RecordBatch:
            nonlocal number
            vocabulary, ids = word_ids(pa.concat_arrays(held.pop(lang)))
            del sizes[lang]
            number += 1
            index = PhraseIndex.of(ids) if len(ids) else PhraseIndex(ids, ids)
            release()
            names = pa.compress("\n".join(vocabulary.to_pylist()).encode(), "zstd", asbytes=True)
            length = pc.sum(pc.binary_length(vocabulary)).as_py() or 0
            names = (length + max(0, len(vocabulary) - 1)).to_bytes(8, "little") + names
            return pa.RecordBatch.from_pylist([{
                "shard": number, "lang": lang, "n_words": int(np.count_nonzero(ids)), "vocabulary": names,
                "before": _pack(index.before), "after": _pack(index.after)}], schema)

        schema = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()),
                            *((c, pa.binary()) for c in ("vocabulary", "before", "after"))])
        for batch in small_batches(batches):
            for lang in pc.unique(batch.column(0)).to_pylist():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang)).cast(pa.large_string())
                held.setdefault(lang, []).append(texts)
                sizes[lang] = sizes.get(lang, 0) + (pc.sum(pc.binary_length(texts)).as_py() or 0)
                if sizes[lang] >= shard_bytes:
                    yield shard(lang)
            while sum(sizes.values()) >= 3 * shard_bytes:
                yield shard(max(sizes, key=sizes.get))
        for lang in list(held):
            yield shard(lang)

    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)), F.coalesce(F.col(text_col), F.lit("")))
    return stored(texts.mapInArrow(releasing(build), _INDEX), "phrase-index")


def _vocabulary(data: bytes) -> pa.Array:
    text = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True).decode()
    return pa.array(text.split("\n"), pa.string())


def _count_rows(shard: int, lang: str, vocabulary: pa.Array, phrases: Phrases, step: int = 200_000) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(phrases.count), step):
        words = [vocabulary.take(pa.array(w[at:at + step] - 1)) for w in phrases.words]
        size = len(words[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(size, shard)), pa.array([lang]).take(pa.array(np.zeros(size, np.int64))),
             pc.binary_join_element_wise(*words, " "), pa.array(np.full(size, len(words), np.int32)),
             pa.array(phrases.count[at:at + step].astype(np.int64))], ["shard", "lang", "phrase", "n", "f"])


def _short_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and pairs of each shard, in alphabetical order, in which a shuffle packs them best."""
    for batch in batches:
        for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
            if row["n_words"]:
                index, names = PhraseIndex(_unpack(row["before"]), _unpack(row["after"])), _vocabulary(row["vocabulary"])
                words = index.words()
                yield from _count_rows(row["shard"], row["lang"], names, words)
                for pairs in index.extend(words, to_left=False):
                    yield from _count_rows(row["shard"], row["lang"], names, pairs)


def _long_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of three and four words of each shard whose pairs are all in its list ``pairs``."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            pairs = row.column("pairs")[0].values
            row = row.drop_columns("pairs").to_pylist()[0]
            names = _vocabulary(row["vocabulary"])
            ends = pc.split_pattern(pairs, " ").values
            codes = pc.index_in(ends, names).to_numpy(zero_copy_only=False).astype(np.int64) + 1
            size = len(names) + 1
            frequent = np.sort(codes[::2] * size + codes[1::2])

            def known(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                at = np.minimum(np.searchsorted(frequent, a * size + b), len(frequent) - 1)
                return frequent[at] == a * size + b

            index = PhraseIndex(_unpack(row["before"]), _unpack(row["after"]))
            for pairs in index.extend(index.words(), to_left=False):
                for triples in index.extend(pairs.where(known(*pairs.words)), to_left=True):
                    triples = triples.where(known(*triples.words[:2]))
                    yield from _count_rows(row["shard"], row["lang"], names, triples)
                    for longest in index.extend(triples, to_left=False):
                        yield from _count_rows(row["shard"], row["lang"], names, longest.where(known(*longest.words[-2:])))


def frequent_phrases(shards: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``n`` (its words, 1 to 4) and ``f`` for phrases that occur ``least`` times or more."""
    everywhere = Window.partitionBy("lang", "phrase")
    short = stored(shards.mapInArrow(releasing(_short_phrases), _COUNTS)
                        .withColumn("f", F.sum("f").over(everywhere)).where(F.col("f") >= least), "short-phrases")
    pairs = short.where("n = 2").groupBy("shard").agg(F.collect_list("phrase").alias("pairs"))
    long = (shards.join(pairs, "shard").mapInArrow(releasing(_long_phrases), _COUNTS)
            .groupBy("lang", "phrase", "n").agg(F.sum("f").alias("f")).where(F.col("f") >= least))
    return short.select("lang", "phrase", "n", "f").distinct().union(long)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, absorb_percent: int = 80,
                 text_col: str = "text", lang_col: str = "lang", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, strongest first.

    Words are lower-cased (A-Z) runs between blanks; phrases don't cross ``.,;:!?`` or
    line ends. A phrase counts as strong as its weakest cut into two parts: with ``a``
    occurrences of the phrase and ``l`` and ``r`` of the parts, ``score`` is 2,000,000 a / (l + r),
    rounded down. Phrases with fewer than ``least`` occurrences are left out, and so are
    those of which ``absorb_percent`` or more lie in one longer phrase.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language)
    and ``score``. Repeated rows count each time. An empty table gives an empty result.
    """
    broadcast_measured_tables(docs.sparkSession)  # phrases take far less space in files than in memory
    shards = index_shards(docs, text_col, lang_col, shard_bytes)
    known = stored(frequent_phrases(shards, least), "phrases")
    found = known.where("n > 1")
    # A longer phrase holds a shorter one with at least as many occurrences in between, so one word more is enough.
    inside = F.array(F.expr("substring_index(phrase, ' ', n - 1)"), F.expr("substring_index(phrase, ' ', 1 - n)"))
    longer = (found.where("n > 2").select("lang", F.explode(inside).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("longest")))
    free = (found.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longest").isNull() | (100 * F.col("longest") < absorb_percent * F.col("f"))))
    cuts = (free.select("lang", "phrase", "n", F.col("f").alias("a"), F.explode(F.expr("sequence(1, n - 1)")).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("rest", F.expr("substring_index(phrase, ' ', k - n)")))
    parts = known.select("lang", F.col("phrase").alias("part"), F.col("f"))
    cuts = (cuts.join(parts.select("lang", F.col("part").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(parts.select("lang", F.col("part").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase").agg(weakest).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    words = shards.groupBy("lang").agg(F.sum("n_words").alias("n"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return (ranked.join(words, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
