"""Language of a text by character models with interpolated Kneser-Ney smoothing."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinrisk.llm.words import small_batches, sums_by_text, word_batch
from basinrisk.session import cut_lineage, ship_package

ORDER = 4
DISCOUNT = 0.75
#: The models learn from about this many documents of each language, and fewer where these would hold more than
#: about SAMPLE_CHARS characters, but never from fewer than about FEWEST_DOCS.
SAMPLE_DOCS = 500
SAMPLE_CHARS = 5_000_000
FEWEST_DOCS = 50
#: A text is rejected if it costs more than this many times what the costliest text kept out of the fit does.
SLACK = 1.25
#: The same for languages with too few texts to keep some out, against the costliest text of any language.
SLACK_UNTRIED = 2.0
UNKNOWN = "und"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` characters that end at each position; meaningless at the first ones."""
    value = np.full(len(codes), length, np.uint64)
    for back in range(length - 1, -1, -1):
        value = (value ^ np.roll(codes, back).astype(np.uint64)) * _STEP
        value ^= value >> np.uint64(29)
    return value


def _hash_of(texts: list[str]) -> np.ndarray:
    """``_hashes`` of whole strings of one length."""
    if not texts:
        return np.zeros(0, np.uint64)
    size = len(texts[0])
    return _hashes(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), size)[size - 1::size]


def smoothed(words: Counter[str], order: int = ORDER) -> tuple[dict[str, float], dict[str, float], float]:
    """Probabilities of seen n-grams, weights of the shorter context below each seen context, and the floor.

    Words stand between spaces, and no n-gram reaches over a space. N-grams below
    the top order count the characters seen before them, except at a word's start.
    """
    counts: list[Counter[str]] = [Counter() for _ in range(order + 1)]
    for word, n in words.items():
        padded = f" {word} "
        for end in range(1, len(padded)):
            gram = padded[max(0, end - order + 1):end + 1]
            counts[len(gram)][gram] += n
    for size in range(order - 1, 0, -1):
        for gram in counts[size + 1]:
            counts[size][gram[1:]] += 1
    total, kinds = Counter(), Counter()
    for size in range(1, order + 1):
        for gram, n in counts[size].items():
            total[gram[:-1]] += n
            kinds[gram[:-1]] += 1
    below = {context: DISCOUNT * kinds[context] / total[context] for context in total}
    floor = below.get("", 1.0) / (len(counts[1]) + 1)
    chance: dict[str, float] = {}
    for size in range(1, order + 1):
        for gram, n in counts[size].items():
            shorter = chance[gram[1:]] if size > 1 else 1 / (len(counts[1]) + 1)
            chance[gram] = (n - DISCOUNT) / total[gram[:-1]] + below[gram[:-1]] * shorter
    return chance, below, floor


@dataclass
class LanguageModel:
    """Sorted hashes of n-grams and contexts, with log2 values for each language."""

    languages: list[str]
    floor: np.ndarray = field(default_factory=lambda: np.zeros(0))
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    contexts: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @classmethod
    def fit(cls, words: dict[str, Counter[str]]) -> LanguageModel:
        """Learn from the word counts of each language."""
        fitted = {lang: smoothed(words[lang]) for lang in sorted(words)}
        model = cls(list(fitted), np.log2([f[2] for f in fitted.values()]))
        for size in range(1, ORDER + 1):
            keys = sorted({g for chance, _, _ in fitted.values() for g in chance if len(g) == size})
            values = np.array([[cls._chance(g, *f) for f in fitted.values()] for g in keys])
            model.grams.append(cls._table(keys, values, len(fitted)))
            keys = sorted({c for _, below, _ in fitted.values() for c in below if len(c) == size - 1})
            values = np.array([[below.get(c, 1.0) for _, below, _ in fitted.values()] for c in keys])
            model.contexts.append(cls._table(keys, values, len(fitted)))
        return model

    @staticmethod
    def _chance(gram: str, chance: dict[str, float], below: dict[str, float], floor: float) -> float:
        weight = 1.0
        while gram not in chance:
            if len(gram) == 1:
                return weight * floor
            weight *= below.get(gram[:-1], 1.0)
            gram = gram[1:]
        return weight * chance[gram]

    @staticmethod
    def _table(keys: list[str], values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = _hash_of(keys) if keys and keys[0] else np.zeros(len(keys), np.uint64)
        order = np.argsort(hashes)
        return hashes[order], np.log2(values.reshape(-1, width))[order].astype(np.float32)

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
        return table[0][at] == keys, at

    def word_costs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each language needs for each word and the space after it; characters of both."""
        codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        size = np.fromiter(map(len, words), np.int64, len(words)) + 1
        reach = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + 2  # characters from the space on
        bits = np.zeros((len(codes) - 1, len(self.languages)), np.float32)
        left = np.arange(1, len(codes))
        for length in range(ORDER, 0, -1):
            ready = reach[left - 1] >= length
            here = left[ready]
            found, at = self._find(self.grams[length - 1], _hashes(codes, length)[here])
            bits[here[found] - 1] -= self.grams[length - 1][1][at[found]]
            missed = here[~found]
            if length > 1:
                known, at = self._find(self.contexts[length - 1], _hashes(codes, length - 1)[missed - 1])
                bits[missed[known] - 1] -= self.contexts[length - 1][1][at[known]]
            else:
                bits[missed - 1] -= self.floor.astype(np.float32)
            left = np.concatenate([left[~ready], missed])
        return np.add.reduceat(bits, np.cumsum(size) - size, axis=0), size

    def costs(self, column) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bits a character of each text in each language, its characters, and whether it has a letter."""
        batch = word_batch(column, lower=False)
        lowered = pc.utf8_lower(batch.vocabulary)
        bits = np.zeros((len(lowered), len(self.languages)))
        size = np.zeros(len(lowered), np.int64)
        for first in range(0, len(lowered), 50_000):
            part = slice(first, first + 50_000)
            bits[part], size[part] = self.word_costs(lowered[part].to_pylist())
        letters = pc.match_substring_regex(batch.vocabulary, r"\p{L}").to_numpy(zero_copy_only=False)
        chars = sums_by_text(size[batch.codes], batch.starts)
        total = np.stack([sums_by_text(bits[batch.codes, i], batch.starts) for i in range(len(self.languages))], axis=1)
        lettered = sums_by_text(letters[batch.codes].astype(float), batch.starts) > 0
        return total / np.maximum(chars, 1)[:, None], chars, lettered


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id") -> LanguageModel | None:
    """Fit a model on a bounded sample of labelled documents; None if there are none.

    A document is sampled whole, by the hash of its id, however long it is; repeated rows count as
    often as they occur. A fifth of each language's sample stays out of the fit and sets the
    language's rejection limit, unless the language has fewer than FEWEST_DOCS documents.
    """
    usable = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("hash")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
    sizes = usable.groupBy("lang").agg(F.count("*"), F.sum(F.length("text").cast("bigint"))).collect()
    if not sizes:
        return None
    share = {lang: min(1.0, SAMPLE_DOCS / n, max(SAMPLE_CHARS / chars, FEWEST_DOCS / n)) for lang, n, chars in sizes}
    by_lang = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    draw = F.shiftrightunsigned("hash", 11) / F.lit(float(1 << 53))
    tried = F.col("lang").isin([lang for lang, n, _ in sizes if n >= FEWEST_DOCS]) & (F.pmod("hash", F.lit(5)) == 0)
    sample = cut_lineage(usable.where(draw < by_lang[F.col("lang")]).select("lang", "text", tried.alias("tried")))
    counts = (sample.where("NOT tried").select("lang", F.explode(F.split("text", r"[ \t\n\x0B\f\r]+")).alias("word"))
              .where("word != ''").groupBy("lang", "word").count().toArrow())
    words: dict[str, Counter[str]] = defaultdict(Counter)
    for lang, word, n in zip(*(c.to_pylist() for c in counts.columns), strict=True):
        words[lang][word.lower()] += n
    if not words:
        return None
    model = LanguageModel.fit(words)
    model.limits = np.full(len(model.languages), np.inf)
    costs = (identify(sample, model).where("lang = lang_pred").groupBy("lang", "tried")
             .agg(F.max("bits_per_char").alias("most")).collect())
    known = {r.lang: SLACK * r.most for r in costs if r.tried}
    untried = SLACK_UNTRIED * max((r.most for r in costs), default=np.inf)
    model.limits = np.array([known.get(lang, untried) for lang in model.languages])
    return model


#: Columns that ``identify`` adds.
ADDED = ("lang_pred", "score", "bits_per_char", "rejected")


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``bits_per_char`` and ``rejected``.

    The language with the lowest cost a character wins. Its score is its share of
    the odds, all languages being equally likely before. A text that costs more
    than the language's limit is ``rejected`` but keeps its prediction. A text
    that is null or has no letter is "und", scores 0 and is rejected, and so is
    every text without a model. Earlier columns with these names are replaced.
    """
    ship_package(docs.sparkSession)
    added = list(ADDED)
    kept = [c for c in docs.columns if c not in added]
    column = kept.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in small_batches(batches):
            if known is None:
                n = len(batch)
                found = [pa.array([UNKNOWN] * n), pa.array(np.zeros(n)), pa.nulls(n, pa.float64()), pa.array([True] * n)]
            else:
                cost, chars, lettered = known.costs(batch.column(column))
                best = cost.argmin(axis=1)
                least = cost[np.arange(len(best)), best]
                odds = np.exp2(np.maximum((least[:, None] - cost) * chars[:, None], -1000.0)).sum(axis=1)
                names = np.where(lettered, np.array(known.languages, object)[best], UNKNOWN)
                found = [pa.array(names, pa.string()), pa.array(np.where(lettered, 1 / odds, 0.0)),
                         pa.array(least, mask=chars == 0), pa.array(~lettered | (least > known.limits[best]))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*kept, *added])

    schema = docs.select(*kept).schema
    for name, kind in zip(added, ("string", "double", "double", "boolean"), strict=True):
        schema = schema.add(name, kind)
    return docs.select(*kept).mapInArrow(predict, schema)


def drop_unknown(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` without the texts that ``identify`` rejects, with their own columns unchanged."""
    own = {c: f"_own_{c}" for c in docs.columns if c in ADDED}
    found = identify(docs.withColumnsRenamed(own), model, own.get(text_col, text_col))
    return found.where(~F.col("rejected")).select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])
