"""Phrase counts and collocations against plain counting on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from basinrisk.llm.phrase_index import PhraseIndex, word_ids
from basinrisk.llm.phrases import collocations

SCHEMA = "doc_id bigint, text string, lang string, phrase string, shard int, f int"


def runs(text):
    for run in re.split(r"[.,;:!?\n\x0b\x0c\r]", text or ""):
        words = re.findall(r"[^ \t]+", re.sub("[A-Z]", lambda m: m[0].lower(), run))
        if words:
            yield words


def counts(texts, depth=4):
    return Counter(tuple(w[i:i + n]) for t in texts for w in runs(t) for n in range(1, depth + 1)
                   for i in range(len(w) - n + 1))


def made_up(seed, size):
    random.seed(seed)
    words = ["dry", "Creek", "bed", "é", "the", "of", "x#y"]
    return " ".join(random.choice(words) + random.choice(["", "", "", ",", " .", "\t", "\n"]) for _ in range(size))


@pytest.mark.parametrize("texts", [[made_up(s, 60) for s in range(20)], ["one"], ["a a a a a a", None, "", " ,, \n"]])
def test_index_counts_every_phrase(texts):
    vocabulary, ids = word_ids(pa.array(texts, pa.string()))
    names = np.array(["", *vocabulary.to_pylist()], object)
    index = PhraseIndex.of(ids)
    found, groups = Counter(), [index.words()]
    for step in (True, False, True, None):
        for phrases in groups:
            found.update({tuple(names[[w[i] for w in phrases.words]]): int(c) for i, c in enumerate(phrases.count)})
        groups = [longer for phrases in groups for longer in index.extend(phrases, step, places=40)]
    assert found == counts(texts)


def plain_collocations(docs, least, top):
    result = {}
    for lang in {d[2] or "und" for d in docs}:
        f = counts([d[1] for d in docs if (d[2] or "und") == lang])
        n = sum(c for p, c in f.items() if len(p) == 1)
        able = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in able.items():
            if any(100 * b >= 80 * a for q, b in able.items() if len(q) > len(p)
                   and any(q[i:i + len(p)] == p for i in range(len(q)))):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            result[lang, rank] = p.decode(), -a, left, right, n, -score
    return result


def test_collocations_equal_plain_counting(spark):
    docs = [(i, made_up(i, 80 + 10 * (i % 5)), ("en", "fr", None)[i % 3]) for i in range(60)]
    docs += [(99, "the dry creek bed " * 40, "en"), (99, "the dry creek bed " * 40, "en"), (None, None, "de"), (7, "", None)]
    table = spark.createDataFrame([(*d, "p", 1, 2) for d in docs], SCHEMA).repartition(5)
    for size in (1000, 1 << 20):
        found = {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score)
                 for r in collocations(table, least=12, top=70, shard_bytes=size).collect()}
        assert found == plain_collocations(docs, 12, 70)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
