"""Removal of repeated passages against plain search. All texts are made up for the test."""

import random
from collections import Counter

import numpy as np
import pytest

from basinrisk.llm.column_index import ColumnIndex, later_repeats
from basinrisk.llm.repeated_text import anchored_strings, remove_repeats

SCHEMA = "doc_id bigint, text string, id string, version int, at string, piece int"


def pack(strings):
    return np.frombuffer(b"".join(strings), np.uint8), np.append(0, np.cumsum([len(s) for s in strings])).astype(np.int64)


def test_columns_sort_suffixes_and_measure_prefixes():
    random.seed(2)
    for _ in range(200):
        strings = [bytes(random.choices(b"ab\x00", k=random.randint(0, 9))) for _ in range(random.randint(1, 6))]
        index = ColumnIndex(*pack(strings))
        suffixes = sorted((s[i:] + bytes([0]) * 0, k, i) for k, s in enumerate(strings) for i in range(len(s) + 1))
        texts = [s for s, _, _ in sorted(suffixes, key=lambda x: (x[0] != b"", [c + 1 for c in x[0]]))]
        shared = [0] + [next((n for n, (a, b) in enumerate(zip(x, y)) if a != b), min(len(x), len(y)))
                        for x, y in zip(texts, texts[1:])]
        assert index.common.tolist() == shared
        place, string, start = index.suffixes(1)
        assert all(texts[p] == strings[s][a:] for p, s, a in zip(place, string, start))


def test_later_repeats_equal_plain_search():
    random.seed(3)
    for _ in range(200):
        strings = [bytes(random.choices(b"abc", k=random.randint(0, 12))) for _ in range(random.randint(1, 8))]
        order, length = np.array([random.randint(0, 3) * 100 for _ in strings]), random.randint(1, 4)
        starts = {}
        for i, s in enumerate(strings):
            for at in range(len(s) - length + 1):
                starts.setdefault(s[at:at + length], []).append((order[i] + at, i, at))
        want = sorted((i, at) for found in starts.values() for when, i, at in found if when > min(found)[0])
        assert sorted(zip(*map(np.ndarray.tolist, later_repeats(*pack(strings), order, length)))) == want


@pytest.mark.parametrize("gram", [1, 3, 8])
def test_each_passage_lies_in_one_string_found_by_its_content(gram):
    random.seed(gram)
    texts = [bytes(random.choices(b"ab", k=random.choice((0, 7, 8, 9, 60)))) for _ in range(40)] + [b"a" * 50]
    raw, edges = pack(texts)
    text, first, end, anchor = anchored_strings(raw, edges, 8, gram)
    anchors, covered = {}, Counter()
    for t, a, b, k in zip(text, first, end, anchor):
        assert edges[t] <= a and b <= edges[t + 1]
        inside = [bytes(raw[i:i + 8]) for i in range(a, b - 7)]
        assert len(set(inside)) == len(inside) > 0
        for i, passage in enumerate(inside, a):
            covered[i] += 1
            assert anchors.setdefault(passage, k) == k
    assert covered == Counter(i for a, b in zip(edges, edges[1:]) for i in range(a, b - 7))


def plain_removal(docs, length):
    first = {}
    for key, text in docs:
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            when = (-1 if key is None else key, at)
            passage = data[at:at + length]
            first[passage] = min(first.get(passage, when), when)
    for key, text in docs:
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - length + 1):
            if first[data[at:at + length]] < (-1 if key is None else key, at):
                gone.update(range(at, at + length))
        yield key, len(data), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(data) if i not in gone)


def made_up_docs():
    random.seed(9)
    words = ["ash", "burned", "é", "creek", "slope", "rain", "mud", "of", "a", "Ridge"]
    shared = [" ".join(random.choices(words, k=40)) for _ in range(4)]
    docs = []
    for key in random.sample(range(200), 60):
        parts = [" ".join(random.choices(words, k=random.randint(0, 50)))]
        parts += random.choices(shared, k=random.randint(0, 2)) + [" ".join(random.choices(words, k=9))]
        docs.append((key, " ".join(parts)))
    docs += [(300, docs[0][1]), (301, docs[0][1]), (301, docs[0][1]), (301, shared[1]), (None, shared[0]), (302, None),
             (303, ""), (304, "x" * 500), (305, "ab" * 3000)]
    return docs


@pytest.mark.parametrize(("length", "most"), [(100, 20_000), (30, 20_000), (30, 3)])
def test_removal_equals_plain_search(spark, length, most):
    docs = made_up_docs()
    table = spark.createDataFrame([(*d, "i", 1, "a", 2) for d in docs], SCHEMA).repartition(5)
    found = remove_repeats(table, length, most=most).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in found) == Counter(plain_removal(docs, length))


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
