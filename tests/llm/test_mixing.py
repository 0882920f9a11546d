"""Mixed sources against a plain sharing loop. All documents are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from basinrisk.llm import mixing


def plain_targets(sizes, weights, limit=3.0):
    """Share all sizes by weight; what a full source can't take goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * share > limit * sizes[s]}
        for s in full or open_:
            target[s] = limit * sizes[s] if full else weight[s] * share
        left -= sum(target[s] for s in full)
        open_ -= full or open_
    return target


def test_few_unequal_documents_come_near_their_targets(spark):
    random.seed(6)
    docs = [(i, "w " * int(random.lognormvariate(5, 1)), random.choice(["a", "b", "c", "d", "e", None]), "x", "y")
            for i in range(300)] + [(900, "w " * 40, "tiny", "x", "y"), (901, None, "empty", "x", "y")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, source string, _source string, _copy string")
    words = mixing.word_count(F.col("text"))
    rows = mixing.copies_to_take(table, words, mixing.cyclic_weights(1, 2, 3)).collect()
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = plain_targets(sizes, (1, 2, 3))
    for source, target in want.items():
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[source]
        assert sum(r.copies * r.size for r in own) == pytest.approx(target, rel=0.03)
        assert all(0 <= r.copies <= 3 for r in own)
    mixed = mixing.mix(table, words, mixing.cyclic_weights(1, 2, 3))
    assert mixed.columns == table.columns and mixed.count() == sum(r.copies for r in rows)
    assert {(r._source, r._copy) for r in mixed.collect()} == {("x", "y")}
