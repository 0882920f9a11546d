"""Text operators as Spark jobs, against plain versions on small made-up rows.

The rows hold nulls in every column, empty and long texts, repeated ids and rows,
and extra columns whose names the operators use themselves.
"""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basinrisk.llm import (exact_dedup, html_text, language_id, mixing, near_dedup, packing, quality,
                           sharding, token_files)
from basinrisk.llm.tokens import tokenizer_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, target string"
LONG = " ".join(f"ridge{i % 977} storm{i % 31}" for i in range(30_000))
STORY = "the creek rose after the storm and the road below the burned ridge was closed for two days "
GERMAN = "der Bach stieg nach dem Sturm und die Straße unter dem verbrannten Hang war zwei Tage gesperrt "
ROWS = [
    (1, STORY * 3, "en", "web", 1, "a", "b"), (2, (STORY * 3).upper(), "en", "web", 1, "a", "b"),
    (3, STORY * 3, None, None, None, None, None), (4, None, "en", "web", 1, "a", "b"), (5, "", "de", "books", 1, "a", "b"),
    (6, " \n\t ", "de", "books", 1, "a", "b"), (7, GERMAN * 4, "de", "books", 1, "a", "b"),
    (7, GERMAN * 4, "de", "books", 1, "a", "b"), (8, GERMAN * 4 + "heute", "de", "news", 1, "a", "b"),
    (9, "short text", "en", "news", 1, "a", "b"), (9, "another text of the same id", "en", "news", 1, "a", "b"),
    (None, "a text without an id", "en", "news", 1, "a", "b"), (10, LONG, "en", "web", 1, "a", "b"),
    (11, "Short TEXT", "en", None, 1, "a", "b"), (12, "!!! ### $$$ %%%", None, "web", 1, "a", "b"),
]
TRAIN = [(100 + i, (STORY if i % 2 else GERMAN) * (1 + i % 3), "en" if i % 2 else "de", "web", 1, "a", "b")
         for i in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").encode().lower().decode()


def test_exact_groups_equal_plain_grouping(docs, no_docs):
    groups = defaultdict(list)
    for row in ROWS:
        groups[lower(row[1])].append(row[0])
    want = Counter((i, max((x for x in ids if x is not None), default=None), len(ids))
                   for ids in groups.values() for i in ids)
    found = exact_dedup.duplicate_groups(docs, keep="max")
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found.collect()) == want
    assert exact_dedup.duplicate_groups(no_docs).count() == 0


def test_dropping_duplicates_loses_no_text(docs, no_docs):
    left = exact_dedup.drop_duplicates(docs, keep="max")
    assert left.columns == docs.columns
    rows = left.collect()
    assert {lower(r.text) for r in rows} == {lower(r[1]) for r in ROWS}
    # Id 9 has two texts: one is kept by document 11, the other stays.
    assert [r.text for r in rows if r.doc_id == 9] == ["another text of the same id"]
    assert exact_dedup.drop_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("drop", [exact_dedup.drop_duplicates, near_dedup.drop_near_duplicates])
def test_one_row_of_repeated_rows_stays(spark, docs, drop):
    nameless = spark.createDataFrame([(None, GERMAN * 9, "de", "web", 1, "a", "b")] * 3, SCHEMA)
    once, twice = drop(docs.union(nameless)), drop(docs.union(nameless).union(docs))
    texts = Counter(lower(r.text) for r in once.collect())
    assert max(texts.values()) == 1 and texts[lower(GERMAN * 9)] + texts[lower(GERMAN * 4)] >= 1
    assert Counter(once.collect()) == Counter(twice.collect())


def test_near_groups_equal_all_pairs(docs, no_docs):
    prints = [(r[0], near_dedup.fingerprint(r[1] or "", 4)) for r in ROWS]
    group = {p: p for _, p in prints}

    def find(p):
        while group[p] != p:
            p = group[p]
        return p

    for _, a in prints:
        for _, b in prints:
            if (a ^ b).bit_count() <= 4:
                group[find(a)] = find(b)
    least = {}
    for i, p in prints:
        if i is not None:
            least[find(p)] = min(i, least.get(find(p), i))
    found = near_dedup.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == Counter((i, least.get(find(p))) for i, p in prints)
    left = near_dedup.drop_near_duplicates(docs).collect()
    assert {find(near_dedup.fingerprint(r.text or "", 4)) for r in left} == {find(p) for _, p in prints}
    assert near_dedup.drop_near_duplicates(no_docs).count() == 0


def test_mix_meets_targets_and_keeps_columns(spark, docs, no_docs):
    many = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"),
        F.when(F.col("id") % 10 < 6, "a").when(F.col("id") % 10 < 9, "b").alias("source"))
    taken = mixing.copies_to_take(many, mixing.word_count(F.col("text")), mixing.cyclic_weights(1, 2, 3))
    sums = taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"),
                                       F.first("target").alias("target"), F.first("source_size").alias("own")).collect()
    assert len(sums) == 3
    for row in sums:
        assert row.taken == pytest.approx(row.target, rel=0.1) and row.target <= 3 * row.own + 1e-6
    assert sum(r.target for r in sums) == pytest.approx(sum(r.own for r in sums))
    mixed = mixing.mix(docs, mixing.word_count(F.col("text")), mixing.cyclic_weights(1, 2, 3))
    assert mixed.columns == docs.columns and mixed.exceptAll(mixed.intersect(docs)).distinct().exceptAll(docs).count() == 0
    assert mixing.mix(no_docs, mixing.word_count(F.col("text")), mixing.cyclic_weights(1)).count() == 0


def test_sequences_hold_every_token_once(docs, no_docs):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack(packing.token_pieces(docs, path, 2048), 2048).collect()
    assert {r.doc_id for r in rows} == {r[0] for r in ROWS}
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for spans in filled.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack(packing.token_pieces(no_docs, path, 2048), 2048).count() == 0


def test_sequences_hold_the_ids_of_every_document(spark, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    texts = [r[1] for r in ROWS]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = defaultdict(bytes)
    for r in sorted(corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect(), key=lambda r: r.piece):
        assert len(r.ids) == 4 * r.length and len(found[r.doc_id]) == 4 * r.start
        found[r.doc_id] += r.ids
    assert found == {i: b"".join(x.to_bytes(4, "little") for x in [*plain.encode(t or "", add_special_tokens=False).ids, 0])
                     for i, t in enumerate(texts)}


def test_token_files_give_back_the_ids(spark, docs, no_docs, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, segment_ids=5000)
    found = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    want = Counter()
    for i, text, *_ in ROWS:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        want[i, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))] += 1
    assert Counter((r.doc_id, r.n_tokens, zlib.crc32(r.ids)) for r in found) == want
    assert [r.doc_id or 0 for r in found] == sorted(r[0] or 0 for r in ROWS)
    at = 0
    for r in found:
        assert r.start == at
        at += r.n_tokens
    token_files.write_token_files(no_docs, str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_shards_have_gapless_slots(docs, no_docs):
    rows = sharding.assign_shards(docs, "doc_id", 4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == len(ROWS) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.doc_id, r.shard) for r in rows}) == len({r[0] for r in ROWS})
    assert sharding.assign_shards(no_docs, "doc_id", 4).count() == 0


def test_quality_measures_equal_plain_counts(docs, no_docs):
    def plain(text):
        text = text or ""
        words = [w.decode() for w in text.encode().split()]
        seen = defaultdict(list)
        for i in range(len(words) - 4):
            seen[tuple(words[i:i + 5])].append(i)
        covered = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(5)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(covered))

    extra = docs.sparkSession.createDataFrame([(50, "x y\nx y\n\nx y\n a b c d e a b c d e"), (51, "a a a a a a")],
                                              "doc_id bigint, text string")
    found = quality.judge(docs.select("doc_id", "text").union(extra))
    for r in found.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(r.text)
    assert quality.judge(no_docs).count() == 0


def test_rule_order_does_not_change_the_verdict(docs):
    rules = quality.default_rules()
    measured = quality.with_measures(docs)
    orders = [list(rules), list(rules)[::-1]]
    one, two = (Counter((r.doc_id, r.ok) for r in measured.select(
        "doc_id", quality.first_failed(rules, order).isNull().alias("ok")).collect()) for order in orders)
    assert one == two


def test_languages_of_unseen_texts(spark, docs, no_docs):
    model = language_id.train(spark.createDataFrame(TRAIN, SCHEMA))
    found = [(r.doc_id, r.text, r.lang_pred) for r in language_id.identify(docs.select("doc_id", "text"), model).collect()]
    assert len(found) == len(ROWS)
    for _, text, lang in found:
        if not any(c.isalpha() for c in text or ""):
            assert lang == "und"
        elif STORY in text or GERMAN in text:
            assert lang == ("en" if STORY in text else "de")
    assert language_id.identify(no_docs.select("doc_id", "text"), model).count() == 0


def test_known_texts_keep_their_own_columns(spark):
    rows = spark.createDataFrame(TRAIN, SCHEMA).withColumns({"score": F.lit("mine"), "rejected": F.lit(7)})
    left = language_id.drop_unknown(rows, language_id.train(rows))
    assert left.columns == rows.columns and left.count() == len(TRAIN)
    assert left.exceptAll(rows).count() == 0


def test_pages_without_text_are_empty(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>One, two.</p>"), (3, "<p>One, two.</p>"), (None, "<")],
                                  "page_id bigint, html string")
    found = html_text.extract_text(pages).collect()
    assert Counter((r.page_id, r.text) for r in found)[3, "One, two."] == 2
    assert len(found) == 5 and all(r.text == "" for r in found if r.page_id in (1, 2))
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_every_stage_takes_odd_rows_and_keeps_columns(spark, docs, tmp_path):
    rows = docs.union(spark.createDataFrame(TRAIN, SCHEMA))
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, rows, str(tmp_path))
        path = str(tmp_path / name.replace(" ", "_"))
        result.write.parquet(path)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == rows.columns
        rows = spark.read.parquet(path)
        assert rows.count() > 0


def test_every_stage_takes_an_empty_table(spark, no_docs, tmp_path):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, str(tmp_path)).count() == 0
