"""Quality rules for documents, run as a short-circuit cascade."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinrisk.llm.words import GAP, WORD

#: Rows on which costs and rejection rates of the rules are estimated.
SAMPLE_ROWS = 2_000


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, window: int = 5) -> Column:
    """Words inside a run of ``window`` words that the text holds at least twice."""

    def covered(hashes: Column) -> Column:
        found = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(pairs: Column) -> Column:
            twin = lambda p, k: (
                (k > 0) & (pairs[F.greatest(k - 1, F.lit(0))]["h"] == p["h"])
                | (k < F.size(pairs) - 1) & (pairs[F.least(k + 1, F.size(pairs) - 1)]["h"] == p["h"]))
            return F.array_sort(F.transform(F.filter(pairs, twin), lambda p: p["i"]))

        start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("end"))
        step = lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(window), i - acc["end"])).alias("n"), i.alias("end"))
        return bind(found, lambda pairs: F.aggregate(repeats(pairs), start, step)["n"])

    def distinct_first(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))

    starts = F.sequence(F.lit(1), F.size(words) - (window - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(bind(hashes, distinct_first))


def text_measures(text: Column) -> dict[str, Column]:
    """Counts from which the rules judge a text; a null text is empty.

    ``n_repeat_words`` and ``n_words`` read ``_words``, see ``with_measures``.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
    }


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures to ``docs``; earlier columns with their names are replaced."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, GAP), lambda w: w != "")
    return docs.withColumn("_words", words).withColumns(text_measures(text)).drop("_words")


def default_rules(text_col: str = "text") -> dict[str, Column]:
    """Rules that reject a text, over the columns of ``with_measures``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "symbols": F.col("n_symbols") > 0.1 * chars,
        "word_length": ~(F.col("word_chars") / words).between(2, 20),
        "duplicate_lines": F.col("n_dup_lines") > 0.3 * F.size(F.split(text, "\n")),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) > 0.4 * chars,
        "exclamations": F.regexp_count(text, F.lit("!")) > 0.3 * words,
        "few_letters": F.regexp_count(text, F.lit(r"\p{L}")) < 0.5 * chars,
    }


def order_rules(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """Names of the rules, most rejections per second of cost first.

    Each rule runs alone over the sample, which gives both figures. The order
    changes how long a cascade takes, never what it decides.
    """
    worth = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.avg(F.coalesce(rule, F.lit(False)).cast("int"))).first()[0] or 0.0
        worth[name] = rejected / max(time.perf_counter() - began, 1e-6)
    return sorted(rules, key=lambda name: (-worth[name], name))


def first_failed(rules: Mapping[str, Column], order: list[str]) -> Column:
    """Name of the first rule that rejects a row, null if none does.

    A row leaves the cascade at that rule: later ones are not evaluated for it.
    """
    chain = F
    for name in order:
        chain = chain.when(rules[name], F.lit(name))
    return chain.otherwise(F.lit(None).cast("string")) if order else F.lit(None).cast("string")


def judge(docs: DataFrame, rules: Mapping[str, Column] | None = None, text_col: str = "text",
          sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add the measures and ``failed_rule`` (null: the text passes every rule).

    Costs and rejection rates come from the first ``sample_rows`` rows. A rule
    that is null for a row does not reject it.
    """
    rules = default_rules(text_col) if rules is None else rules
    measured = with_measures(docs, text_col)
    sample = with_measures(docs.limit(sample_rows), text_col).persist()
    try:
        sample.count()
        order = order_rules(sample, rules)
    finally:
        sample.unpersist()
    return measured.withColumn("failed_rule", first_failed(rules, order))
