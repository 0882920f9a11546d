"""Exact duplicates by a 128-bit content hash, checked byte by byte."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinrisk.llm.ranks import number_rows


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; a null text is empty.

    A text of ASCII alone takes the much faster ``lower``.
    """
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return (F.when(only_ascii, F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "min") -> DataFrame:
    """One row per row of ``docs``: its group, and whether it stays.

    Texts are equal if they are the same after lower-casing A-Z. Each group
    keeps its row with the smallest id, or with the largest if ``keep`` is
    "max". Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.

    Rows are grouped by the hash and the text itself, so two texts with one hash
    never share a group, and copies collapse before the shuffle however many
    there are. The rows then find their group by hashes alone. A null text equals
    an empty one. Rows that repeat an id with an equal text are all ``kept`` or
    all not, as nothing tells them apart.
    """
    return _grouped(docs, id_col, text_col, keep)


def _grouped(docs: DataFrame, id_col: str, text_col: str, keep: str, *more: str) -> DataFrame:
    """``duplicate_groups`` with ``more`` columns of ``docs``."""
    pick = {"min": F.min, "max": F.max}[keep]
    rows = docs.select(F.col(id_col), lower_ascii(F.col(text_col)).alias("_text"), *more)
    groups = (rows.groupBy(F.md5("_text").alias("_hash"), "_text")
              .agg(pick(id_col).alias("keep_id"), F.count("*").alias("group_size"))
              .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"))
    keyed = rows.select(id_col, F.md5("_text").alias("_hash"), F.sha2("_text", 256).alias("text_sha256"), *more)
    return (keyed.join(groups, ["_hash", "text_sha256"])
            .select(id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256", *more))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep: str = "min") -> DataFrame:
    """One row of ``docs`` for each text.

    It is the row with the smallest id, or with the largest if ``keep`` is "max".
    Of rows that repeat both id and text the first stays, and so it does if no row
    of a text has an id. ``docs`` is written once to the shared checkpoint folder.
    """
    rows = number_rows(docs)
    first = (_grouped(rows, id_col, text_col, keep, "_row").where("kept")
             .groupBy("text_sha256").agg(F.min("_row").alias("_row")).select("_row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)
