"""Debris-flow training labels and field reports."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinrisk.sources.basins import trim_id


def clean_labels(flow_labels: DataFrame) -> DataFrame:
    """One label per (fire_id, huc12).

    Ids stay text (trimmed). Rows without a label are dropped. The latest
    ``labeled_at`` decides; if rows tied on it disagree, the label is 1.
    ``n_rows`` counts the pair's rows and ``conflicted`` flags pairs holding
    both labels.
    """
    return (
        flow_labels.where(F.col("debris_flow").isNotNull())
        .select("fire_id", trim_id(F.col("huc12")).alias("huc12"),
                F.col("debris_flow").cast("int").alias("debris_flow"), "labeled_at")
        .groupBy("fire_id", "huc12")
        .agg(F.max(F.struct("labeled_at", "debris_flow")).alias("w"),
             F.count(F.lit(1)).alias("n_rows"),
             (F.min("debris_flow") != F.max("debris_flow")).alias("conflicted"))
        .select("fire_id", "huc12", F.col("w.debris_flow").alias("debris_flow"),
                F.col("w.labeled_at").alias("labeled_at"), "n_rows", "conflicted")
    )


def label_file_lines(files: DataFrame) -> DataFrame:
    """Lines of delivered CSV files: ``file_id``, ``fire_id``, ``received_at``, ``huc_id``, ``debris_flow``, ``valid``.

    The first line names the columns, in any order. Values stay text, so ids keep
    their leading zeros. A line is valid if it has an id and a label of 0 or 1; no
    line of a file without these two columns is.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for file in batch.itertuples(index=False):
                lines = [[v.strip() for v in x] for x in csv.reader(io.StringIO(file.content or "", newline="")) if x]
                head = [v.lstrip("\ufeff") for v in lines[0]] if lines else []
                at = [head.index(c) if c in head else len(head) for c in ("huc_id", "debris_flow")]
                found = [[x[i] if i < len(head) and i < len(x) else None for i in at] for x in lines[1:]]
                out = pd.DataFrame(found, columns=["huc_id", "debris_flow"], dtype=object)
                out.insert(0, "file_id", file.file_id)
                yield out

    kind = files.schema["file_id"].dataType.simpleString()
    lines = files.select("file_id", "content").distinct().mapInPandas(
        read, f"file_id {kind}, huc_id string, debris_flow string")
    valid = (F.col("huc_id") != "") & F.col("debris_flow").isin("0", "1")
    return (lines.join(files.select("file_id", "fire_id", "received_at").distinct(), "file_id")
            .select("file_id", "fire_id", "received_at", "huc_id", "debris_flow",
                    F.coalesce(valid, F.lit(False)).alias("valid")))


def latest_file_labels(lines: DataFrame) -> DataFrame:
    """One label per (fire_id, huc_id) from valid lines: that of the latest file, 1 if lines of that time disagree."""
    return (lines.where("valid").groupBy("fire_id", "huc_id")
            .agg(F.max(F.struct("received_at", F.col("debris_flow").cast("int").alias("debris_flow"))).alias("w"),
                 F.count("*").alias("n_lines"))
            .select("fire_id", "huc_id", "w.debris_flow", "w.received_at", "n_lines"))
