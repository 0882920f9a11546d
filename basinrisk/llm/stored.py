"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from basinrisk.session import checkpoint_dir


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as compressed Parquet to the shared checkpoint folder and read it again.

    Later work restarts from the files if an executor is lost. They take a fraction of a
    checkpoint's space and are read column by column.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
