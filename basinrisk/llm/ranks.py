"""Numbers of rows: unique ones in a table, and gapless ones inside groups of any size."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinrisk.session import checkpoint_dir

SLICES = 256


def number_rows(df: DataFrame, name: str = "_row") -> DataFrame:
    """Add a number that no other row has.

    The rows are written with their numbers to the shared checkpoint folder, so each
    keeps its number however often the result is read.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_in_group(df: DataFrame, group: Sequence[str], spread: Column, order: Sequence[Column],
                    name: str, slices: int = SLICES) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    A group is laid over ``slices`` parts by the hash of ``spread``, so no task
    gets a whole group. Each part numbers its own rows and adds the rows of the
    parts before it. ``df`` is read twice and must give the same rows each time.
    """
    keys = [*group, "_slice"]
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(spread), F.lit(slices)).cast("int"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(*keys).agg(F.count("*").alias("_n"))
               .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(*keys).orderBy(*order)
    numbered = sliced.withColumn("_at", F.row_number().over(inside) - 1)
    return (numbered.join(offsets, keys)
            .withColumn(name, F.col("_before") + F.col("_at")).drop("_slice", "_before", "_at"))
