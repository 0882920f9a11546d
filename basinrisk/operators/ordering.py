"""Distributed running sums and row numbers.

A window without ``partitionBy`` moves every row into one task. These helpers
instead range-partition the rows on the sort key, sum each partition, add the
running offset of the partitions before it (a table with one row per
partition), and finish with a window inside each partition. The partitioned rows
are written to the shared checkpoint folder before they are read twice: range
partitioning samples its bounds anew each time it runs, and offsets taken from one
run don't fit the partitions of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinrisk.session import cut_lineage


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def running_sums(df: DataFrame, order: list[Column], sums: dict[str, str],
                 n_partitions: int | None = None) -> DataFrame:
    """Add ``out = Σ src`` over all rows up to and including this one in ``order``.

    ``sums`` maps output column → source column. ``order`` must be a total
    order (break ties with a unique column) for the sums to be well defined.
    """
    n = n_partitions or _partitions(df)
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    part_tot = ranged.groupBy("_pid").agg(*[F.sum(src).alias(f"_t_{out}") for out, src in sums.items()])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a tiny single-task window.
    offsets = part_tot.select("_pid", *[F.coalesce(F.sum(f"_t_{out}").over(before), F.lit(0))
                                        .alias(f"_o_{out}") for out in sums])
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.join(F.broadcast(offsets), "_pid")
    for name, src in sums.items():
        out = out.withColumn(name, F.sum(src).over(inside) + F.col(f"_o_{name}"))
    return out.drop("_pid", *[f"_o_{k}" for k in sums])


def row_index(df: DataFrame, order: list[Column], name: str = "i",
              n_partitions: int | None = None) -> DataFrame:
    """0-based position of each row in ``order`` (a total order)."""
    out = running_sums(df.withColumn("_ri_one", F.lit(1)), order, {"_ri_pos": "_ri_one"}, n_partitions)
    return out.withColumn(name, (F.col("_ri_pos") - 1).cast("long")).drop("_ri_one", "_ri_pos")
