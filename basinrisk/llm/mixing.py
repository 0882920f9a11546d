"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinrisk.llm.words import WORD
from basinrisk.session import cut_lineage

#: A rate table of up to this many sources is broadcast; a longer one is joined by shuffle.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(*weights: float) -> Column:
    """The given weights in turn over the sources in code-point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))


def source_targets(sizes: DataFrame, weight: Column, limit: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources share the sum of all sizes by weight. None gets over ``limit`` times
    its own size; what it cannot take goes to the others, again by weight. With
    sources sorted by limit per weight, the level at which each next source would
    stand if all before it were full first rises, then falls: its peak is the
    common level, so one pass settles every source. The table has one row for
    each source.
    """
    cap = F.col("source_size") * F.lit(float(limit))
    ordered = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()

    def rest(value: str, total: Column) -> Column:
        return total - F.coalesce(F.sum(value).over(before), F.lit(0.0))

    level = rest("_cap", F.sum("source_size").over(whole)) / rest("_weight", F.sum("_weight").over(whole))
    return (sizes.withColumn("_weight", weight).withColumn("_cap", cap).withColumn("_level", level)
            .withColumn("target", F.least("_cap", F.col("_weight") * F.max("_level").over(whole)))
            .drop("_weight", "_cap", "_level"))


def _copies(rate: Column, seed: Column, key: Column) -> Column:
    """floor(rate) copies, and one more if the draw for ``key`` falls below the rate's fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, key), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def copies_to_take(docs: DataFrame, size: Column, weight: Column, limit: float = 3.0, seed: int = 17,
                   id_col: str = "doc_id", source_col: str = "source", seeds: int = 64) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to each document.

    A source's rate is its target over its size. A document is taken floor(rate)
    times, and once more if a draw from the hash of its id and a seed falls below the
    rate's fraction. Each source uses that of ``seeds`` seeds from ``seed`` on whose
    draws bring it nearest to its target: with few or very unequal documents, one seed
    alone can miss it by far. Reruns agree.

    ``weight`` is an expression over the table of sources. A null source is a source of
    its own; one without words has target 0 and none of its documents are taken. Earlier
    columns with the names that this adds are replaced.
    """
    slim = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")))
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = _joinable(cut_lineage(source_targets(sizes, weight, limit).withColumn("rate", rate)
                                  .withColumnRenamed("source", "rated")))
    numbers = [F.lit(seed + i).cast("long") for i in range(seeds)]
    drawn = slim.join(rates, F.col("source").eqNullSafe(F.col("rated"))).groupBy("rated").agg(
        F.first("target").alias("target"), F.first("source_size").alias("source_size"), F.first("rate").alias("rate"),
        *(F.sum(F.col("size") * _copies(F.col("rate"), n, F.col("id"))).alias(f"taken{i}") for i, n in enumerate(numbers)))
    miss = F.array_min(F.array(*(F.struct(F.abs(F.col(f"taken{i}") - F.col("target")).alias("by"), n.alias("seed"))
                                 for i, n in enumerate(numbers))))
    chosen = {name: _free(name, docs) for name in ("_source", "_size", "_target", "_rate", "_seed")}
    plan = _joinable(cut_lineage(drawn.select(
        F.col("rated").alias(chosen["_source"]), F.col("source_size").alias(chosen["_size"]),
        F.col("target").alias(chosen["_target"]), F.col("rate").alias(chosen["_rate"]), miss["seed"].alias(chosen["_seed"]))))
    return (docs.withColumn("size", size).join(plan, F.col(source_col).eqNullSafe(F.col(chosen["_source"])))
            .withColumn("source_size", F.col(chosen["_size"])).withColumn("target", F.col(chosen["_target"]))
            .withColumn("copies", _copies(F.col(chosen["_rate"]), F.col(chosen["_seed"]), F.col(id_col)))
            .drop(*chosen.values()))


def _joinable(sources: DataFrame) -> DataFrame:
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def _free(name: str, docs: DataFrame) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name in docs.columns:
        name += "_"
    return name


def mix(docs: DataFrame, size: Column, weight: Column, limit: float = 3.0, seed: int = 17,
        id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with its own columns unchanged."""
    own = {c: _free(f"_own_{c}", docs) for c in docs.columns if c in ("size", "source_size", "target", "copies")}
    kept = docs.withColumns({safe: F.col(c) for c, safe in own.items()})
    taken = copies_to_take(kept, size, weight, limit, seed, id_col, source_col)
    return (taken.where(F.col("copies") > 0)
            .withColumn(_free("_copy", docs), F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns]))
