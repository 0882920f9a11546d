"""Shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: there is no
table of ring points to keep. Adding a shard at the end moves only the keys that
the new shard takes, one in ``shards + 1``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinrisk.llm.ranks import number_in_group
from basinrisk.session import ship_package

_STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key, from 0 to ``shards - 1``.

    Each round draws the next shard count at which a key would move; a key stays
    where it was last put before that count exceeds ``shards``.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64, copy=True)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * _STEP + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        target = np.floor((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        stays = target >= shards
        moving, target = moving[~stays], target[~stays]
        shard[moving] = target
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a stable key of any type; a null key has a shard as well."""

    @F.pandas_udf("int")
    def jump(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def assign_shards(df: DataFrame, key: str, shards: int, slot: str | None = "slot") -> DataFrame:
    """Add ``shard``, and a gapless position in it unless ``slot`` is None.

    Only ``key`` decides the shard, so rows with equal keys share one. An empty
    table stays empty; earlier columns named ``shard`` or like ``slot`` are
    replaced.
    """
    ship_package(df.sparkSession)
    placed = df.withColumn("shard", shard_of(F.col(key), shards))
    if slot is None:
        return placed
    rest = [F.col(c) for c, kind in df.dtypes if c not in (key, "shard", slot) and not kind.startswith("map")]
    return number_in_group(placed.drop(slot), ["shard"], F.col(key), [F.col(key), *rest], slot)
