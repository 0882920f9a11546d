"""Band profiles: counts and value ranges of raster bands."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def band_profile(df: DataFrame, value_col: str, band: str) -> DataFrame:
    """One row: cells, valid (non-NULL) cells, min, max and mean of the band."""
    v = F.col(value_col)
    return df.agg(F.count(F.lit(1)).alias("n_cells"), F.count(v).alias("n_valid"),
                  F.min(v).alias("min_value"), F.max(v).alias("max_value"),
                  F.avg(v).alias("mean_value")) \
        .select(F.lit(band).alias("band"), "n_cells", "n_valid", "min_value", "max_value",
                "mean_value")


def profiles(bands: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Union of :func:`band_profile` over ``(df, value_col, band)`` triples."""
    return reduce(DataFrame.unionByName, [band_profile(d, c, b) for d, c, b in bands])
