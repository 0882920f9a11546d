"""Georeference of a north-up raster grid."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Metres per degree used for cell sizes on geographic grids.
METRES_PER_DEGREE_LON = 111320.0
METRES_PER_DEGREE_LAT = 110540.0
# Kilometres per degree used for burned area, latitude ignored.
KM_PER_DEGREE = 111.0


@dataclass(frozen=True)
class Grid:
    """North-up grid: (x0, y0) is the top-left corner.

    Cell (r, c) spans x0 + c·res_x … x0 + (c+1)·res_x and
    y0 − (r+1)·res_y … y0 − r·res_y.
    """

    name: str
    crs: str
    x0: float
    y0: float
    res_x: float
    res_y: float
    n_rows: int
    n_cols: int
    nodata: float | None = None
    units: str | None = None

    @property
    def is_geographic(self) -> bool:
        return self.crs.upper() in ("EPSG:4326", "EPSG:4269", "OGC:CRS84")

    def centre_x(self, col):
        """Column expression (or number) of the x of a cell centre."""
        return F.lit(self.x0) + (col + F.lit(0.5)) * F.lit(self.res_x) if not isinstance(col, (int, float)) \
            else self.x0 + (col + 0.5) * self.res_x

    def centre_y(self, row):
        return F.lit(self.y0) - (row + F.lit(0.5)) * F.lit(self.res_y) if not isinstance(row, (int, float)) \
            else self.y0 - (row + 0.5) * self.res_y

    def col_of(self, x):
        """Column index holding coordinate x."""
        return F.floor((x - F.lit(self.x0)) / F.lit(self.res_x)).cast("int")

    def row_of(self, y):
        return F.floor((F.lit(self.y0) - y) / F.lit(self.res_y)).cast("int")

    def inside(self, row, col):
        return (row >= 0) & (row < self.n_rows) & (col >= 0) & (col < self.n_cols)

    def cell_size_m(self) -> tuple[float, float]:
        """(dx, dy) in metres, one value for the whole grid.

        Geographic grids use the latitude of the grid's middle row.
        """
        if self.is_geographic:
            mid_lat = self.y0 - self.n_rows * self.res_y / 2.0
            dx = abs(self.res_x) * METRES_PER_DEGREE_LON * math.cos(math.radians(mid_lat))
            dy = abs(self.res_y) * METRES_PER_DEGREE_LAT
            return dx, dy
        return abs(self.res_x), abs(self.res_y)

    def cell_area_km2(self) -> float:
        """Area of one cell for burned-area sums.

        Geographic grids take square cells of (res_x · 111 km)², ignoring
        latitude; projected grids use the true cell area.
        """
        if self.is_geographic:
            return (abs(self.res_x) * KM_PER_DEGREE) ** 2
        return abs(self.res_x * self.res_y) / 1e6


def grids_from_table(df: DataFrame) -> dict[str, Grid]:
    """Read grid georeferences from a ``raster_grids`` table (a few rows)."""
    out = {}
    for row in df.select("grid_name", "crs", "x0", "y0", "res_x", "res_y", "n_rows",
                         "n_cols", "nodata", "units").collect():
        nodata = row["nodata"]
        if nodata is not None and math.isnan(nodata):
            nodata = None
        out[row["grid_name"]] = Grid(row["grid_name"], row["crs"], float(row["x0"]), float(row["y0"]),
                                     float(row["res_x"]), float(row["res_y"]), int(row["n_rows"]),
                                     int(row["n_cols"]), nodata, row["units"])
    return out


def load_grids(spark: SparkSession, data_dir: str) -> dict[str, Grid]:
    return grids_from_table(spark.read.parquet(f"{data_dir.rstrip('/')}/raster_grids.parquet"))
