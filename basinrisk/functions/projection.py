"""Coordinate transforms as Spark column arithmetic.

Supported: geographic EPSG:4326 / EPSG:4269 (identity, treated as the same
datum), EPSG:5070 (NAD83 / Conus Albers, equal-area conic on GRS80) and UTM
north zones (EPSG:326zz on WGS84, EPSG:269zz on GRS80), after Snyder (1987),
Map Projections: A Working Manual, chapters 8 and 14. Forward transforms are
closed-form column expressions; inverses iterate and run vectorised in NumPy.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
# EPSG:5070 parameters: standard parallels, origin latitude, central meridian (degrees).
ALBERS_5070 = {"lat_1": 29.5, "lat_2": 45.5, "lat_0": 23.0, "lon_0": -96.0}

GEOGRAPHIC = ("EPSG:4326", "EPSG:4269", "OGC:CRS84")


class Albers:
    """Ellipsoidal Albers equal-area conic projection."""

    def __init__(self, lat_1, lat_2, lat_0, lon_0, a=GRS80_A, inv_f=GRS80_INV_F):
        f = 1.0 / inv_f
        self.a = a
        self.e2 = 2 * f - f * f
        self.e = math.sqrt(self.e2)
        self.lon_0 = math.radians(lon_0)
        p1, p2, p0 = (math.radians(v) for v in (lat_1, lat_2, lat_0))
        m1, m2 = self._m(p1), self._m(p2)
        q1, q2, q0 = self._q(p1), self._q(p2), self._q(p0)
        self.n = (m1 * m1 - m2 * m2) / (q2 - q1)
        self.C = m1 * m1 + self.n * q1
        self.rho0 = a * math.sqrt(self.C - self.n * q0) / self.n

    def _m(self, phi):
        return math.cos(phi) / math.sqrt(1 - self.e2 * math.sin(phi) ** 2)

    def _q(self, phi):
        s, e = math.sin(phi), self.e
        return (1 - self.e2) * (s / (1 - self.e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    def _q_col(self, phi: Column) -> Column:
        s, e = F.sin(phi), self.e
        return F.lit(1 - self.e2) * (s / (F.lit(1.0) - F.lit(self.e2) * s * s)
                                     - F.lit(1 / (2 * e)) * F.log((F.lit(1.0) - F.lit(e) * s)
                                                                  / (F.lit(1.0) + F.lit(e) * s)))

    def forward(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        phi = F.radians(lat)
        rho = F.lit(self.a) * F.sqrt(F.lit(self.C) - F.lit(self.n) * self._q_col(phi)) / F.lit(self.n)
        theta = F.lit(self.n) * (F.radians(lon) - F.lit(self.lon_0))
        return rho * F.sin(theta), F.lit(self.rho0) - rho * F.cos(theta)

    def inverse_np(self, x, y, iterations: int = 8):
        """(lon, lat) in degrees for NumPy arrays of projected x and y."""
        import numpy as np

        dy = self.rho0 - y
        rho = np.sqrt(x * x + dy * dy)
        theta = np.arctan2(x, dy)
        q = (self.C - rho * rho * self.n * self.n / (self.a * self.a)) / self.n
        phi = np.arcsin(np.clip(q / 2.0, -1.0, 1.0))
        e, e2 = self.e, self.e2
        for _ in range(iterations):
            s = np.sin(phi)
            one = 1.0 - e2 * s * s
            phi = phi + one * one / (2.0 * np.cos(phi)) * (
                q / (1 - e2) - s / one + (1 / (2 * e)) * np.log((1 - e * s) / (1 + e * s)))
        return np.degrees(self.lon_0 + theta / self.n), np.degrees(phi)

    def inverse_df(self, df, x: str, y: str, lon_out: str, lat_out: str):
        """Add ``lon_out`` / ``lat_out`` (degrees) for projected ``x`` / ``y`` columns.

        Latitude needs fixed-point iteration, which runs vectorised in an
        Arrow-batched UDF rather than as a deeply nested column expression.
        """
        from basinrisk.session import ship_package

        ship_package(df.sparkSession)
        proj = self

        @F.pandas_udf("lon double, lat double")
        def inverse(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
            lon, lat = proj.inverse_np(xs.to_numpy(dtype=float), ys.to_numpy(dtype=float))
            return pd.DataFrame({"lon": lon, "lat": lat})

        return df.withColumn("_inv", inverse(F.col(x), F.col(y))) \
            .withColumn(lon_out, F.col("_inv.lon")).withColumn(lat_out, F.col("_inv.lat")).drop("_inv")

    def forward_py(self, lon, lat):
        phi = math.radians(lat)
        rho = self.a * math.sqrt(self.C - self.n * self._q(phi)) / self.n
        theta = self.n * (math.radians(lon) - self.lon_0)
        return rho * math.sin(theta), self.rho0 - rho * math.cos(theta)


# WGS84 ellipsoid (UTM zones EPSG:326xx); NAD83 UTM zones (EPSG:269xx) use GRS80.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0


class TransverseMercator:
    """Ellipsoidal transverse Mercator (Snyder 1987, ch. 8), as used by UTM north zones."""

    def __init__(self, lon_0: float, k0: float = UTM_SCALE, false_easting: float = UTM_FALSE_EASTING,
                 a: float = WGS84_A, inv_f: float = WGS84_INV_F):
        f = 1.0 / inv_f
        self.a, self.k0, self.fe = a, k0, false_easting
        self.e2 = 2 * f - f * f
        self.ep2 = self.e2 / (1 - self.e2)
        self.lon_0 = math.radians(lon_0)
        e2 = self.e2
        self.m1 = 1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256
        self.m2 = 3 * e2 / 8 + 3 * e2 ** 2 / 32 + 45 * e2 ** 3 / 1024
        self.m3 = 15 * e2 ** 2 / 256 + 45 * e2 ** 3 / 1024
        self.m4 = 35 * e2 ** 3 / 3072

    def forward(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        phi = F.radians(lat)
        s, c = F.sin(phi), F.cos(phi)
        n = F.lit(self.a) / F.sqrt(F.lit(1.0) - F.lit(self.e2) * s * s)
        t = F.tan(phi) * F.tan(phi)
        cc = F.lit(self.ep2) * c * c
        a_ = (F.radians(lon) - F.lit(self.lon_0)) * c
        m = F.lit(self.a) * (F.lit(self.m1) * phi - F.lit(self.m2) * F.sin(2 * phi)
                             + F.lit(self.m3) * F.sin(4 * phi) - F.lit(self.m4) * F.sin(6 * phi))
        x = F.lit(self.k0) * n * (a_ + (F.lit(1.0) - t + cc) * a_ ** 3 / 6
                                  + (F.lit(5.0) - 18 * t + t * t + 72 * cc - F.lit(58 * self.ep2)) * a_ ** 5 / 120) \
            + F.lit(self.fe)
        y = F.lit(self.k0) * (m + n * F.tan(phi) * (
            a_ ** 2 / 2 + (F.lit(5.0) - t + 9 * cc + 4 * cc * cc) * a_ ** 4 / 24
            + (F.lit(61.0) - 58 * t + t * t + 600 * cc - F.lit(330 * self.ep2)) * a_ ** 6 / 720))
        return x, y

    def forward_py(self, lon, lat):
        import numpy as np
        x, y = self.forward_np(np.array([lon], dtype=float), np.array([lat], dtype=float))
        return float(x[0]), float(y[0])

    def forward_np(self, lon, lat):
        import numpy as np
        phi = np.radians(lat)
        s, c = np.sin(phi), np.cos(phi)
        n = self.a / np.sqrt(1 - self.e2 * s * s)
        t = np.tan(phi) ** 2
        cc = self.ep2 * c * c
        a_ = (np.radians(lon) - self.lon_0) * c
        m = self.a * (self.m1 * phi - self.m2 * np.sin(2 * phi) + self.m3 * np.sin(4 * phi)
                      - self.m4 * np.sin(6 * phi))
        x = self.k0 * n * (a_ + (1 - t + cc) * a_ ** 3 / 6
                           + (5 - 18 * t + t * t + 72 * cc - 58 * self.ep2) * a_ ** 5 / 120) + self.fe
        y = self.k0 * (m + n * np.tan(phi) * (a_ ** 2 / 2 + (5 - t + 9 * cc + 4 * cc * cc) * a_ ** 4 / 24
                                              + (61 - 58 * t + t * t + 600 * cc - 330 * self.ep2) * a_ ** 6 / 720))
        return x, y

    def inverse_np(self, x, y):
        import numpy as np
        e2, ep2 = self.e2, self.ep2
        mu = (y / self.k0) / (self.a * self.m1)
        e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
        phi1 = (mu + (3 * e1 / 2 - 27 * e1 ** 3 / 32) * np.sin(2 * mu)
                + (21 * e1 ** 2 / 16 - 55 * e1 ** 4 / 32) * np.sin(4 * mu)
                + (151 * e1 ** 3 / 96) * np.sin(6 * mu) + (1097 * e1 ** 4 / 512) * np.sin(8 * mu))
        s1, c1 = np.sin(phi1), np.cos(phi1)
        cc1 = ep2 * c1 * c1
        t1 = np.tan(phi1) ** 2
        n1 = self.a / np.sqrt(1 - e2 * s1 * s1)
        r1 = self.a * (1 - e2) / (1 - e2 * s1 * s1) ** 1.5
        d = (x - self.fe) / (n1 * self.k0)
        phi = phi1 - (n1 * np.tan(phi1) / r1) * (
            d ** 2 / 2 - (5 + 3 * t1 + 10 * cc1 - 4 * cc1 ** 2 - 9 * ep2) * d ** 4 / 24
            + (61 + 90 * t1 + 298 * cc1 + 45 * t1 ** 2 - 252 * ep2 - 3 * cc1 ** 2) * d ** 6 / 720)
        lam = self.lon_0 + (d - (1 + 2 * t1 + cc1) * d ** 3 / 6
                            + (5 - 2 * cc1 + 28 * t1 - 3 * cc1 ** 2 + 8 * ep2 + 24 * t1 ** 2) * d ** 5 / 120) / c1
        return np.degrees(lam), np.degrees(phi)

    inverse_df = Albers.inverse_df


def projection(crs: str):
    """Projection object for a supported code: EPSG:5070, EPSG:326zz or EPSG:269zz (UTM north)."""
    crs = crs.upper()
    if crs == "EPSG:5070":
        return Albers(**ALBERS_5070)
    if crs.startswith("EPSG:"):
        code = int(crs.split(":")[1])
        zone = code % 100
        if 32601 <= code <= 32660:
            return TransverseMercator(-183.0 + 6 * zone)
        if 26901 <= code <= 26923:
            return TransverseMercator(-183.0 + 6 * zone, a=GRS80_A, inv_f=GRS80_INV_F)
    raise ValueError(f"unsupported coordinate system {crs}; supported: EPSG:4326, EPSG:5070, "
                     "EPSG:326zz and EPSG:269zz (UTM north)")


def forward(x: Column, y: Column, src: str, dst: str) -> tuple[Column, Column]:
    """Closed-form transform from geographic coordinates (or identity)."""
    src, dst = src.upper(), dst.upper()
    if src == dst or (src in GEOGRAPHIC and dst in GEOGRAPHIC):
        return x, y
    if src in GEOGRAPHIC:
        return projection(dst).forward(x, y)
    raise ValueError(f"{src} to {dst} needs an inverse projection; use transform_df")


def transform_df(df, x: str, y: str, src: str, dst: str, x_out: str, y_out: str):
    """Add transformed coordinates ``x_out`` / ``y_out`` between supported systems."""
    src, dst = src.upper(), dst.upper()
    if src == dst or (src in GEOGRAPHIC and dst in GEOGRAPHIC):
        return df.withColumn(x_out, F.col(x)).withColumn(y_out, F.col(y))
    if src in GEOGRAPHIC:
        px, py = projection(dst).forward(F.col(x), F.col(y))
        return df.withColumn(x_out, px).withColumn(y_out, py)
    out = projection(src).inverse_df(df, x, y, "_geo_lon", "_geo_lat")
    if dst in GEOGRAPHIC:
        return out.withColumnRenamed("_geo_lon", x_out).withColumnRenamed("_geo_lat", y_out)
    px, py = projection(dst).forward(F.col("_geo_lon"), F.col("_geo_lat"))
    return out.withColumn(x_out, px).withColumn(y_out, py).drop("_geo_lon", "_geo_lat")
