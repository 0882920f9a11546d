"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("raster_grids", "fire_events", "burn_cells", "band_cells", "dem_cells", "rain_hourly", "scoring_runs", "basin_scores",
          "basins", "flow_labels", "field_reports")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)) or (hasattr(v, "dtype") and "int" in str(getattr(v, "dtype", ""))):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        import numpy as np
        if isinstance(v, np.ndarray):
            return tuple(_norm(x) for x in v.tolist())
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def compare(spark_df, con, sql: str, rel=1e-9, abs_=1e-9) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query (empty if equal)."""
    columns = spark_df.columns
    left = rows_of([r.asDict() for r in spark_df.collect()], columns)
    ref = con.execute(sql).df()
    missing = [c for c in columns if c not in ref.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    right = rows_of(ref.to_dict("records"), columns)
    if len(left) != len(right):
        return [f"row count {len(left)} != {len(right)}"]
    left.sort(key=_key)
    right.sort(key=_key)
    problems = []
    for a, b in zip(left, right):
        if not all(same(x, y, rel, abs_) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems
