"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant runs over the raw input tables registered as views under
their own names (burn_cells, dem_cells, rain_hourly, band_cells,
flow_labels, raster_grids) and returns the same rows as the job of the same
name; the tests compare the two. Jobs that need the polygon join have no
entry: plain SQL cannot rasterise polygons here.
"""

# Clean burn cells: in-grid rows, NaN and nodata as NULL, one row per key
# (latest acquisition, then larger dNBR with NULL lowest).
_CLEAN_BURN = """
burn_grid AS (SELECT * FROM raster_grids WHERE grid_name = 'burn'),
burn_in AS (
  SELECT b.fire_id, b."row", b.col, b.acquired_at,
         CASE WHEN b.dnbr IS NULL OR isnan(b.dnbr) OR b.dnbr = g.nodata THEN NULL
              ELSE b.dnbr END AS dnbr
  FROM burn_cells b, burn_grid g
  WHERE b."row" >= 0 AND b."row" < g.n_rows AND b.col >= 0 AND b.col < g.n_cols),
burn_clean AS (
  SELECT fire_id, "row", col, dnbr, acquired_at, dnbr IS NOT NULL AS valid FROM (
    SELECT *, row_number() OVER (PARTITION BY fire_id, "row", col
                                 ORDER BY acquired_at DESC, dnbr DESC NULLS LAST) AS k
    FROM burn_in) WHERE k = 1)
"""

# Severity code of a dNBR value by half-open ranges; 0 elsewhere.
_SEVERITY = """CAST(CASE
  WHEN {v} >= -500 AND {v} < -251 THEN -2 WHEN {v} >= -250 AND {v} < -101 THEN -1
  WHEN {v} >= -100 AND {v} < 99 THEN 0 WHEN {v} >= 100 AND {v} < 269 THEN 1
  WHEN {v} >= 270 AND {v} < 439 THEN 2 WHEN {v} >= 440 AND {v} < 659 THEN 3
  WHEN {v} >= 660 AND {v} < 1300 THEN 4 ELSE 0 END AS TINYINT)"""

_SEVERITY_NAME = """CASE
  WHEN {v} >= -500 AND {v} < -251 THEN 'enhanced_regrowth_high'
  WHEN {v} >= -250 AND {v} < -101 THEN 'enhanced_regrowth_low'
  WHEN {v} >= -100 AND {v} < 99 THEN 'unburned' WHEN {v} >= 100 AND {v} < 269 THEN 'low'
  WHEN {v} >= 270 AND {v} < 439 THEN 'moderate_low' WHEN {v} >= 440 AND {v} < 659 THEN 'moderate_high'
  WHEN {v} >= 660 AND {v} < 1300 THEN 'high' ELSE NULL END"""

_CLEAN_DEM = """
dem_grid AS (SELECT * FROM raster_grids WHERE grid_name = 'dem'),
dem_clean AS (
  SELECT d."row", d.col,
         max(CASE WHEN d.elevation IS NULL OR isnan(d.elevation) OR d.elevation = g.nodata THEN NULL
                  ELSE d.elevation END) AS elevation
  FROM dem_cells d, dem_grid g
  WHERE d."row" >= 0 AND d."row" < g.n_rows AND d.col >= 0 AND d.col < g.n_cols
  GROUP BY d."row", d.col)
"""

_CURATED_RAIN = """
rain_grid AS (SELECT * FROM raster_grids WHERE grid_name = 'rain'),
rain_placed AS (
  SELECT h.time, CAST(floor((g.y0 - h.latitude) / g.res_y) AS INTEGER) AS r,
         CAST(floor((h.longitude - g.x0) / g.res_x) AS INTEGER) AS c, h.latitude, h.longitude,
         CASE WHEN h.tp IS NULL OR isnan(h.tp) THEN NULL ELSE h.tp * 1000.0 END AS precip_mm_h,
         h.expver, h.ingested_at
  FROM rain_hourly h, rain_grid g),
rain_curated AS (
  SELECT time, r, c, latitude, longitude, precip_mm_h, expver, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY time, r, c
        ORDER BY (expver = 1) DESC, ingested_at DESC, precip_mm_h DESC NULLS LAST,
                 expver DESC, latitude DESC, longitude DESC) AS k
    FROM rain_placed) WHERE k = 1)
"""

CLEAN_BURN_CELLS_SQL = f"WITH {_CLEAN_BURN} SELECT * FROM burn_clean"

CLEAN_DEM_SQL = f"WITH {_CLEAN_DEM} SELECT * FROM dem_clean"

CURATED_RAIN_SQL = f"WITH {_CURATED_RAIN} SELECT * FROM rain_curated"

CLEAN_LABELS_SQL = r"""
WITH l AS (
  SELECT fire_id, regexp_replace(huc12, '^\s+|\s+$', '', 'g') AS huc12,
         CAST(debris_flow AS INTEGER) AS debris_flow, labeled_at
  FROM flow_labels WHERE debris_flow IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fire_id, huc12
                               ORDER BY labeled_at DESC, debris_flow DESC) AS k,
         count(*) OVER (PARTITION BY fire_id, huc12) AS n_rows,
         min(debris_flow) OVER (PARTITION BY fire_id, huc12)
           <> max(debris_flow) OVER (PARTITION BY fire_id, huc12) AS conflicted
  FROM l)
SELECT fire_id, huc12, debris_flow, labeled_at, n_rows, conflicted FROM ranked WHERE k = 1
"""

SEVERITY_CLASSES_SQL = f"""WITH {_CLEAN_BURN}
SELECT fire_id, "row", col, dnbr, {_SEVERITY.format(v='dnbr')} AS severity,
       {_SEVERITY_NAME.format(v='dnbr')} AS class_name
FROM burn_clean"""

SEVERITY_AREA_SQL = f"""WITH {_CLEAN_BURN},
coded AS (SELECT fire_id, {_SEVERITY.format(v='dnbr')} AS severity FROM burn_clean WHERE dnbr IS NOT NULL),
counts AS (SELECT fire_id, severity, count(*) AS n_cells FROM coded GROUP BY fire_id, severity)
SELECT c.fire_id, c.severity, c.n_cells,
       100.0 * c.n_cells / sum(c.n_cells) OVER (PARTITION BY c.fire_id) AS pct,
       c.n_cells * pow(abs(g.res_x) * 111.0, 2) AS area_km2
FROM counts c, burn_grid g"""

_NBR = """CASE WHEN nir IS NULL OR isnan(nir) OR swir IS NULL OR isnan(swir) THEN NULL
  ELSE greatest(-1.0, least(1.0, (nir - swir) / (nir + swir + 1e-10))) END"""

NBR_SQL = f"SELECT fire_id, phase, \"row\", col, {_NBR} AS nbr FROM band_cells"

DNBR_SQL = f"""WITH n AS (SELECT fire_id, phase, "row", col, {_NBR} AS nbr FROM band_cells),
pairs AS (
  SELECT a.fire_id, a."row", a.col, a.nbr AS nbr_pre, b.nbr AS nbr_post
  FROM n a JOIN n b ON a.fire_id = b.fire_id AND a."row" = b."row" AND a.col = b.col
  WHERE a.phase = 'pre' AND b.phase = 'post')
SELECT fire_id, "row", col, nbr_pre, nbr_post, (nbr_pre - nbr_post) * 1000.0 AS dnbr,
       {_SEVERITY.format(v='((nbr_pre - nbr_post) * 1000.0)')} AS severity
FROM pairs"""

BAND_PROFILES_SQL = f"""WITH {_CLEAN_BURN}, {_CLEAN_DEM}, {_CURATED_RAIN},
bands AS (SELECT CASE WHEN isnan(nir) THEN NULL ELSE nir END AS nir,
                 CASE WHEN isnan(swir) THEN NULL ELSE swir END AS swir FROM band_cells)
SELECT 'burn.dnbr' AS band, count(*) AS n_cells, count(dnbr) AS n_valid, min(dnbr) AS min_value,
       max(dnbr) AS max_value, avg(dnbr) AS mean_value FROM burn_clean
UNION ALL SELECT 'dem.elevation', count(*), count(elevation), min(elevation), max(elevation),
       avg(elevation) FROM dem_clean
UNION ALL SELECT 'band.nir', count(*), count(nir), min(nir), max(nir), avg(nir) FROM bands
UNION ALL SELECT 'band.swir', count(*), count(swir), min(swir), max(swir), avg(swir) FROM bands
UNION ALL SELECT 'rain.precip_mm_h', count(*), count(precip_mm_h), min(precip_mm_h),
       max(precip_mm_h), avg(precip_mm_h) FROM rain_curated"""

DEM_OVERVIEWS_SQL = f"""WITH {_CLEAN_DEM}, f AS (SELECT unnest([2, 4, 8, 16, 32]) AS factor)
SELECT factor, CAST(floor("row" / factor) AS INTEGER) AS block_row,
       CAST(floor(col / factor) AS INTEGER) AS block_col, avg(elevation) AS value,
       count(elevation) AS n_valid
FROM dem_clean, f GROUP BY ALL"""

# 3 × 3 neighbourhood with reflected borders (index −1 reads 0, n reads n − 1).
_NEIGHBOURS = f"""{_CLEAN_DEM},
offs AS (SELECT dr, dc FROM (SELECT unnest([-1, 0, 1]) AS dr), (SELECT unnest([-1, 0, 1]) AS dc)),
nb AS (
  SELECT d."row", d.col, o.dr, o.dc, n.elevation AS z
  FROM dem_clean d CROSS JOIN offs o CROSS JOIN dem_grid g
  LEFT JOIN dem_clean n
    ON n."row" = CASE WHEN d."row" + o.dr < 0 THEN -(d."row" + o.dr) - 1
                      WHEN d."row" + o.dr >= g.n_rows THEN 2 * g.n_rows - (d."row" + o.dr) - 1
                      ELSE d."row" + o.dr END
   AND n.col = CASE WHEN d.col + o.dc < 0 THEN -(d.col + o.dc) - 1
                    WHEN d.col + o.dc >= g.n_cols THEN 2 * g.n_cols - (d.col + o.dc) - 1
                    ELSE d.col + o.dc END),
win AS (
  SELECT "row", col,
    max(CASE WHEN dr = 0 AND dc = 0 THEN z END) AS z_c,
    max(CASE WHEN dr = 0 AND dc = -1 THEN z END) AS z_w, max(CASE WHEN dr = 0 AND dc = 1 THEN z END) AS z_e,
    max(CASE WHEN dr = -1 AND dc = 0 THEN z END) AS z_n, max(CASE WHEN dr = 1 AND dc = 0 THEN z END) AS z_s,
    count(z) AS n_present
  FROM nb GROUP BY "row", col),
tri AS (
  SELECT nb."row", nb.col,
         CASE WHEN count(nb.z) = 9 THEN sqrt(sum(pow(nb.z - w.z_c, 2))) END AS tri
  FROM nb JOIN win w ON nb."row" = w."row" AND nb.col = w.col GROUP BY nb."row", nb.col),
grad AS (
  SELECT w."row", w.col,
    (w.z_e - w.z_w) / (CASE WHEN w.col = 0 OR w.col = g.n_cols - 1 THEN 1.0 ELSE 2.0 END
      * g.res_x * 111320.0 * cos(radians(g.y0 - g.n_rows * g.res_y / 2.0))) AS gx,
    (w.z_s - w.z_n) / (CASE WHEN w."row" = 0 OR w."row" = g.n_rows - 1 THEN 1.0 ELSE 2.0 END
      * g.res_y * 110540.0) AS gy
  FROM win w, dem_grid g)
"""

SLOPE_SQL = f"""WITH {_NEIGHBOURS}
SELECT "row", col, degrees(atan(sqrt(gx * gx + gy * gy))) AS slope FROM grad"""

ASPECT_SQL = f"""WITH {_NEIGHBOURS}
SELECT "row", col,
  CASE WHEN gx IS NULL OR gy IS NULL THEN NULL
       WHEN abs(gx) < 1e-6 AND abs(gy) < 1e-6 THEN -1.0
       ELSE ((90.0 - degrees(atan2(-gy, gx))) % 360.0 + 360.0) % 360.0 END AS aspect
FROM grad"""

RUGGEDNESS_SQL = f"WITH {_NEIGHBOURS} SELECT \"row\", col, tri FROM tri"

PITS_FILLED_SQL = f"""WITH {_CLEAN_DEM},
offs AS (SELECT dr, dc FROM (SELECT unnest([-1, 0, 1]) AS dr), (SELECT unnest([-1, 0, 1]) AS dc)
         WHERE NOT (dr = 0 AND dc = 0)),
nb AS (
  SELECT d."row", d.col, d.elevation AS z, count(n.elevation) AS k, min(n.elevation) AS lowest
  FROM dem_clean d CROSS JOIN offs o
  LEFT JOIN dem_clean n ON n."row" = d."row" + o.dr AND n.col = d.col + o.dc
  GROUP BY d."row", d.col, d.elevation),
flag AS (
  SELECT nb.*, (z IS NOT NULL AND k = 8 AND "row" > 0 AND "row" < g.n_rows - 1 AND col > 0
                AND col < g.n_cols - 1 AND z < lowest) AS pit
  FROM nb, dem_grid g)
SELECT "row", col, CASE WHEN pit THEN lowest ELSE z END AS elevation, pit AS filled FROM flag"""

TRAILING_TOTALS_SQL = f"""WITH {_CURATED_RAIN}
SELECT time, r, c,
  sum(precip_mm_h) OVER (PARTITION BY r, c ORDER BY time
      RANGE BETWEEN INTERVAL 5 HOURS PRECEDING AND CURRENT ROW) AS accum_6h_mm,
  sum(precip_mm_h) OVER (PARTITION BY r, c ORDER BY time
      RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW) AS accum_24h_mm,
  sum(precip_mm_h) OVER (PARTITION BY r, c ORDER BY time
      RANGE BETWEEN INTERVAL 71 HOURS PRECEDING AND CURRENT ROW) AS accum_72h_mm
FROM rain_curated"""

_COMPLETE_24H = f"""{_CURATED_RAIN},
tot AS (
  SELECT r, c, time,
    sum(precip_mm_h) OVER w AS total, count(precip_mm_h) OVER w AS n
  FROM rain_curated
  WINDOW w AS (PARTITION BY r, c ORDER BY time RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)),
complete AS (SELECT * FROM tot WHERE n = 24)
"""

PEAK_BY_VALUE_SQL = f"""WITH {_COMPLETE_24H}
SELECT r, c, time AS peak_time, total AS peak_24h_mm FROM (
  SELECT *, row_number() OVER (PARTITION BY r, c ORDER BY total DESC, time ASC) AS k FROM complete)
WHERE k = 1"""

PEAK_BY_TIME_SQL = f"""WITH {_COMPLETE_24H}
SELECT r, c, time AS peak_time, total AS peak_24h_mm FROM (
  SELECT *, row_number() OVER (PARTITION BY r, c ORDER BY time DESC) AS k FROM complete)
WHERE k = 1"""

FIRE_RAIN_SQL = f"""WITH {_CLEAN_BURN}, {_CURATED_RAIN},
boxes AS (
  SELECT b.fire_id,
    g.x0 + (min(b.col) + 0.5) * g.res_x - rg.res_x / 2.0 AS min_lon,
    g.x0 + (max(b.col) + 0.5) * g.res_x + rg.res_x / 2.0 AS max_lon,
    g.y0 - (max(b."row") + 0.5) * g.res_y - rg.res_y / 2.0 AS min_lat,
    g.y0 - (min(b."row") + 0.5) * g.res_y + rg.res_y / 2.0 AS max_lat
  FROM burn_clean b, burn_grid g, rain_grid rg GROUP BY b.fire_id, g.x0, g.y0, g.res_x, g.res_y,
       rg.res_x, rg.res_y)
SELECT b.fire_id, r.time, r.r, r.c, r.precip_mm_h
FROM rain_curated r JOIN boxes b
  ON r.longitude BETWEEN b.min_lon AND b.max_lon AND r.latitude BETWEEN b.min_lat AND b.max_lat
JOIN fire_events f ON f.fire_id = b.fire_id
WHERE r.time >= f.rain_start AND (f.rain_end IS NULL OR r.time <= f.rain_end)"""

DEM_90M_SQL = f"""WITH {_CLEAN_DEM},
t AS (SELECT g.*, 90.0 / 111000.0 AS t, g.res_x AS s,
             greatest(1.0, (90.0 / 111000.0) / g.res_x) AS k,
             CAST(ceil(g.n_rows * g.res_y / (90.0 / 111000.0)) AS BIGINT) AS tn_rows,
             CAST(ceil(g.n_cols * g.res_x / (90.0 / 111000.0)) AS BIGINT) AS tn_cols
      FROM dem_grid g),
cells AS (
  SELECT CAST(i // t.tn_cols AS INTEGER) AS "row", CAST(i % t.tn_cols AS INTEGER) AS col,
         ((i % t.tn_cols) + 0.5) * t.t / t.s - 0.5 AS u, ((i // t.tn_cols) + 0.5) * t.t / t.s - 0.5 AS v,
         t.k
  FROM t, range(0, (SELECT tn_rows * tn_cols FROM t)) AS rg(i)),
w AS (
  SELECT c."row", c.col,
         greatest(0.0, 1.0 - abs(c.u - d.col) / c.k) * greatest(0.0, 1.0 - abs(c.v - d."row") / c.k) AS w,
         d.elevation AS z
  FROM cells c JOIN dem_clean d
    ON d.col > c.u - c.k AND d.col < c.u + c.k AND d."row" > c.v - c.k AND d."row" < c.v + c.k
  WHERE d.elevation IS NOT NULL)
SELECT c."row", c.col, s.wz / s.ws AS elevation
FROM cells c LEFT JOIN (
  SELECT "row", col, sum(w * z) AS wz, sum(w) AS ws FROM w WHERE w > 0 GROUP BY "row", col) s
  ON s."row" = c."row" AND s.col = c.col"""

# The two statements below also read a ``basin_cells`` view (grid_name, huc12, r, c):
# the polygon join itself is checked against a brute force elsewhere.

BURN_STATS_OVER_CELLS_SQL = f"""WITH {_CLEAN_BURN},
j AS (SELECT b.fire_id, m.huc12, b.dnbr, {_SEVERITY.format(v='b.dnbr')} AS sev FROM burn_clean b
      JOIN basin_cells m ON m.grid_name = 'burn' AND m.r = b."row" AND m.c = b.col
      WHERE b.dnbr IS NOT NULL)
SELECT fire_id, huc12, avg(dnbr) AS mean_dnbr, stddev_pop(dnbr) AS std_dnbr, max(dnbr) AS max_dnbr,
  100.0 * count(*) FILTER (WHERE sev >= 3) / count(*) AS pct_high_severity,
  100.0 * count(*) FILTER (WHERE sev <= 0) / count(*) AS pct_unburned,
  count(*) FILTER (WHERE sev >= 1) * pow((SELECT res_x FROM burn_grid) * 111.0, 2) AS burn_area_km2,
  count(*) AS n_cells
FROM j GROUP BY fire_id, huc12"""

PRECIP_STATS_OVER_CELLS_SQL = f"""WITH {_CLEAN_BURN}, {_CURATED_RAIN},
pairs AS (SELECT DISTINCT b.fire_id, m.huc12 FROM burn_clean b
          JOIN basin_cells m ON m.grid_name = 'burn' AND m.r = b."row" AND m.c = b.col),
cut AS (SELECT f.fire_id, r.time, r.r, r.c, r.precip_mm_h FROM rain_curated r CROSS JOIN fire_events f
        WHERE r.time >= f.rain_start AND (f.rain_end IS NULL OR r.time <= f.rain_end)),
roll AS (SELECT fire_id, r, c,
  sum(precip_mm_h) OVER (PARTITION BY fire_id, r, c ORDER BY time
                         RANGE BETWEEN INTERVAL 5 HOURS PRECEDING AND CURRENT ROW) AS a6,
  sum(precip_mm_h) OVER (PARTITION BY fire_id, r, c ORDER BY time
                         RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW) AS a24,
  sum(precip_mm_h) OVER (PARTITION BY fire_id, r, c ORDER BY time
                         RANGE BETWEEN INTERVAL 71 HOURS PRECEDING AND CURRENT ROW) AS a72
  FROM cut),
peaks AS (SELECT fire_id, r, c, max(a6) AS p6, max(a24) AS p24, max(a72) AS p72 FROM roll GROUP BY ALL),
st AS (SELECT p.fire_id, p.huc12, avg(k.p6) AS mean_6, max(k.p6) AS max_6, avg(k.p24) AS mean_24,
              max(k.p24) AS max_24, avg(k.p72) AS mean_72, max(k.p72) AS max_72
       FROM pairs p JOIN basin_cells m ON m.grid_name = 'rain' AND m.huc12 = p.huc12
       JOIN peaks k ON k.fire_id = p.fire_id AND k.r = m.r AND k.c = m.c GROUP BY p.fire_id, p.huc12)
SELECT p.fire_id, p.huc12, st.mean_6 AS mean_accum_6h_mm, st.max_6 AS max_accum_6h_mm,
       st.mean_24 AS mean_accum_24h_mm, st.max_24 AS max_accum_24h_mm,
       st.mean_72 AS mean_accum_72h_mm, st.max_72 AS max_accum_72h_mm,
       CASE WHEN st.max_24 >= 25 THEN 1 ELSE 0 END AS precip_exceedance_flag
FROM pairs p LEFT JOIN st ON st.fire_id = p.fire_id AND st.huc12 = p.huc12"""

HAZARD_CHANGE_SQL = """
WITH done AS (SELECT DISTINCT fire_id, run_id, finished_at FROM scoring_runs
              WHERE status = 'complete' AND finished_at IS NOT NULL),
pairs AS (SELECT * FROM (SELECT fire_id, run_id, lag(run_id) OVER (PARTITION BY fire_id ORDER BY finished_at, run_id)
                         AS prev_run_id FROM done) WHERE prev_run_id IS NOT NULL),
res AS (SELECT * FROM (SELECT DISTINCT run_id, huc12, hazard_score, risk_tier, scored_at FROM basin_scores)
        QUALIFY row_number() OVER (PARTITION BY run_id, huc12 ORDER BY scored_at DESC) = 1),
place AS (SELECT * FROM (VALUES ('Low', 0), ('Moderate', 1), ('High', 2), ('Critical', 3)) t(tier, n)),
keys AS (SELECT p.*, r.huc12 FROM pairs p JOIN res r ON r.run_id IN (p.run_id, p.prev_run_id) GROUP BY ALL)
SELECT k.fire_id, k.run_id, k.prev_run_id, k.huc12, a.hazard_score, b.hazard_score AS prev_hazard_score,
       a.hazard_score - b.hazard_score AS score_change, a.risk_tier, b.risk_tier AS prev_risk_tier,
       CAST(pa.n - pb.n AS INTEGER) AS tier_change
FROM keys k LEFT JOIN res a ON a.run_id = k.run_id AND a.huc12 IS NOT DISTINCT FROM k.huc12
LEFT JOIN res b ON b.run_id = k.prev_run_id AND b.huc12 IS NOT DISTINCT FROM k.huc12
LEFT JOIN place pa ON pa.tier = a.risk_tier LEFT JOIN place pb ON pb.tier = b.risk_tier"""
