-- Floor area, plot ratio and site area filled in turn from the other two.
WITH t AS (SELECT row_id, ingested_at,
  CASE WHEN isnan(site_area_sqm) THEN NULL ELSE site_area_sqm END AS a,
  CASE WHEN isnan(gpr) THEN NULL ELSE gpr END AS r,
  CASE WHEN isnan(gfa_sqm) THEN NULL ELSE gfa_sqm END AS g FROM land_sale),
s1 AS (SELECT *, CASE WHEN g IS NULL OR g = 0 THEN a * r ELSE g END AS g1 FROM t),
s2 AS (SELECT *, CASE WHEN r IS NULL OR r = 0 THEN (CASE WHEN a <> 0 THEN g1 / a END) ELSE r END AS r1 FROM s1),
s3 AS (SELECT *, CASE WHEN a IS NULL OR a = 0 THEN (CASE WHEN r1 <> 0 THEN g1 / r1 END) ELSE a END AS a1 FROM s2)
SELECT row_id, ingested_at, a1 AS site_area_sqm, r1 AS gpr, g1 AS gfa_sqm FROM s3
