-- Nearest distance and count within 2,000 m per sale parcel and point-of-interest type, by brute force.
WITH latest AS (SELECT * FROM (SELECT DISTINCT * FROM land_sale) s
  QUALIFY row_number() OVER (PARTITION BY row_id
    ORDER BY ingested_at DESC, source_file DESC NULLS LAST, land_parcel_name DESC NULLS LAST) = 1),
a AS (SELECT *, 6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(latitude)), 2)) AS n_,
         radians(latitude) AS phi_, radians(longitude) AS lam_ FROM latest
       WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
         AND latitude BETWEEN -90 AND 90),
a_xyz AS (SELECT *, n_ * cos(phi_) * cos(lam_) AS x, n_ * cos(phi_) * sin(lam_) AS y,
         n_ * (1 - 0.0066943799901413165) * sin(phi_) AS z FROM a)
,
typed AS (SELECT * FROM poi_point WHERE poi_type IS NOT NULL),
b AS (SELECT *, 6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(latitude)), 2)) AS n_,
         radians(latitude) AS phi_, radians(longitude) AS lam_ FROM typed
       WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
         AND latitude BETWEEN -90 AND 90),
b_xyz AS (SELECT *, n_ * cos(phi_) * cos(lam_) AS x, n_ * cos(phi_) * sin(lam_) AS y,
         n_ * (1 - 0.0066943799901413165) * sin(phi_) AS z FROM b)
,
pairs AS (SELECT a.row_id AS poi_a, b.poi_id AS poi_b, round(2 * 6371008.8 * asin(least(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) / (2 * 6371008.8), 1)), 2) AS distance_m , b.poi_type
  FROM a_xyz a, b_xyz b
  WHERE abs(a.x - b.x) <= 2000 + 0.01 AND abs(a.y - b.y) <= 2000 + 0.01 AND abs(a.z - b.z) <= 2000 + 0.01),
inrange AS (SELECT * FROM pairs WHERE distance_m > 0 AND distance_m <= 2000)
SELECT poi_a AS row_id, poi_type, min(distance_m) AS nearest_m, count(*) AS poi_count FROM inrange GROUP BY poi_a, poi_type
