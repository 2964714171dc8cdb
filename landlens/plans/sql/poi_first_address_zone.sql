-- Region and zone of each point of interest from the first address within 3,000 m, by brute force.
WITH
a AS (SELECT *, 6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(latitude)), 2)) AS n_,
         radians(latitude) AS phi_, radians(longitude) AS lam_ FROM poi_point
       WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
         AND latitude BETWEEN -90 AND 90),
a_xyz AS (SELECT *, n_ * cos(phi_) * cos(lam_) AS x, n_ * cos(phi_) * sin(lam_) AS y,
         n_ * (1 - 0.0066943799901413165) * sin(phi_) AS z FROM a)
,
b AS (SELECT *, 6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(latitude)), 2)) AS n_,
         radians(latitude) AS phi_, radians(longitude) AS lam_ FROM address_point
       WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
         AND latitude BETWEEN -90 AND 90),
b_xyz AS (SELECT *, n_ * cos(phi_) * cos(lam_) AS x, n_ * cos(phi_) * sin(lam_) AS y,
         n_ * (1 - 0.0066943799901413165) * sin(phi_) AS z FROM b)
,
pairs AS (SELECT a.poi_id AS poi_a, b.address_dwid AS poi_b, round(2 * 6371008.8 * asin(least(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z)) / (2 * 6371008.8), 1)), 2) AS distance_m , b.region, b.zone
  FROM a_xyz a, b_xyz b
  WHERE abs(a.x - b.x) <= 3000 + 0.01 AND abs(a.y - b.y) <= 3000 + 0.01 AND abs(a.z - b.z) <= 3000 + 0.01),
inrange AS (SELECT * FROM pairs WHERE distance_m > 0 AND distance_m <= 3000)
SELECT poi_a AS poi_id, poi_b AS address_dwid, region, zone FROM inrange QUALIFY row_number() OVER (PARTITION BY poi_a ORDER BY poi_b) = 1
