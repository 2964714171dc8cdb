-- Earlier launched sale records within 5,000 m of each sale record, by brute force.
WITH latest AS (SELECT * FROM land_sale QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingested_at DESC) = 1),
t AS (SELECT * REPLACE (CASE WHEN NOT isnan(site_area_sqm) THEN site_area_sqm END AS site_area_sqm,
                        CASE WHEN NOT isnan(gpr) THEN gpr END AS gpr, CASE WHEN NOT isnan(gfa_sqm) THEN gfa_sqm END AS gfa_sqm)
      FROM latest),
t1 AS (SELECT * REPLACE (CASE WHEN coalesce(gfa_sqm, 0) = 0 THEN site_area_sqm * gpr ELSE gfa_sqm END AS gfa_sqm) FROM t),
t2 AS (SELECT * REPLACE (CASE WHEN coalesce(gpr, 0) = 0 THEN gfa_sqm / nullif(site_area_sqm, 0) ELSE gpr END AS gpr) FROM t1),
filled AS (SELECT * REPLACE (CASE WHEN coalesce(site_area_sqm, 0) = 0 THEN gfa_sqm / nullif(gpr, 0) ELSE site_area_sqm END
                             AS site_area_sqm) FROM t2),
s AS (SELECT *, n_ * cos(radians(latitude)) * cos(radians(longitude)) AS x, n_ * cos(radians(latitude)) * sin(radians(longitude)) AS y,
  n_ * (1 - 0.0066943799901413165) * sin(radians(latitude)) AS z
  FROM (SELECT *, 6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(latitude)), 2)) AS n_ FROM filled
        WHERE isfinite(latitude) AND isfinite(longitude) AND latitude BETWEEN -90 AND 90)),
d AS (SELECT *, CASE WHEN regexp_full_match(CAST(launch_date_index AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(launch_date_index AS VARCHAR), '%Y%m%d') END AS launched,
        successful_price / nullif(gfa_sqm, 0) AS price FROM s),
pairs AS (SELECT a.row_id, date_diff('day', b.launched, a.launched) AS gap, CASE WHEN NOT isnan(b.price) THEN b.price END AS price,
            round(2 * 6371008.8 * asin(least(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) / (2 * 6371008.8), 1)), 2) AS m
          FROM d a JOIN d b ON b.launched < a.launched)
SELECT row_id, count(*) AS earlier_sales, min(m) AS nearest_m, CAST(min(gap) AS DOUBLE) AS latest_gap_days,
       avg(price) AS mean_price_per_sqm
FROM pairs WHERE m > 0 AND m <= 5000 GROUP BY row_id
