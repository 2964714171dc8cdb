-- Metrics, dates, zone and surroundings of each sale record, by brute force (categories are stated elsewhere).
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
p AS (SELECT *, n_ * cos(radians(latitude)) * cos(radians(longitude)) AS x, n_ * cos(radians(latitude)) * sin(radians(longitude)) AS y,
  n_ * (1 - 0.0066943799901413165) * sin(radians(latitude)) AS z
  FROM (SELECT *, 6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(latitude)), 2)) AS n_ FROM poi_point
        WHERE isfinite(latitude) AND isfinite(longitude) AND latitude BETWEEN -90 AND 90)),
ad AS (SELECT *, n_ * cos(radians(latitude)) * cos(radians(longitude)) AS x, n_ * cos(radians(latitude)) * sin(radians(longitude)) AS y,
  n_ * (1 - 0.0066943799901413165) * sin(radians(latitude)) AS z
  FROM (SELECT *, 6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(latitude)), 2)) AS n_ FROM address_point
        WHERE isfinite(latitude) AND isfinite(longitude) AND latitude BETWEEN -90 AND 90)),
near AS (SELECT a.row_id, b.poi_type, round(2 * 6371008.8 * asin(least(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) / (2 * 6371008.8), 1)), 2) AS m FROM s a, p b),
around AS (SELECT row_id, min(m) FILTER (WHERE poi_type = 'mrt_station') AS station_m, count(*) FILTER (WHERE m <= 2000) AS amenities
           FROM near WHERE m > 0 AND m <= 5000 GROUP BY row_id),
zoned AS (SELECT row_id, arg_min(struct_pack(r := region, z := zone), id) AS best
          FROM (SELECT a.row_id, b.address_dwid AS id, b.region, b.zone, round(2 * 6371008.8 * asin(least(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) / (2 * 6371008.8), 1)), 2) AS m FROM s a, ad b)
          WHERE m > 0 AND m <= 3000 GROUP BY row_id)
SELECT f.row_id, f.site_area_sqm, f.gpr, f.gfa_sqm,
  CASE WHEN regexp_full_match(f.date_award, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN CAST(strftime(try_strptime(f.date_award, '%d/%m/%Y'), '%Y%m') AS INTEGER) END AS award_month_index,
  CAST(date_diff('day', CASE WHEN regexp_full_match(CAST(f.launch_date_index AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(f.launch_date_index AS VARCHAR), '%Y%m%d') END,
                 CASE WHEN regexp_full_match(CAST(f.close_date_index AS VARCHAR), '[0-9]{8}') THEN try_strptime(CAST(f.close_date_index AS VARCHAR), '%Y%m%d') END) AS DOUBLE) AS tender_days,
  best.r AS region, best.z AS zone, station_m,
  CASE WHEN s.row_id IS NOT NULL THEN coalesce(amenities, 0) END AS amenity_count, f.successful_price
FROM filled f LEFT JOIN s USING (row_id) LEFT JOIN around USING (row_id) LEFT JOIN zoned USING (row_id)
