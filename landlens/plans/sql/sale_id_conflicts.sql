-- Sale records whose sale id, taken from their latest version, another record has too.
WITH k AS (
  SELECT row_id, ingested_at, land_parcel_name AS n, latitude AS la, longitude AS lo, site_area_sqm AS area,
         regexp_replace(lower(land_parcel_name), '[^\p{L}\p{N}]', '', 'g') AS s,
         CASE WHEN regexp_full_match(date_award, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(date_award, '%d/%m/%Y') END AS d
  FROM land_sale
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingested_at DESC) = 1),
i AS (
  SELECT *, n IS NOT NULL AND la IS NOT NULL AND NOT isnan(la) AND lo IS NOT NULL AND NOT isnan(lo) AS hashed,
         rpad(s, CAST(greatest(length(s), 64) AS INTEGER), '0') AS slug, CAST(strftime(d, '%Y%m') AS INTEGER) AS award_month_index
  FROM k),
p AS (SELECT *, CASE WHEN hashed THEN sha256(n || CAST(la AS VARCHAR) || CAST(lo AS VARCHAR)) ELSE slug END AS land_parcel_id
      FROM i),
s AS (SELECT row_id, n AS land_parcel_name,
       CASE WHEN hashed AND award_month_index IS NOT NULL AND area IS NOT NULL AND NOT isnan(area)
            THEN sha256(land_parcel_id || CAST(award_month_index AS VARCHAR)) ELSE slug END AS sg_gls_id
      FROM p)
SELECT a.row_id, a.sg_gls_id, a.land_parcel_name, count(*) AS records
FROM s a JOIN s b ON a.sg_gls_id = b.sg_gls_id
GROUP BY ALL HAVING count(*) > 1
