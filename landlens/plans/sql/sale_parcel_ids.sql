-- Parcel id of each sale row: SHA-256 of name and coordinate texts when all are present, else the name's slug.
WITH k AS (
  SELECT row_id, ingested_at, land_parcel_name AS n, latitude AS la, longitude AS lo,
         regexp_replace(lower(land_parcel_name), '[^\p{L}\p{N}]', '', 'g') AS s
  FROM land_sale)
SELECT row_id, ingested_at,
       CASE WHEN n IS NOT NULL AND la IS NOT NULL AND NOT isnan(la) AND lo IS NOT NULL AND NOT isnan(lo)
            THEN sha256(n || CAST(la AS VARCHAR) || CAST(lo AS VARCHAR))
            ELSE rpad(s, CAST(greatest(length(s), 64) AS INTEGER), '0') END AS land_parcel_id
FROM k
