-- Readable id of each sale row's parcel name: lower-cased letters and digits, right-padded with '0' to 64.
WITH k AS (SELECT row_id, ingested_at, regexp_replace(lower(land_parcel_name), '[^\p{L}\p{N}]', '', 'g') AS s
           FROM land_sale)
SELECT row_id, ingested_at, rpad(s, CAST(greatest(length(s), 64) AS INTEGER), '0') AS id FROM k
