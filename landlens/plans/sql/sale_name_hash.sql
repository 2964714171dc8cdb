-- SHA-256 hex of each sale row's parcel name.
SELECT row_id, ingested_at, sha256(land_parcel_name) AS id FROM land_sale
