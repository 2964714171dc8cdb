-- Latest version of each sale record and its number of distinct versions.
WITH d AS (SELECT DISTINCT * FROM land_sale),
ranked AS (SELECT *, count(*) OVER (PARTITION BY row_id) AS versions,
  row_number() OVER (PARTITION BY row_id ORDER BY ingested_at DESC, source_file DESC NULLS LAST,
                     land_parcel_name DESC NULLS LAST) AS rn FROM d)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
