-- Length statistics of three text columns of sale rows, with the ids at each extreme.
WITH l AS (
  SELECT 'land_parcel_name' AS column_name, row_id, length(land_parcel_name) AS n FROM land_sale WHERE land_parcel_name IS NOT NULL
  UNION ALL SELECT 'land_use_type', row_id, length(land_use_type) FROM land_sale WHERE land_use_type IS NOT NULL
  UNION ALL SELECT 'project_type', row_id, length(project_type) FROM land_sale WHERE project_type IS NOT NULL),
s AS (SELECT column_name, min(n) AS lo, max(n) AS hi, avg(n) AS mean, stddev_samp(n) AS sd FROM l GROUP BY column_name)
SELECT s.column_name, CAST(lo AS INTEGER) AS length_low, CAST(hi AS INTEGER) AS length_high, mean AS length_mean,
  sd AS length_std,
  list_sort(list_distinct(list(l.row_id) FILTER (WHERE l.n = lo))) AS low_ids,
  list_sort(list_distinct(list(l.row_id) FILTER (WHERE l.n = hi))) AS high_ids
FROM s JOIN l USING (column_name) GROUP BY s.column_name, lo, hi, mean, sd
