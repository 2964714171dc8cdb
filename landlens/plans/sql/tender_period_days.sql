-- Close minus launch date of each sale row, in days and weeks.
WITH p AS (SELECT row_id, ingested_at,
  try_strptime(CAST(close_date_index AS VARCHAR), '%Y%m%d') AS c,
  try_strptime(CAST(launch_date_index AS VARCHAR), '%Y%m%d') AS l FROM land_sale)
SELECT row_id, ingested_at, CAST(date_diff('day', l, c) AS DOUBLE) AS days,
       CAST(date_diff('day', l, c) AS DOUBLE) / 7 AS weeks FROM p
