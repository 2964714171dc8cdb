-- Per sale record, from its latest version: close minus launch date, and award minus close date, in days.
WITH d AS (SELECT DISTINCT * FROM land_sale),
w AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY ingested_at DESC) AS rk FROM d),
p AS (
  SELECT row_id,
         CASE WHEN regexp_full_match(CAST(close_date_index AS VARCHAR), '[0-9]{8}')
              THEN try_strptime(CAST(close_date_index AS VARCHAR), '%Y%m%d') END AS c,
         CASE WHEN regexp_full_match(CAST(launch_date_index AS VARCHAR), '[0-9]{8}')
              THEN try_strptime(CAST(launch_date_index AS VARCHAR), '%Y%m%d') END AS l,
         CASE WHEN regexp_full_match(date_award, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime(date_award, '%d/%m/%Y') END AS a
  FROM w WHERE rk = 1)
SELECT row_id, CAST(date_diff('day', l, c) AS DOUBLE) AS tender_days, CAST(date_diff('day', c, a) AS DOUBLE) AS award_lag_days
FROM p
